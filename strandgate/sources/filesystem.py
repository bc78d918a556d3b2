"""Small-file access through the Hadoop FileSystem API, for any location Spark can write to."""

import re
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder of small files on any Hadoop file system."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._root = self._path(location)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI."""
        return self._fs.makeQualified(self._root).toUri().toASCIIString()

    def names(self) -> list[str]:
        """Return the folder's entry names, or an empty list if it doesn't exist."""
        if not self._fs.exists(self._root):
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        ]

    def holding(self, name: str, among: str) -> list[str]:
        """Return the names of subfolders that match the glob ``among`` and contain ``name``."""
        escaped_root = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self._root.toString())
        statuses = (
            self._fs.globStatus(self._path(f"{escaped_root}/{among}/{name}")) or []
        )
        return [status.getPath().getParent().getName() for status in statuses]

    def files(self) -> list[tuple[str, int, int]]:
        """Return the URI, size and modification time of every file at or below this path."""
        files = []
        statuses = self._fs.listFiles(self._root, True)
        while statuses.hasNext():
            status = statuses.next()
            files.append(
                (
                    status.getPath().toString(),
                    status.getLen(),
                    status.getModificationTime(),
                )
            )
        return files

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder with the given name."""
        return self._fs.exists(self._path(self._root, name))

    def read(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._fs.open(self._path(self._root, name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create(self, name: str, content: str | bytes) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(self._root, f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(
            temp_path, self._path(self._root, name)
        ):
            raise FileExistsError(f"{self.uri}/{name}")
