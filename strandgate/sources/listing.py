"""File access by URI and paginated folder listing."""

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import NamedTuple
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyarrow import fs

LISTING_SCHEMA = (
    "object_path STRING, location STRING, listed_size BIGINT, modified_at TIMESTAMP"
)


class FileSystemCache:
    """Resolves file URIs, caching one connection per host or bucket."""

    def __init__(self):
        self._connected = {}

    def resolve(self, uri: str) -> tuple[fs.FileSystem, str]:
        """Return the file system for a URI and the path within it."""
        parsed_uri = urlsplit(uri)
        base_uri = f"{parsed_uri.scheme}://{parsed_uri.netloc}/"
        if base_uri not in self._connected:
            self._connected[base_uri] = fs.FileSystem.from_uri(base_uri)
        filesystem, base_path = self._connected[base_uri]
        return filesystem, base_path.rstrip("/") + unquote(parsed_uri.path)

    def open(self, uri: str) -> pa.NativeFile:
        """Open a file to read its raw bytes, without decompression."""
        filesystem, path = self.resolve(uri)
        return filesystem.open_input_file(path)


class Entry(NamedTuple):
    """A file with its size and modification time in microseconds, or a folder with neither."""

    path: str
    size: int | None = None
    changed: int | None = None

    @property
    def is_folder(self) -> bool:
        """Whether this is a folder."""
        return self.size is None


class FileTree:
    """The files and folders under a root URI. Paths are relative to it, with a leading '/'."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self._system, self._top = FileSystemCache().resolve(self.root)
        # Arrow returns a folder's entries all at once; the operating system paginates them.
        self.is_paged = isinstance(self._system, fs.LocalFileSystem)

    def entries(
        self, folder: str, name_filter: Callable[[str], bool] = bool
    ) -> Iterator[Entry]:
        """Yield direct children that pass ``name_filter``, skipping any deleted during listing."""
        try:
            yield from (self._paged if self.is_paged else self._whole)(
                folder, name_filter
            )
        except FileNotFoundError:
            if not folder:
                raise

    def batches(
        self, entries: Iterable[Entry], batch_size: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield entries as ``LISTING_SCHEMA`` record batches of up to ``batch_size`` rows."""
        entries = iter(entries)
        while page := list(islice(entries, batch_size)):
            paths, sizes, mtimes = zip(*page)
            yield pa.record_batch(
                {
                    "object_path": pa.array(paths, pa.string()),
                    "location": pa.array(
                        [self.root + quote(path) for path in paths], pa.string()
                    ),
                    "listed_size": pa.array(sizes, pa.int64()),
                    "modified_at": pa.array(mtimes, pa.timestamp("us", "UTC")),
                }
            )

    def _paged(
        self, folder: str, name_filter: Callable[[str], bool]
    ) -> Iterator[Entry]:
        with os.scandir(f"{self._top}{folder}/") as dir_entries:
            for entry in dir_entries:
                if not name_filter(entry.name):
                    continue
                try:
                    if entry.is_dir():
                        yield Entry(f"{folder}/{entry.name}")
                    elif entry.is_file():
                        size, mtime_us = (
                            entry.stat().st_size,
                            entry.stat().st_mtime_ns // 1000,
                        )
                        yield Entry(f"{folder}/{entry.name}", size, mtime_us)
                except FileNotFoundError:
                    continue

    def _whole(
        self, folder: str, name_filter: Callable[[str], bool]
    ) -> Iterator[Entry]:
        for entry in self._system.get_file_info(fs.FileSelector(self._top + folder)):
            if not name_filter(entry.base_name):
                continue
            if entry.type == fs.FileType.Directory:
                yield Entry(f"{folder}/{entry.base_name}")
            elif entry.is_file:
                yield Entry(
                    f"{folder}/{entry.base_name}", entry.size, entry.mtime_ns // 1000
                )
