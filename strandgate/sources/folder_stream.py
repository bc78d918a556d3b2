"""A streaming source of new and modified files in a folder.

Spark's file stream source never revisits a path, so it misses overwritten files, and it skips empty
files. Here each offset is one scan, in which tasks list the folder, and Spark's state store tracks
the version of each path. The driver never holds the full file listing.
"""

import time
import zlib
from collections import deque
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from strandgate.runtime import get_block_rows
from strandgate.sources.filesystem import Folder
from strandgate.sources.listing import LISTING_SCHEMA, Entry, FileTree

# Each state key adds milliseconds to every scan, so paths are hashed into buckets.
# Existing checkpoints depend on this value.
_STATE_BUCKETS = 4096
_VERSION_STATE_SCHEMA = "paths ARRAY<STRING>, sizes ARRAY<BIGINT>, times ARRAY<BIGINT>"
_SPLITS_PER_TASK = 4


def stream_file_versions(
    spark: SparkSession, folder: str, sweep: str | None = None
) -> DataFrame:
    """Stream ``list_folder`` rows for files that are new or whose size or mtime has changed.

    The folder is scanned on every trigger, or once per scan ID if ``sweep`` provides one. The
    stream must be written in update mode.
    """
    spark.dataSource.register(FolderScanSource)
    listing_df = spark.readStream.format(FolderScanSource.name()).load(
        root=Folder(spark, str(folder)).uri,
        sweep=sweep or "",
        tasks=spark.sparkContext.defaultParallelism,
        page=get_block_rows(spark),
    )
    file_cols = ("object_path", "location", "listed_size")
    versions_df = listing_df.selectExpr(
        *file_cols, "unix_micros(modified_at) AS changed"
    )
    bucketed_df = versions_df.selectExpr(
        "*", f"pmod(xxhash64(object_path), {_STATE_BUCKETS}) AS bucket"
    )
    changed_df = bucketed_df.groupBy("bucket").applyInPandasWithState(
        _emit_changed_files,
        bucketed_df.schema,
        _VERSION_STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return changed_df.selectExpr(*file_cols, "timestamp_micros(changed) AS modified_at")


def _emit_changed_files(
    _: tuple, seen: Iterator[pd.DataFrame], last: GroupState
) -> Iterator[pd.DataFrame]:
    """Yield a bucket's files whose size or mtime differs from the stored state, and update it."""
    paths, sizes, mtimes = last.getOption or ([], [], [])
    version_by_path = dict(zip(paths, zip(sizes, mtimes)))
    is_updated = False
    for batch in seen:
        paths = batch["object_path"].tolist()
        versions = list(zip(batch["listed_size"].tolist(), batch["changed"].tolist()))
        changed_mask = [
            version_by_path.get(path) != version
            for path, version in zip(paths, versions)
        ]
        if any(changed_mask):
            version_by_path.update(zip(paths, versions))
            is_updated = True
            yield batch[changed_mask]
    if is_updated:
        sizes, mtimes = zip(*version_by_path.values())
        last.update((list(version_by_path), list(sizes), list(mtimes)))


class FolderScanSource(DataSource):
    """A data source that lists every file under ``root`` once per scan."""

    @classmethod
    def name(cls) -> str:
        return "folder_sweeps"

    def schema(self) -> str:
        return LISTING_SCHEMA

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        root, scan_id, num_tasks, page_size = (
            self.options[key] for key in ("root", "sweep", "tasks", "page")
        )
        return FolderScanReader(root, scan_id, int(num_tasks), int(page_size))


class FolderSplit(NamedTuple):
    """An input split covering a folder's entries, or one shard of them selected by name hash."""

    folder: str
    with_subfolders: bool = True
    share: int = 0
    shares: int = 1

    def files(self, tree: FileTree) -> Iterator[Entry]:
        """Yield the split's files depth-first, keeping only one page per level in memory."""
        stack = [tree.entries(self.folder, self._has)]
        while stack:
            if (entry := next(stack[-1], None)) is None:
                stack.pop()
            elif not entry.is_folder:
                yield entry
            elif self.with_subfolders:
                stack.append(tree.entries(entry.path))

    def _has(self, name: str) -> bool:
        return zlib.crc32(name.encode(errors="replace")) % self.shares == self.share


class FolderScanReader(DataSourceStreamReader):
    """Plans each scan's partitions from a bounded listing of the top of the tree."""

    def __init__(self, root: str, sweep: str, tasks: int, page: int):
        self._root = root
        self._sweep = sweep
        self._tasks = tasks
        self._page = page

    def initialOffset(self) -> dict:
        return {"sweep": ""}

    def latestOffset(self) -> dict:
        return {"sweep": self._sweep or str(time.time_ns())}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        tree, splits, pending = FileTree(self._root), [], deque([""])
        while pending and len(splits) < _SPLITS_PER_TASK * self._tasks > len(pending):
            folder = pending.popleft()
            first_page = list(islice(tree.entries(folder), self._page))
            if len(first_page) < self._page:
                splits.append(FolderSplit(folder, with_subfolders=False))
                pending += (entry.path for entry in first_page if entry.is_folder)
            else:
                should_shard = tree.is_paged or any(
                    entry.is_folder for entry in first_page
                )
                num_shards = self._tasks if should_shard else 1
                splits += (
                    FolderSplit(folder, True, shard, num_shards)
                    for shard in range(num_shards)
                )
        splits += map(FolderSplit, pending)
        num_partitions = min(self._tasks, len(splits))
        return [
            InputPartition(splits[i::num_partitions]) for i in range(num_partitions)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        tree = FileTree(self._root)
        files = (file for split in partition.value for file in split.files(tree))
        return tree.batches(files, self._page)
