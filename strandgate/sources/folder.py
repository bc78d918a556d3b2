"""Build an objects table from a recursive folder listing.

Spark's built-in file sources are unsuitable: they skip empty files and names starting with '.' or
'_', decompress by extension, fail on corrupt gzip, and cannot load a binary file larger than 2 GB.
"""

from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from strandgate.runtime import (
    get_block_rows,
    materialize,
    materialize_with_metrics,
    get_task_bytes,
    with_row_ids,
)
from strandgate.scaling.joins import union_all
from strandgate.scaling.ordering import with_running_totals
from strandgate.sources.filesystem import Folder
from strandgate.sources.listing import LISTING_SCHEMA, Entry, FileSystemCache, FileTree

_OPEN_COST_BYTES = 16 << 10


def read_single_file(spark: SparkSession, path: str) -> DataFrame:
    """Return an objects table for a single file, with ``path`` as its object_path."""
    location = Folder(spark, str(path)).uri
    filesystem, fs_path = FileSystemCache().resolve(location)
    file_info = filesystem.get_file_info(fs_path)
    if not file_info.is_file:
        raise FileNotFoundError(path)
    listing_df = spark.range(1, numPartitions=1).select(
        lit(str(path)).alias("object_path"),
        lit(location).alias("location"),
        lit(file_info.size).cast("bigint").alias("listed_size"),
    )
    return materialize(listing_df)


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively as object_path, location, listed_size and modified_at.

    object_path is relative to ``folder``, with a leading '/'. Tasks do the listing one page at a
    time. Each lists its assigned folders, descends until it has seen a block of entries, and
    returns unvisited subfolders, which are repartitioned for the next round.
    """
    root = Folder(spark, str(folder)).uri
    max_entries = get_block_rows(spark)

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = FileTree(root)
        folders = (
            path for batch in batches for path in batch["object_path"].to_pylist()
        )
        return tree.batches(walk_with_budget(tree, folders, max_entries), max_entries)

    listings = []
    pending_df = spark.range(1, numPartitions=1).select(lit("").alias("object_path"))
    while True:
        entries_df = pending_df.mapInArrow(list_partition, LISTING_SCHEMA)
        listing_df, metrics = materialize_with_metrics(
            entries_df, folders="count_if(listed_size IS NULL)"
        )
        listings.append(listing_df.where("listed_size IS NOT NULL"))
        if not metrics["folders"]:
            return union_all(*listings)
        folders_df = listing_df.where("listed_size IS NULL")
        pending_df = folders_df.repartition(
            spark.sparkContext.defaultParallelism, "object_path"
        )


def walk_with_budget(
    tree: FileTree, folders: Iterable[str], max_entries: int
) -> Iterator[Entry]:
    """Walk ``folders`` breadth-first, yielding files and any subfolders left unvisited.

    The given folders are always listed in full. Descent stops after ``max_entries`` entries.
    """
    pending, entry_count = deque(), 0

    def visit(folder: str) -> Iterator[Entry]:
        nonlocal entry_count
        for entry in tree.entries(folder):
            entry_count += 1
            if entry.is_folder and entry_count < max_entries:
                pending.append(entry)
            else:
                yield entry

    for folder in folders:
        yield from visit(folder)
    while pending and entry_count < max_entries:
        yield from visit(pending.popleft().path)
    yield from pending


def repartition_by_size(files_df: DataFrame) -> DataFrame:
    """Balance partitions by file size, which Spark cannot infer from the small listing rows.

    Files are assigned by cumulative size, so a partition holds at most the target size plus one
    file. A larger file's cost is capped at the target, and no two such files share a partition.
    """
    spark = files_df.sparkSession
    cost_template = f"least(listed_size + {_OPEN_COST_BYTES}, {{}})"
    indexed_df, metrics = materialize_with_metrics(
        with_row_ids(files_df.selectExpr("*", "0 AS queue"), "place"),
        count="count(*)",
        total=f"nvl(sum({cost_template.format(get_task_bytes(spark))}), 0)",
    )
    if metrics["count"] < 2:
        return indexed_df.select(files_df.columns).drop("listed_size")
    target_bytes = min(
        get_task_bytes(spark),
        -(-metrics["total"] // spark.sparkContext.defaultParallelism),
    )
    cumulative_df = with_running_totals(
        indexed_df, "queue", "place", {"reach": cost_template.format(target_bytes)}
    )
    partition_id = expr(
        f"int((reach - {cost_template.format(target_bytes)}) DIV {target_bytes})"
    )
    partitioned_df = cumulative_df.repartitionById(
        -(-metrics["total"] // target_bytes), partition_id
    )
    return partitioned_df.select(files_df.columns).drop("listed_size")
