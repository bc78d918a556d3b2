"""Session settings, shared scratch space and concurrent job submission."""

import tempfile
import time
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

BLOCK_ROWS_SETTING = "spark.strandgate.blockRows"
BROADCAST_BYTES_SETTING = "spark.strandgate.broadcastBytes"
BUCKETS_SETTING = "spark.strandgate.buckets"
FILTER_BLOCKS_SETTING = "spark.strandgate.filterBlocks"
MAX_VALUE_BYTES_SETTING = "spark.strandgate.largestValueBytes"
CHUNK_CHARACTERS_SETTING = "spark.strandgate.pieceCharacters"
TASK_BYTES_SETTING = "spark.strandgate.taskBytes"

# None of these settings affect results.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run compiles several hundred classes, which later runs and batches can reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_OBSERVATION_TIMEOUT_SECONDS = 60

# Small row groups keep a single large file splittable, even when individual rows are large.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 4,
}


def start_session(app_name: str = "strandgate") -> SparkSession:
    """Get or create the CLI's session; master and sizing are left to spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def get_block_rows(spark: SparkSession) -> int:
    """Return the maximum rows per file or key to process together before the key is split."""
    return int(spark.conf.get(BLOCK_ROWS_SETTING, "16384"))


def get_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold, which applies to a table's measured, uncompressed size."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(64 << 20)))


def get_bucket_count(spark: SparkSession) -> int:
    """Return the number of buckets to use when preparing a genome."""
    default_count = min(spark.sparkContext.defaultParallelism, 256)
    return int(spark.conf.get(BUCKETS_SETTING, str(default_count)))


def get_bloom_filter_blocks(spark: SparkSession) -> int:
    """Return the maximum 64-byte blocks per Bloom filter (1% false positives at 50 keys/block)."""
    return int(spark.conf.get(FILTER_BLOCKS_SETTING, str(1 << 19)))


def get_max_value_bytes(spark: SparkSession) -> int:
    """Return the size of the largest string that fits in a row. Spark limits rows to 2 GB."""
    return int(spark.conf.get(MAX_VALUE_BYTES_SETTING, str((1 << 31) - (1 << 20))))


def get_chunk_characters(spark: SparkSession) -> int:
    """Return the chunk size in characters; longer lines are split into chunks of this size."""
    return int(spark.conf.get(CHUNK_CHARACTERS_SETTING, str(1 << 20)))


def get_task_bytes(spark: SparkSession) -> int:
    """Return the number of on-disk file bytes assigned to each task."""
    return int(spark.conf.get(TASK_BYTES_SETTING, str(128 << 20)))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session without that setting falls back to a temporary folder of its own, which
    is removed when Spark stops.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="strandgate-")
        _delete_on_exit(spark, folder)
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared folder, so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def scratch_table(frame: DataFrame, *partition_by: str) -> DataFrame:
    """Write an intermediate table to a new shared folder that is removed when Spark stops.

    Unlike a checkpoint, it supports partition and column pruning, is split by size on read
    even if the write was skewed, and gives the optimizer accurate size statistics.
    """
    spark = frame.sparkSession
    location = make_temp_path(spark, "scratch")
    frame.write.partitionBy(*partition_by).options(**_SMALL_ROW_GROUP_OPTIONS).parquet(
        location
    )
    _delete_on_exit(spark, location)
    return spark.read.schema(frame.schema).parquet(location)


def materialize_with_metrics(
    frame: DataFrame,
    store: Callable[[DataFrame], DataFrame] = materialize,
    /,
    **aggregates: str,
) -> tuple[DataFrame, dict]:
    """Materialize ``frame`` and compute the named aggregates in the same job.

    Observed metrics are delivered by Spark's listener bus, which drops events when overloaded.
    In that case they are recomputed from the materialized table.
    """
    observation = Observation()
    metrics = [expr(aggregate).alias(name) for name, aggregate in aggregates.items()]
    materialized = store(frame.observe(observation, *metrics))
    if _arrives(observation):
        return materialized, observation.get
    return materialized, materialized.agg(*metrics).first().asDict()


def _arrives(observation: Observation) -> bool:
    future = observation._jo.future()
    deadline = time.monotonic() + _OBSERVATION_TIMEOUT_SECONDS
    while not future.isCompleted() and time.monotonic() < deadline:
        time.sleep(0.002)
    return future.isCompleted()


def materialize_with_count(
    frame: DataFrame, store: Callable[[DataFrame], DataFrame] = materialize
) -> tuple[DataFrame, int]:
    """Materialize ``frame`` and count its rows in the same job."""
    materialized, metrics = materialize_with_metrics(frame, store, rows="count(*)")
    return materialized, metrics["rows"]


def _delete_on_exit(spark: SparkSession, temp_path: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(temp_path)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)


def with_row_ids(frame: DataFrame, id_col: str) -> DataFrame:
    """Add unique, monotonically increasing row IDs, which may have gaps.

    Materialize the result before using the IDs, so that task retries cannot change them.
    """
    return frame.selectExpr("*", f"monotonically_increasing_id() AS {id_col}")


def with_stable_row_ids(frame: DataFrame, id_col: str) -> DataFrame:
    """Apply ``with_row_ids`` and checkpoint the result to keep the IDs stable."""
    return materialize(with_row_ids(frame, id_col))


@contextmanager
def meanwhile(spark: SparkSession, *steps: Callable) -> Iterator[list[Future]]:
    """Run steps in background threads, yield their futures and wait for them on exit."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        yield futures
        for future in futures:
            future.result()


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps concurrently, so that their Spark jobs share the cluster."""
    with meanwhile(spark, *steps) as futures:
        return [future.result() for future in futures]
