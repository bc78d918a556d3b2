"""Streaming validation of files in a landing folder."""

import uuid

from pyspark.sql import DataFrame

from strandgate.plans.resources import Resources
from strandgate.plans.uploads import RESULT_SCHEMA
from strandgate.runtime import materialize_with_count
from strandgate.sources.changes import get_latest_rows
from strandgate.sources.folder import list_folder
from strandgate.sources.folder_stream import stream_file_versions
from strandgate.sources.output import Output
from strandgate.streaming.arrivals import validate_arrival_batch


def validate_landed_files(
    folder: str,
    catalog: DataFrame,
    resources: Resources,
    checkpoint_location: str,
    output: Output,
    known_paths: DataFrame | None = None,
) -> DataFrame:
    """Validate pending entries for files that are new or whose size or modification time changed.

    Appends to the ``verdicts`` table, and writes nothing if there are no such files. Returns each
    entry's latest verdict with its ``times_checked``. Barcode lists are looked up in
    ``known_paths``, which defaults to the files in the folder.
    """
    spark = output.spark

    def validate_batch(landed_files: DataFrame, batch_id: int) -> None:
        landed_files, file_count = materialize_with_count(
            landed_files.selectExpr("*", f"{batch_id}L AS batch")
        )
        unprocessed_files = landed_files
        version = output.next_version()
        if file_count and version > 1:
            # A batch that Spark replays after a restart rescans the folder and may find more files.
            unprocessed_files, file_count = materialize_with_count(
                landed_files.subtract(output.read("files"))
            )
        if not file_count:
            return
        paths = known_paths or list_folder(spark, folder).select("object_path")
        tables = validate_arrival_batch(
            unprocessed_files.drop("batch"), catalog, paths, resources
        )
        verdicts = tables["verdicts"].selectExpr("*", f"{version}L AS version")
        output.publish({**tables, "verdicts": verdicts, "files": landed_files}, version)

    writer = stream_file_versions(
        spark, folder, sweep=uuid.uuid4().hex
    ).writeStream.foreachBatch(validate_batch)
    query = writer.start(
        outputMode="update", checkpointLocation=str(checkpoint_location)
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()

    empty_verdicts = spark.createDataFrame([], f"{RESULT_SCHEMA}, version BIGINT")
    verdicts = output.read_all("verdicts") if output.versions() else empty_verdicts
    return get_latest_rows(verdicts, "uuid", "version").withColumnRenamed(
        "times", "times_checked"
    )
