"""Streaming jobs. Each processes all data currently available in its input table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from strandgate.operators.edits import EDITABLE_FIELDS
from strandgate.plans.resources import Resources
from strandgate.queries.catalog import DEFAULT_RUN_AT
from strandgate.sources.output import Output
from strandgate.sources.tables import Inputs
from strandgate.streaming import arrivals, edits, lines, pending


def stream_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each upload once as it arrives in storage."""
    inputs = Inputs(spark, folder)
    results = arrivals.validate_arrivals(
        inputs.stream("stored_objects"),
        inputs["file_catalog"],
        inputs["stored_objects"].select("object_path"),
        Resources(inputs),
        Output.fresh(spark, "arrivals"),
    )
    return results.select(
        "uuid", "upload_status", "error_keys", "file_size", "content_md5sum"
    )


def stream_content_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a content registry and flag objects that duplicate previously seen content."""
    object_stream = Inputs(spark, folder).stream("stored_objects")
    return arrivals.flag_duplicate_content(
        object_stream, Output.fresh(spark, "register")
    )


def stream_daily_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate incoming object counts and bytes per daily run."""
    object_stream = Inputs(spark, folder).stream("stored_objects")
    return arrivals.count_daily_arrivals(
        object_stream, Output.fresh(spark, "daily-totals")
    )


def stream_catalog_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the stream of edits into the catalog."""
    inputs = Inputs(spark, folder)
    output = Output.fresh(spark, "catalog")
    snapshot = inputs.with_all_columns("file_catalog")
    updated_catalog = edits.upsert_edits(
        inputs.stream("catalog_edits"), snapshot, output
    )
    return updated_catalog.select("uuid", *EDITABLE_FIELDS)


def stream_pending_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Consume catalog edits over three runs, validating the entries pending at each run time."""
    inputs = Inputs(spark, folder)
    *run_times, last_run_at = (
        DEFAULT_RUN_AT + timedelta(days=days) for days in (0, 1, 4)
    )
    results = pending.run_scheduled_validations(
        inputs.stream("catalog_edits"),
        [*map(pending.Run, run_times), pending.Run(last_run_at, takes_all=True)],
        inputs.with_all_columns("file_catalog"),
        inputs["stored_objects"],
        Resources(inputs),
        Output.fresh(spark, "followed"),
    )
    result_columns = ("upload_status", "error_keys", "content_md5sum")
    return results.select("uuid", "run_at", "md5sum", *result_columns)


def stream_fastq_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update FASTQ file statistics as lines arrive."""
    inputs = Inputs(spark, folder)
    output = Output.fresh(spark, "fastq-stats")
    return lines.track_fastq_stats(
        inputs.stream("staged_lines"), inputs["staged_files"], output
    )


def stream_interval_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Report invalid interval lines as they arrive."""
    inputs = Inputs(spark, folder)
    output = Output.fresh(spark, "bad-intervals")
    invalid_lines = lines.quarantine_bad_intervals(
        inputs.stream("staged_lines"),
        inputs["staged_files"],
        inputs["chrom_sizes"],
        output,
    )
    return invalid_lines.drop("reason")
