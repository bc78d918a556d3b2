"""Validation queries covering all staged file formats."""

from pyspark.sql import DataFrame, SparkSession

from strandgate.plans import staged
from strandgate.plans.resources import Resources
from strandgate.sources.output import Output
from strandgate.sources.tables import Inputs


def validate_staged_files(spark: SparkSession, folder: str) -> DataFrame:
    """Run pre-submission validation on each staged file using its per-file arguments."""
    inputs = Inputs(spark, folder)
    output = Output.fresh(spark, "staged")
    results = staged.validate_staged(
        inputs.staged(), inputs["staged_alignments"], Resources(inputs), output
    )
    return results.select("file_id", "outcome", "error_key", "read_count")


def staged_error_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write every error with a known location, across all formats, to one table."""
    inputs = Inputs(spark, folder)
    output = Output.fresh(spark, "findings")
    return staged.publish_findings(
        inputs.staged(), inputs["staged_alignments"], Resources(inputs), output
    )
