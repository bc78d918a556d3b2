"""Validation and load queries for staged interval files."""

from pyspark.sql import DataFrame, SparkSession

from strandgate.operators import intervals
from strandgate.plans.loads import load_intervals
from strandgate.sources.output import Output
from strandgate.sources.tables import Inputs


def interval_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Split each data line into fields and flag whether the field count matches the layout."""
    return intervals.rows(Inputs(spark, folder).staged())


def interval_field_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Find invalid coordinates, scores, strands and typed extra fields."""
    return intervals.find_field_errors(Inputs(spark, folder).staged())


def interval_bounds_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Find intervals that are on unknown chromosomes or extend past the chromosome end."""
    inputs = Inputs(spark, folder)
    return intervals.find_bounds_errors(inputs.staged(), inputs["chrom_sizes"])


def interval_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation result and first error for each interval file."""
    inputs = Inputs(spark, folder)
    return intervals.check_files(inputs.staged(), inputs["chrom_sizes"])


def interval_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the valid intervals of all layouts into one typed table."""
    inputs = Inputs(spark, folder)
    output = Output.fresh(spark, "load")
    return load_intervals(inputs.staged(), inputs["chrom_sizes"], output).rows()


def interval_assembly_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Score each interval file against each assembly to detect a misdeclared assembly."""
    inputs = Inputs(spark, folder)
    return intervals.compute_assembly_fit(inputs.staged(), inputs["chrom_sizes"])
