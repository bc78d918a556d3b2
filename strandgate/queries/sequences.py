"""Validation queries for staged FASTA, FASTQ and alignment files."""

from pyspark.sql import DataFrame, SparkSession

from strandgate.operators import alignments, fasta, fastq
from strandgate.sources.tables import Inputs


def fasta_records(spark: SparkSession, folder: str) -> DataFrame:
    """Parse FASTA files into records with their sequence identifier and length."""
    return fasta.records(Inputs(spark, folder).staged())


def fasta_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Find invalid first lines, duplicate identifiers and non-alphabetic sequence lines."""
    return fasta.errors(Inputs(spark, folder).staged())


def fasta_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return one result code and message per FASTA file."""
    return fasta.check_files(Inputs(spark, folder).staged())


def fastq_records(spark: SparkSession, folder: str) -> DataFrame:
    """Parse FASTQ files into four-line records."""
    return fastq.records(Inputs(spark, folder).staged())


def fastq_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Find FASTQ errors in record structure, base alphabet and quality string length."""
    return fastq.errors(Inputs(spark, folder).staged())


def fastq_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation result and read statistics for each FASTQ file."""
    return fastq.check_files(Inputs(spark, folder).staged())


def approx_read_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate read length quantiles per FASTQ file to detect trimmed or mixed reads."""
    return fastq.compute_read_length_quantiles(Inputs(spark, folder).staged())


def alignment_order_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find alignment records that violate coordinate sort order."""
    inputs = Inputs(spark, folder)
    return alignments.find_sort_order_violations(
        inputs["staged_files"], inputs["staged_alignments"]
    )


def alignment_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each alignment file is coordinate-sorted and count its reads."""
    inputs = Inputs(spark, folder)
    return alignments.check_files(inputs["staged_files"], inputs["staged_alignments"])
