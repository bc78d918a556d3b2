"""Validation queries for staged and complete sequencing-spec documents."""

from pyspark.sql import DataFrame, SparkSession

from strandgate.operators import spec_reads, spec_standard, specs
from strandgate.sources.output import Output
from strandgate.sources.tables import Inputs


def spec_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten region trees into rows and write unparseable documents to a ``quarantine`` table."""
    documents = specs.Specs(Inputs(spark, folder).staged())
    Output.fresh(spark, "specs").publish(
        {"quarantine": specs.get_quarantined_documents(documents)}
    )
    return specs.regions(documents)


def spec_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each document's version, region lengths and barcode lists."""
    staged = Inputs(spark, folder).staged()
    return specs.check_files(
        specs.Specs(staged), staged.files.select("file_path")
    ).drop("detail")


def spec_full_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find all modality, region and read rule violations in staged documents."""
    staged = Inputs(spark, folder).staged()
    return spec_standard.check_documents(
        specs.Specs(staged), staged.files.select("file_path")
    )


def spec_document_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the ``spec_full_check`` rules to complete documents, which have reads to validate."""
    inputs = Inputs(spark, folder)
    documents = specs.Specs.of_documents(inputs["spec_documents"])
    findings = spec_standard.check_documents(
        documents, inputs["staged_files"].select("file_path")
    )
    return findings.withColumnRenamed("file_id", "document_id")


def spec_read_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Find modalities and reads inconsistent with a complete document's regions or files."""
    inputs = Inputs(spark, folder)
    documents = specs.Specs.of_documents(inputs["spec_documents"])
    errors = spec_reads.find_read_errors(
        documents, inputs["staged_files"].select("file_path")
    )
    return errors.withColumnRenamed("file_id", "document_id")
