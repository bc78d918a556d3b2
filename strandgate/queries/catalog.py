"""Queries on the file catalog."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from strandgate.operators import catalog, edits, relations
from strandgate.sources.output import Output
from strandgate.sources.tables import Inputs

# A fixed default keeps reports reproducible; the CLI uses the current time.
DEFAULT_RUN_AT = datetime(2025, 7, 1, 4, 20, tzinfo=UTC)


def pending_file_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of pending files and whether a run is needed."""
    return catalog.pending_count(Inputs(spark, folder)["file_catalog"])


def pending_work_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return pending entries as work items and publish incomplete ones to ``rejected``."""
    entries = Inputs(spark, folder)["file_catalog"]
    Output.fresh(spark, "work-list").publish(
        {"rejected": catalog.get_rejected_entries(entries)}
    )
    return catalog.get_pending_work_items(entries).select(*catalog.WORK_ITEM_COLUMNS)


def metadata_rule_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Find entries that fail validation on metadata alone, without reading file content."""
    return catalog.find_metadata_errors(Inputs(spark, folder)["file_catalog"])


def credential_expiry_gate(
    spark: SparkSession, folder: str, run_at: datetime = DEFAULT_RUN_AT
) -> DataFrame:
    """Flag pending files that are safe to validate because they can no longer be overwritten."""
    inputs = Inputs(spark, folder)
    pending = inputs["file_catalog"].where(catalog.IS_PENDING).select("uuid")
    return catalog.with_credential_expiry(pending, inputs["upload_credentials"], run_at)


def etag_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find pending entries whose etag has changed; their results must not be written."""
    inputs = Inputs(spark, folder)
    pending = inputs["file_catalog"].where(catalog.IS_PENDING)
    return edits.find_etag_conflicts(pending, inputs["catalog_edits"])


def catalog_merge_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the catalog with all edits merged in, and return its editable fields."""
    inputs = Inputs(spark, folder)
    output = Output.fresh(spark, "catalog")
    merged = edits.merge_edits(
        inputs.with_all_columns("file_catalog"), inputs["catalog_edits"]
    )
    output.publish({"catalog": merged})
    return output.read("catalog").select(
        "uuid", "accession", *edits.EDITABLE_FIELDS, "last_edited_at"
    )


def cram_reference_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the reference genome file needed to decode each CRAM entry."""
    inputs = Inputs(spark, folder)
    return relations.resolve_cram_references(
        inputs["file_catalog"], inputs["stored_objects"]
    )


def duplicate_file_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group active entries that are direct or transitive duplicates of each other."""
    return relations.find_duplicate_groups(Inputs(spark, folder)["file_catalog"])


def broken_reference_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Find files to revalidate because a dependency was withdrawn or failed validation."""
    return relations.find_affected_dependents(Inputs(spark, folder)["file_catalog"])
