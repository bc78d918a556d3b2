"""Audits of the stored objects against the catalog."""

from pyspark.sql import DataFrame, SparkSession

from strandgate.operators import integrity
from strandgate.operators.catalog import get_pending_work_items
from strandgate.sources.objects import checksums
from strandgate.sources.output import Output
from strandgate.sources.tables import Inputs


def object_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write a manifest of each object's size, MD5, gzip status and decompressed content MD5."""
    objects = Inputs(spark, folder)["stored_objects"].select(
        "object_path", "object_bytes"
    )
    output = Output.fresh(spark, "manifest")
    output.publish(
        {
            "manifest": checksums(objects).withColumnRenamed(
                "calculated_md5sum", "md5sum"
            )
        }
    )
    return output.read("manifest")


def md5_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find files whose calculated MD5 differs from the submitted MD5."""
    inputs = Inputs(spark, folder)
    return integrity.find_md5_mismatches(
        inputs["file_catalog"], inputs["stored_objects"]
    )


def gzip_policy_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Find files where gzip compression is required but missing, or forbidden but present."""
    inputs = Inputs(spark, folder)
    return integrity.find_gzip_policy_errors(
        inputs["file_catalog"], inputs["stored_objects"]
    )


def storage_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile storage with the catalog, flagging missing, empty, orphaned and shared objects."""
    inputs = Inputs(spark, folder)
    return integrity.reconcile_storage(inputs["file_catalog"], inputs["stored_objects"])


def content_md5_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find pending uploads whose decompressed content MD5 matches another active catalog entry."""
    inputs = Inputs(spark, folder)
    catalog = inputs["file_catalog"]
    uploads = integrity.with_checksums(
        get_pending_work_items(catalog), inputs["stored_objects"]
    )
    return (
        integrity.with_content_conflicts(
            uploads.select("uuid", "content_md5sum"), catalog
        )
        .where("rival_count > 0")
        .withColumnRenamed("conflict", "message")
    )


def pending_duplicate_content(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate content among uploads in the same run."""
    inputs = Inputs(spark, folder)
    work_items = get_pending_work_items(inputs["file_catalog"])
    return integrity.find_duplicates_within_run(work_items, inputs["stored_objects"])


def file_integrity_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return errors from the integrity checks that apply to every pending file."""
    inputs = Inputs(spark, folder)
    catalog = inputs["file_catalog"]
    return integrity.find_integrity_errors(
        get_pending_work_items(catalog), inputs["stored_objects"], catalog
    )
