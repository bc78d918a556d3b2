"""Validation runs that do not modify the catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from strandgate.operators import catalog as entries
from strandgate.plans.resources import Resources
from strandgate.plans.uploads import (
    FILE_METADATA_COLUMNS,
    Report,
    validate_uploads,
    payloads,
)
from strandgate.runtime import materialize
from strandgate.sources.output import Output, TableSpec


def validate_pending(
    catalog: DataFrame,
    objects: DataFrame,
    resources: Resources,
    output: Output,
    limit: int | None = None,
) -> DataFrame:
    """Validate all pending uploads, or only the oldest ``limit``, and return the results.

    Publishes the ``Report`` tables and ``rejected``, the entries too incomplete to validate.
    """
    work_items = entries.get_pending_work_items(catalog)
    if limit is not None:
        work_items = materialize(entries.get_oldest_entries(work_items, limit))
    results = validate_uploads(work_items, objects, resources, catalog)
    tables = Report(results, catalog).tables
    output.publish({**tables, "rejected": entries.get_rejected_entries(catalog)})
    return results


def recheck(
    uuids: str | Sequence[str] | DataFrame,
    catalog: DataFrame,
    objects: DataFrame,
    resources: Resources,
    name_rivals: bool = True,
) -> DataFrame:
    """Validate only the given entries, regardless of their upload status.

    A DataFrame of uuids may include an md5sum column with one corrected checksum per uuid. The
    outcome is the validation status, or 'unknown uuid' or 'rejected' if the entry cannot be
    validated. If ``name_rivals`` is False, conflict messages give only the number of duplicates.
    """
    if not isinstance(uuids, DataFrame):
        uuid_array = lit([uuids] if isinstance(uuids, str) else list(uuids)).cast(
            "array<string>"
        )
        uuids = catalog.sparkSession.range(1).select(explode(uuid_array).alias("uuid"))
    md5sum_override = "md5sum" if "md5sum" in uuids.columns else "string(NULL)"
    requested_entries = materialize(
        uuids.selectExpr("uuid", f"{md5sum_override} AS corrected")
        .distinct()
        .join(catalog.selectExpr("*", "true AS is_known"), "uuid", "left")
        .withColumn("md5sum", expr("nvl(corrected, md5sum)"))
    )
    work_items = entries.build_work_items(requested_entries)
    results = validate_uploads(work_items, objects, resources, catalog)
    if name_rivals:
        results = Report(results, catalog).named
    return (
        requested_entries.select("uuid", "is_known")
        .join(results, "uuid", "left")
        .selectExpr(
            "uuid",
            "nvl(upload_status, IF(is_known, 'rejected', 'unknown uuid')) AS outcome",
            "error_keys",
            *FILE_METADATA_COLUMNS,
            "errors",
        )
    )


def publish_payloads(
    results: DataFrame, catalog: DataFrame, output: Output
) -> DataFrame:
    """Publish each result's payload as JSON Lines (uuid, payload) and return the written table."""
    report = Report(results, catalog)
    payload_table = TableSpec(payloads(report.named), format="json")
    output.publish({"payloads": payload_table, "conflict_holders": report.holders})
    return output.read("payloads")
