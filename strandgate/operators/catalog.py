"""Catalog metadata rules that determine which entries are pending, complete and safe to check."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from strandgate import formats
from strandgate.functions.sql import exprs, is_in
from strandgate.functions.text import parse_iso_timestamp, storage_path
from strandgate.operators.intervals import HAS_LAYOUT
from strandgate.runtime import with_stable_row_ids
from strandgate.scaling.ordering import with_running_totals

IS_PENDING = "upload_status = 'pending'"
IS_LIVE = f"NOT {is_in('status', formats.WITHDRAWN_STATUSES)}"
IS_COMPLETE = "(s3_uri IS NOT NULL AND file_format IS NOT NULL)"
LACKS_REFERENCE = "(file_format = 'cram' AND nvl(array_size(reference_files), 0) = 0)"

WORK_ITEM_COLUMNS = (
    "uuid",
    "object_path",
    "md5sum",
    "file_format",
    "file_format_type",
    "content_type",
    "assembly",
    "validate_onlist_files",
    "reference_files",
    "etag",
)

_IS_INTERVAL = is_in("file_format", formats.INTERVAL_FORMATS)
_NEEDS_ASSEMBLY = f"({_IS_INTERVAL} OR file_format = 'vcf')"
_NEEDS_TYPE = is_in("file_format", formats.TYPED_INTERVAL_FORMATS)
_LACKS_TYPE = f"{_NEEDS_TYPE} AND file_format_type IS NULL"

METADATA_RULES = {
    "missing_s3_uri": "s3_uri IS NULL",
    "missing_file_format": "file_format IS NULL",
    "missing_md5sum": "md5sum IS NULL",
    "missing_assembly": f"{_NEEDS_ASSEMBLY} AND assembly IS NULL",
    "unknown_assembly": f"{_NEEDS_ASSEMBLY} AND NOT {is_in('assembly', formats.ASSEMBLIES)}",
    "missing_format_type": _LACKS_TYPE,
    "format_pair": f"{_IS_INTERVAL} AND file_format_type IS NOT NULL AND NOT {HAS_LAYOUT}",
    "missing_reference_files": LACKS_REFERENCE,
}

# Rejection reason for a manually requested check; null if all required arguments are present.
ARGUMENT_PROBLEM = f"""CASE
    WHEN {_IS_INTERVAL} AND assembly IS NULL
        THEN concat('assembly is required for ', file_format, ' files')
    WHEN {_LACKS_TYPE}
        THEN concat('file_format_type is required for ', file_format, ' files')
END"""


def pending_count(catalog: DataFrame) -> DataFrame:
    """Return one row with the number of pending entries and whether there are any."""
    return catalog.where(IS_PENDING).selectExpr(
        "count(*) AS number_of_files_pending", "count(*) > 0 AS files_pending"
    )


def build_work_items(entries: DataFrame) -> DataFrame:
    """Filter to entries that can be checked, add object_path and fill in defaults."""
    return entries.where(IS_COMPLETE).withColumns(
        {
            "object_path": expr(storage_path("s3_uri")),
            "validate_onlist_files": expr("coalesce(validate_onlist_files, true)"),
        }
    )


def get_pending_work_items(catalog: DataFrame) -> DataFrame:
    """Return work items for the pending entries."""
    return build_work_items(catalog.where(IS_PENDING))


def get_rejected_entries(catalog: DataFrame) -> DataFrame:
    """Return the pending entries that cannot be checked, with the rejection reason."""
    missing_fields = (
        "nvl2(s3_uri, NULL, 's3_uri'), nvl2(file_format, NULL, 'file_format')"
    )
    return catalog.where(f"{IS_PENDING} AND NOT {IS_COMPLETE}").selectExpr(
        "uuid", f"concat('missing ', concat_ws(' and ', {missing_fields})) AS reason"
    )


def get_oldest_entries(entries: DataFrame, limit: int | None = None) -> DataFrame:
    """Return the oldest ``limit`` entries (all if None) with their queue_position."""
    queue = entries.orderBy("created_at", "uuid")
    if limit is not None:
        queue = queue.limit(limit)
    indexed = with_stable_row_ids(queue, "place").selectExpr("*", "0 AS queue")
    ranked = with_running_totals(indexed, "queue", "place", {"queue_position": "1"})
    return ranked.selectExpr(*entries.columns, "int(queue_position) AS queue_position")


def find_metadata_errors(catalog: DataFrame) -> DataFrame:
    """Return one row per entry and violated rule in ``METADATA_RULES``."""
    violations = ", ".join(
        f"IF({rule}, '{name}', NULL)" for name, rule in METADATA_RULES.items()
    )
    return catalog.selectExpr(
        "uuid", f"explode(array({violations})) AS rule_name", "accession"
    ).where("rule_name IS NOT NULL")


def with_credential_expiry(
    entries: DataFrame, credentials: DataFrame, run_at: datetime
) -> DataFrame:
    """Add expires_at (latest credential expiry) and may_check (expired before ``run_at``).

    A file is checked only once it can no longer be overwritten, so may_check is false for
    entries with no parseable expiration.
    """
    if run_at.tzinfo is None:
        raise ValueError("run_at needs a time zone")
    expiries = credentials.groupBy("uuid").agg(
        *exprs(f"max({parse_iso_timestamp('expiration')}) AS expires_at")
    )
    is_expired = coalesce(col("expires_at") < lit(run_at), lit(False))
    return entries.join(expiries, "uuid", "left").withColumn("may_check", is_expired)
