"""Integrity checks for every upload: size, gzip policy, checksum and duplicate content."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from strandgate import formats
from strandgate.functions.sql import case_when, exprs, literal, is_in
from strandgate.functions.text import format_nullable, storage_path
from strandgate.operators.catalog import IS_LIVE, IS_PENDING
from strandgate.scaling.joins import Lookup, salted_join, union_all
from strandgate.sources.objects import checksums
from strandgate.sources.requested import prefilter_requested_objects

MD5_ERROR = f"""IF(md5sum <=> calculated_md5sum, NULL, concat(
    'original md5sum ', {format_nullable('md5sum')},
    ' does not match newly calculated md5sum ', calculated_md5sum, '.'))"""

# Content validation is skipped after any of these errors.
STOPPING_ERRORS = ("file_size", "file_content_error")
IS_READABLE = "(file_size > 0 AND gzip_state <> 'broken')"

GzipPolicy = Mapping[str, bool | None]


def _gzip_error_expr(is_gzipped: str, policy: GzipPolicy = formats.GZIP_POLICY) -> str:
    policy_expr = case_when(
        "file_format", {name: literal(required) for name, required in policy.items()}
    )
    gzip_required = f"IF(NOT {is_in('file_format', policy)}, false, {policy_expr})"
    return f"""IF({gzip_required} <> {is_gzipped},
        concat(file_format, ' file should ', IF({is_gzipped}, 'not ', ''), 'be gzipped'), NULL)"""


def build_error_messages(
    gzip_policy: GzipPolicy = formats.GZIP_POLICY,
) -> dict[str, str]:
    """Map each error key to a SQL message expression that is null when the check passes.

    The expressions use the columns added by ``with_checksums`` and ``with_content_conflicts``.
    """
    gzip_error = _gzip_error_expr("(gzip_state <> 'plain')", gzip_policy)
    return {
        "file_size": "IF(file_size = 0, 'file has zero size', NULL)",
        "gzip": f"IF(file_size > 0, {gzip_error}, NULL)",
        "md5sum": f"IF(file_size > 0, {MD5_ERROR}, NULL)",
        "content_md5sum_error": "conflict",
        "file_content_error": """IF(gzip_state = 'broken',
            'EOFError: Compressed file ended before the end-of-stream marker was reached', NULL)""",
    }


def _with_object_metadata(
    catalog: DataFrame, objects: DataFrame, metadata_expr: str
) -> DataFrame:
    """Join entries to one metadata column of non-empty objects, without shuffling the bytes."""
    entries = catalog.where("s3_uri IS NOT NULL").selectExpr(
        "*", f"{storage_path('s3_uri')} AS object_path"
    )
    metadata = objects.where("length(object_bytes) > 0").selectExpr(
        "object_path", metadata_expr
    )
    return salted_join(entries, metadata, ["object_path"], "uuid")


def find_md5_mismatches(catalog: DataFrame, objects: DataFrame) -> DataFrame:
    """Return entries whose submitted MD5 does not exactly match that of the stored object."""
    return (
        _with_object_metadata(
            catalog, objects, "md5(object_bytes) AS calculated_md5sum"
        )
        .where("NOT md5sum <=> calculated_md5sum")
        .selectExpr(
            "uuid",
            "md5sum AS submitted_md5sum",
            "calculated_md5sum",
            f"{MD5_ERROR} AS message",
        )
    )


def find_gzip_policy_errors(catalog: DataFrame, objects: DataFrame) -> DataFrame:
    """Return entries whose compression violates the gzip policy for their file format."""
    return (
        _with_object_metadata(
            catalog, objects, "substring(object_bytes, 1, 2) = X'1F8B' AS is_gzipped"
        )
        .selectExpr(
            "uuid",
            "file_format",
            "is_gzipped",
            f"{_gzip_error_expr('is_gzipped')} AS message",
        )
        .where("message IS NOT NULL")
    )


def reconcile_storage(catalog: DataFrame, objects: DataFrame) -> DataFrame:
    """Classify every catalog or storage path as missing, unclaimed, empty, shared or ok."""
    catalog_paths = catalog.where("s3_uri IS NOT NULL").selectExpr(
        f"{storage_path('s3_uri')} AS object_path", f"{IS_PENDING} AS is_pending"
    )
    sizes = objects.selectExpr(
        "object_path", "bigint(length(object_bytes)) AS file_size"
    )
    by_path = union_all(catalog_paths, sizes).groupBy("object_path")
    return by_path.agg(
        *exprs(
            "count(is_pending) AS entry_count",
            "count_if(is_pending) AS pending_count",
            "max(file_size) AS file_size",
        )
    ).selectExpr(
        "*",
        """CASE
            WHEN file_size IS NULL THEN 'missing'
            WHEN entry_count = 0 THEN 'unclaimed'
            WHEN file_size = 0 THEN 'empty'
            WHEN entry_count > 1 THEN 'shared'
            ELSE 'ok'
        END AS finding""",
    )


def with_checksums(entries: DataFrame, objects: DataFrame) -> DataFrame:
    """Add the computed size and checksums to work items, dropping those with no stored object."""
    checksum_lookup = Lookup.computed(
        checksums(prefilter_requested_objects(objects, entries)), "object_path"
    )
    return checksum_lookup.join(entries.drop("content_md5sum", "file_size"), "uuid")


def find_content_matches(entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return live catalog entries whose recorded content_md5sum appears in ``entries``."""
    distinct_checksums = (
        entries.where("content_md5sum IS NOT NULL").select("content_md5sum").distinct()
    )
    return Lookup.computed(distinct_checksums, "content_md5sum").join(
        _get_live_checksums(catalog), "uuid"
    )


def _get_live_checksums(catalog: DataFrame) -> DataFrame:
    return catalog.where(f"{IS_LIVE} AND content_md5sum IS NOT NULL").select(
        "content_md5sum", "uuid", "accession"
    )


def holder_names(matches: DataFrame) -> Lookup:
    """Collect accessions from ``find_content_matches`` into a sorted ``names`` list per checksum."""
    by_checksum = matches.groupBy("content_md5sum")
    accessions = by_checksum.agg(*exprs("sort_array(collect_list(accession)) AS names"))
    return Lookup.computed(accessions, "content_md5sum")


def count_content_matches(entries: DataFrame, catalog: DataFrame) -> Lookup:
    """Count the ``find_content_matches`` rows per checksum, aggregating before any shuffle."""
    counts = (
        _get_live_checksums(catalog)
        .groupBy("content_md5sum")
        .agg(*exprs("count(*) AS holder_count"))
    )
    distinct_checksums = entries.select("content_md5sum").distinct()
    return Lookup.computed(
        counts.join(distinct_checksums, "content_md5sum"), "content_md5sum"
    )


def with_conflict_counts(
    entries: DataFrame, catalog: DataFrame, counts: Lookup
) -> DataFrame:
    """Add a ``conflict`` message counting other live entries with the same content checksum."""
    conflict_count = "nvl(holder_count, 0) - nvl2(own_name, 1, 0)"
    conflict_message = f"""IF({conflict_count} > 0, concat('content md5sum ', content_md5sum,
        ' conflicts with content md5sum of ', {conflict_count}, ' existing file(s)'), NULL)"""
    with_counts = counts.join(_with_own_name(entries, catalog), "uuid", "left")
    return with_counts.selectExpr(*entries.columns, f"{conflict_message} AS conflict")


def with_content_conflicts(
    entries: DataFrame, catalog: DataFrame, matches: DataFrame | None = None
) -> DataFrame:
    """Add rival_count, the number of other live entries with the same content, and a message.

    The message (``conflict``) lists all conflicting accessions, taken from ``matches`` if given.
    The list is built once per checksum and joined last to avoid shuffling a copy for each entry.
    """
    return (
        holder_names(matches or find_content_matches(entries, catalog))
        .join(_with_own_name(entries, catalog), "uuid", "left")
        .selectExpr(
            "*", "nvl2(own_name, array_remove(names, own_name), names) AS rivals"
        )
        .selectExpr(
            *entries.columns,
            "bigint(nvl(array_size(rivals), 0)) AS rival_count",
            """IF(array_size(rivals) > 0, concat('content md5sum ', content_md5sum,
                ' conflicts with content md5sum of existing file(s): ', array_join(rivals, ', ')
            ), NULL) AS conflict""",
        )
    )


def _with_own_name(entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the accession as ``own_name`` if the entry's live catalog row has the same checksum."""
    recorded_checksums = _get_live_checksums(catalog).withColumnRenamed(
        "accession", "own_name"
    )
    return entries.join(recorded_checksums, ["uuid", "content_md5sum"], "left")


def find_integrity_errors(
    entries: DataFrame, objects: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return one row per work item and failed check from ``build_error_messages``."""
    map_args = ", ".join(
        f"'{key}', {message}" for key, message in build_error_messages().items()
    )
    return (
        with_content_conflicts(with_checksums(entries, objects), catalog)
        .selectExpr("uuid", f"explode(map({map_args})) AS (error_key, message)")
        .where("message IS NOT NULL")
        .selectExpr("*", f"{is_in('error_key', STOPPING_ERRORS)} AS stops_checks")
    )


def find_duplicates_within_run(entries: DataFrame, objects: DataFrame) -> DataFrame:
    """Find duplicate content among live work items before their checksums are recorded."""
    per_object = (
        with_checksums(entries.where(IS_LIVE), objects)
        .where("content_md5sum IS NOT NULL")
        .groupBy("content_md5sum", "object_path")
        .agg(
            *exprs(
                "min(struct(created_at, uuid)) AS first",
                "collect_list(accession) AS names",
            )
        )
    )
    per_checksum = per_object.groupBy("content_md5sum").agg(
        *exprs(
            "sum(size(names)) AS entry_count",
            "count(*) AS object_count",
            "min(first).uuid AS first_uuid",
            "sort_array(flatten(collect_list(names))) AS accessions",
        )
    )
    return per_checksum.where("entry_count > 1")
