"""Validate uploads from their stored bytes.

A single pass over the objects computes checksums and unpacks the content. Content checks then
run on the lines and records, and their findings are joined back to the entries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from strandgate import __version__, formats
from strandgate.functions.sql import exprs, is_in
from strandgate.operators import integrity
from strandgate.operators.catalog import LACKS_REFERENCE
from strandgate.operators.cram import NO_REFERENCE
from strandgate.operators.fastq import READ_STATS_COLUMNS
from strandgate.operators.specs import WRONG_VERSION
from strandgate.plans import binaries
from strandgate.plans.content import (
    ERROR_KEY,
    FAMILY,
    RunRequirements,
    check_content,
    prepare_run,
)
from strandgate.plans.resources import Resources
from strandgate.runtime import run_concurrently, materialize, with_row_ids
from strandgate.scaling.joins import Lookup, union_all
from strandgate.sources.filesets import UnpackedFiles
from strandgate.sources.objects import UnpackResult, explode_alignment_runs, unpack
from strandgate.sources.requested import with_candidate_purposes

FILE_METADATA_COLUMNS = ("file_size", "content_md5sum", *READ_STATS_COLUMNS)
RESULT_SCHEMA = """uuid STRING, upload_status STRING, error_keys ARRAY<STRING>, file_size BIGINT,
    content_md5sum STRING, read_count BIGINT, minimum_read_length BIGINT,
    maximum_read_length BIGINT, mean_read_length DOUBLE, errors MAP<STRING, STRING>"""
CHECKER_VERSION = f"'{__version__}' AS checker_version"

# Tabular error summaries and spec rule errors are already JSON, so embed them without escaping.
_IS_JSON = """key = 'tabular_file_error' OR key = 'seqspec_error' AND startswith(detail, '[')"""
_JSON_MEMBER = f"""IF({_IS_JSON}, concat('"', key, '":', detail),
    trim(BOTH '{{}}' FROM to_json(map(key, detail))))"""
ERROR_DETAIL_JSON = f"""IF(size(errors) > 0, concat('{{',
    array_join(map_values(transform_values(errors, (key, detail) -> {_JSON_MEMBER})), ','), '}}'
), NULL) AS validation_error_detail"""

# Arguments that identify a content check. Those unused by a format family are set to null so
# that checks can be deduplicated across entries that reference the same object.
_ARGUMENTS = {
    "object_path": "object_path",
    "family": "family",
    "file_format": "nvl2(family, file_format, NULL)",
    "file_format_type": "IF(family = 'interval', file_format_type, NULL)",
    "content_type": "IF(family IN ('tabular', 'spec'), content_type, NULL)",
    "assembly": "IF(family IN ('interval', 'vcf'), assembly, NULL)",
    "schema_name": "IF(family = 'tabular', schema_name, NULL)",
    "max_errors": "IF(family = 'tabular', max_errors, NULL)",
    "validate_onlist_files": "IF(family = 'spec', validate_onlist_files, NULL)",
}
_OPTIONAL_ARGUMENTS = {"schema_name": "string(NULL)", "max_errors": "int(NULL)"}
# The read purpose is the format family that validates the content, or 'checksums' if none does.
_IS_OPAQUE = is_in("file_format", ("cram", *formats.BINARY_TRACK_FORMATS))
_PURPOSE = f"IF(family IS NULL OR {_IS_OPAQUE}, 'checksums', family) AS purpose"
_DECODERS = {"alignment": "bam", "fastq": "fastq"} | dict.fromkeys(
    ("fasta", "interval", "spec", "tabular", "vcf"), "text"
)
_CONFLICT_ERROR_KEY = "content_md5sum_error"
_HAS_CONFLICT = f"array_contains(error_keys, '{_CONFLICT_ERROR_KEY}')"


def validate_uploads(
    entries: DataFrame,
    objects: DataFrame,
    resources: Resources,
    catalog: DataFrame | None,
    known_paths: DataFrame | None = None,
) -> DataFrame:
    """Return one ``RESULT_SCHEMA`` row per work item; ``errors`` maps error keys to details.

    Every item gets a final status, regardless of file size or line length. Content is checked for
    duplicates in ``catalog`` unless it is None. Conflict messages give only the number of
    duplicates; use ``Report`` to list them. Barcode lists are looked up in ``known_paths``, which
    defaults to all paths in ``objects``.
    """
    known_paths = known_paths or objects.select("object_path")
    entry_requests = _with_request(entries)
    requests = entry_requests.select("request.*").distinct().selectExpr("*", _PURPOSE)
    files, requirements = prepare_run(with_row_ids(requests, "file_id"), resources)
    with resources.preparing(*requirements):
        candidates = with_candidate_purposes(
            objects, files.table, [*requirements.families, "checksums"]
        )
        unpacked = unpack(candidates, _DECODERS)
        findings, checked = run_concurrently(
            entries.sparkSession,
            lambda: _run_content_checks(
                files, unpacked, known_paths, resources, requirements
            ),
            lambda: materialize(
                _with_integrity(entry_requests, files, unpacked.summaries, catalog)
            ),
        )
    checked = findings.join(checked, "uuid", "left")
    if resources.decode_binaries:
        checked = _with_binary_checks(checked, entries, objects, resources, catalog)
    return materialize(_build_verdicts(checked, resources.profile.gzip_policy))


def _with_request(entries: DataFrame) -> DataFrame:
    """Select the required entry columns and add the content check arguments as ``request``."""
    missing = [name for name in _OPTIONAL_ARGUMENTS if name not in entries.columns]
    request_fields = ", ".join(f"{expr} AS {name}" for name, expr in _ARGUMENTS.items())
    return entries.selectExpr(
        "*",
        f"{FAMILY} AS family",
        *(f"{_OPTIONAL_ARGUMENTS[name]} AS {name}" for name in missing),
    ).selectExpr(
        "uuid",
        "md5sum",
        "file_format",
        f"{LACKS_REFERENCE} AS lacks_reference",
        f"nvl({ERROR_KEY}, '') AS content_key",
        f"struct({request_fields}) AS request",
    )


def _run_content_checks(
    files: Lookup,
    unpacked: UnpackResult,
    known_paths: DataFrame,
    resources: Resources,
    requirements: RunRequirements,
) -> Lookup:
    content_path = F.expr("IF(purpose = family, object_path, NULL)")
    path_columns = {"file_path": col("object_path"), "object_path": content_path}
    files_df = files.table.withColumns(path_columns)

    def get_family_files(family: str) -> UnpackedFiles:
        runs, pieces = (
            df.where(f"purpose = '{family}'") for df in (unpacked.runs, unpacked.pieces)
        )
        long_lines = pieces if family in unpacked.in_pieces else None
        return UnpackedFiles(
            files_df.where(f"family = '{family}'"), runs, long_lines, files.size
        )

    alignment_files = get_family_files("alignment")
    records = explode_alignment_runs(
        alignment_files.by_file(alignment_files.content, "first_no")
    )
    return check_content(
        get_family_files, records, known_paths, resources, requirements
    )


def _with_integrity(
    entry_requests: DataFrame,
    files: Lookup,
    summaries: Lookup,
    catalog: DataFrame | None,
) -> DataFrame:
    """Add checksums, duplicate-content conflicts and file_id (null unless content was decoded)."""
    request_expr = f"struct({', '.join(_ARGUMENTS)}) AS request"
    request_lookup = files.derived(
        files.table.selectExpr(request_expr, "file_id", "purpose"), "request"
    )
    entry_requests = (
        request_lookup.join(entry_requests, "uuid")
        .select("*", "request.object_path")
        .drop("request")
    )
    is_decoded = (
        f"{integrity.IS_READABLE} AND decode_error IS NULL AND file_format <> 'cram'"
    )
    checked = summaries.join(entry_requests, "uuid", "left")
    checked = checked.withColumn("file_id", F.expr(f"IF({is_decoded}, file_id, NULL)"))
    if catalog is None:
        return checked.selectExpr("*", "string(NULL) AS conflict")
    match_counts = integrity.count_content_matches(summaries.table, catalog)
    return integrity.with_conflict_counts(checked, catalog, match_counts)


def _build_verdicts(checked: DataFrame, gzip_policy: integrity.GzipPolicy) -> DataFrame:
    content_error = f"""IF({integrity.IS_READABLE}, coalesce(
        IF(lacks_reference, '{NO_REFERENCE}', NULL),
        concat('file is not a valid ', file_format, ' file: ', decode_error),
        detail), NULL)"""
    messages = integrity.build_error_messages(gzip_policy)
    map_args = "".join(f"'{key}', {message}, " for key, message in messages.items())
    errors_expr = f"map_filter(map({map_args}content_key, {content_error}), (_, text) -> text IS NOT NULL)"
    return checked.selectExpr("*", f"{errors_expr} AS errors").selectExpr(
        "uuid",
        """CASE WHEN file_size IS NULL THEN 'file not found'
            WHEN size(errors) > 0 THEN 'invalidated' ELSE 'validated' END AS upload_status""",
        "sort_array(map_keys(errors)) AS error_keys",
        *FILE_METADATA_COLUMNS,
        "errors",
    )


def _with_binary_checks(
    checked: DataFrame,
    entries: DataFrame,
    objects: DataFrame,
    resources: Resources,
    catalog: DataFrame | None,
) -> DataFrame:
    cram_results, track_results = run_concurrently(
        entries.sparkSession,
        lambda: binaries.check_crams(entries, objects, catalog),
        lambda: binaries.check_tracks(
            entries, objects, resources.chrom_sizes, resources.accepted_intervals
        ),
    )
    binary_results = union_all(cram_results, track_results).select("uuid", "message")
    detail = F.expr(f"nvl(detail, IF({integrity.IS_READABLE}, message, NULL))")
    return checked.join(binary_results, "uuid", "left").withColumn("detail", detail)


def explode_errors(results: DataFrame) -> DataFrame:
    """Return one row per entry and error key, with the error detail."""
    return results.selectExpr("uuid", "explode(errors) AS (error_key, detail)")


def get_content_errors(results: DataFrame) -> DataFrame:
    """Return only the errors reported by content checks."""
    return explode_errors(results).where(
        f"NOT {is_in('error_key', integrity.build_error_messages())}"
    )


def conflict_holders(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return all active catalog entries that share content with a conflicting result, uncapped."""
    return integrity.find_content_matches(results.where(_HAS_CONFLICT), catalog)


class Report:
    """Validation results prepared for output; conflict messages in ``named`` list all duplicates.

    These messages grow with the catalog, so they are built last and never stored in intermediate
    results.
    """

    def __init__(self, results: DataFrame, catalog: DataFrame):
        self._results = results
        self.holders = conflict_holders(results, catalog)
        conflicts = results.where(_HAS_CONFLICT)
        conflicts = integrity.with_content_conflicts(conflicts, catalog, self.holders)
        errors_expr = f"transform_values(errors, (key, own) -> IF(key = '{_CONFLICT_ERROR_KEY}', conflict, own))"
        conflicts = conflicts.withColumn("errors", F.expr(errors_expr)).select(
            results.columns
        )
        self.named = results.where(f"NOT {_HAS_CONFLICT}").union(conflicts)

    @property
    def tables(self) -> dict[str, DataFrame]:
        """The ``verdicts``, ``facts`` and ``errors`` tables by uuid, plus ``conflict_holders``."""
        return {
            "verdicts": self._results.select("uuid", "upload_status", "error_keys"),
            "facts": self._results.selectExpr(
                "uuid", *FILE_METADATA_COLUMNS, CHECKER_VERSION
            ),
            "errors": explode_errors(self.named),
            "conflict_holders": self.holders,
        }


def payloads(results: DataFrame) -> DataFrame:
    """Build the JSON payload that reports each entry's result to the catalog."""
    payload_expr = f"struct(upload_status, {CHECKER_VERSION}, {', '.join(FILE_METADATA_COLUMNS)}, {ERROR_DETAIL_JSON})"
    return results.selectExpr(
        "uuid", f"to_json({payload_expr}, map('ignoreNullFields', 'true')) AS payload"
    )


def extract_spec_errors(payloads_df: DataFrame) -> DataFrame:
    """Extract spec errors from ``payloads``, one row per rule error or document-level error."""
    details_expr = "get_json_object(payload, '$.validation_error_detail')"
    errors_schema = (
        "ARRAY<STRUCT<error_type: STRING, error_object: STRING, error_message: STRING>>"
    )
    outcome_expr = f"""CASE WHEN startswith(value, '[') THEN 'rule errors'
        WHEN startswith(value, '{WRONG_VERSION}') THEN 'wrong version' ELSE 'unreadable' END"""
    return (
        payloads_df.selectExpr(
            "uuid", f"get_json_object({details_expr}, '$.seqspec_error') AS value"
        )
        .where("value IS NOT NULL")
        .selectExpr(
            "*",
            f"{outcome_expr} AS outcome",
            f"inline_outer(from_json(value, '{errors_schema}'))",
        )
        .selectExpr(
            "uuid",
            "outcome",
            "error_type",
            "error_object",
            "IF(outcome = 'wrong version', value, error_message) AS error_message",
            "IF(outcome = 'unreadable', value, NULL) AS reason",
        )
    )


def summarize_outcomes(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate status counts, total bytes and the most common error key per lab and format."""
    group_keys = ["lab", "file_format"]
    metrics = {
        "file_count": "1",
        "validated": "IF(upload_status = 'validated', 1, 0)",
        "invalidated": "IF(upload_status = 'invalidated', 1, 0)",
        "not_found": "IF(upload_status = 'file not found', 1, 0)",
        "total_bytes": "nvl(file_size, 0)",
    }
    # Count each entry once under a null key for the totals, and once under each of its error keys.
    metrics_by_error_key = (
        results.join(catalog.select("uuid", *group_keys), "uuid")
        .withColumn("error_key", F.expr("explode(array_append(error_keys, NULL))"))
        .groupBy(*group_keys, "error_key")
        .agg(*exprs(*(f"sum({expr}) AS {name}" for name, expr in metrics.items())))
    )
    return metrics_by_error_key.groupBy(*group_keys).agg(
        *exprs(
            *(
                f"max({name}) FILTER (WHERE error_key IS NULL) AS {name}"
                for name in metrics
            ),
            """min_by(error_key, struct(-file_count, error_key))
                FILTER (WHERE error_key IS NOT NULL) AS top_error_key""",
        )
    )
