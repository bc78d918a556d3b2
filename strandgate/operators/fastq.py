"""FASTQ parsing, validation and read statistics for four-line records.

The record number is derived from the line number, so no per-file sort is needed. Validation
reduces each line to a few metrics before grouping the lines by record.
"""

from pyspark.sql import DataFrame

from strandgate.formats import READ_ALPHABET
from strandgate.functions.sql import array_of, exprs, matches
from strandgate.functions.text import line_length, strip_trailing_cr
from strandgate.scaling.joins import union_all
from strandgate.sources.filesets import FileSet

READ_STATS_COLUMNS = (
    "read_count",
    "minimum_read_length",
    "maximum_read_length",
    "mean_read_length",
)

# Errors for each of a record's four lines, in line order, followed by the missing-line error.
_REASONS = {
    "header": "the read name does not start with '@'",
    "alphabet": "the sequence is empty or has characters other than A, C, G, T, N and '.'",
    "separator": "the separator does not start with '+'",
    "quality_length": "quality and sequence differ in length",
    "incomplete": "the record lacks this line",
}
_ERROR_TYPES = array_of(_REASONS)

_IS_FASTQ = "file_format = 'fastq'"
_RECORD_NO = "(line_no - 1) DIV 4 + 1 AS record_no"
_SLOT = "int((line_no - 1) % 4) AS slot"
_QUANTILE_ACCURACY = 1000


def mean_length(total: str, reads: str) -> str:
    """Build exact-arithmetic SQL for the mean, rounded half up to two decimals; null if no reads."""
    hundredths = (
        f"(CAST({total} AS DECIMAL(30, 0)) * 200 + {reads}) DIV nullif({reads} * 2, 0)"
    )
    return f"({hundredths}) / 100D"


def records(files: FileSet) -> DataFrame:
    """Return one row per record with its four lines as columns; missing lines are null."""
    names = ("header_text", "bases", "separator_text", "quality")
    line_aggs = (
        f"max(IF(slot = {slot}, text, NULL)) AS {name}"
        for slot, name in enumerate(names)
    )
    return (
        files.where(_IS_FASTQ)
        .lines()
        .selectExpr(
            "file_id", _RECORD_NO, _SLOT, f"{strip_trailing_cr('line_text')} AS text"
        )
        .groupBy("file_id", "record_no")
        .agg(*exprs(*line_aggs))
    )


def measure_lines(files: FileSet) -> DataFrame:
    """Return each line's record number, slot (index in the record), own validity and length."""
    files = files.where(_IS_FASTQ)
    has_valid_bases = matches("line_text", rf"[{READ_ALPHABET}]++\r?")
    lines = _select_line_metrics(
        files.lines(), "line_text", has_valid_bases, line_length("line_text")
    )
    if (pieces := files.pieces()) is None:
        return lines
    only_bases = f"every({matches('text', f'[{READ_ALPHABET}]*+')}) AS only_bases"
    long_lines = pieces.groupBy("file_id", "line_no", "line_start").agg(
        *exprs(only_bases, "sum(length(text)) AS length")
    )
    return union_all(
        lines, _select_line_metrics(long_lines, "line_start", "only_bases", "length")
    )


def _select_line_metrics(
    lines: DataFrame, prefix: str, has_valid_bases: str, length: str
) -> DataFrame:
    return lines.selectExpr("*", _RECORD_NO, _SLOT).selectExpr(
        "file_id",
        "record_no",
        "slot",
        f"""CASE slot WHEN 0 THEN startswith({prefix}, '@') WHEN 1 THEN {has_valid_bases}
            WHEN 2 THEN startswith({prefix}, '+') ELSE true END AS is_sound""",
        f"IF(slot = 1, {length}, NULL) AS read_length",
        f"IF(slot = 3, {length}, NULL) AS quality_length",
    )


def _validate_records(files: FileSet) -> DataFrame:
    """Return each record's read length and ``present`` and ``faulty`` bitmasks (one bit per line).

    The first missing line is also flagged in ``faulty``.
    """
    first_missing_bit = "(~present & (present + 1) & 15)"
    return (
        measure_lines(files)
        .groupBy("file_id", "record_no")
        .agg(
            *exprs(
                "bit_or(shiftleft(1, slot)) AS present",
                "bit_or(IF(is_sound, 0, shiftleft(1, slot))) AS unsound",
                "max(read_length) AS read_length",
                "max(quality_length) AS quality_length",
            )
        )
        .selectExpr(
            "*",
            f"unsound | IF(read_length <> quality_length, 8, 0) | {first_missing_bit} AS faulty",
        )
    )


def _line_number_expr(slot: str) -> str:
    return f"(record_no - 1) * 4 + 1 + {slot}"


def _error_index_expr(slot: str) -> str:
    return f"IF(getbit(present, {slot}) = 1, {slot}, 4)"


def errors(files: FileSet) -> DataFrame:
    """Return one row per record structure, alphabet or quality length error, with its line."""
    return (
        _validate_records(files)
        .where("faulty > 0")
        .selectExpr("*", "explode(array(0, 1, 2, 3)) AS slot")
        .where("getbit(faulty, slot) = 1")
        .selectExpr(
            "file_id",
            f"{_line_number_expr('slot')} AS line_no",
            f"get({_ERROR_TYPES}, {_error_index_expr('slot')}) AS error_type",
        )
    )


def check_files(files: FileSet) -> DataFrame:
    """Return each FASTQ file's validity, first error and read statistics (even if invalid)."""
    first_error_slot = "IF(faulty > 0, bit_count((faulty & -faulty) - 1), NULL) AS slot"
    record_results = (
        _validate_records(files)
        .selectExpr("*", first_error_slot)
        .selectExpr(
            "file_id",
            f"{_line_number_expr('slot')} AS error_line",
            f"{_error_index_expr('slot')} AS kind",
            "nvl2(read_length, 1, 0) AS reads",
            *(
                f"read_length AS {name}"
                for name in ("shortest", "longest", "total_length")
            ),
        )
    )
    file_stats = (
        union_all(record_results, *files.where(_IS_FASTQ).read_tallies())
        .groupBy("file_id")
        .agg(
            *exprs(
                "min(error_line) AS error_line",
                "min_by(kind, error_line) AS kind",
                "sum(reads) AS reads",
                "bigint(min(shortest)) AS minimum_read_length",
                "bigint(max(longest)) AS maximum_read_length",
                "sum(total_length) AS total_length",
            )
        )
    )
    reasons = array_of(_REASONS.values())
    return (
        files.files.where(_IS_FASTQ)
        .join(file_stats, "file_id", "left")
        .selectExpr(
            "file_id",
            "error_line IS NULL AS valid",
            "error_line",
            f"get({_ERROR_TYPES}, kind) AS error_type",
            "nvl(reads, 0) AS read_count",
            "minimum_read_length",
            "maximum_read_length",
            f"{mean_length('total_length', 'reads')} AS mean_read_length",
            f"""concat('Error [file=', file_path, ', line=', error_line, ']: ',
                get({reasons}, kind)) AS message""",
        )
    )


def compute_read_length_quantiles(files: FileSet) -> DataFrame:
    """Return each file's read count and p5, p50 and p95 read lengths, within 0.1% rank error."""
    quantiles = (
        f"percentile_approx(read_length, array(0.05, 0.5, 0.95), {_QUANTILE_ACCURACY})"
    )
    return (
        measure_lines(files)
        .where("slot = 1")
        .groupBy("file_id")
        .agg(
            *exprs(
                "count(*) AS read_count",
                f"CAST({quantiles} AS ARRAY<BIGINT>) AS lengths",
            )
        )
        .selectExpr(
            "file_id",
            "read_count",
            "lengths[0] AS length_p05",
            "lengths[1] AS length_p50",
            "lengths[2] AS length_p95",
        )
    )
