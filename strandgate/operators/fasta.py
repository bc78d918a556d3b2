"""FASTA record parsing and validation of the first line, sequence identifiers and alphabet."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from strandgate.functions.sql import exprs, literal, matches
from strandgate.functions.text import line_length, sequence_name, strip_trailing_cr
from strandgate.runtime import materialize
from strandgate.scaling.joins import union_all
from strandgate.scaling.ordering import find_duplicate_rows, with_running_totals
from strandgate.sources.filesets import FileSet
from strandgate.sources.long_lines import LINE_KEY, LongLines, assemble_cells

# Maps each error code to its error type and message.
CODES = {
    1: ("first_line", "the first line does not start with a > (rule 1 violated)."),
    2: (
        "duplicate_id",
        "there are duplicate sequence identifiers in the file (rule 7 violated)",
    ),
    4: ("alphabet", "there are characters in a sequence line other than [A-Za-z]"),
}

_IS_FASTA = "file_format = 'fasta'"
_IS_HEADER = "startswith(line_text, '>')"
_SEQUENCE_ID = f"IF({_IS_HEADER}, {sequence_name(strip_trailing_cr('line_text'))}, NULL) AS sequence_id"


def records(files: FileSet) -> DataFrame:
    """Return one row per record, numbered within its file, with its identifier and length."""
    lines = (
        files.where(_IS_FASTA)
        .lines()
        .selectExpr(
            "file_id",
            "line_no",
            _SEQUENCE_ID,
            f"IF({_IS_HEADER}, NULL, {line_length('line_text')}) AS letters",
        )
    )
    return (
        with_running_totals(
            lines, "file_id", "line_no", {"record_no": "nvl2(sequence_id, 1, 0)"}
        )
        .where("record_no > 0")
        .groupBy("file_id", "record_no")
        .agg(
            *exprs(
                "min(line_no) AS header_line_no",
                "max(sequence_id) AS sequence_id",
                "count(letters) AS line_count",
                "nvl(sum(letters), 0) AS sequence_length",
            )
        )
    )


def errors(files: FileSet) -> DataFrame:
    """Return one row per line and violated rule.

    The text is scanned once. Only headers, lines with invalid characters and each file's first
    valid sequence line are materialized.
    """
    is_alphabetic = matches("line_text", r"[A-Za-z]*+\r?")
    files = files.where(_IS_FASTA)
    lines = files.lines().selectExpr(
        *LINE_KEY, _SEQUENCE_ID, f"{_IS_HEADER} OR {is_alphabetic} AS letters_ok"
    )
    if (pieces := files.pieces("'blanks' AS dialect")) is not None:
        lines = union_all(lines, *_parse_long_lines(pieces))
    candidate_lines = materialize(
        lines.selectExpr(
            "*", "IF(sequence_id IS NULL AND letters_ok, NULL, line_no) AS own_group"
        )
        .groupBy("file_id", "own_group", "sequence_id", "letters_ok")
        .agg(*exprs("min(line_no) AS line_no"))
        .drop("own_group")
    )
    first_lines = candidate_lines.groupBy("file_id").agg(
        *exprs(
            "min(line_no) AS line_no",
            "min_by(sequence_id IS NULL, line_no) AS lacks_header",
        )
    )
    headers = candidate_lines.where("sequence_id IS NOT NULL")
    errors_by_code = {
        1: first_lines.where("lacks_header"),
        2: find_duplicate_rows(headers, ["file_id", "sequence_id"], "line_no"),
        4: candidate_lines.where("NOT letters_ok"),
    }
    return union_all(
        *(
            lines.selectExpr(
                "file_id",
                "line_no",
                f"{code} AS error_code",
                f"'{CODES[code][0]}' AS error_type",
            )
            for code, lines in errors_by_code.items()
        )
    )


def _parse_long_lines(pieces: DataFrame) -> list[DataFrame]:
    """Extract identifiers from long headers and check that other long lines are alphabetic."""
    names = assemble_cells(
        LongLines(pieces.where("line_start = '>'")).fragments(1)
    ).cells
    identifier = "nvl(vast.identity, substring(cell, 2)) AS sequence_id"
    is_alphabetic = f"every({matches('text', '[A-Za-z]*+')}) AS letters_ok"
    return [
        names.selectExpr(*LINE_KEY, identifier, "true AS letters_ok"),
        pieces.where("line_start <> '>'").groupBy(*LINE_KEY).agg(*exprs(is_alphabetic)),
    ]


def check_files(
    files: FileSet, message_overrides: Mapping[int, str] | None = None
) -> DataFrame:
    """Return a validation result per FASTA file, with its first error's code, line and message."""
    messages = {code: text for code, (_, text) in CODES.items()} | dict(
        message_overrides or {}
    )
    first_error_expr = "min(struct(line_no, error_code)) AS first"
    first_errors = errors(files).groupBy("file_id").agg(*exprs(first_error_expr))
    when_clauses = " ".join(
        f"WHEN {code} THEN {literal(text)}" for code, text in messages.items()
    )
    return (
        files.files.where(_IS_FASTA)
        .join(first_errors, "file_id", "left")
        .selectExpr(
            "file_id",
            "first IS NULL AS valid",
            "nvl(first.error_code, 0) AS error_code",
            "first.line_no AS error_line",
            f"CASE first.error_code {when_clauses} END AS message",
        )
    )
