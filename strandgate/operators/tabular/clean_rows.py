"""Regex fast path that accepts most rows before they are split into cells.

Each schema is converted to one regex covering the common formats of valid rows. The regex may miss
a valid row, which then falls back to cell-level validation, but it never matches an invalid one.
"""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Row

from strandgate.formats import TARGETING_FIELDS
from strandgate.functions.cells import FALSE_VALUES, TRUE_VALUES, UNSIGNED_NUMBER
from strandgate.functions.sql import case_when, matches

_NEVER_MATCH = "(?!)"
_GROUP_SIZE = 16
# Strings that need no quoting or escaping in a CSV line, a TSV line or a JSON string.
_PLAIN_TEXT = re.compile(r'[^,"\\\x00-\x1f]*')


def has_clean_cells(schemas: Sequence[Row], line: str, and_no_more: bool) -> str:
    """Return a SQL predicate that holds only if all declared cells are present and valid.

    Uniqueness is not checked.
    """
    conditions = {}
    for schema in schemas:
        matches_csv, matches_tsv = (
            matches(
                line,
                _row(schema, delimiter)
                + ("" if and_no_more else f"(?s:{delimiter}.*+)?"),
            )
            for delimiter in ",\t"
        )
        conditions[schema.schema_name] = f"IF(is_csv, {matches_csv}, {matches_tsv})"
    return case_when("schema_name", conditions) if conditions else "false"


def has_expected_width(line: str) -> str:
    """Return a SQL predicate that holds only if the line is non-blank and has ``width`` cells."""
    content_length = rf"octet_length(replace({line}, IF(is_csv, ',', '\t')))"
    return f"""(NOT contains({line}, '"') AND octet_length({line}) >= width
        AND octet_length({line}) - {content_length} = width - 1)"""


def _row(schema: Row, delimiter: str) -> str:
    def build_pattern(is_targeting: bool) -> str:
        missing_values = schema.missing_values
        cell_patterns = [
            _build_cell_pattern(field, missing_values, delimiter, is_targeting)
            for field in schema.fields
        ]
        return _join_cell_patterns(cell_patterns, delimiter)

    not_blank = f'(?=[{delimiter}"]*+[^{delimiter}"])'
    return not_blank + _build_alternation(
        dict.fromkeys([build_pattern(True), build_pattern(False)])
    )


def _join_cell_patterns(patterns: list[str], delimiter: str) -> str:
    """Join cell patterns with the delimiter, nesting them in atomic groups.

    Java's regex engine recurses for each element of a sequence but unwinds after an atomic group,
    so nesting keeps the stack depth logarithmic in the number of cells.
    """
    while len(patterns) > _GROUP_SIZE:
        groups = (
            patterns[start : start + _GROUP_SIZE]
            for start in range(0, len(patterns), _GROUP_SIZE)
        )
        patterns = [
            f"(?>{delimiter.join(group)}(?![^{delimiter}]))" for group in groups
        ]
    return delimiter.join(patterns)


def _build_cell_pattern(
    field: Row, missing_values: list[str], delimiter: str, is_targeting: bool
) -> str:
    if {field.maximum, field.min_length, field.max_length, field.pattern} != {None}:
        return _NEVER_MATCH
    is_target_field = is_targeting and field.name in TARGETING_FIELDS
    excluded_values = [*missing_values, ""]
    if field.name == "targeting" and not is_targeting:
        excluded_values += TRUE_VALUES
    is_required = field.required or is_target_field or field.name == "targeting"
    if field.type == "string" and field.enum is None and not is_required:
        return f'(?:(?!")[^{delimiter}]*+|"(?:[^"]++|"")*+")'

    if field.enum is not None:
        pattern = (
            _build_literal_alternation(field.enum)
            if field.type == "string"
            else _NEVER_MATCH
        )
    elif field.type == "integer":
        pattern = _build_integer_pattern(
            max(field.whole_minimum or 0, 1) if is_target_field else field.whole_minimum
        )
    elif field.type == "number" and (field.minimum or 0) <= 0:
        pattern = ("-?" if field.minimum is None else "") + UNSIGNED_NUMBER
    elif field.type == "boolean":
        pattern = _build_literal_alternation(TRUE_VALUES + FALSE_VALUES)
    elif field.type == "array" and not any(
        value.startswith("[") for value in missing_values
    ):
        pattern = _build_list_pattern(field, delimiter)
    else:
        pattern = f'(?!")[^{delimiter}]*+' if field.type == "string" else _NEVER_MATCH
    if is_required:
        return f"(?!{_build_alternation(map(re.escape, excluded_values))}(?![^{delimiter}])){pattern}"
    return _build_alternation([pattern, _build_literal_alternation(missing_values)])


def _build_integer_pattern(minimum: int | None) -> str:
    positive = "[1-9][0-9]{0,17}+"
    if minimum is None:
        return f"(?:-?{positive}|0)"
    return (
        f"(?:{positive}|0)"
        if minimum <= 0
        else positive if minimum == 1 else _NEVER_MATCH
    )


def _build_list_pattern(field: Row, delimiter: str) -> str:
    item_type, enum, minimum = field["items"] or ("string", None, None)
    if item_type == "integer" and enum is None:
        quote, body = "", _build_integer_pattern(minimum)
    elif item_type == "string":
        quote = '"'
        body = _PLAIN_TEXT.pattern if enum is None else _build_literal_alternation(enum)
    else:
        return _NEVER_MATCH
    item = f"{quote}{body}{quote}"
    escaped_item = f"{quote * 2}{body}{quote * 2}"
    remaining_items = f"(?:, ?{item})*+" if delimiter != "," else ""
    return _build_alternation(
        [
            rf"\[{item}{remaining_items}\]",
            rf'"\[{escaped_item}(?:, ?{escaped_item})*+\]"',
            r"\[\]",
        ]
    )


def _build_alternation(patterns: Iterable[str]) -> str:
    return f"(?:{'|'.join(patterns)})"


def _build_literal_alternation(values: Iterable[str]) -> str:
    escaped_values = [
        re.escape(value) for value in values if _PLAIN_TEXT.fullmatch(value)
    ]
    return _build_alternation(escaped_values) if escaped_values else _NEVER_MATCH
