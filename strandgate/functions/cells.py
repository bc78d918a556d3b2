"""SQL expressions for splitting delimited lines into cells and checking cell types.

Spark's casts are more lenient than the schemas (they trim whitespace and accept 'yes' or 'Inf'),
so each type is validated against its own grammar.
"""

from strandgate.functions.sql import literal, matches, is_in

# Boolean literals accepted in tables.
TRUE_VALUES = ("true", "True", "TRUE", "1")
FALSE_VALUES = ("false", "False", "FALSE", "0")

UNSIGNED_NUMBER = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

_SPACE = r"[ \t\r\n]*+"
JSON_STRING_BODY = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
JSON_SCALAR = f'(?:"{JSON_STRING_BODY}"|{_JSON_NUMBER}|true|false|null)'
_FLAT_LIST = rf"{_SPACE}\[{_SPACE}(?:{JSON_SCALAR}{_SPACE}(?:,{_SPACE}{JSON_SCALAR}{_SPACE})*+)?\]{_SPACE}"
_LIST_TOKENS = rf"{_SPACE}\[(?:[ \t\r\n\[\]{{}},:]|{JSON_SCALAR})*+"

STRING_PREFIX = "s"


def split_cells(line: str, delimiter: str) -> str:
    """Split a line into cells, unquoting any quoted cells.

    Spark's CSV reader is unsuitable because it drops blank rows and pads or rejects ragged ones.
    A line never contains LF, so LF is safe as a sentinel. For lines with quoted cells, one regex
    pass strips the outer quotes, inserts LF before each unquoted delimiter and replaces half of
    each doubled quote with LF.
    """
    pattern = (
        f'(?:({delimiter})"|"("))([^"]*+)(?:(?="")|"?([^{delimiter}]*+))'
        f"|({delimiter}[^{delimiter}]*+)"
    )
    marked = rf"regexp_replace(concat('{delimiter}', {line}), {literal(pattern)}, '\n$1$2$3$4$5')"
    lf_delimited = rf"""replace(replace({marked}, '\n"', '"'), '\n{delimiter}', '\n')"""
    return rf"""IF(startswith({line}, '"') OR contains({line}, '{delimiter}"'),
        split(string(substring(binary({lf_delimited}), 2)), '\n'),
        split({line}, '{delimiter}'))"""


def is_integer(cell: str) -> str:
    """Check for optionally signed ASCII digits within the signed 64-bit range."""
    return (
        f"({matches(cell, '[+-]?[0-9]++')} AND try_cast({cell} AS BIGINT) IS NOT NULL)"
    )


def is_number(cell: str) -> str:
    """Check for a decimal number with an optional exponent. NaN and Inf are rejected."""
    return matches(cell, f"[+-]?{UNSIGNED_NUMBER}")


def is_boolean(cell: str) -> str:
    """Check for an accepted boolean literal."""
    return is_in(cell, TRUE_VALUES + FALSE_VALUES)


def is_json_list(cell: str) -> str:
    """Check that the cell contains exactly one strictly valid JSON array.

    A regex fully validates flat arrays. For nested ones, a regex validates the tokens and Spark's
    parser validates the structure. The parser ignores anything after the first value, so the cell
    is parsed inside an array and inside an object: no trailing text is valid in both.
    """
    return f"""(contains({cell}, '[') AND ({matches(cell, _FLAT_LIST)} OR (
        {matches(cell, _LIST_TOKENS)}
        AND json_array_length(concat('[', {cell}, ']')) IS NOT NULL
        AND json_object_keys(concat('{{"list":', {cell}, '}}')) IS NOT NULL)))"""


# Checks for non-string types in type inference order, from narrowest to widest.
TYPE_CHECKS = {
    "integer": is_integer,
    "number": is_number,
    "boolean": is_boolean,
    "array": is_json_list,
}


def matches_type(cell: str, type_expr: str) -> str:
    """Check the cell against the type named by the SQL expression ``type_expr``."""
    branches = " ".join(
        f"WHEN '{name}' THEN {check(cell)}" for name, check in TYPE_CHECKS.items()
    )
    return f"(CASE {type_expr} {branches} ELSE true END)"


def as_uint(cell: str) -> str:
    """Parse ASCII digits within the unsigned 32-bit range; return null for anything else."""
    value = f"try_cast({cell} AS BIGINT)"
    return f"IF({matches(cell, '[0-9]++')} AND {value} <= 4294967295, {value}, NULL)"


def as_type(cell: str, type_name: str, item_type: str | None = None) -> str:
    """Cast an already validated cell to the given type."""
    if type_name == "array":
        return f"from_json({cell}, 'ARRAY<{'BIGINT' if item_type == 'integer' else 'STRING'}>')"
    if type_name == "boolean":
        return is_in(cell, TRUE_VALUES)
    sql_type = {"integer": "BIGINT", "number": "DOUBLE"}.get(type_name)
    return f"try_cast({cell} AS {sql_type})" if sql_type else cell


def parse_tagged_items(json_list: str) -> str:
    """Parse JSON array items as text; ``STRING_PREFIX`` distinguishes strings from 1 or true."""
    string_pattern = literal(f'"({JSON_STRING_BODY})"')
    tagged_json = (
        f"""regexp_replace({json_list}, {string_pattern}, '"{STRING_PREFIX}$1"')"""
    )
    return f"from_json({tagged_json}, 'ARRAY<STRING>')"
