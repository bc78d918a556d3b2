"""Parse schema descriptors into a lookup that can be joined to tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from strandgate.scaling.joins import Lookup

_CONSTRAINTS = """STRUCT<required: BOOLEAN, `unique`: BOOLEAN, enum: ARRAY<STRING>, minimum: STRING,
    maximum: STRING, minLength: INT, maxLength: INT, pattern: STRING>"""
_BOUNDS = ("minimum", "maximum", "minLength", "maxLength", "pattern")
_DESCRIPTOR_SCHEMA = f"""STRUCT<
    fields: ARRAY<STRUCT<name: STRING, type: STRING, constraints: {_CONSTRAINTS},
        arrayItem: STRUCT<type: STRING, constraints: {_CONSTRAINTS}>>>,
    missingValues: ARRAY<STRING>>"""
# Schemas beyond this limit get no regex fast path, so their rows are validated cell by cell.
_MAX_ROW_PATTERNS = 16


class Schemas(NamedTuple):
    """The ``build_schema_lookup`` result and its first rows, used to build fast-path regexes."""

    lookup: Lookup | None = None
    first: tuple[Row, ...] = ()

    @classmethod
    def of(cls, table_schemas: "DataFrame | Schemas | None") -> "Schemas":
        """Parse a DataFrame of schema descriptors, passing through already parsed schemas."""
        if not isinstance(table_schemas, DataFrame):
            return table_schemas or cls()
        lookup = build_schema_lookup(table_schemas)
        return cls(lookup, tuple(lookup.table.coalesce(1).take(_MAX_ROW_PATTERNS)))


def _whole(bound: str, round_func: str = "ceil") -> str:
    """Return SQL for the nearest integer within a bound, so integer comparisons are exact."""
    return f"try_cast({round_func}(try_cast({bound} AS DECIMAL(38, 9))) AS BIGINT)"


def _constraint_note_expr(constraint: str, value: str) -> str:
    return f"""concat('constraint "{constraint}" is "', {value}, '"')"""


def build_schema_lookup(table_schemas: DataFrame) -> Lookup:
    """Build a lookup of ``missing_values`` and column-ordered ``fields``, keyed by schema_name."""
    descriptor = (
        f"from_json(descriptor_json, '{_DESCRIPTOR_SCHEMA}', map('mode', 'FAILFAST'))"
    )
    quoted_enum = (
        "transform(field.constraints.enum, text -> concat(chr(39), text, chr(39)))"
    )
    formatted_enum = f"concat('[', array_join({quoted_enum}, ', '), ']')"
    display_values = {name: f"field.constraints.{name}" for name in _BOUNDS} | {
        "enum": formatted_enum
    }
    notes = ", ".join(
        f"{_constraint_note_expr(name, value)} AS {name}"
        for name, value in display_values.items()
    )
    parsed = table_schemas.selectExpr(
        "schema_name", f"{descriptor} AS descriptor"
    ).selectExpr(
        "schema_name",
        "nvl(descriptor.missingValues, array('')) AS missing_values",
        "descriptor.fields.name AS field_names",
        "exists(descriptor.fields, field -> field.constraints.`unique` IS TRUE) AS has_unique",
        f"""transform(descriptor.fields, field -> struct(
            field.name AS name,
            nvl(field.type, 'string') AS type,
            field.constraints.required IS TRUE AS required,
            field.constraints.`unique` IS TRUE AS is_unique,
            field.constraints.enum AS enum,
            try_cast(field.constraints.minimum AS DOUBLE) AS minimum,
            {_whole('field.constraints.minimum')} AS whole_minimum,
            try_cast(field.constraints.maximum AS DOUBLE) AS maximum,
            {_whole('field.constraints.maximum', 'floor')} AS whole_maximum,
            field.constraints.minLength AS min_length,
            field.constraints.maxLength AS max_length,
            concat('^(?:', field.constraints.pattern, r')\\z') AS pattern,
            struct({notes}) AS notes,
            nvl2(field.arrayItem, struct(
                nvl(field.arrayItem.type, 'string') AS type,
                field.arrayItem.constraints.enum AS enum,
                {_whole('field.arrayItem.constraints.minimum')} AS minimum), NULL) AS items
        )) AS fields""",
    )
    return Lookup.computed(parsed, "schema_name")
