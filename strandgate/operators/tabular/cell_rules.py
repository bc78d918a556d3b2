"""Cell-level schema validation: types, constraints and array items.

The SQL expressions here reference the columns returned by ``classify_cells``. Errors can be
queried for each rule separately, while the validator evaluates all rules in a single pass.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from strandgate.formats import TARGETING_FIELDS
from strandgate.functions.cells import (
    STRING_PREFIX,
    TRUE_VALUES,
    matches_type,
    is_integer,
    parse_tagged_items,
)
from strandgate.functions.sql import (
    any_of,
    array_of,
    case_when,
    literal,
    eval_once,
    is_in,
)
from strandgate.operators.tabular.tables import Tables, explode_cells
from strandgate.runtime import materialize
from strandgate.scaling.ordering import find_duplicate_rows
from strandgate.sources.vast_values import OVERSIZED_VALUE_SCHEMA

CELL_KEY = ("file_id", "row_number", "field_number")


def _is_out_of_bounds(bound: str, operator: str) -> str:
    return f"""field.{bound} IS NOT NULL AND CASE field.type
        WHEN 'integer' THEN try_cast(cell AS BIGINT) {operator} field.whole_{bound}
        WHEN 'number' THEN try_cast(cell AS DOUBLE) {operator} field.{bound} END"""


# An oversized cell is a placeholder: ``vast`` holds its actual size, and it fails any pattern.
_LENGTH = """IF(field.type = 'array',
    nvl(vast.items, json_array_length(cell)), nvl(vast.length, length(cell)))"""
_VALUE_CONSTRAINTS = {
    "enum": "NOT array_contains(field.enum, cell)",
    "minimum": _is_out_of_bounds("minimum", "<"),
    "maximum": _is_out_of_bounds("maximum", ">"),
    "minLength": f"field.min_length > {_LENGTH}",
    "maxLength": f"field.max_length < {_LENGTH}",
    "pattern": "nvl2(vast, field.pattern IS NOT NULL, regexp_instr(cell, field.pattern) = 0)",
}
# Maps each constraint to its violation condition and error message expression.
CONSTRAINTS = {
    "required": (
        "state = 'missing' AND field.required",
        literal('constraint "required" is "True"'),
    ),
    **{
        name: (f"state = 'fit' AND {is_violated}", f"field.notes.{name}")
        for name, is_violated in _VALUE_CONSTRAINTS.items()
    },
}
VIOLATES_CONSTRAINT = any_of(is_violated for is_violated, _ in CONSTRAINTS.values())

MUST_BE_UNIQUE = "(state = 'fit' AND field.is_unique)"
HAS_ITEM_RULES = "(state = 'fit' AND field.items IS NOT NULL AND field.type = 'array')"

# A coordinate of zero is treated as missing, even though the schemas' minimum allows it.
LACKS_TARGET = f"""(is_targeting AND {is_in('field.name', TARGETING_FIELDS)} AND (
    NOT state <=> 'fit' OR cell = '' OR (field.type = 'integer' AND try_cast(cell AS BIGINT) = 0)
))"""
TARGET_NOTE = "concat(field.name, ' is required when targeting is True')"


def labelled_index(name: str) -> str:
    """Return SQL for a field's 0-based index, or null if it is undeclared or has no label."""
    position = f"int(array_position(field_names, {literal(name)}))"
    return f"IF({position} BETWEEN 1 AND width, {position} - 1, NULL)"


def classify_cells(
    rows: DataFrame, last: str = "least(size(fields), width, size(cells))"
) -> DataFrame:
    """Explode cells up to position ``last`` (default: all checked cells) and add ``state``."""
    return with_state(explode_cells(rows, "1", last)).selectExpr(
        "*", f"CAST(NULL AS {OVERSIZED_VALUE_SCHEMA}) AS vast"
    )


def with_state(cells: DataFrame) -> DataFrame:
    """Add the validation ``state`` of each cell.

    A cell is checked if its position has both a label and a declared field. Its state is then
    'missing', 'fit' (valid type) or 'misfit' (type mismatch). A value in a labelled column
    beyond the declared fields is 'surplus'.
    """
    state = f"""CASE
        WHEN cell IS NULL OR field_number > width OR fields IS NULL THEN NULL
        WHEN array_contains(missing_values, cell) THEN nvl2(field, 'missing', NULL)
        WHEN field IS NULL THEN 'surplus'
        WHEN {matches_type('cell', 'field.type')} THEN 'fit'
        ELSE 'misfit'
    END"""
    return cells.selectExpr("*", f"{eval_once(state)} AS state")


def with_targeting(rows: DataFrame) -> DataFrame:
    """Add the ``is_targeting`` flag required by ``LACKS_TARGET``."""
    is_targeting = is_in(f"get(cells, {labelled_index('targeting')})", TRUE_VALUES)
    return rows.selectExpr(
        "*", f"{eval_once(f'is_guides AND {is_targeting}')} AS is_targeting"
    )


def get_checked_cells(
    tables: Tables, field_filter: str = "true", skip: str = "false"
) -> DataFrame:
    """Return checked cells of fields matching ``field_filter``, except in rows matching ``skip``."""
    rows = tables.rows(having_field=field_filter, skip=skip)
    return classify_cells(rows).where(f"({field_filter}) AND state IS NOT NULL")


def explode_matching_rules(
    cells: DataFrame, conditions: Mapping[str, str]
) -> DataFrame:
    """Return one row per cell and matching condition, identified by ``rule_name``."""
    cell_rule_pairs = cells.selectExpr(
        "*", f"explode({array_of(conditions)}) AS rule_name"
    )
    return cell_rule_pairs.where(case_when("rule_name", conditions))


def type_errors(tables: Tables) -> DataFrame:
    """Return non-missing cells that do not match their declared type."""
    return (
        get_checked_cells(tables, "field.type <> 'string'", skip=tables.has_clean_cells)
        .where("state = 'misfit'")
        .selectExpr(
            *CELL_KEY, "field.name AS field_name", "field.type AS declared_type", "cell"
        )
    )


def constraint_errors(tables: Tables) -> DataFrame:
    """Return one row per cell and violated constraint in ``CONSTRAINTS``."""
    cells = get_checked_cells(tables, skip=tables.has_clean_cells).where(
        VIOLATES_CONSTRAINT
    )
    note_expr = case_when(
        "rule_name", {name: note for name, (_, note) in CONSTRAINTS.items()}
    )
    violations = explode_matching_rules(
        cells, {name: is_violated for name, (is_violated, _) in CONSTRAINTS.items()}
    )
    return violations.selectExpr(
        *CELL_KEY, "rule_name", "field.name AS field_name", f"{note_expr} AS note"
    )


def find_invalid_items(array_cells: DataFrame) -> DataFrame:
    """Return one row per array item that violates ``items``, adding item_number and rule_name.

    For a chunk of a larger array, ``items_before`` gives the chunk's offset.
    """
    offset = "nvl(items_before, 0)" if "items_before" in array_cells.columns else "0"
    is_string = f"startswith(item, '{STRING_PREFIX}')"
    return (
        array_cells.selectExpr(
            "*", f"posexplode({parse_tagged_items('cell')}) AS (index, item)"
        )
        .selectExpr(
            *array_cells.columns,
            f"{offset} + index + 1 AS item_number",
            f"""CASE
                WHEN CASE items.type WHEN 'string' THEN {is_string}
                    WHEN 'integer' THEN {is_integer('item')} ELSE true END IS NOT TRUE THEN 'type'
                WHEN NOT array_contains(items.enum, substring(item, IF({is_string}, 2, 1)))
                    THEN 'enum'
                WHEN items.type = 'integer' AND try_cast(item AS BIGINT) < items.minimum
                    THEN 'minimum'
            END AS rule_name""",
        )
        .where("rule_name IS NOT NULL")
    )


def array_item_errors(tables: Tables) -> DataFrame:
    """Return one row per array item that violates the declared item type, enum or minimum."""
    array_cells = (
        get_checked_cells(
            tables, "field.items IS NOT NULL", skip=tables.has_clean_cells
        )
        .where(HAS_ITEM_RULES)
        .selectExpr(*CELL_KEY, "field.name AS field_name", "field.items", "cell")
    )
    return find_invalid_items(array_cells).select(
        *CELL_KEY, "item_number", "field_name", "rule_name"
    )


def find_duplicate_values(cells: DataFrame) -> DataFrame:
    """Return cells whose value appears in an earlier row of the same file and field."""
    duplicates = find_duplicate_rows(
        cells, ["file_id", "field_number", "cell"], "row_number"
    )
    return duplicates.withColumnRenamed("first_position", "first_row_number")


def unique_errors(tables: Tables) -> DataFrame:
    """Return duplicate values in unique fields, with the row number of the first occurrence."""
    cells = (
        get_checked_cells(tables, "field.is_unique")
        .where(MUST_BE_UNIQUE)
        .selectExpr(*CELL_KEY, "field.name AS field_name", "cell")
    )
    return find_duplicate_values(materialize(cells)).select(
        *cells.columns, "first_row_number"
    )


def targeting_errors(tables: Tables) -> DataFrame:
    """Return the ``TARGETING_FIELDS`` cells of targeting guides that lack a usable value."""
    # If the header is too short, even a valid cell can be unlabelled and so count as missing.
    skip_condition = (
        f"NOT is_guides OR (width >= size(fields) AND {tables.has_clean_cells})"
    )
    guides = tables.rows(having_field="field.name = 'targeting'", skip=skip_condition)
    return (
        classify_cells(with_targeting(guides), last="size(fields)")
        .where(LACKS_TARGET)
        .selectExpr(*CELL_KEY, "field.name AS field_name", f"{TARGET_NOTE} AS note")
    )
