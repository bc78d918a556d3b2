"""Cross-field validation rules, which callers can extend without changing the validator."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit, struct, when

from strandgate.functions.cells import matches_type, is_integer, parse_tagged_items
from strandgate.functions.sql import array_of, eval_once
from strandgate.operators.tabular.cell_rules import labelled_index
from strandgate.operators.tabular.tables import Tables

MPRA_DESIGNS = "MPRA sequence designs"


@dataclass(frozen=True)
class RowRule:
    """A row-level validation rule for tables that use the schema ``schema_name``.

    ``is_broken`` is a Column or SQL predicate over the declared fields listed in ``reads``. Each
    field is a string column that is null unless its cell is present and matches its type. A row
    passes if the predicate evaluates to null. Violations are reported on ``field_name``.
    """

    name: str
    schema_name: str
    field_name: str
    reads: tuple[str, ...]
    is_broken: Column | str


_VARIANT_LISTS = ("variant_class", "variant_pos", "SPDI", "allele")
_LIST_LENGTHS = ", ".join(f"json_array_length({name})" for name in _VARIANT_LISTS)

# Rules that the reporter assay design schema documents but cannot enforce.
MPRA_DESIGN_RULES = (
    RowRule(
        "sequence_alphabet",
        MPRA_DESIGNS,
        "sequence",
        ("sequence",),
        "sequence RLIKE '[^ACGT]'",
    ),
    RowRule(
        "start_before_end",
        MPRA_DESIGNS,
        "end",
        ("start", "end"),
        "try_cast(`end` AS BIGINT) <= try_cast(start AS BIGINT)",
    ),
    RowRule(
        "variant_pos_range",
        MPRA_DESIGNS,
        "variant_pos",
        ("variant_pos", "sequence"),
        f"""sequence IS NOT NULL AND exists({parse_tagged_items('variant_pos')}, item ->
            {is_integer('item')} AND (try_cast(item AS BIGINT) < 0
                OR try_cast(item AS BIGINT) >= length(sequence)))""",
    ),
    RowRule(
        "list_lengths",
        MPRA_DESIGNS,
        "allele",
        _VARIANT_LISTS,
        f"least({_LIST_LENGTHS}) < greatest({_LIST_LENGTHS})",
    ),
)


def get_referenced_fields(rules: Sequence[RowRule]) -> list[str]:
    """Return the distinct field names referenced by the rules."""
    return list(dict.fromkeys(name for rule in rules for name in rule.reads))


def find_row_rule_errors(tables: Tables, rules: Sequence[RowRule]) -> DataFrame:
    """Return one row per table row and violated rule, evaluating all rules in a single pass."""
    rows = tables.rows(skip="fields IS NULL")
    return apply_row_rules(rows.selectExpr("*", f"{array_of([])} AS unheld"), rules)


def apply_row_rules(rows: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    """Return the rule violations in ``rows``, in the same format as ``find_row_rule_errors``.

    A rule also fails if it references an oversized field listed in ``unheld``.
    """
    referenced_fields = get_referenced_fields(rules)
    cell = "get(cells, index)"
    valid_values = f"""transform(array({', '.join(map(labelled_index, referenced_fields))}), index ->
        IF(NOT array_contains(missing_values, {cell})
            AND {matches_type(cell, 'get(fields, index).type')}, {cell}, NULL))"""
    violation_exprs = [
        when(
            (col("_row.schema_name") == rule.schema_name)
            & (
                (
                    expr(rule.is_broken)
                    if isinstance(rule.is_broken, str)
                    else rule.is_broken
                )
                | expr(f"arrays_overlap(_row.unheld, {array_of(rule.reads)})")
            ),
            struct(
                lit(rule.name).alias("name"), lit(rule.field_name).alias("field_name")
            ),
        )
        for rule in rules
    ]
    return (
        rows.where(col("schema_name").isin([rule.schema_name for rule in rules]))
        .selectExpr(
            "*", f"{eval_once(f'IF(is_blank, NULL, {valid_values})')} AS usable"
        )
        .where("usable IS NOT NULL")
        .selectExpr(
            "struct(file_id, row_number, schema_name, error_limit, field_names, unheld) AS _row",
            *(f"usable[{index}]" for index in range(len(referenced_fields))),
        )
        .toDF("_row", *referenced_fields)
        .select("_row.*", explode(array(*violation_exprs)).alias("rule"))
        .where("rule IS NOT NULL")
        .selectExpr(
            "file_id",
            "row_number",
            "rule.name AS rule_name",
            "rule.field_name",
            "nullif(int(array_position(field_names, rule.field_name)), 0) AS field_number",
            "error_limit",
        )
    )
