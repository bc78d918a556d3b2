"""Column type inference based on all values in each column."""

from pyspark.sql import DataFrame

from strandgate.functions.cells import TYPE_CHECKS, matches_type
from strandgate.functions.sql import exprs
from strandgate.operators.tabular.cell_rules import CELL_KEY
from strandgate.operators.tabular.tables import Tables, explode_cells
from strandgate.runtime import materialize
from strandgate.scaling.joins import Lookup

# The inferred type is the first one that matches at least this many tenths of a column's values.
REQUIRED_TENTHS = 9

_COLUMN_KEY = ["file_id", "field_number"]
# Signs, the decimal point and digits sort within this range, so other strings skip the regex.
_STARTS_LIKE_NUMBER = "cell >= '+' AND cell < ':'"


def _get_non_missing_cells(rows: DataFrame, first: str) -> DataFrame:
    """Return the non-missing cells in labelled columns, starting at position ``first``."""
    return (
        explode_cells(rows, first, "least(size(cells), width)")
        .where("NOT array_contains(nvl(missing_values, array('')), cell)")
        .select(*CELL_KEY, "cell")
    )


def _infer_types_from_values(values: DataFrame) -> DataFrame:
    conditions = {name: check("cell") for name, check in TYPE_CHECKS.items()}
    for name in ("integer", "number"):
        conditions[name] = f"{_STARTS_LIKE_NUMBER} AND {conditions[name]}"
    match_counts = (
        f"count_if({condition}) AS fits_{name}"
        for name, condition in conditions.items()
    )
    when_clauses = " ".join(
        f"WHEN fits_{name} * 10 >= value_count * {REQUIRED_TENTHS} "
        f"THEN struct('{name}' AS inferred_type, value_count - fits_{name} AS misfit_count)"
        for name in TYPE_CHECKS
    )
    fallback = "struct('string' AS inferred_type, 0L AS misfit_count)"
    return (
        values.groupBy(*_COLUMN_KEY)
        .agg(*exprs("count(*) AS value_count", *match_counts))
        .selectExpr(
            *_COLUMN_KEY,
            "value_count",
            f"CASE {when_clauses} ELSE {fallback} END AS choice",
        )
        .select(*_COLUMN_KEY, "value_count", "choice.*")
    )


def _explode_labels(tables: Tables) -> DataFrame:
    return tables.headers.selectExpr(
        "file_id", "posexplode(labels) AS (index, label)"
    ).selectExpr("file_id", "index + 1 AS field_number", "label")


def infer_column_types(tables: Tables) -> DataFrame:
    """Return each labelled column's inferred type, value count and type mismatch count."""
    inferred_types = _infer_types_from_values(
        _get_non_missing_cells(tables.rows(), "1")
    )
    return (
        _explode_labels(tables)
        .join(inferred_types, _COLUMN_KEY, "left")
        .selectExpr(
            *_COLUMN_KEY,
            "label",
            "nvl(inferred_type, 'string') AS inferred_type",
            "nvl(value_count, 0) AS value_count",
            "nvl(misfit_count, 0) AS misfit_count",
        )
    )


def get_extra_column_values(tables: Tables) -> DataFrame:
    """Return the values in labelled columns beyond the declared fields."""
    rows_with_extra_columns = tables.rows(
        skip="fields IS NULL OR width <= size(fields)"
    )
    return _get_non_missing_cells(rows_with_extra_columns, "size(fields) + 1")


def find_type_mismatches(
    values: DataFrame, labels: DataFrame | None = None, further: DataFrame | None = None
) -> DataFrame:
    """Return values that do not match their column's inferred type. Reads ``values`` twice.

    Values in ``further`` contribute to type inference but are not validated.
    """
    all_values = (
        values
        if further is None
        else further.unionByName(values.select(further.columns))
    )
    mixed_type_columns = (
        _infer_types_from_values(all_values)
        .where("misfit_count > 0")
        .select(*_COLUMN_KEY, "inferred_type")
    )
    if labels is not None:
        mixed_type_columns = mixed_type_columns.join(labels, _COLUMN_KEY)
    return (
        Lookup.computed(mixed_type_columns, *_COLUMN_KEY)
        .join(values, "row_number")
        .where(f"NOT {matches_type('cell', 'inferred_type')}")
    )


def extra_column_errors(tables: Tables) -> DataFrame:
    """Return values in undeclared columns that do not match their column's inferred type."""
    values = materialize(get_extra_column_values(tables))
    return find_type_mismatches(values, _explode_labels(tables)).select(
        *CELL_KEY, "label", "inferred_type", "cell"
    )
