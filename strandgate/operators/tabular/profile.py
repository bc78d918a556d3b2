"""Data quality profiling across all submitted tables, used to improve schemas and guidance."""

from pyspark.sql import DataFrame

from strandgate.functions.sql import exprs
from strandgate.operators.tabular.cell_rules import (
    VIOLATES_CONSTRAINT,
    get_checked_cells,
)
from strandgate.operators.tabular.tables import Tables

_FIELD_KEY = ["schema_name", "field_number", "field_name"]
_FIELD_COLUMNS = ("schema_name", "field_number", "field.name AS field_name")
_IS_INVALID = f"(state = 'misfit' OR {VIOLATES_CONSTRAINT})"
_STANDARD_ERROR = 0.01


def compute_field_quality(tables: Tables) -> DataFrame:
    """Count missing values, type errors and constraint violations per declared field."""
    metrics = {
        "cell_count": "true",
        "missing_count": "state = 'missing'",
        "type_error_count": "state = 'misfit'",
        "constraint_error_count": VIOLATES_CONSTRAINT,
    }
    field_stats = (
        get_checked_cells(tables)
        .selectExpr(
            *_FIELD_COLUMNS,
            "file_id",
            *(f"{condition} AS {name}" for name, condition in metrics.items()),
        )
        .groupBy(*_FIELD_KEY)
        .agg(
            *exprs(
                *(f"count_if({name}) AS {name}" for name in metrics),
                """count(DISTINCT IF(type_error_count OR constraint_error_count, file_id, NULL))
                    AS faulty_files""",
            )
        )
    )
    declared_fields = tables.schemas.table.selectExpr(
        "schema_name", "posexplode(fields.name) AS (index, field_name)"
    ).selectExpr("schema_name", "index + 1 AS field_number", "field_name")
    return declared_fields.join(field_stats, _FIELD_KEY, "left").fillna(0)


def top_bad_values(tables: Tables, per_field: int = 5) -> DataFrame:
    """Return the most frequent invalid values per field, breaking ties lexicographically."""
    window_spec = (
        "PARTITION BY schema_name, field_number ORDER BY cell_count DESC, cell"
    )
    return (
        get_checked_cells(tables, skip=tables.has_clean_cells)
        .where(_IS_INVALID)
        .selectExpr(*_FIELD_COLUMNS, "cell", "file_id")
        .groupBy(*_FIELD_KEY, "cell")
        .agg(*exprs("count(*) AS cell_count", "count(DISTINCT file_id) AS file_count"))
        .selectExpr(
            "schema_name",
            "field_number",
            f"row_number() OVER ({window_spec}) AS value_rank",
            "field_name",
            "cell",
            "cell_count",
            "file_count",
        )
        .where(f"value_rank <= {int(per_field)}")
    )


def estimate_column_cardinality(tables: Tables) -> DataFrame:
    """Return the exact value count and approximate distinct count per declared field."""
    approx_distinct = f"approx_count_distinct(cell, {_STANDARD_ERROR})"
    return (
        get_checked_cells(tables)
        .where("state <> 'missing'")
        .selectExpr(*_FIELD_COLUMNS, "cell")
        .groupBy(*_FIELD_KEY)
        .agg(
            *exprs(
                "count(*) AS value_count",
                f"least({approx_distinct}, count(*)) AS approx_distinct",
            )
        )
    )
