"""Table structure validation: header labels, ragged and blank rows, and undeclared columns."""

from pyspark.sql import DataFrame

from strandgate.functions.sql import exprs
from strandgate.operators.tabular.tables import (
    HAS_EXPECTED_WIDTH,
    Tables,
    explode_cells,
)
from strandgate.scaling.joins import Lookup, union_all

# The shape error type for a cell position, or null if there is no error.
SHAPE_ERROR = """CASE
    WHEN is_blank THEN 'blank-row'
    WHEN cell IS NULL AND field_number <= width THEN 'missing-cell'
    WHEN cell IS NOT NULL AND field_number > width THEN 'extra-cell'
END"""


def headers(tables: Tables) -> DataFrame:
    """Return each table's header row number, leading comment line count and labels."""
    return tables.headers.join(tables.preambles, "file_id", "left").selectExpr(
        "file_id", "header_row", "nvl(comment_lines, 0) AS comment_lines", "labels"
    )


def _get_header_positions(tables: Tables) -> DataFrame:
    """Return header positions that have a label or declared field, skipping headerless tables."""
    return (
        tables.with_fields(tables.headers.where("NOT is_headerless"))
        .selectExpr(
            "file_id",
            "error_limit",
            "fields IS NOT NULL AS has_schema",
            "nvl(field_names, array()) AS names",
            "labels",
        )
        .selectExpr("*", "posexplode(arrays_zip(labels, names)) AS (index, pair)")
        .selectExpr(
            "file_id",
            "error_limit",
            "has_schema",
            "index + 1 AS field_number",
            "pair.labels AS label",
            "pair.names AS field_name",
        )
    )


def label_errors(tables: Tables) -> DataFrame:
    """Return one row per label that is missing, blank, duplicated or differs from the schema."""
    first_position_expr = (
        "min(field_number) OVER (PARTITION BY file_id, label) AS first_position"
    )
    return _find_invalid_labels(
        _get_header_positions(tables).selectExpr("*", first_position_expr)
    )


def find_long_header_errors(labels: DataFrame, allow_extra_columns: bool) -> DataFrame:
    """Validate long headers, which may contain billions of identical labels.

    Equivalent to ``label_errors``, plus ``find_extra_labels`` unless extra columns are allowed.
    """
    first_positions = labels.groupBy("file_id", "label").agg(
        *exprs("min(field_number) AS first_position")
    )
    joined_labels = Lookup.computed(first_positions, "file_id", "label").join(
        labels, "field_number", "left"
    )
    errors = union_all(
        _find_invalid_labels(joined_labels),
        *[_filter_undeclared_labels(labels)] * (not allow_extra_columns),
    )
    return errors.withColumn("label", *exprs(r"replace(label, '\n')"))


def _find_invalid_labels(labels: DataFrame) -> DataFrame:
    return labels.selectExpr(
        "file_id",
        "field_number",
        """CASE
            WHEN label IS NULL THEN 'missing-label'
            WHEN label = '' THEN 'blank-label'
            WHEN field_number > first_position THEN 'duplicate-label'
            WHEN label <> field_name THEN 'incorrect-label'
        END AS error_type""",
        "label",
        "field_name",
        "error_limit",
    ).where("error_type IS NOT NULL")


def shape_errors(tables: Tables) -> DataFrame:
    """Return one error per blank row and per missing or extra cell relative to the header."""
    rows = tables.rows(skip=HAS_EXPECTED_WIDTH)
    error_cells = explode_cells(
        rows, "least(size(cells), width) + 1", "greatest(size(cells), width)"
    )
    return error_cells.selectExpr(
        "file_id", "row_number", "field_number", f"{SHAPE_ERROR} AS error_type"
    )


def find_extra_labels(tables: Tables) -> DataFrame:
    """Return the labels beyond the declared fields, for tables that have a schema."""
    return _filter_undeclared_labels(_get_header_positions(tables))


def _filter_undeclared_labels(labels: DataFrame) -> DataFrame:
    undeclared_labels = labels.where("has_schema AND field_name IS NULL")
    return undeclared_labels.selectExpr("*", "'extra-label' AS error_type")


def undeclared_columns(tables: Tables) -> DataFrame:
    """Return all undeclared labels and cells, for use when extra columns are not allowed."""
    rows = tables.rows(
        skip=f"fields IS NULL OR (width <= size(fields) AND {HAS_EXPECTED_WIDTH})"
    )
    cells = explode_cells(rows, "size(fields) + 1", "size(cells)").where(
        "cell IS NOT NULL"
    )
    return union_all(
        cells.selectExpr(
            "file_id",
            "row_number",
            "field_number",
            "'extra-cell' AS error_type",
            "cell AS extra_text",
        ),
        find_extra_labels(tables).selectExpr(
            "file_id", "field_number", "error_type", "label AS extra_text"
        ),
    )
