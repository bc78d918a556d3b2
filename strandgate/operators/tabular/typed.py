"""Parse the rows of all tables that share a schema into one typed DataFrame."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from strandgate.functions.cells import as_type
from strandgate.functions.sql import array_of, exprs, literal
from strandgate.operators.tabular.tables import REQUESTED_SCHEMA, Tables
from strandgate.operators.tabular.validator import all_errors
from strandgate.runtime import run_concurrently, materialize
from strandgate.scaling.joins import Lookup
from strandgate.sources.filesets import FileSet


def filter_tables_by_schema(
    files: FileSet, table_schemas: DataFrame, schema_name: str
) -> Tables:
    """Return the tables that request the given schema, by name or by content type."""
    return Tables(
        files.where(f"{REQUESTED_SCHEMA} = {literal(schema_name)}"), table_schemas
    )


def typed_rows(
    tables: Tables, schema_name: str, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Cast each row's declared fields to their types and attach any rejection ``reasons``.

    A row is rejected for its own errors. An invalid header rejects every row of its table.
    """
    schema = tables.schemas.table.where(f"schema_name = {literal(schema_name)}").first()
    if schema is None:
        raise LookupError(f"there is no table schema named '{schema_name}'")
    errors = materialize(
        all_errors(tables).selectExpr(
            "file_id",
            "row_number",
            "concat(error_type, nvl(concat(' in field ', field_number), ''), ': ', note) AS reason",
        )
    )
    row_reasons = (
        errors.where("row_number IS NOT NULL")
        .groupBy("file_id", "row_number")
        .agg(*exprs("sort_array(collect_list(reason)) AS row_reasons"))
    )
    header_reasons = (
        errors.where("row_number IS NULL")
        .groupBy("file_id")
        .agg(*exprs("array(min(reason)) AS header_reasons"))
    )
    rows = tables.rows()
    for reasons_lookup in run_concurrently(
        rows.sparkSession,
        lambda: Lookup(header_reasons, "file_id"),
        lambda: Lookup.computed(row_reasons, "file_id", "row_number"),
    ):
        rows = reasons_lookup.join(rows, "row_number", "left")
    rows = rows.selectExpr(
        "file_id",
        "row_number",
        "line_text",
        "IF(header_reasons IS NULL AND row_reasons IS NULL, cells, NULL) AS cells",
        "concat(nvl(header_reasons, array()), nvl(row_reasons, array())) AS reasons",
    )
    missing_values = array_of(schema.missing_values)
    cast_exprs = [
        as_type(
            f"IF(array_contains({missing_values}, get(cells, {index})), NULL, get(cells, {index}))",
            field.type,
            field["items"] and field["items"].type,
        )
        for index, field in enumerate(schema.fields)
    ]
    column_names = [
        column_mapping.get(field.name, field.name) for field in schema.fields
    ]
    return rows.selectExpr(
        "file_id", "row_number", *cast_exprs, "line_text", "reasons"
    ).toDF("file_id", "row_number", *column_names, "line_text", "reasons")
