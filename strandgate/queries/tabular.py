"""Validation, reporting and load queries for staged CSV and TSV tables."""

from pyspark.sql import DataFrame, SparkSession

from strandgate.operators import guides
from strandgate.operators.tabular import (
    cell_rules,
    inference,
    profile,
    row_rules,
    structure,
    typed,
    validator,
)
from strandgate.operators.tabular.row_rules import MPRA_DESIGNS
from strandgate.operators.tabular.tables import Tables
from strandgate.plans.loads import GUIDE_LIBRARIES, load_tables
from strandgate.plans.resources import Resources
from strandgate.plans.staged import validate_tables
from strandgate.runtime import run_concurrently
from strandgate.sources.output import Output
from strandgate.sources.tables import Inputs


def _read_staged_tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(Inputs(spark, folder).staged())


def _tables(spark: SparkSession, folder: str, schema_name: str | None = None) -> Tables:
    inputs = Inputs(spark, folder)
    if schema_name is None:
        return Tables(inputs.staged(), inputs["table_schemas"])
    return typed.filter_tables_by_schema(
        inputs.staged(), inputs["table_schemas"], schema_name
    )


def _load_typed_rows(spark: SparkSession, folder: str, schema_name: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    output = Output.fresh(spark, "load")
    return load_tables(
        inputs.staged(), inputs["table_schemas"], schema_name, output
    ).rows()


def tabular_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each table's header, skipping leading comment lines."""
    return structure.headers(_read_staged_tables(spark, folder))


def tabular_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cells of every data row, including ragged and blank rows."""
    return (
        _read_staged_tables(spark, folder)
        .rows()
        .select("file_id", "row_number", "cells", "is_blank")
    )


def tabular_label_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Find mismatches between header labels and schema field names."""
    return structure.label_errors(_tables(spark, folder)).drop("error_limit")


def tabular_shape_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Find blank rows and rows with too few or too many cells."""
    return structure.shape_errors(_read_staged_tables(spark, folder))


def tabular_strict_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Find labels and cells in extra columns not declared in the schema."""
    return structure.undeclared_columns(_tables(spark, folder))


def tabular_type_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Find cells that don't match their declared type."""
    return cell_rules.type_errors(_tables(spark, folder))


def tabular_constraint_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Find cells that violate a required, enum or minimum constraint."""
    return cell_rules.constraint_errors(_tables(spark, folder))


def tabular_array_item_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Find array items that violate their declared type, enum or minimum constraint."""
    return cell_rules.array_item_errors(_tables(spark, folder))


def tabular_unique_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate values in fields with a unique constraint."""
    return cell_rules.unique_errors(_tables(spark, folder))


def guide_targeting_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Find targeting guides with a missing chromosome, start, end, strand or PAM."""
    return cell_rules.targeting_errors(_tables(spark, folder))


def tabular_inferred_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each column's type from its values."""
    return inference.infer_column_types(_tables(spark, folder))


def tabular_extra_column_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Find values in undeclared columns that don't match the column's inferred type."""
    return inference.extra_column_errors(_tables(spark, folder))


def tabular_custom_row_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Find reporter assay design rows that violate a cross-field rule."""
    designs = _tables(spark, folder, MPRA_DESIGNS)
    violations = row_rules.find_row_rule_errors(designs, row_rules.MPRA_DESIGN_RULES)
    return violations.select("file_id", "row_number", "rule_name", "field_name")


def tabular_errors_capped(spark: SparkSession, folder: str) -> DataFrame:
    """Return each table's errors of all types in file order, up to its error limit."""
    return validator.find_capped_errors(_tables(spark, folder))


def tabular_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize errors by table and type with a count, description and first error locations."""
    return validator.summarize_errors(tabular_errors_capped(spark, folder)).selectExpr(
        "file_id",
        "error_type",
        "error_count",
        """transform(first, error -> struct(
            error.row_number AS row_number, error.field_number AS field_number)) AS details""",
        "first.note AS notes",
        "description",
    )


def tabular_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each table and write the capped errors alongside the results."""
    return validate_tables(_tables(spark, folder), Output.fresh(spark, "tables")).drop(
        "detail"
    )


def tabular_strict_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each table, treating undeclared columns as errors."""
    output = Output.fresh(spark, "tables")
    return validate_tables(
        _tables(spark, folder), output, allow_extra_columns=False
    ).drop("detail")


def schema_change_impact(
    spark: SparkSession,
    folder: str,
    old_schema: str = GUIDE_LIBRARIES,
    new_schema: str = "guide_strict",
) -> DataFrame:
    """Report which ``old_schema`` tables would validate differently under ``new_schema``."""
    tables = _tables(spark, folder, old_schema)
    return validator.compute_schema_change_impact(tables, old_schema, new_schema)


def tabular_field_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Profile missing values, type errors and constraint violations per schema field."""
    return profile.compute_field_quality(_tables(spark, folder))


def tabular_top_bad_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most frequent invalid values for each schema field."""
    return profile.top_bad_values(_tables(spark, folder))


def approx_column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate cardinality per schema field to find candidates for enum and unique constraints."""
    return profile.estimate_column_cardinality(_tables(spark, folder))


def guide_library_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the valid rows of all guide libraries into one typed table."""
    return _load_typed_rows(spark, folder, GUIDE_LIBRARIES)


def mpra_design_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the valid reporter assay designs, with their variant lists, into one typed table."""
    return _load_typed_rows(spark, folder, MPRA_DESIGNS)


def guide_spacer_reference_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check each valid targeting guide's spacer against the reference genome at its coordinates."""
    inputs = Inputs(spark, folder)
    rows, genome = run_concurrently(
        spark,
        lambda: typed.typed_rows(
            _tables(spark, folder, GUIDE_LIBRARIES), GUIDE_LIBRARIES, {}
        ),
        lambda: Resources(inputs).genome,
    )
    return guides.check_spacers(
        rows.where("size(reasons) = 0"), inputs["staged_files"], genome
    )
