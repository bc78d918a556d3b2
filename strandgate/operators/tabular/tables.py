"""Parse the lines of CSV and TSV files into headers, rows and cells."""

from copy import copy

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from strandgate import formats
from strandgate.functions.cells import split_cells
from strandgate.functions.sql import exprs, eval_once, is_in
from strandgate.functions.text import strip_trailing_cr
from strandgate.operators.tabular import clean_rows
from strandgate.operators.tabular.schemas import Schemas
from strandgate.runtime import run_concurrently, materialize, materialize_with_metrics
from strandgate.scaling.joins import Lookup, total_bytes, union_all
from strandgate.sources.filesets import FileSet
from strandgate.sources.long_lines import LongLines

DEFAULT_ERROR_LIMIT = 1000

# An explicit schema name overrides the content type's default schema.
REQUESTED_SCHEMA = "coalesce(schema_name, content_type)"
# A ``skip`` predicate for rows that cannot have a shape error.
HAS_EXPECTED_WIDTH = clean_rows.has_expected_width("text")
DECLARED_FIELD = "get(fields, try_cast(field_number - 1 AS INT)) AS field"

_IS_COMMENT = "startswith(line_text, '#')"
_CELLS = "IF(is_csv, {}, {})".format(
    split_cells("text", ","), split_cells("text", "\t")
)


def _get_table_starts(first_lines: DataFrame) -> DataFrame:
    return first_lines.drop("cells", "lines")


class Tables:
    """The delimited tables in a file set.

    Headers are found in a single pass over the lines and materialized. Every DataFrame includes
    its file's is_csv, is_headerless, is_guides, schema_name and error_limit. Lines read in chunks
    are excluded from ``rows`` and the labels; ``LongRows`` reads them from ``long_lines``.
    """

    def __init__(
        self, files: FileSet, table_schemas: DataFrame | Schemas | None = None
    ):
        files = files.where(is_in("file_format", formats.TABULAR_FORMATS))
        metadata_exprs = (
            "file_format = 'csv' AS is_csv",
            f"{is_in('content_type', formats.HEADERLESS_CONTENT_TYPES)} IS TRUE AS is_headerless",
            f"{is_in('content_type', formats.GUIDE_CONTENT_TYPES)} IS TRUE AS is_guides",
            f"{REQUESTED_SCHEMA} AS schema_name",
            f"IF(max_errors >= 1, max_errors, {DEFAULT_ERROR_LIMIT}) AS error_limit",
        )
        self._file_set = files
        self._in_range = "true"
        self.files = files.files.selectExpr("file_id", *metadata_exprs)
        chunks = files.pieces("file_format AS dialect")
        self.long_lines = (
            None if chunks is None else LongLines(chunks.where("line_start <> '#'"))
        )
        _, (self.schemas, self._known_schemas) = run_concurrently(
            self.files.sparkSession,
            self._find_headers,
            lambda: Schemas.of(table_schemas),
        )

    def _find_headers(self) -> None:
        """Find each file's first non-comment line and build the header metadata lookup."""
        lines = self._file_set.lines().where(f"NOT {_IS_COMMENT}")
        lines = lines.selectExpr("*", "int(NULL) AS cell_count")
        if self.long_lines is not None:
            lines = union_all(lines, self.long_lines.lines)
        first_lines = (
            lines.groupBy("file_id")
            .agg(
                *exprs(
                    "min(line_no) AS first_line_no",
                    f"{strip_trailing_cr('min_by(line_text, line_no)')} AS text",
                    "min_by(cell_count, line_no) AS cell_count",
                    "count(*) AS lines",
                )
            )
            .join(self.files, "file_id")
            .selectExpr("*", f"{_CELLS} AS cells")
            .selectExpr("*", "nvl(cell_count, size(cells)) AS width")
            .drop("text", "cell_count")
        )
        self._first_lines, metrics = materialize_with_metrics(
            first_lines,
            size=total_bytes(_get_table_starts(first_lines)),
            lines="nvl(max(lines), 0)",
        )
        self._starts = Lookup(
            _get_table_starts(self._first_lines), "file_id", size=metrics["size"]
        )
        self._most_lines = metrics["lines"]

    def under_schema(self, schema_name: str) -> "Tables":
        """Return a copy in which every table uses the given schema."""
        result = copy(self)
        # Materialize so the optimizer cannot see the literal and plan a nested loop schema join.
        result.files, result._first_lines = (
            materialize(df.withColumn("schema_name", lit(schema_name)))
            for df in (self.files, self._first_lines)
        )
        result._starts = Lookup(_get_table_starts(result._first_lines), "file_id")
        return result

    def longer_than(self, line_threshold: int) -> "Tables | None":
        """Return a copy with rows only from tables that have more than ``line_threshold`` lines.

        Return None if there are no such tables.
        """
        if self._most_lines <= line_threshold:
            return None
        result = copy(self)
        long_tables = self._first_lines.where(f"lines > {line_threshold}")
        result._starts = self._starts.derived(_get_table_starts(long_tables))
        return result

    def parted_after(self, last_rows: DataFrame) -> tuple["Tables", "Tables"]:
        """Split into two copies: rows up to and including each file's ``last_row``, and the rest."""
        head, tail = copy(self), copy(self)
        starts_with_cutoff = self._starts.table.join(last_rows, "file_id", "left")
        head._starts = Lookup.computed(starts_with_cutoff, "file_id")
        tail._starts = head._starts.where("last_row IS NOT NULL")
        head._in_range, tail._in_range = (
            "(line_no > last_row) IS NOT TRUE",
            "line_no > last_row",
        )
        return head, tail

    @property
    def headers(self) -> DataFrame:
        """The header_row, labels and data_rows count of each file that has a non-comment line."""
        default_labels = "transform(cells, (cell, index) -> concat('field', index + 1))"
        return self._first_lines.selectExpr(
            *self.files.columns,
            "IF(is_headerless, NULL, first_line_no) AS header_row",
            f"IF(is_headerless, {default_labels}, cells) AS labels",
            "IF(is_headerless, lines, lines - 1) AS data_rows",
        )

    @property
    def preambles(self) -> DataFrame:
        """The number of comment_lines before the header, for the files that have any."""
        return (
            self._file_set.lines_with(self._starts)
            .where(f"{_IS_COMMENT} AND line_no < first_line_no")
            .groupBy("file_id")
            .agg(*exprs("count(*) AS comment_lines"))
        )

    @property
    def has_clean_cells(self) -> str:
        """A ``skip`` predicate for rows whose declared cells are all individually valid."""
        return clean_rows.has_clean_cells(
            self._known_schemas, "text", and_no_more=False
        )

    @property
    def is_clean(self) -> str:
        """A ``skip`` predicate for rows that cannot contain or cause any validation error."""
        only_clean_cells = clean_rows.has_clean_cells(
            self._known_schemas, "text", and_no_more=True
        )
        return f"""IF(fields IS NULL, {HAS_EXPECTED_WIDTH},
            width = size(fields) AND NOT has_unique AND {only_clean_cells})"""

    def rows(self, having_field: str | None = None, skip: str = "false") -> DataFrame:
        """Return data rows with row_number, line_text, cells, is_blank, header width and schema.

        ``having_field`` keeps only tables whose schema has a ``field`` matching that predicate.
        Rows whose ``text`` matches the ``skip`` predicate are filtered out before being split.
        """
        lines = self._file_set.lines_with(self._starts).where(f"NOT {_IS_COMMENT}")
        lines = lines.where("is_headerless OR line_no > first_line_no").drop(
            "first_line_no"
        )
        lines = self._file_set.for_all_cores(lines.where(self._in_range))
        if having_field is not None:
            schemas = self.schemas.where(f"exists(fields, field -> {having_field})")
            lines = schemas.join(lines, "file_id, line_no")
        elif self.schemas is not None:
            lines = self.with_fields(lines, "file_id, line_no")
        lines = lines.selectExpr(
            "*", f"{eval_once(strip_trailing_cr('line_text'))} AS text"
        )
        rows = (
            lines.where(f"({skip}) IS NOT TRUE")
            .withColumnRenamed("line_no", "row_number")
            .selectExpr("*", f"{_CELLS} AS cells")
            .selectExpr("*", "array_max(cells) = '' AS is_blank")
        )
        if self.long_lines is None:
            return rows
        # Cap the width so a very wide header yields no more missing cells than can be reported.
        max_width = "bigint(greatest(size(cells), array_size(fields))) + error_limit"
        return rows.withColumn(
            "width", expr(f"int(least(width, {max_width}, {2**31 - 1}))")
        )

    def with_starts(self, df: DataFrame, distribute_by: str) -> DataFrame:
        """Add each file's settings, its first_line_no and the ``width`` of that line."""
        return self._starts.join(df, distribute_by)

    def with_fields(self, df: DataFrame, distribute_by: str = "file_id") -> DataFrame:
        """Add ``fields`` and ``missing_values`` from each file's schema, or null if it has none."""
        if self.schemas is None:
            raise ValueError("these tables were opened without table_schemas")
        return self.schemas.join(df, distribute_by, "left")


def explode_cells(rows: DataFrame, first: str, last: str) -> DataFrame:
    """Explode rows into one row per position in ``first``..``last``, adding field_number and cell.

    The cell is null if the row is too short. A blank row yields a single row with both set to null.
    If the rows include their schema, the declared ``field`` for each position is added as well.
    """
    positions = f"""CASE WHEN is_blank THEN array(int(NULL))
        WHEN {first} <= {last} THEN sequence({first}, {last}) END"""
    columns = ["get(cells, field_number - 1) AS cell"]
    if "fields" in rows.columns:
        columns.append(DECLARED_FIELD)
    return rows.selectExpr("*", f"explode({positions}) AS field_number").selectExpr(
        "*", *columns
    )
