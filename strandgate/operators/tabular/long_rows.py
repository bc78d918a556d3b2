"""Headers and data rows from long lines that are read in chunks, as one row per cell.

A line may contain billions of cells. Positions that could only produce errors beyond the table's
error limit are dropped.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame

from strandgate.functions.cells import TRUE_VALUES
from strandgate.functions.sql import array_of, exprs, is_in
from strandgate.operators.tabular.tables import DECLARED_FIELD, Tables
from strandgate.runtime import scratch_table
from strandgate.scaling.joins import Lookup, union_all
from strandgate.sources.long_lines import CELL_KEY, LINE_KEY, assemble_cells

_CELL_COLUMNS_SQL = ", ".join(CELL_KEY)
_POSITION_BATCH_SIZE = 1 << 16


class LongRows:
    """The long lines of ``tables``. Fields named in ``full_text_fields`` retain their full text."""

    def __init__(
        self,
        tables: Tables,
        full_text_fields: Collection[str],
        allow_extra_columns: bool,
    ):
        self._tables = tables
        self._allow_extra_columns = allow_extra_columns
        self._is_read = f"array_contains({array_of(full_text_fields)}, field.name)"
        max_position = "greatest(bigint(width) + error_limit, array_size(fields))"
        fragments = self._in_context(tables.long_lines.fragments()).where(
            f"is_header OR NOT is_blank AND field_number <= {max_position}"
        )
        needs_full_text = (
            f"NOT is_header AND (field.pattern IS NOT NULL OR {self._is_read})"
        )
        cells, self._items = assemble_cells(fragments, needs_full_text)
        self._cells = scratch_table(cells)

    @property
    def labels(self) -> DataFrame:
        """Header positions with a label or declared field, in the format ``structure`` expects."""
        short_headers = self._lines().where("is_header AND cell_count < size(fields)")
        missing_labels = _explode_positions(
            short_headers, "cell_count + 1", "size(fields)"
        )
        return (
            self._in_context(union_all(self._cells, missing_labels))
            .where("is_header")
            .selectExpr(
                "file_id",
                "error_limit",
                "fields IS NOT NULL AS has_schema",
                "field_number",
                "nvl(vast.identity, cell) AS label",
                "field.name AS field_name",
            )
        )

    @property
    def cells(self) -> DataFrame:
        """Data row positions that a rule may apply to, in the ``explode_cells`` output format."""
        rows = self._lines().where("NOT is_header")
        max_position = (
            "greatest(least(width, cell_count + error_limit), array_size(fields))"
        )
        missing_cells = _explode_positions(
            rows.where("NOT is_blank"), "cell_count + 1", max_position
        )
        blank_rows = rows.where("is_blank").select(*LINE_KEY, "cell_count", "is_blank")
        cells = self._in_context(
            union_all(self._cells, missing_cells, blank_rows)
        ).where("NOT is_header")
        targeting_cells = self._in_context(self._cells).where(
            f"""is_guides AND field_number <= width AND {is_in('cell', TRUE_VALUES)}
                AND field_number = array_position(field_names, 'targeting')"""
        )
        targeting_lookup = Lookup.computed(
            targeting_cells.selectExpr(*LINE_KEY, "true AS is_targeting"), *LINE_KEY
        )
        return targeting_lookup.join(
            cells, _CELL_COLUMNS_SQL, "left"
        ).withColumnRenamed("line_no", "row_number")

    @property
    def items(self) -> DataFrame:
        """Oversized JSON arrays from data rows, split into smaller arrays."""
        return self._items.withColumnRenamed("line_no", "row_number")

    @property
    def rows(self) -> DataFrame:
        """Data rows with ``cells`` populated only for the full-text fields.

        ``unheld`` lists the full-text fields whose text is too large to store in a single value.
        """
        grouped_cells = (
            self._in_context(self._cells).where(self._is_read).groupBy(*LINE_KEY)
        )
        cells_by_line = grouped_cells.agg(
            *exprs(
                "map_from_entries(collect_list(struct(field_number, cell))) AS by_number",
                "collect_list(field.name) FILTER (WHERE vast IS NOT NULL) AS unheld",
            )
        )
        return (
            self._lines()
            .where("NOT is_header AND fields IS NOT NULL")
            .join(cells_by_line, list(LINE_KEY), "left")
            .selectExpr(
                "*", "transform(fields, (_, index) -> by_number[index + 1L]) AS cells"
            )
            .withColumnRenamed("line_no", "row_number")
        )

    def _lines(self) -> DataFrame:
        lines = self._tables.long_lines.lines.selectExpr("*", "1L AS field_number")
        return self._in_context(lines).drop("field_number", "field")

    def _in_context(self, cells: DataFrame) -> DataFrame:
        """Add table metadata, the declared field and an ``is_header`` flag to each cell."""
        enriched = self._tables.with_fields(
            self._tables.with_starts(cells, _CELL_COLUMNS_SQL), _CELL_COLUMNS_SQL
        )
        if not self._allow_extra_columns:
            enriched = enriched.withColumn(
                "width", *exprs("least(width, array_size(fields))")
            )
        is_header = "NOT is_headerless AND line_no = first_line_no AS is_header"
        return enriched.selectExpr("*", DECLARED_FIELD, is_header)


def _explode_positions(lines: DataFrame, first: str, last: str) -> DataFrame:
    """Return one row per line and field_number from ``first`` to ``last``, with no cell value."""
    batch_positions = (
        f"sequence(start, least(start + {_POSITION_BATCH_SIZE - 1}, {last}))"
    )
    return (
        lines.where(f"{first} <= {last}")
        .selectExpr(
            "*", f"explode(sequence({first}, {last}, {_POSITION_BATCH_SIZE})) AS start"
        )
        .selectExpr(
            *LINE_KEY,
            "cell_count",
            "is_blank",
            f"explode({batch_positions}) AS field_number",
        )
    )
