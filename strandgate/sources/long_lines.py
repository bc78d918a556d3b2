"""Parse cells from lines that are too long for a single value and are stored in chunks.

Cell boundaries in a chunk depend on the parser state left by earlier chunks, such as an open quote.
Each chunk is therefore reduced to a transition table that maps every possible start state to an end
state. Chaining these tables gives each chunk its actual start state, so the chunks can be split in
parallel. Windows over a line only ever process summaries, one per chunk.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strandgate.functions.cells import split_cells
from strandgate.functions.sql import (
    array_of,
    case_when,
    exprs,
    let,
    literal,
    matches,
    eval_once,
)
from strandgate.runtime import get_max_value_bytes, get_chunk_characters, scratch_table
from strandgate.scaling.joins import Lookup, union_all
from strandgate.sources.objects import batch_by_size
from strandgate.sources.vast_values import (
    MIN_OVERSIZED_LENGTH,
    OVERSIZED_VALUE_SCHEMA,
    summarize_oversized_value,
)

LINE_KEY = ("file_id", "line_no")
CELL_KEY = (*LINE_KEY, "field_number")
_CHUNK_KEY = (*LINE_KEY, "chars_before")
_LINE_COLUMNS = ("cell_count", "is_blank")

# Parser states: before a cell, in an unquoted cell, inside quotes, or just after a quote that may
# be doubled. Each prefix puts the parser in that state and, unless empty, adds one character to the
# first cell.
_STATE_PREFIXES = ("", "x", '"x', '"x"')
_QUOTED_PATTERN = '"(?:[^"]++|"")*+'

# Split expression per dialect: commas or tabs with quoting, plain tabs, or runs of spaces and tabs.
_SPLIT_EXPRS = {
    "csv": split_cells("led", ","),
    "tsv": split_cells("led", "\t"),
    "tabs": r"split(led, '\t')",
    "blanks": r"split(trim(LEADING ' \t' FROM led), '[ \t]++')",
}


def _quote_state_expr(delimiter: str) -> str:
    complete_cells_pattern = (
        f'^(?:(?:{_QUOTED_PATTERN}"|(?!"))[^{delimiter}]*+{delimiter})*+'
    )
    state_expr = f"""CASE WHEN open = '' THEN 0 WHEN {matches('open', _QUOTED_PATTERN)} THEN 2
        WHEN {matches('open', _QUOTED_PATTERN + '"')} THEN 3 ELSE 1 END"""
    return let(
        "open",
        f"regexp_replace(led, {literal(complete_cells_pattern)}, '')",
        state_expr,
    )


_NEXT_STATE_EXPRS = {
    "csv": _quote_state_expr(","),
    "tsv": _quote_state_expr("\t"),
    "tabs": "0",
    "blanks": r"IF(led = '' OR endswith(led, ' ') OR endswith(led, '\t'), 0, 1)",
}


class LongLines:
    """Chunked lines (file_id, line_no, chars_before, text), split into cells by ``dialect``.

    The dialect is 'csv', 'tsv', 'tabs' or 'blanks'.
    """

    def __init__(self, chunks_df: DataFrame):
        prefixed_text_expr = f"concat({array_of(_STATE_PREFIXES)}[state], text)"
        strip_prefix_expr = "transform(parts, (part, i) -> IF(i = 0 AND state > 0, substring(part, 2), part))"
        self._parts = scratch_table(
            _compute_start_states(chunks_df)
            .join(chunks_df, "chars_before")
            .selectExpr("*", f"{eval_once(prefixed_text_expr)} AS led")
            .selectExpr(
                "*", f"{eval_once(case_when('dialect', _SPLIT_EXPRS))} AS parts"
            )
            .selectExpr(*_CHUNK_KEY, "ends_in_blanks", f"{strip_prefix_expr} AS parts")
        )
        self._places = _compute_chunk_offsets(self._parts)

    @property
    def lines(self) -> DataFrame:
        """One row per line, with its cell_count and ``is_blank`` (true if all cells are empty)."""
        return self._places.table.where("chars_before = 0").select(
            *LINE_KEY, *_LINE_COLUMNS
        )

    def fragments(self, max_fields: int | None = None) -> DataFrame:
        """Return one ``fragment`` per cell in each chunk, with its line metadata.

        A fragment starts at ``offset`` in a cell of ``length`` characters and ``size`` bytes.
        """
        last_field_expr = (
            "cell_count" if max_fields is None else f"least(cell_count, {max_fields})"
        )
        span_expr = """CASE index WHEN 0 THEN first_span WHEN last_index THEN last_span
            ELSE struct(0L AS offset, bigint(length(fragment)) AS length,
                bigint(octet_length(fragment)) AS size) END"""
        return (
            self._places.join(self._parts, "chars_before")
            .where(f"cells_before < {last_field_expr}")
            .selectExpr("*", "posexplode(parts) AS (index, fragment)")
            .selectExpr(
                "*", "cells_before + index + 1 AS field_number", f"{span_expr} AS span"
            )
            .where(f"field_number <= {last_field_expr}")
            .where(
                "fragment <> '' OR span.length = 0 AND (index > 0 OR chars_before = 0)"
            )
            .select(*CELL_KEY, *_LINE_COLUMNS, "fragment", "span.*")
        )

    def heads(self, max_fields: int) -> DataFrame:
        """Return cell_count and up to ``max_fields`` leading ``cells`` for each line with cells."""
        cells_by_line = assemble_cells(self.fragments(max_fields)).cells.groupBy(
            *LINE_KEY, "cell_count"
        )
        sorted_cells_expr = (
            "sort_array(collect_list(struct(field_number, cell))).cell AS cells"
        )
        return cells_by_line.agg(*exprs(sorted_cells_expr))


class Cells(NamedTuple):
    """Cells parsed from long lines, each with its line metadata.

    A ``cell`` longer than a chunk is replaced by a short placeholder of the same type and value,
    and ``vast`` holds its original length, item count and fingerprint. ``items`` holds oversized
    JSON arrays split into smaller arrays, each a ``cell`` with its ``items_before`` offset.
    """

    cells: DataFrame
    items: DataFrame


def assemble_cells(
    fragments_df: DataFrame, keep_text_condition: str = "false"
) -> Cells:
    """Reassemble cells from their fragments, replacing oversized cells with placeholders.

    A cell matching ``keep_text_condition`` keeps its full text if it fits in one value. Every other
    oversized cell is streamed in order through one task in constant memory, like its file for MD5.
    """
    spark = fragments_df.sparkSession
    group_cols = (*CELL_KEY, *_LINE_COLUMNS)
    is_oversized = f"""length > {max(get_chunk_characters(spark), MIN_OVERSIZED_LENGTH)}
        AND (({keep_text_condition}) AND size <= {get_max_value_bytes(spark)}) IS NOT TRUE"""
    regular_df = fragments_df.where(f"NOT ({is_oversized})")
    unsplit_df = regular_df.where("octet_length(fragment) = size").selectExpr(
        *group_cols, "fragment AS cell"
    )
    concat_expr = "array_join(sort_array(collect_list(struct(offset, fragment))).fragment, '') AS cell"
    reassembled_df = (
        regular_df.where("octet_length(fragment) < size")
        .groupBy(*group_cols)
        .agg(*exprs(concat_expr))
    )
    sorted_df = (
        fragments_df.where(is_oversized)
        .repartition(*CELL_KEY)
        .sortWithinPartitions(*CELL_KEY, "offset")
    )
    summaries_df = scratch_table(
        _summarize_oversized_cells(sorted_df.select(*group_cols, "fragment"))
    )
    placeholders_df = summaries_df.where("vast IS NOT NULL").drop("items_before")
    items_df = summaries_df.where("vast IS NULL").select(
        *CELL_KEY, "items_before", "cell"
    )
    return Cells(union_all(unsplit_df, reassembled_df, placeholders_df), items_df)


def _summarize_oversized_cells(fragments_df: DataFrame) -> DataFrame:
    key_schema = fragments_df.drop("fragment").schema
    summary_schema = StructType.fromDDL(
        f"cell STRING, vast {OVERSIZED_VALUE_SCHEMA}, items_before BIGINT"
    )
    output_schema = StructType(key_schema.fields + summary_schema.fields)
    arrow_schema = to_arrow_schema(output_schema)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        results = (
            dict(zip(key_schema.names, cell_key)) | result
            for cell_key, cell_rows in groupby(rows, itemgetter(*key_schema.names))
            for result in summarize_oversized_value(
                map(itemgetter("fragment"), cell_rows)
            )
        )
        return (
            pa.RecordBatch.from_pylist(batch_rows, arrow_schema)
            for batch_rows in batch_by_size(results)
        )

    return fragments_df.mapInArrow(summarize_partition, output_schema)


def _compute_start_states(chunks_df: DataFrame) -> Lookup:
    """Compute the parser ``state`` at the start of each chunk.

    ``ends_in_blanks`` flags lines with trailing whitespace that does not delimit another cell.
    """
    end_state_expr = let(
        "led", "concat(lead_in, text)", case_when("dialect", _NEXT_STATE_EXPRS)
    )
    transition_expr = f"struct(chars_before, transform({array_of(_STATE_PREFIXES)}, lead_in -> {end_state_expr}) AS after)"
    next_state_expr = "binary(string(step.after[int(string(substring(so_far, -1)))]))"
    states_expr = f"aggregate(steps, binary('0'), (so_far, step) -> concat(so_far, {next_state_expr}))"
    states_df = (
        chunks_df.selectExpr(*LINE_KEY, "dialect", f"{transition_expr} AS step")
        .groupBy(*LINE_KEY, "dialect")
        .agg(*exprs("sort_array(collect_list(step)) AS steps"))
        .selectExpr("*", f"{eval_once(states_expr)} AS states")
        .selectExpr("*", "posexplode(steps.chars_before) AS (number, chars_before)")
        .selectExpr(
            *_CHUNK_KEY,
            "int(string(substring(states, number + 1, 1))) AS state",
            "dialect = 'blanks' AND substring(states, -1) = binary('0') AS ends_in_blanks",
        )
    )
    return Lookup.computed(states_df, *_CHUNK_KEY)


def _compute_chunk_offsets(split_chunks_df: DataFrame) -> Lookup:
    """Compute each chunk's ``cells_before`` and its first and last fragments' in-cell spans."""
    line_partition = f"PARTITION BY {', '.join(LINE_KEY)}"
    order_by = "ORDER BY chars_before"
    cell_partition = f"{line_partition}, cells_before + index"
    boundary_structs = ", ".join(
        f"""struct({index} AS index, length(parts[{index}]) AS length,
            octet_length(parts[{index}]) AS size)"""
        for index in ("0", "size(parts) - 1")
    )
    span_expr = f"""struct(sum(length) OVER ({cell_partition} {order_by}) - length AS offset,
        sum(length) OVER ({cell_partition}) AS length, sum(size) OVER ({cell_partition}) AS size)"""
    offsets_df = (
        split_chunks_df.selectExpr(
            *_CHUNK_KEY,
            "ends_in_blanks",
            "size(parts) - 1 AS last_index",
            "array_max(parts) = '' AS is_empty",
            f"array_distinct(array({boundary_structs})) AS edges",
        )
        .selectExpr(
            "*",
            f"sum(last_index) OVER ({line_partition} {order_by}) - last_index AS cells_before",
            f"sum(last_index) OVER ({line_partition}) + IF(ends_in_blanks, 0, 1) AS cell_count",
            f"every(is_empty) OVER ({line_partition}) AS is_blank",
        )
        .selectExpr("*", "inline(edges)")
        .selectExpr("*", f"{span_expr} AS span")
        .groupBy(*_CHUNK_KEY, *_LINE_COLUMNS, "cells_before", "last_index")
        .agg(
            *exprs(
                "min_by(span, index) AS first_span", "max_by(span, index) AS last_span"
            )
        )
    )
    return Lookup.computed(offsets_df, *_CHUNK_KEY)
