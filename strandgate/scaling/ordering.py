"""Order-dependent operators that scale to files of any length.

A window partitioned by file would process each file in a single task. These operators split each
file into blocks of consecutive positions, process the blocks in parallel, and pass only one
or two rows per block through a file-level window.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from strandgate.functions.sql import exprs
from strandgate.runtime import get_block_rows, materialize
from strandgate.scaling.joins import Lookup


def _with_block_index(df: DataFrame, position: str) -> DataFrame:
    return df.selectExpr(
        "*", f"({position}) DIV {get_block_rows(df.sparkSession)} AS _block"
    )


def _with_block_offsets(
    blocks: DataFrame, key: str, measures: Mapping[str, str]
) -> DataFrame:
    """Add ``_before_<name>``: the sum of each measure over the key's preceding blocks."""
    window = f"PARTITION BY {key} ORDER BY _block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    block_sums = blocks.groupBy(key, "_block").agg(
        *exprs(*(f"sum({measure}) AS {name}" for name, measure in measures.items()))
    )
    offsets = (
        f"coalesce(sum({name}) OVER ({window}), 0) AS _before_{name}"
        for name in measures
    )
    return blocks.join(block_sums.selectExpr(key, "_block", *offsets), [key, "_block"])


def with_running_totals(
    df: DataFrame, key: str, position: str, measures: Mapping[str, str]
) -> DataFrame:
    """Add a per-key running total of each named measure, including the current row."""
    block_window = (
        f"PARTITION BY {key}, _block ORDER BY {position} ROWS UNBOUNDED PRECEDING"
    )
    totals = (
        f"_before_{name} + sum({measure}) OVER ({block_window}) AS {name}"
        for name, measure in measures.items()
    )
    blocks = _with_block_offsets(_with_block_index(df, position), key, measures)
    return blocks.selectExpr(*df.columns, *totals)


def take_first_rows_per_key(
    df: DataFrame, key: str, position: str, tiebreakers: Sequence[str], limit: str
) -> DataFrame:
    """Return each key's first rows, up to its ``limit`` column, numbered from 1 in ``seq``.

    Blocks that start beyond the limit are never sorted.
    """
    block_window = (
        f"PARTITION BY {key}, _block ORDER BY {', '.join([position, *tiebreakers])}"
    )
    return (
        _with_block_offsets(
            materialize(_with_block_index(df, position)), key, {"seq": "1"}
        )
        .where(f"_before_seq < {limit}")
        .selectExpr(
            *df.columns, f"_before_seq + row_number() OVER ({block_window}) AS seq"
        )
        .where(f"seq <= {limit}")
    )


def compare_with_previous(
    df: DataFrame, key: str, position: str, value: str, keep: str
) -> DataFrame:
    """Add the preceding row's ``value`` as ``previous`` and filter by the ``keep`` predicate.

    The input is read and shuffled once. Only the first and last row of each block are then
    compared across block boundaries.
    """
    block_window = f"PARTITION BY {key}, _block ORDER BY {position}"
    boundary_window = (
        f"PARTITION BY {key}, IF(_at_edge, NULL, _block) ORDER BY {position}"
    )
    return (
        _with_block_index(df, position)
        .selectExpr(
            "*",
            f"lag({value}) OVER ({block_window}) AS previous",
            f"""lag({position}) OVER ({block_window}) IS NULL
                OR lead({position}) OVER ({block_window}) IS NULL AS _at_edge""",
        )
        .where(f"_at_edge OR ({keep})")
        .selectExpr(
            *df.columns,
            f"coalesce(previous, lag({value}) OVER ({boundary_window})) AS previous",
        )
        .where(keep)
    )


def find_duplicate_rows(df: DataFrame, keys: Sequence[str], position: str) -> DataFrame:
    """Return rows that duplicate an earlier row's keys, with its position as ``first_position``."""
    duplicates = (
        df.groupBy(*keys)
        .agg(*exprs(f"min({position}) AS first_position", "count(*) AS copies"))
        .where("copies > 1")
        .drop("copies")
    )
    return (
        Lookup.computed(duplicates, *keys)
        .join(df, position)
        .where(f"{position} > first_position")
    )
