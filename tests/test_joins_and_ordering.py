import random
from collections import Counter
from itertools import accumulate
from unittest.mock import patch

import pyarrow as pa
import pytest

from strandgate.runtime import (
    BLOCK_ROWS_SETTING,
    BROADCAST_BYTES_SETTING,
    scratch_table,
)
from strandgate.scaling.graph import connected_components, find_nearest_goals
from strandgate.scaling.joins import Lookup, measure_table_bytes, salted_join
from strandgate.scaling.ordering import (
    compare_with_previous,
    take_first_rows_per_key,
    find_duplicate_rows,
    with_running_totals,
)
from tests.support import assert_same_rows, to_row_multiset, settings


def table(spark, column_names, records):
    return spark.createDataFrame(
        pa.table(dict(zip(column_names.split(), zip(*records))))
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return spark.range(30_000).selectExpr("id", key_expr)


@pytest.fixture
def names(spark):
    return spark.range(0, 30_000, 2).selectExpr("id AS key", "string(id) AS name")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_equals_plain_join(skewed, names, as_if_huge, how):
    assert to_row_multiset(
        salted_join(skewed, names, ["key"], "id", how)
    ) == to_row_multiset(skewed.join(names, "key", how))


def test_hot_and_null_keys_are_spread_across_all_partitions(
    spark, skewed, names, as_if_huge
):
    with settings(
        spark, {"spark.sql.adaptive.enabled": "false", BLOCK_ROWS_SETTING: "50"}
    ):
        joined = Lookup(names, "key").join(skewed, "id", "left")
        rows_per_partition = to_row_multiset(joined.selectExpr("spark_partition_id()"))
    assert len(rows_per_partition) == 8
    assert max(rows_per_partition.values()) < 1.3 * 30_000 / 8


def test_lookup_broadcasts_only_when_measured_size_is_within_threshold(spark):
    wide_df = spark.range(10).selectExpr(
        "id", "repeat('x', 1000) AS text", "array(text) AS texts"
    )
    assert 20_000 < measure_table_bytes(wide_df) < 22_000
    assert Lookup(wide_df, "id").is_small
    with settings(spark, {BROADCAST_BYTES_SETTING: "20000"}):
        assert not Lookup(wide_df, "id").is_small
        assert Lookup(wide_df.select("id"), "id").is_small


@pytest.fixture
def values():
    """Return (position, value) pairs for two files, with position gaps that can exceed a block."""
    rng = random.Random(3)
    return {
        key: [
            (position, rng.randrange(6))
            for position in sorted(rng.sample(range(1, 300), size))
        ]
        for key, size in ((1, 200), (2, 15))
    }


@pytest.fixture
def rows(spark, values, as_if_huge):
    records = [
        (key, *pair) for key, pairs in values.items() for pair in reversed(pairs)
    ]
    return table(spark, "key at value", records)


def test_running_totals_accumulate_across_blocks(rows, values):
    expected = [
        (key, *pair, total)
        for key, pairs in values.items()
        for pair, total in zip(pairs, accumulate(value for _, value in pairs))
    ]
    assert_same_rows(
        with_running_totals(rows, "key", "at", {"total": "value"}), expected
    )


def test_take_first_rows_applies_per_key_limit(rows, values):
    first_rows = take_first_rows_per_key(
        rows.selectExpr("*", "key * 17 AS most"), "key", "at", [], "most"
    )
    expected = [
        (key, position, seq)
        for key, pairs in values.items()
        for seq, (position, _) in enumerate(pairs[: key * 17], 1)
    ]
    assert_same_rows(first_rows.select("key", "at", "seq"), expected)


def test_previous_row_is_found_across_blocks_and_gaps(rows, values):
    expected = [
        (key, *current, previous[1])
        for key, pairs in values.items()
        for previous, current in zip(pairs, pairs[1:])
        if current[1] < previous[1]
    ]
    assert_same_rows(
        compare_with_previous(rows, "key", "at", "value", "value < previous"), expected
    )


def test_duplicate_rows_reference_first_occurrence(rows, values):
    first_positions = {}
    expected = [
        (key, value, position, first_positions[key, value])
        for key, pairs in values.items()
        for position, value in pairs
        if first_positions.setdefault((key, value), position) != position
    ]
    assert_same_rows(find_duplicate_rows(rows, ["key", "value"], "at"), expected)


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = [(n, n + 1) for n in range(9000)]
    star = [(10_000, 10_000 + n) for n in range(1, 300)]
    cycle = [(20_000 + n, 20_000 + (n + 1) % 5) for n in range(5)] * 2
    actual = connected_components(
        table(spark, "node other", chain + star + cycle)
    ).collect()
    assert Counter(row.node for row in actual).most_common(1)[0][1] == 1
    assert sorted(Counter(row.component for row in actual).values()) == [5, 300, 9001]
    assert all(row.node // 10_000 == row.component // 10_000 for row in actual)


def test_nearest_goal_handles_long_chains_and_cycles(spark):
    chain = [(n + 1, n) for n in range(300)]
    cycle_without_goal = [(1000, 1001), (1001, 1002), (1002, 1000)]
    branches = [
        (2000, 300),
        (2000, 7),
        (2000, 2000),
        (2001, 0),
        (2001, -1),
        (2002, 1000),
        (2002, 2001),
    ]
    goals = table(spark, "node goal", [(0, "b"), (-1, "a")])
    actual = find_nearest_goals(
        table(spark, "node target", chain + cycle_without_goal + branches), goals
    )
    expected_off_chain = [(-1, 0, "a"), (2000, 8, "b"), (2001, 1, "a"), (2002, 2, "a")]
    assert_same_rows(actual, [(n, n, "b") for n in range(301)] + expected_off_chain)


def test_nearest_goal_converges_in_few_passes_on_layered_graph(spark):
    edges = [(n, (n // 2 - 1) * 2 + offset) for n in range(2, 60) for offset in (0, 1)]
    goals = table(spark, "node goal", [(0, "b"), (1, "a")])
    with patch(
        "strandgate.scaling.graph.scratch_table", wraps=scratch_table
    ) as scratch_table_spy:
        actual = find_nearest_goals(table(spark, "node target", edges), goals)
    assert_same_rows(actual.where("node > 1"), [(n, n // 2, "a") for n in range(2, 60)])
    assert scratch_table_spy.call_count <= 6


def test_nearest_goal_handles_low_and_high_out_degree_nodes(spark):
    rng = random.Random(0)
    edges = [
        (node, rng.randint(node - 25, node + 5))
        for node in range(4, 200)
        for _ in range(rng.choice([1, 2, 4, 5, 9]))
    ]
    nearest = {node: (0, f"goal {node}") for node in range(4)}
    goals = table(
        spark, "node goal", [(node, goal) for node, (_, goal) in nearest.items()]
    )
    for node, target in edges * 200:
        if target in nearest:
            route = nearest[target][0] + 1, nearest[target][1]
            nearest[node] = min(nearest.get(node, route), route)
    actual = find_nearest_goals(table(spark, "node target", edges), goals)
    assert len(nearest) > 100
    assert_same_rows(actual, [(node, *route) for node, route in nearest.items()])
