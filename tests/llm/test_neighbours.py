import math

import numpy as np
import pytest

from strandgate.llm import neighbours, queries
from strandgate.llm.kmeans_tree import KMeansTree
from strandgate.llm.vectors import l2_normalise
from tests.llm.corpus import read_rows


def vectors(spark, rows):
    df = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    return df.selectExpr(
        "*", *(f"'own' AS {name}" for name in ("leaf", "score", "rank"))
    )


def rank_by_brute_force(rows, query_id):
    query = dict(rows)[query_id]
    scores = {
        vec_id: math.sumprod(query, vector) / math.hypot(*query) / math.hypot(*vector)
        for vec_id, vector in rows
        if vec_id != query_id
    }
    return dict(sorted(scores.items(), key=lambda entry: (-entry[1], entry[0])))


def test_traversal_visits_each_leaf_once_starting_with_query_leaf():
    points = l2_normalise(np.random.default_rng(0).standard_normal((300, 8)))
    tree = KMeansTree.fit(np.vstack([points, points[:1].repeat(100, axis=0)]), 4, 10)
    leaves = [node for node, children in enumerate(tree.children) if not children]
    for point, query_leaf in zip(points, tree.leaves_of(points)):
        order = list(tree.best_bins_first(point))
        assert order[0] == query_leaf and sorted(order) == leaves


def test_recall_and_exact_scores(spark, data_dir):
    rows = read_rows(data_dir / "sf0.1", "embeddings", "vec_id", "embedding")
    actual = (
        queries.nearest_vectors(spark, data_dir / "sf0.1")
        .orderBy("query_id", "rank")
        .collect()
    )
    hits = []
    for query_id in [vec_id for vec_id, _ in rows if vec_id % 50 == 0]:
        exact_scores = rank_by_brute_force(rows, query_id)
        query_rows = [row for row in actual if row.query_id == query_id]
        assert [row.rank for row in query_rows] == [1, 2, 3, 4, 5]
        expected_scores = sorted(
            (exact_scores[row.vec_id] for row in query_rows), reverse=True
        )
        assert [row.score for row in query_rows] == pytest.approx(
            expected_scores, abs=1e-14
        )
        hits += [row.vec_id in list(exact_scores)[:5] for row in query_rows]
    assert (
        np.mean(hits) == pytest.approx(actual[0].calibrated_recall)
        and np.mean(hits) >= 0.95
    )


def test_calibration_generalises_to_unseen_queries_and_skips_most_leaves(spark):
    rng = np.random.default_rng(1)
    points = rng.standard_normal((30, 12)).repeat(50, axis=0) + rng.normal(
        0, 0.3, (1500, 12)
    )
    rows = list(enumerate(points.tolist()))
    df = vectors(spark, rows)
    index = neighbours.VectorIndex(df, branching=4, leaf_rows=16)
    num_probes, _ = index.calibrate(df.where("vec_id % 5 = 0"), 5, 0.96)
    actual = index.search(df.where("vec_id % 15 = 1"), 5, num_probes).collect()
    expected = {n: list(rank_by_brute_force(rows, n))[:5] for n in range(1, 1500, 15)}
    assert (
        num_probes < 30
        and sum(row.vec_id in expected[row.query_id] for row in actual) >= 0.9 * 500
    )


def test_handles_ties_oversized_leaves_and_invalid_rows(spark, as_if_huge):
    points = (
        np.random.default_rng(2).standard_normal((20, 3)).tolist()
        + [[1.0, 2.0, 3.0]] * 20
    )
    valid = list(enumerate(points))
    invalid = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 3.0],
        [1.0, 2.0, math.nan],
        [math.inf] * 3,
        [1.0],
    ]
    df = vectors(
        spark, [*valid, *valid[18:22], *enumerate(invalid, -7), (None, points[-1])]
    )
    actual = neighbours.nearest_neighbours(df, df, 5, target_recall=1.0).collect()
    assert sorted(row[:3] for row in actual) == [
        (query_id, rank, vec_id)
        for query_id, _ in valid
        for rank, vec_id in enumerate(list(rank_by_brute_force(valid, query_id))[:5], 1)
    ]


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_candidates_than_requested(spark, count):
    df = vectors(spark, [(n, [1e200, 1e199 * n]) for n in range(count)])
    assert neighbours.nearest_neighbours(df, df).count() == count * max(count - 1, 0)


def test_returns_neighbours_for_outlier_among_duplicates_and_mixed_dimensions(spark):
    rng = np.random.default_rng(3)
    duplicates = rng.standard_normal((8, 16)).repeat(100, axis=0)
    outlier = -duplicates.sum(axis=0)
    low_dim_vectors = rng.standard_normal((7, 3))
    rows = list(
        enumerate(
            vector.tolist() for vector in (outlier, *duplicates, *low_dim_vectors)
        )
    )
    rows += [(900, [1.0] * 40), (901, [0.0] * 39 + [1.0])]
    df = vectors(spark, rows)
    counts = neighbours.nearest_neighbours(df, df).groupBy("query_id").count().collect()
    assert dict(counts) == {vec_id: 5 if vec_id < 900 else 1 for vec_id, _ in rows}


def test_leaves_stay_small_in_a_table_far_larger_than_the_sample(spark):
    rng = np.random.default_rng(4)
    points = rng.standard_normal((60, 8)).repeat(200, axis=0) + rng.normal(
        0, 0.3, (12000, 8)
    )
    df = vectors(spark, list(enumerate(points.tolist())))
    index = neighbours.VectorIndex(df, branching=4, leaf_rows=8, sample_values=8 * 200)
    sizes = [row["count"] for row in index.leaf_sizes().collect()]
    assert sum(sizes) == len(points) and max(sizes) <= 4 * 8

    num_probes, _ = index.calibrate(df.where("vec_id % 100 = 0"), 5, 0.96)
    query_df = df.where("vec_id % 100 = 1")
    cosines = l2_normalise(points[1::100]) @ l2_normalise(points).T
    nearest = np.argsort(-cosines)[:, 1:6].tolist()
    expected = {
        (100 * n + 1, vec_id) for n, ids in enumerate(nearest) for vec_id in ids
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in index.search(query_df, 5, num_probes).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )
    assert num_probes < len(sizes) / 20


def test_index_deduplicates_vectors_and_stops_splitting_on_identical_directions(spark):
    rows = [(n, [1.0, 2.0]) for n in range(600)]
    rows += [(1000 + n, [-(2.0**n), 0.0]) for n in range(300)]
    df = vectors(spark, rows)
    index = neighbours.VectorIndex(df)
    assert sorted(row["count"] for row in index.leaf_sizes().collect()) == [1, 300]
    actual = index.search(df.where("vec_id IN (2, 599, 1001)"), 3, 1).orderBy(
        "query_id", "rank"
    )
    assert [row.vec_id for row in actual.collect()] == [
        0,
        1,
        3,
        0,
        1,
        2,
        1000,
        1002,
        1003,
    ]
