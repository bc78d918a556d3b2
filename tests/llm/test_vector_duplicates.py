import math

import numpy as np
import pyarrow as pa
import pytest

from strandgate.llm import queries, vector_duplicates
from strandgate.llm.vector_duplicates import near_duplicate_vectors
from tests.llm.corpus import read_rows, write_table
from tests.support import assert_same_rows


def vectors(spark, rows):
    df = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    return df.selectExpr(
        "*", *(f"'own' AS {name}" for name in ("node", "digest", "kept"))
    )


def group_by_brute_force(rows, min_cosine=0.95):
    def is_valid(vector):
        return (
            vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        )

    valid_vectors = [
        (n, vector) for n, (_, vector) in enumerate(rows) if is_valid(vector)
    ]
    adjacency = {n: [] for n in range(len(rows))}
    for n, u in valid_vectors:
        for m, v in valid_vectors:
            if n != m and len(u) == len(v):
                if math.sumprod(u, v) / (math.hypot(*u) * math.hypot(*v)) >= min_cosine:
                    adjacency[n].append(m)
    component_ids = {}
    for n in sorted(adjacency, key=lambda n: (rows[n][0] is None, rows[n][0] or 0)):
        stack = [n]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = rows[n][0]
                stack += adjacency[node]
    return [
        (
            vec_id,
            len(adjacency[n]),
            component_ids[n],
            vec_id is not None and vec_id == component_ids[n],
        )
        for n, (vec_id, _) in enumerate(rows)
    ]


def make_clustered_vectors(seed, num_clusters, cluster_size, noise_std, width=12):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((num_clusters, width)).repeat(cluster_size, axis=0)
    return (centres + rng.normal(0, noise_std, centres.shape)).tolist()


@pytest.mark.parametrize("min_cosine", [0.95, 0.995, 0.2])
def test_edges_across_cell_boundaries_match_brute_force(spark, min_cosine):
    rows = list(enumerate(make_clustered_vectors(0, 500, 1, 0, width=3)))
    actual = near_duplicate_vectors(vectors(spark, rows), min_cosine)
    assert_same_rows(actual, group_by_brute_force(rows, min_cosine))


def test_dense_clusters_chains_and_edge_case_rows_across_tiles(spark, as_if_huge):
    chain = [[math.cos(n / 4), math.sin(n / 4)] + [0.0] * 10 for n in range(20)]
    mixed_dims = [
        [1.0],
        [2.0],
        [-1.0],
        [1.0] * 13,
        [1.0] * 12 + [1.1],
        [1.0] * 12 + [-9.0],
    ]
    points = (
        make_clustered_vectors(1, 1, 60, 0.02)
        + make_clustered_vectors(2, 6, 20, 0.25)
        + chain
        + mixed_dims
    )
    invalid = [
        None,
        [],
        [0.0] * 12,
        [1.0, None],
        [1.0, None],
        [math.nan] * 12,
        [math.inf] * 12,
    ]
    rows = list(enumerate(points + [points[70]] * 60 + invalid))
    rows += [
        rows[0],
        (3, points[100]),
        (None, points[100]),
        (None, [5.0, 1.0]),
        (None, None),
    ]
    assert_same_rows(
        near_duplicate_vectors(vectors(spark, rows)), group_by_brute_force(rows)
    )


def test_threshold_comparison_uses_double_precision(spark):
    at_threshold = [19.0, 5.0, 3.0, 2.0, 1.0]
    below_threshold = [19.0, -5.0, -3.0, -2.0, -1.0 - 1e-9]
    extremes = [[0.0, 1e300, 1e299, 0.0, 0.0], [0.0, 1e-300, 0.0, 0.0, 0.0]]
    rows = list(
        enumerate([[1.0, 0.0, 0.0, 0.0, 0.0], at_threshold, below_threshold, *extremes])
    )
    actual = near_duplicate_vectors(vectors(spark, rows)).select(
        "vec_id", "component_id"
    )
    assert_same_rows(actual, [(0, 0), (1, 0), (2, 2), (3, 3), (4, 3)])


def test_skips_comparing_near_identical_vectors_and_prunes_distant_cells(spark):
    points = make_clustered_vectors(
        3, 1, 1000, 0.01, width=32
    ) + make_clustered_vectors(4, 20, 100, 0.15, width=32)
    nodes = vectors(spark, list(enumerate(points))).selectExpr(
        "vec_id AS node", "1L AS copies", "embedding"
    )
    probes = vector_duplicates._ZonedVectors(
        nodes, math.sqrt(0.1), 100, len(points), 32
    ).visits()
    assert probes.where("node < 1000").isEmpty()
    assert probes.count() < 2 * len(points)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, [0.0])], [(1, [1.0])]])
def test_no_candidate_pairs(spark, rows):
    assert_same_rows(
        near_duplicate_vectors(vectors(spark, rows)), group_by_brute_force(rows)
    )


def test_report(spark, sample, tmp_path):
    points = np.array(
        [vector for (vector,) in read_rows(sample, "embeddings", "embedding")][:200]
    )
    noise = np.random.default_rng(5).normal(0, 0.25 * points.std(), (2, *points.shape))
    rows = list(
        enumerate(np.vstack([points, *(points + noise)]).astype(np.float32).tolist())
    )
    ids, embeddings = zip(*rows)
    float32_embeddings = pa.array(embeddings, pa.list_(pa.float32()))
    folder = write_table(
        tmp_path, "embeddings", vec_id=ids, embedding=float32_embeddings
    )
    assert_same_rows(
        queries.embedding_groups(spark, folder), group_by_brute_force(rows)
    )
