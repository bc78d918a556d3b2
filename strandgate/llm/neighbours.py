"""Approximate nearest neighbour search by cosine, using a k-means tree with calibrated recall.

The tree is a table of nodes built level by level. Tasks fit a subtree for each oversized leaf of
the previous level until all leaves are small, and adjacent leaves are packed into shards. Subtrees
and shards are both logical partitions, keyed by ``place``. Queries are routed through the subtrees
in best-bin-first order, and every shard that a query reaches returns its local top k.
"""

import math
from collections import defaultdict
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strandgate.functions.sql import exprs
from strandgate.llm.batches import flatten_lists, ranges
from strandgate.llm.kmeans_tree import KMeansTree
from strandgate.llm.sampling import sample_by_hash
from strandgate.llm.vectors import IS_VALID_EMBEDDING, to_matrix, typed, l2_normalise
from strandgate.runtime import get_block_rows, materialize, materialize_with_metrics
from strandgate.scaling.joins import Lookup, total_bytes, union_all

_NODES_SCHEMA = "place BIGINT, node INT, centre ARRAY<DOUBLE>, children INT, ids INT"
_SAMPLE_HASH_EXPR = "xxhash64(place, vec_id, embedding)"
_QUERY_BATCH_SIZE = 256
# A leaf centroid is fitted on up to this many points, however low the sampling rate.
_LEAF_POINTS = 8
# A leaf is oversized once it exceeds this multiple of the target size.
_SKEW_FACTOR = 4


class Calibration(NamedTuple):
    """The per-query visit limit and the recall it achieved against brute-force search."""

    visits: int
    recall: float


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, target_recall: float = 0.96
) -> DataFrame:
    """Return each query's approximate ``k`` nearest vectors as query_id, rank, vec_id and score.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the
    exact cosine similarity, ties go to the smaller id, and a query never matches its own id.
    ``calibrated_recall`` is the recall measured on a sample of the queries.

    Rows are dropped if their id is null, or if their vector is null, zero, or has a null or
    non-finite component. A query's candidates are the vectors of the same dimension, and it gets
    fewer than ``k`` rows only if it has fewer candidates. Duplicate ids count once, with their
    best score. If either input is empty, so is the result.
    """
    index = VectorIndex(vectors)
    max_visits, recall = index.calibrate(queries, k, target_recall)
    neighbours = index.search(queries, k, max_visits).select(
        "query_id", "rank", "vec_id", "score"
    )
    return neighbours.withColumn("calibrated_recall", lit(recall))


class VectorIndex:
    """An index of all valid vectors by leaf and shard in shared storage, one root per dimension.

    Each subtree is fitted on a hash-based sample of at most about ``sample_values`` components.
    It has ``branching`` children per node and targets ``leaf_rows`` distinct vectors per leaf.
    At any table size, no leaf exceeds four times that target unless its vectors share a direction.
    """

    def __init__(
        self,
        vectors: DataFrame,
        branching: int = 16,
        leaf_rows: int = 64,
        sample_values: int = 2 << 20,
    ):
        self._shard_rows = max(get_block_rows(vectors.sparkSession) // 4, 2)
        self._tiers: list[DataFrame] = []
        valid = _filter_valid_vectors(vectors)
        sharded_levels = []
        dedup_aggs = exprs(
            "min(vec_id) AS vec_id", "min(vec_id) < max(vec_id) AS is_shared"
        )
        pending = _assign_to_roots(
            materialize(valid.groupBy("embedding").agg(*dedup_aggs))
        )
        fit = partial(_fit_subtree, branching=branching, leaf_rows=leaf_rows)
        while pending is not None:
            buckets = _Lanes(pending, f"sum(size(embedding)) / {sample_values}")
            sharded, pending = self._add_tier(buckets, fit, _SKEW_FACTOR * leaf_rows)
            sharded_levels.append(sharded)
        self._vectors = union_all(*sharded_levels)
        shared = self._vectors.where("is_shared").select("embedding", "place", "node")
        shared = Lookup.computed(shared, "embedding")
        self._copies = shared.join(
            valid.where(lit(not shared.is_empty)), "vec_id"
        ).distinct()

    def leaf_sizes(self) -> DataFrame:
        """Return the ``count`` of distinct vectors per leaf, keyed by ``subtree`` and ``node``."""
        return self._vectors.groupBy("subtree", "node").count()

    def calibrate(
        self, queries: DataFrame, k: int, target_recall: float, max_queries: int = 512
    ) -> Calibration:
        """Raise the visit limit until ``max_queries`` sampled queries reach ``target_recall``."""
        sample = materialize(
            sample_by_hash(
                _filter_valid_vectors(queries).distinct(), max_queries, "vec_id"
            )
        )
        ground_truth = self.search(sample, k, math.inf).select("visit").collect()
        required_visits = np.array([row.visit for row in ground_truth] or [1])
        max_visits = 1
        while (recall := float(np.mean(required_visits <= max_visits))) < min(
            target_recall, 1
        ):
            max_visits += 1 + max_visits // 32
        return Calibration(max_visits, recall)

    def search(self, queries: DataFrame, k: int, max_visits: float) -> DataFrame:
        """Return each query's top ``k`` within ``max_visits``, with the ``visit`` of each match.

        If a query reaches a subtree at visit i, the j-th leaf it probes there is visit i * j. Near
        subtrees thus get more probes than distant ones, with no coordination between them. A query
        continues past the limit until its leaves contain ``k`` ids besides its own.
        """
        # Ties go to the smaller id, so later duplicates of a vector can never reach the top k.
        row_number_expr = (
            "row_number() OVER (PARTITION BY embedding ORDER BY vec_id) AS turn"
        )
        first_duplicates = self._copies.selectExpr("*", row_number_expr).where(
            f"turn <= {k + 1}"
        )
        candidates = union_all(self._vectors.where("NOT is_shared"), first_duplicates)
        hits = _Lanes(
            self._routes(queries, k, max_visits), f"count(*) / {self._shard_rows}"
        ).meet(
            candidates.select("place", "node", "vec_id", "embedding"),
            partial(_search_shard, k=k),
            "query_id BIGINT, vec_id BIGINT, visit DOUBLE, score DOUBLE",
        )
        rank_expr = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
        return (
            hits.groupBy("query_id", "vec_id")
            .agg(
                *exprs(
                    "max(score) AS score",
                    "max_by(visit, struct(score, -visit)) AS visit",
                )
            )
            .selectExpr("*", rank_expr)
            .where(f"rank <= {k}")
        )

    def _add_tier(
        self, buckets: "_Lanes", fit: Callable, max_leaf_rows: int
    ) -> tuple[DataFrame, DataFrame | None]:
        """Fit a subtree per partition. Return the sharded vectors and any left to split further."""
        fitted = materialize(buckets.sample(fit, _NODES_SCHEMA))
        schema = f"{buckets.vector_layout}, is_shared BOOLEAN, node INT"
        assigned = materialize(buckets.meet(fitted, _assign_to_leaves, schema))
        counts = fitted.join(
            assigned.groupBy("place", "node").count(), ["place", "node"], "left"
        )
        routes = _assign_leaf_routes(
            counts.fillna(0, "count"), max_leaf_rows, self._shard_rows
        )
        route_columns = ("place", "node", "exit", "exits")
        nodes, metrics = materialize_with_metrics(
            routes,
            size=total_bytes(routes.select(*route_columns)),
            goes_on="any(exit < 0)",
        )
        self._tiers.append(nodes)
        route_lookup = Lookup(
            nodes.select(*route_columns), "place", "node", size=metrics["size"]
        )
        next_partition_expr = "xxhash64(place, exit + pmod(xxhash64(embedding), exits))"
        routed = route_lookup.join(assigned, "embedding").withColumns(
            {"subtree": col("place"), "place": expr(next_partition_expr)}
        )
        pending = routed.where("exit < 0").select(
            "place", "vec_id", "embedding", "is_shared"
        )
        return routed.where("exit >= 0"), pending if metrics["goes_on"] else None

    def _routes(self, queries: DataFrame, k: int, max_visits: float) -> DataFrame:
        """Return one row per query and shard, with the ``leaves`` to probe and their ``visits``."""
        pending = _assign_to_roots(
            _filter_valid_vectors(queries).distinct()
        ).selectExpr("*", "array(1D) AS visits")
        shard_routes = []
        for nodes in self._tiers:
            buckets = _Lanes(pending, f"count(*) / {_QUERY_BATCH_SIZE}")
            schema = f"{buckets.vector_layout}, exit BIGINT, leaves ARRAY<INT>, visits ARRAY<DOUBLE>"
            routed = materialize(
                buckets.meet(
                    nodes, partial(_route_queries, k=k, limit=max_visits), schema
                )
            )
            routed = routed.withColumn("place", xxhash64("place", "exit"))
            shard_routes.append(routed.where("exit >= 0"))
            pending = routed.where("exit < 0")
        return union_all(*shard_routes)


class _Lanes:
    """Vectors salted into hash buckets, as many per partition as ``num_buckets_expr`` computes."""

    def __init__(self, vectors: DataFrame, num_buckets_expr: str):
        aggs = exprs(
            f"ceil({num_buckets_expr}) AS lanes",
            f"min({_SAMPLE_HASH_EXPR}) AS first_draw",
        )
        self._places = Lookup.computed(vectors.groupBy("place").agg(*aggs), "place")
        self._dealt = self._places.join(vectors, "vec_id, embedding").selectExpr(
            "*",
            f"{_SAMPLE_HASH_EXPR} AS draw",
            f"pmod({_SAMPLE_HASH_EXPR}, lanes) AS lane",
        )
        embedding_type = dict(vectors.dtypes)["embedding"]
        self.vector_layout = f"place BIGINT, vec_id BIGINT, embedding {embedding_type}"

    def sample(self, func: Callable[[pa.Table], list], ddl: str) -> DataFrame:
        """Apply ``func`` to one non-empty bucket per partition to produce the output columns."""
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        sampled = self._dealt.where("lane = pmod(first_draw, lanes)").groupBy("place")
        return sampled.applyInArrow(
            lambda bucket: pa.table(func(bucket), schema=schema), ddl
        )

    def meet(
        self, small_df: DataFrame, func: Callable[[pa.Table, pa.Table], list], ddl: str
    ) -> DataFrame:
        """Cogroup each bucket with its partition's few rows in ``small_df`` and apply ``func``."""
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        replicated = self._places.join(small_df, "node").selectExpr(
            *(f"{name} AS {name}" for name in small_df.columns),
            "explode(sequence(0L, lanes - 1)) AS lane",
        )
        grouped = self._dealt.groupBy("place", "lane").cogroup(
            replicated.groupBy("place", "lane")
        )
        return grouped.applyInArrow(
            lambda lhs, rhs: pa.table(func(lhs, rhs), schema=schema), ddl
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return typed(vectors).where(f"vec_id IS NOT NULL AND {IS_VALID_EMBEDDING}")


def _assign_to_roots(vectors: DataFrame) -> DataFrame:
    return vectors.selectExpr("*", "bigint(size(embedding)) AS place")


def _assign_leaf_routes(
    nodes: DataFrame, max_leaf_rows: int, shard_rows: int
) -> DataFrame:
    """Route each leaf to a subtree (negative ``exit``) or to ``exits`` shards.

    A leaf that holds every vector of its subtree can't be split, so it is spread across shards.
    """
    is_oversized = (
        f"count > {max_leaf_rows} AND count < sum(count) OVER (PARTITION BY place)"
    )
    row_offset = "sum(kept) OVER (PARTITION BY place ORDER BY node) - kept"
    return (
        nodes.selectExpr("*", f"{is_oversized} AS is_crowded")
        .selectExpr("*", "IF(is_crowded, 0, count) AS kept")
        .selectExpr(
            *nodes.columns,
            f"IF(is_crowded, -node, ({row_offset}) DIV {shard_rows}) AS exit",
            f"greatest(kept DIV {shard_rows}, 1) AS exits",
        )
    )


def _fit_subtree(sample: pa.Table, branching: int, leaf_rows: int) -> list:
    """Fit a subtree's nodes. Each id counts in one leaf, so sums of ``ids`` never overcount."""
    sample = sample.sort_by("draw")
    points = l2_normalise(to_matrix(sample["embedding"]))
    leaf_points = max(
        leaf_rows // sample["lanes"][0].as_py(), min(leaf_rows, _LEAF_POINTS)
    )
    tree = KMeansTree.fit(points, branching, leaf_points)
    unique_indices = np.unique(sample["vec_id"].to_numpy(), return_index=True)[1]
    counts = np.bincount(
        tree.leaves_of(points[unique_indices]), minlength=len(tree.children)
    )
    keys = np.full(len(counts), sample["place"][0].as_py())
    return [
        keys,
        np.arange(len(counts)),
        list(tree.centres),
        list(map(len, tree.children)),
        counts,
    ]


def _load_subtree(nodes: pa.Table) -> KMeansTree:
    nodes = nodes.sort_by("node")
    return KMeansTree.of_nodes(
        to_matrix(nodes["centre"]), nodes["children"].to_pylist()
    )


def _assign_to_leaves(rows: pa.Table, nodes: pa.Table) -> list:
    leaves = _load_subtree(nodes).leaves_of(l2_normalise(to_matrix(rows["embedding"])))
    return [*rows.select(["place", "vec_id", "embedding", "is_shared"]).columns, leaves]


def _route_queries(asked: pa.Table, nodes: pa.Table, k: int, limit: float) -> list:
    """Route queries through a subtree, returning each destination and the leaves that map to it."""
    tree = _load_subtree(nodes)
    id_counts, first_exit, num_exits = (
        nodes.sort_by("node").select(["ids", "exit", "exits"]).to_pydict().values()
    )
    routes = defaultdict(lambda: ([], []))
    queries = zip(
        l2_normalise(to_matrix(asked["embedding"])), asked["visits"].to_pylist()
    )
    for row_index, (query, [parent_visit]) in enumerate(queries):
        num_candidates = 0
        for leaf_rank, leaf in enumerate(tree.best_bins_first(query), 1):
            if parent_visit * leaf_rank > limit and num_candidates > k:
                break
            num_candidates += id_counts[leaf]
            for exit_id in range(first_exit[leaf], first_exit[leaf] + num_exits[leaf]):
                leaves, visits = routes[row_index, exit_id]
                leaves.append(leaf)
                visits.append(parent_visit * leaf_rank)
    row_indices, exit_ids = map(list, zip(*routes))
    routed_queries = asked.select(["place", "vec_id", "embedding"]).take(row_indices)
    return [*routed_queries.columns, exit_ids, *map(list, zip(*routes.values()))]


def _search_shard(asked: pa.Table, rows: pa.Table, k: int) -> list:
    """Return each query's top ``k`` ids from the leaves that it probes in one shard."""
    rows, asked = rows.sort_by("node"), asked if len(rows) else asked[:0]
    ids = rows["vec_id"].to_numpy()
    leaves = rows["node"].to_numpy()
    queries = l2_normalise(to_matrix(asked["embedding"]))
    vectors = l2_normalise(to_matrix(rows["embedding"]))
    visited_leaves, offsets = flatten_lists(asked["leaves"].combine_chunks())
    visits, _ = flatten_lists(asked["visits"].combine_chunks())
    leaf_starts = np.searchsorted(leaves, visited_leaves)
    sizes = np.searchsorted(leaves, visited_leaves, "right") - leaf_starts
    shortlist_size = k + len(ids) - len(np.unique(ids))
    # The float32 prefilter only prunes rows that trail by more than its rounding error.
    vectors_f32 = vectors.astype(np.float32)
    error = (vectors.shape[1] + 8) * 2.0**-23

    hits = [(ids[:0], ids[:0], np.empty(0), np.empty(0))]
    query_ids = asked["vec_id"].to_numpy()
    for query_id, query, start, stop in zip(query_ids, queries, offsets, offsets[1:]):
        indices = ranges(leaf_starts[start:stop], sizes[start:stop])
        is_other = ids[indices] != query_id
        indices = indices[is_other]
        visit = visits[start:stop].repeat(sizes[start:stop])[is_other]
        if len(indices) > shortlist_size:
            estimates = (vectors_f32 @ query.astype(np.float32))[indices]
            mask = (
                estimates
                >= np.partition(estimates, -shortlist_size)[-shortlist_size] - 2 * error
            )
            indices, visit = indices[mask], visit[mask]
        # Unlike a matrix product, this sums every row in the same order, so equal vectors tie.
        scores = np.einsum("ij,j->i", vectors[indices], query)
        order = np.lexsort((ids[indices], -scores))
        top_k = order[np.sort(np.unique(ids[indices[order]], return_index=True)[1])[:k]]
        hits.append(
            (
                np.full(len(top_k), query_id),
                ids[indices[top_k]],
                visit[top_k],
                scores[top_k],
            )
        )
    return list(map(np.concatenate, zip(*hits)))
