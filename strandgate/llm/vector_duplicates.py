"""Near-duplicate detection for embeddings, using an exact range join on the unit sphere.

Identical vectors are deduplicated first. The rest are partitioned into zones around pivots, and a
vector is replicated to another zone only if the triangle inequality allows a match there. For each
pair of zones, only the smaller probes the larger. Zones are joined independently, with large ones
split into tiles of bounded size. Each tile returns link counts and a spanning forest rather than
all matching pairs. Vectors in a core zone, such as a large cluster of near-duplicates, are all
linked without pairwise comparison.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from strandgate.functions.sql import exprs
from strandgate.llm.batches import map_batches
from strandgate.llm.pivot_cells import Cells
from strandgate.llm.sampling import sample_by_hash
from strandgate.llm.union_find import find_roots, union
from strandgate.llm.vectors import (
    IS_VALID_EMBEDDING,
    directions,
    to_matrix,
    scaled,
    typed,
)
from strandgate.runtime import get_block_rows, materialize, materialize_with_metrics
from strandgate.scaling.graph import connected_components
from strandgate.scaling.joins import Lookup, union_all

_DIGEST_EXPR = (
    "struct(xxhash64(embedding), xxhash64(size(embedding), reverse(embedding)))"
)
_TILE_KEYS = ("zone", "length", "block", "lane")
_ZONE_AGGREGATES = (
    "count(*) AS size",
    "max(away) AS extent",
    "sum(copies) AS total",
    "min(node) AS hub",
)
_MIN_PIVOTS = 8
_BLOCK_VALUES = 1 << 21
_SCORE_BATCH_SIZE = 1 << 21


def near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float = 0.95, max_pivots: int = 4096
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each (vec_id, embedding) row.

    Two rows are linked if and only if their double-precision cosine similarity is at least
    ``min_cosine``. ``n_links`` counts the other directly linked rows, ``component_id`` is the
    smallest id in the connected component, and ``kept`` marks the rows with that id. Up to
    ``max_pivots`` pivots are chosen from a sample of twice their number. They affect performance
    only, not the result.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked.
    Vectors of different dimensions are not linked to each other. Repeated rows count as duplicates
    of each other. A null id belongs to its component but is never chosen as its id or marked as
    kept. Other columns are ignored, and empty input returns an empty result.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    rows = typed(vectors).selectExpr(
        "*", f"IF({IS_VALID_EMBEDDING}, {_DIGEST_EXPR}, NULL) AS digest"
    )
    distinct, metrics = materialize_with_metrics(
        rows.where("digest IS NOT NULL")
        .groupBy("digest", "embedding")
        .agg(*exprs("count(*) AS copies", "min(vec_id) AS first_id"))
        .selectExpr("*", "monotonically_increasing_id() AS node"),
        count="count(*)",
        width="approx_percentile(size(embedding), 0.5, 100)",
    )
    edges = distinct.selectExpr("node", "node AS other", "copies - 1 AS links").where(
        "links > 0"
    )
    if metrics["count"]:
        nodes = distinct.select("node", "copies", "embedding")
        edges = materialize(
            union_all(edges, _range_join(nodes, min_cosine, max_pivots, **metrics))
        )
    linked = materialize(
        edges.groupBy("node")
        .agg(F.sum("links").alias("n_links"))
        .join(
            connected_components(edges.select("node", "other").distinct()),
            "node",
            "left",
        )
        .join(distinct, "node")
        .selectExpr(
            "digest", "n_links", "first_id", "nvl(component, node) AS component"
        )
    )
    leaders = linked.groupBy("component").agg(F.min("first_id").alias("leader"))
    with_leaders = Lookup.computed(leaders, "component").join(linked, "digest")
    return (
        Lookup.computed(with_leaders.select("digest", "n_links", "leader"), "digest")
        .join(rows.select("vec_id", "digest"), "vec_id", "left")
        .selectExpr(
            "vec_id",
            "nvl(n_links, 0) AS n_links",
            "nvl(leader, vec_id) AS component_id",
        )
        .selectExpr("*", "(vec_id = component_id) IS TRUE AS kept")
    )


def _range_join(
    nodes: DataFrame, min_cosine: float, max_pivots: int, count: int, width: int
) -> DataFrame:
    """Return edges (node, other, links), where ``links`` is a partial count to sum per node."""
    block_size = max(min(get_block_rows(nodes.sparkSession), _BLOCK_VALUES // width), 1)
    num_pivots = min(
        max(count // block_size, _MIN_PIVOTS),
        max_pivots,
        max(_BLOCK_VALUES // width, 1),
    )
    zoned = _ZonedVectors(
        nodes, math.sqrt(2 - 2 * min_cosine), num_pivots, count, width
    )
    tile_links = (
        zoned.tiles(block_size)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(
            lambda tile: _join_tile(tile, min_cosine),
            "node BIGINT, other BIGINT, links BIGINT",
        )
    )
    return union_all(tile_links, zoned.core_links())


class _ZonedVectors:
    """Vectors partitioned into zones, with a small broadcast table of zone extents and sizes."""

    def __init__(
        self, nodes: DataFrame, radius: float, num_pivots: int, count: int, width: int
    ):
        sample_df = sample_by_hash(nodes, 2 * num_pivots, "embedding", total=count)
        sample = (
            sample_df.selectExpr(f"slice(embedding, 1, {width})").toArrow().column(0)
        )
        self._cells = cells = Cells.around(
            directions(sample, width), num_pivots, radius
        )
        self._width = width
        self._layout = nodes.schema.toDDL().replace(" NOT NULL", "")

        def assign_zones(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
            for batch in _split_batches(batches, len(cells.pivots)):
                matches_width = batch["embedding"].value_lengths().to_numpy() == width
                points = directions(batch["embedding"], width)
                yield [*batch.columns, *cells.zones_of(points, matches_width)]

        assigned = map_batches(
            nodes, assign_zones, f"{self._layout}, home INT, away DOUBLE"
        )
        self._rows = materialize(assigned)
        self._zones = (
            self._rows.groupBy(expr("home AS zone"))
            .agg(*exprs(*_ZONE_AGGREGATES))
            .toArrow()
        )
        self._zone_table = broadcast(nodes.sparkSession.createDataFrame(self._zones))

    def core_links(self) -> DataFrame:
        """Derive the links within each core zone from counts, without comparing vectors."""
        members = self._rows.where("home % 2 = 1").join(
            self._zone_table, expr("home = zone")
        )
        members = members.where("size > 1")
        return members.selectExpr("node", "hub AS other", "total - copies AS links")

    def visits(self) -> DataFrame:
        """Replicate each vector to every ``zone`` it must probe for matches.

        Shell zones probe core zones; otherwise the smaller zone probes the larger. A shell zone
        also probes itself.
        """
        cells, width = self._cells, self._width
        zone, size, extent = (
            self._zones[name].to_numpy() for name in ("zone", "size", "extent")
        )
        extents = np.full(2 * len(cells.pivots), -np.inf)
        zone_rank = np.zeros(2 * len(cells.pivots))
        extents[zone] = extent
        zone_rank[zone[np.lexsort((zone, size, zone % 2))]] = np.arange(len(zone))

        def replicate_to_zones(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
            for batch in _split_batches(batches, len(extents) * width):
                home_zone = batch["home"].to_numpy()
                is_candidate = cells.may_meet(
                    directions(batch["embedding"], width), home_zone, extents
                )
                row_idx, target_zone = np.nonzero(
                    is_candidate
                    & (zone_rank >= (zone_rank[home_zone] + home_zone % 2)[:, None])
                )
                yield [*batch.take(row_idx).columns, target_zone]

        return map_batches(
            self._rows.drop("away"),
            replicate_to_zones,
            f"{self._layout}, home INT, zone INT",
        )

    def tiles(self, block_size: int) -> DataFrame:
        """Split each zone's join into one tile per (block, lane) pair.

        The zone's own vectors (build side) are hash-partitioned into blocks, and the vectors that
        probe it (probe side) into lanes.
        """
        probe_side = self.visits()
        lane_counts = probe_side.groupBy("zone").agg(
            *exprs(f"ceil(count(*) / {2 * block_size}) AS lanes")
        )
        grid = lane_counts.join(self._zone_table, "zone").selectExpr(
            "zone", "lanes", f"ceil(size / {block_size}) AS blocks"
        )
        build_side = self._rows.drop("away").selectExpr(
            "*", "home AS zone", "true AS resides"
        )
        return (
            union_all(build_side, probe_side.selectExpr("*", "false AS resides"))
            .join(broadcast(materialize(grid)), "zone")
            .selectExpr("*", f"{_explode_partitions('resides', 'blocks')} AS block")
            .selectExpr("*", f"{_explode_partitions('NOT resides', 'lanes')} AS lane")
            .withColumns(
                {"length": F.size("embedding"), "is_guest": expr("home <> zone")}
            )
            .select(*_TILE_KEYS, "resides", "is_guest", "node", "copies", "embedding")
        )


def _explode_partitions(hash_condition: str, count_col: str) -> str:
    partition_expr = f"array(pmod(xxhash64('{count_col}', node), {count_col}))"
    return f"explode(IF({hash_condition}, {partition_expr}, sequence(0L, {count_col} - 1)))"


def _split_batches(
    batches: Iterable[pa.RecordBatch], values_per_row: int
) -> Iterator[pa.RecordBatch]:
    max_rows = max(_SCORE_BATCH_SIZE // values_per_row, 1)
    for batch in batches:
        yield from (
            batch[start : start + max_rows] for start in range(0, len(batch), max_rows)
        )


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Compare a tile's probe-side vectors with its build-side vectors.

    A link always counts for the probe row. It also counts for the build row if the probe row is
    from another zone; pairs within a zone are already compared in both directions.
    """
    node, copies, is_build_side, is_cross_zone = (
        tile[name].to_numpy() for name in ("node", "copies", "resides", "is_guest")
    )
    build_rows = np.flatnonzero(is_build_side)
    probe_rows = np.flatnonzero(~is_build_side)
    link_counts = np.zeros(len(tile), np.int64)
    parent = np.arange(len(tile))
    vectors = scaled(to_matrix(tile["embedding"]))
    for probe_idx, build_idx in _find_similar_pairs(
        vectors, probe_rows, build_rows, min_cosine
    ):
        is_distinct = node[probe_idx] != node[build_idx]
        probe_idx = probe_idx[is_distinct]
        build_idx = build_idx[is_distinct]
        np.add.at(link_counts, probe_idx, copies[build_idx])
        np.add.at(link_counts, build_idx, copies[probe_idx] * is_cross_zone[probe_idx])
        union(parent, probe_idx, build_idx)
    root = find_roots(parent, np.arange(len(tile)))
    should_emit = (link_counts > 0) | (node[root] != node)
    return pa.table({"node": node, "other": node[root], "links": link_counts}).filter(
        should_emit
    )


def _find_similar_pairs(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs with a cosine similarity of at least ``min_cosine``.

    Pairs are scored in single precision; only borderline ones are rechecked in double precision.
    """
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    unit_f32 = (vectors / norms[:, None]).astype(np.float32)
    tolerance = (vectors.shape[1] + 8) * 2.0**-23
    right_matrix = unit_f32[right].T
    batch_size = max(_SCORE_BATCH_SIZE // max(len(right), 1), 1)
    for start in range(0, len(left) if len(right) else 0, batch_size):
        cosines = (unit_f32[left[start : start + batch_size]] @ right_matrix).ravel()
        candidates = np.flatnonzero(cosines >= min_cosine - tolerance)
        left_idx = left[start + candidates // len(right)]
        right_idx = right[candidates % len(right)]
        is_linked = cosines[candidates] >= min_cosine + tolerance
        borderline = np.flatnonzero(~is_linked)
        for chunk in np.array_split(
            borderline, len(borderline) * vectors.shape[1] // _BLOCK_VALUES + 1
        ):
            dot_products = np.einsum(
                "ij,ij->i", vectors[left_idx[chunk]], vectors[right_idx[chunk]]
            )
            is_linked[chunk] = (
                dot_products / (norms[left_idx[chunk]] * norms[right_idx[chunk]])
                >= min_cosine
            )
        yield left_idx[is_linked], right_idx[is_linked]
