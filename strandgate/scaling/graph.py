"""Connected components and shortest paths over the graph of catalog entries.

Each iteration writes a scratch table rather than a checkpoint. A checkpoint inherits the size
estimate of its joins, whose digit count would multiply with each iteration until planning stalls.
"""

from pyspark.sql import DataFrame

from strandgate.functions.sql import exprs
from strandgate.runtime import materialize_with_count, materialize, scratch_table
from strandgate.scaling.joins import Lookup, union_all

_MAX_PATH_LENGTH = 2**31 - 1
_LOW_DEGREE_THRESHOLD = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each endpoint of the undirected edges (node, other) with a ``component``.

    Each iteration rehashes the nodes and merges each into the neighbour with the smallest hash.
    That removes a constant fraction of the nodes on average, so even long chains need only
    O(log n) iterations (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). The labels identify components but are otherwise arbitrary.
    """
    edges = edges.where("node <> other")
    edges, num_edges = materialize_with_count(
        edges.union(edges.select("other", "node"))
    )
    merge_maps = []
    while num_edges:
        targets = edges.groupBy("node").agg(
            *exprs(f"{_merge_target_expr(len(merge_maps))} AS merged")
        )
        merge_maps.append(merge_map := Lookup.computed(targets, "node"))
        half_merged = merge_map.join(edges, "other").selectExpr(
            "other AS node", "merged AS other"
        )
        merged = merge_map.join(half_merged, "other").selectExpr(
            "merged AS node", "other"
        )
        edges, num_edges = materialize_with_count(
            merged.where("node <> other").distinct(), scratch_table
        )
    if not merge_maps:
        return edges.toDF("node", "component")

    # Propagate labels back from the last (smallest) iteration, materializing each step.
    labels = merge_maps.pop()
    for merge_map in reversed(merge_maps):
        joined = labels.join(merge_map.table.toDF("member", "node"), "member", "left")
        labelled = joined.selectExpr(
            "member AS node", "coalesce(merged, node) AS merged"
        )
        labels = Lookup.computed(labelled, "node")
    return labels.table.toDF("node", "component")


def _merge_target_expr(iteration: int) -> str:
    """Build a SQL aggregate over a node's edges that picks its merge target, possibly itself.

    Two shortcuts collapse star graphs immediately: the first iteration picks the smallest ID, and
    in odd-numbered iterations a node of degree one merges into its only neighbour.
    """
    if iteration == 0:
        return "min(least(node, other))"
    ranked_nodes = ", ".join(
        f"struct(xxhash64({iteration}, {col}) AS rank, {col} AS node)"
        for col in ("node", "other")
    )
    min_hash_node = f"min(least({ranked_nodes})).node"
    return (
        f"IF(count(*) = 1, min(other), {min_hash_node})"
        if iteration % 2
        else min_hash_node
    )


def find_nearest_goals(edges: DataFrame, goals: DataFrame) -> DataFrame:
    """Find each node's shortest distance to a goal (node, goal) along the edges (node, target).

    Returns node, distance and goal for the nodes that can reach one, breaking ties by smallest
    goal. Goal nodes are at distance 0 and must have no outgoing edges.

    In each iteration a node inherits the best routes of its targets. An edge then skips over its
    target (pointer jumping) if the target has at most one outgoing edge, or if both endpoints have
    low out-degree. This halves chains even where they branch and rejoin, and no node gains more
    edges than the square of ``_LOW_DEGREE_THRESHOLD``.
    """
    routes = goals.selectExpr(
        "node", "struct(0L AS steps, goal, true AS is_new) AS route"
    )
    state = materialize(
        union_all(routes, edges.selectExpr("node", "target", "1L AS steps"))
    )
    while True:
        edges = state.where(f"target <> node AND steps < {_MAX_PATH_LENGTH}").drop(
            "route"
        )
        nodes = materialize(
            _aggregate_node_routes(state.select("node", "route"), edges)
        )
        reached = nodes.where("best IS NOT NULL")
        if reached.where("best.is_new").isEmpty():
            return reached.selectExpr("node", "best.steps AS distance", "best.goal")
        best_routes = reached.selectExpr(
            "node", "struct(best.steps, best.goal, false AS is_new) AS route"
        )
        state = scratch_table(
            union_all(_advance_edges(edges, nodes), best_routes)
            .groupBy("node", "target")
            .agg(*exprs("min(route) AS route", "min(steps) AS steps"))
        )


def _aggregate_node_routes(routes: DataFrame, edges: DataFrame) -> DataFrame:
    """Aggregate each node's ``best`` route and outgoing edges (``onward``).

    Edges are capped at ``_LOW_DEGREE_THRESHOLD + 1``, which is enough to detect a high degree.
    """
    capped_edges = (
        edges.selectExpr(
            "*", "row_number() OVER (PARTITION BY node ORDER BY target) AS rank"
        )
        .where(f"rank <= {_LOW_DEGREE_THRESHOLD + 1}")
        .selectExpr("node", "struct(target, steps) AS link")
    )
    return (
        union_all(routes.where("route IS NOT NULL"), capped_edges)
        .groupBy("node")
        .agg(*exprs("min(route) AS best", "collect_list(link) AS onward"))
    )


def _advance_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add the ``route`` through each edge's target, and skip over that target where allowed."""
    targets = Lookup(nodes.withColumnRenamed("node", "target"), "target")
    high_degree = nodes.where(f"size(onward) > {_LOW_DEGREE_THRESHOLD}").selectExpr(
        "node", "true AS is_wide"
    )
    edges = targets.derived(high_degree, "node").join(edges, "target", "left")
    can_advance = f"size(onward) <= IF(is_wide, 1, {_LOW_DEGREE_THRESHOLD})"
    next_edges = f"IF({can_advance}, onward, array(struct(target, 0L AS steps)))"
    return (
        targets.join(edges, "node")
        .selectExpr("*", f"inline_outer({next_edges}) AS (next, more)")
        .selectExpr(
            "node",
            """IF(best IS NULL, NULL,
                struct(steps + best.steps AS steps, best.goal, true AS is_new)) AS route""",
            "next AS target",
            "steps + more AS steps",
        )
    )
