"""Graph algorithms implemented as iterative joins. Each runs to convergence, with no iteration limit.

Every iteration is materialized to shared storage, so plans stay short and losing an executor costs
only one iteration. Neighbours are aggregated or joined but never collected into arrays, so row size
does not grow with a node's degree.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyherald.sources.scratch import materialize, materialize_with_metrics

# Compact the visited levels into one table at this interval, so deep searches do not keep slowing down.
_LEVELS_PER_REWRITE = 8


def find_nearest_origins(
    origins: DataFrame, expand_frontier: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run a multi-source breadth-first search from `origins` (node).

    Returns each reachable node, its distance in `steps` and its nearest `origin` (the lowest on ties).
    `expand_frontier` maps a frontier (node, origin) to the nodes one hop away, with their origins.
    """
    frontier = origins.selectExpr("node", "node AS origin")
    visited = None
    for depth in count():
        with_depth = frontier.selectExpr("*", f"{depth} AS steps")
        level, metrics = materialize_with_metrics(
            with_depth, "search", nodes="count(*)"
        )
        visited = level if visited is None else visited.union(level)
        if metrics["nodes"] == 0:
            return visited
        if (depth + 1) % _LEVELS_PER_REWRITE == 0:
            visited = materialize(visited.hint("rebalance", "node"), "search")
        frontier = (
            expand_frontier(level.drop("steps"))
            .groupBy("node")
            .agg(F.expr("min(origin) AS origin"))
            .join(visited, "node", "left_anti")
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root node of undirected `edges` (a, b) to its `root`, the lowest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so a long chain takes a logarithmic number of iterations.
    """
    oriented_edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    forest = materialize(oriented_edges.distinct(), "components")
    while not _is_flat(forest):
        forest = materialize(_small_star(_large_star(forest)), "components")
    return forest.withColumnRenamed("parent", "root")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.005
) -> DataFrame:
    """Compute PageRank (node, inbound, score) for directed `edges` (source, destination), counting duplicates.

    Each score has a relative error of at most `tolerance`. This bound holds once no score changes
    by more than `tolerance` times the teleport term, which every node gets regardless of its edges.
    """
    weights = materialize(edges.groupBy("source", "destination").count(), "links")
    endpoints_expr = "stack(2, source, count, 0L, destination, 0L, count) AS (node, outbound, inbound)"
    degree_aggs = [
        F.expr("sum(outbound) AS outbound"),
        F.expr("sum(inbound) AS inbound"),
    ]
    dangling_mass_expr = "nvl(sum(IF(outbound = 0, mass, 0)), 0)"
    ranks, metrics = materialize_with_metrics(
        weights.selectExpr(endpoints_expr)
        .groupBy("node")
        .agg(*degree_aggs, F.expr("1D AS mass")),
        "ranks",
        nodes="count(*)",
        stranded=dangling_mass_expr,
    )
    num_nodes = max(metrics["nodes"], 1)
    while True:
        base_rank = 1 - damping + damping * metrics["stranded"] / num_nodes
        contributions = weights.join(
            ranks.withColumnRenamed("node", "source"), "source"
        ).selectExpr("destination AS node", "mass * count / outbound AS received")
        ranks, metrics = materialize_with_metrics(
            ranks.unionByName(contributions, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                *degree_aggs,
                F.expr("max(mass) AS previous"),
                F.expr(
                    f"{base_rank!r}D + {damping!r}D * nvl(sum(received), 0) AS mass"
                ),
            ),
            "ranks",
            stranded=dangling_mass_expr,
            movement="nvl(max(abs(mass - previous)), 0)",
        )
        if metrics["movement"] <= tolerance * (1 - damping):
            return ranks.selectExpr("node", "inbound", f"mass / {num_nodes} AS score")


def _min_parents(forest: DataFrame) -> DataFrame:
    return forest.groupBy("node").agg(F.expr("min(parent) AS lowest"))


def _large_star(forest: DataFrame) -> DataFrame:
    """Run the large-star step. The aggregate is materialized first, as AQE only splits skew in plain joins."""
    grandparents = materialize(_min_parents(forest), "components").withColumnRenamed(
        "node", "parent"
    )
    joined = forest.join(grandparents, "parent", "left")
    return joined.selectExpr("node", "nvl(lowest, parent) AS parent")


def _small_star(forest: DataFrame) -> DataFrame:
    joined = forest.join(_min_parents(forest), "node")
    return joined.selectExpr(
        "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def _is_flat(forest: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = forest.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    has_extra_edges = F.expr("bool_or(is_child) AND count(*) > 1 AS is_tangled")
    return endpoints.groupBy("node").agg(has_extra_edges).filter("is_tangled").isEmpty()
