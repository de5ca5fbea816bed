"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014).

Each step is a min aggregation and a join, so high-degree nodes are partially aggregated like any
other node, and the number of iterations grows logarithmically with path length.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quotemill.sources.scratch import Scratch, broadcast_if_small, materialize


def _with_min_neighbour(edges: DataFrame, scratch: Scratch) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(expr("least(min(other), node) as least"))
    return edges.join(broadcast_if_small(scratch.keep(min_neighbours)), "node")


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours (large-star), then smaller ones (small-star), to its neighbourhood minimum."""
    with Scratch(edges.sparkSession, "components") as scratch:
        symmetric_edges = _with_min_neighbour(
            edges.union(edges.select("other", "node")), scratch
        )
        large_star_edges = symmetric_edges.filter("other > node").selectExpr(
            "other as node", "least as other"
        )
        small_star_input = _with_min_neighbour(large_star_edges, scratch)
        small_star_edges = small_star_input.selectExpr(
            "if(other = least, node, other) as node", "least as other"
        )
        return materialize(small_star_edges.distinct(), "components")


def _has_converged(edges: DataFrame) -> bool:
    """Return whether the edges form disjoint stars, i.e. every source node appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, other, false) as (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(expr("any(points) and count(*) > 1 as open"))
        .filter("open")
        .isEmpty()
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the minimum node in its component."""
    src, dst = edges.columns
    edges = (
        edges.filter(f"{src} <> {dst}")
        .selectExpr(f"greatest({src}, {dst}) as node", f"least({src}, {dst}) as other")
        .distinct()
    )
    while not _has_converged(edges):
        edges = materialize(_contract_edges(edges), "components")
    return edges.selectExpr("node", "other as root")
