"""Path traversal by pointer jumping: each iteration is a self-join that doubles the hop distance."""

from pyspark.sql import DataFrame

from quotemill.sources.scratch import broadcast_if_small, materialize


def find_reachable_nodes(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``start_nodes`` and all nodes reachable from them via ``edges``, in O(log(path length)) iterations.

    The last column of ``start_nodes`` identifies a node, and any others identify its graph. ``edges`` has the same
    columns plus ``next``. It must be acyclic, with at most one successor per node.
    """
    *graph_cols, node_col = start_nodes.columns
    visited = materialize(start_nodes, "path")
    pointers = materialize(edges, "strides")
    while True:
        frontier = pointers.join(visited, start_nodes.columns, "semi").selectExpr(
            *graph_cols, f"next as {node_col}"
        )
        frontier = materialize(frontier, "path")
        if frontier.isEmpty():
            return visited.distinct()
        next_hops = broadcast_if_small(
            pointers.selectExpr(*graph_cols, f"{node_col} as next", "next as further")
        )
        doubled_pointers = pointers.join(next_hops, [*graph_cols, "next"]).selectExpr(
            *graph_cols, node_col, "further as next"
        )
        visited = visited.union(frontier)
        pointers = materialize(doubled_pointers, "strides")
