"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations grows logarithmically with the graph diameter, and the edge count never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.operators.joins import SaltingPlan, salted_join
from stallwise.workspace import checkpoint


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's minimum node, given undirected ``(node, other)`` edges.

    Returns ``node`` and ``root`` columns. Root nodes have no row of their own.
    """
    oriented_edges = edges.filter("node <> other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    current_edges = checkpoint(oriented_edges.distinct())
    while not _is_star_forest(current_edges):
        salting = SaltingPlan.measure(_symmetrize_edges(current_edges), "node")
        current_edges = checkpoint(
            _small_star(_large_star(current_edges, salting), salting)
        )
    return current_edges.withColumnRenamed("other", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    edges_by_node = _symmetrize_edges(edges).groupBy("node")
    is_unconverged = F.expr("bool_or(other < node) AND count(*) > 1 AS is_open")
    return edges_by_node.agg(is_unconverged).filter("is_open").isEmpty()


def _with_min_neighbour(edges: DataFrame, salting: SaltingPlan) -> DataFrame:
    """Add ``smallest``, the minimum of a node and its neighbours, to each of the node's edges."""
    min_neighbours = edges.groupBy("node").agg(
        F.expr("least(node, min(other)) AS smallest")
    )
    return salted_join(edges, min_neighbours, "node", ["other"], "inner", salting)


def _large_star(edges: DataFrame, salting: SaltingPlan) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges), salting).filter(
        "other > node"
    )
    return larger_neighbours.selectExpr("other AS node", "smallest AS other").distinct()


def _small_star(edges: DataFrame, salting: SaltingPlan) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    node_expr = "IF(other = smallest, node, other) AS node"
    return (
        _with_min_neighbour(edges, salting)
        .selectExpr(node_expr, "smallest AS other")
        .distinct()
    )
