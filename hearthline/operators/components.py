"""Connected components by alternating star contraction (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014). The number of iterations is logarithmic in the length of the longest chain, and a node's neighbours
are only aggregated with ``min``, never collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least

from hearthline.runtime import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node of its component, ``root``, given edges between ``a`` and ``b``.

    Root nodes, and therefore all isolated nodes, are omitted from the result.
    """
    edges = materialize(
        links.where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    while not _is_star_forest(edges):
        symmetric_edges = edges.selectExpr(
            "stack(2, node, root, root, node) AS (node, root)"
        )
        large_star = (
            _with_min_neighbor(symmetric_edges)
            .where("root > node")
            .selectExpr("root AS node", "least AS root")
        )
        small_star = _with_min_neighbor(materialize(large_star)).selectExpr(
            "explode(array(node, root)) AS node", "least AS root"
        )
        edges = materialize(small_star.where("node != root").distinct())
    return edges


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    """Add ``least``, the minimum of each node and its neighbours.

    The minimums are materialized first so that adaptive query execution can split a skewed, high-degree node across
    tasks, which it cannot do in a join that reuses an aggregate's partitioning. They have one row per node, so the
    merge hint prevents a broadcast.
    """
    min_neighbors = edges.groupBy("node").agg(
        least(F.min("root"), "node").alias("least")
    )
    return edges.join(materialize(min_neighbors).hint("merge"), "node")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has exactly one and is not itself a root."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(points) AND count(*) > 1 AS unsettled"))
        .where("unsettled")
        .isEmpty()
    )
