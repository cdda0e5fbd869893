"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Paths shrink
geometrically, the edge count never grows, and a node's neighbours are only aggregated with ``min``,
so the algorithm handles both long paths and high-degree nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritline.operators.relational import lookup
from meritline.sources.scratch import (
    Materialize,
    materialize,
    materialize_and_measure,
    temporary_tables,
)


def connected_components(
    edges: DataFrame, keep: Materialize = materialize
) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with ``component``, its minimum reachable node.

    The result is materialized with ``keep``. Intermediate tables are deleted once superseded.
    """
    with temporary_tables(edges.sparkSession) as checkpoint:
        while True:
            edges = checkpoint(edges)
            checkpoint.release_all_but(edges)
            adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
            nodes, metrics = materialize_and_measure(
                adjacency.groupBy("node").agg(
                    F.expr("least(node, min(neighbour)) AS component"),
                    F.expr("max(neighbour) AS greatest_neighbour"),
                ),
                checkpoint,
                # At convergence, each component is a star whose leaves link only to the centre.
                unsettled="count_if(component < node AND greatest_neighbour > component)",
            )
            labels = nodes.drop("greatest_neighbour")
            if not metrics["unsettled"]:
                return keep(labels)
            edges = _small_star(_large_star(edges, labels))


def _large_star(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Connect each edge's larger endpoint to the minimum of the smaller one's neighbourhood."""
    oriented = edges.selectExpr("greatest(a, b) AS a", "least(a, b) AS node")
    rewired = lookup(oriented, labels, ["node"]).selectExpr("a", "component AS b")
    return rewired.filter("a IS NOT NULL").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node ``a`` and all its smaller neighbours ``b`` to the minimum among them."""
    min_neighbours = edges.groupBy("a").agg(F.expr("min(b) AS lowest"))
    return lookup(edges, min_neighbours, ["a"]).selectExpr(
        "if(b = lowest, a, b) AS a", "lowest AS b"
    )
