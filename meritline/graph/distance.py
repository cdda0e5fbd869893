"""Distance to the nearest source node, using multi-source breadth-first search."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritline.operators.relational import lookup, union_all
from meritline.sources.scratch import materialize, materialize_and_measure

# Compact completed levels into one table at this interval to keep deep searches' query plans small.
_LEVELS_PER_TABLE = 32


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the ``nearest`` source and its distance in ``hops`` for each ``node``.

    The edges ``(a, b)`` are undirected. Ties are broken by the lowest source id, and both columns
    are null if no source is reachable. The search runs until the frontier is empty, with no depth
    limit.
    """
    arcs = materialize(
        edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)").distinct()
    )
    nodes = arcs.selectExpr("node").distinct()
    discovered = nodes.join(sources, "node", "left_semi").selectExpr(
        "node", "node AS nearest"
    )
    levels: list[DataFrame] = []
    for hops in count():
        frontier, metrics = materialize_and_measure(
            discovered.selectExpr("node", f"{hops} AS hops", "nearest"), n="count(*)"
        )
        levels.append(frontier)
        if not metrics["n"]:
            break
        if len(levels) > _LEVELS_PER_TABLE:
            levels[:-2] = [materialize(union_all(levels[:-2]))]
        # In an undirected graph, a visited neighbour of the frontier is in the last two levels.
        discovered = (
            lookup(arcs, frontier, ["node"])
            .groupBy(F.expr("neighbour AS node"))
            .agg(F.expr("min(nearest) AS nearest"))
            .join(union_all(levels[-2:]), "node", "left_anti")
        )
    return nodes.join(union_all(levels), "node", "left")
