"""PageRank on weighted, directed links."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meritline.operators.relational import sum_by_key, lookup
from meritline.sources.scratch import (
    materialize,
    materialize_and_measure,
    temporary_tables,
)


def page_rank(
    links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the ``rank`` and ``incoming`` weight of each ``node`` in ``(source, target, weight)``.

    Ranks sum to 1, so the rank mass from teleportation and dangling nodes is redistributed
    uniformly. This base rank is one scalar per iteration, computed while the iteration's table is
    materialized, so it needs no join.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    with temporary_tables(links.sparkSession) as checkpoint:
        links = checkpoint(links)
        endpoints = links.selectExpr(
            "stack(2, source, weight, 0L, target, 0L, weight) AS (node, outgoing, incoming)"
        )
        nodes, metrics = materialize_and_measure(
            sum_by_key(endpoints, ["node"]), checkpoint, n="count(*)"
        )
        n_nodes = max(metrics["n"], 1)
        transitions = checkpoint(
            lookup(
                links.withColumnRenamed("source", "node"), nodes, ["node"]
            ).selectExpr(
                "node", "target", f"{damping}D * weight / outgoing AS fraction"
            )
        )

        incoming_rank, base_rank = (
            nodes.selectExpr("node", "0D AS received"),
            1 / n_nodes,
        )
        for _ in range(iterations):
            contributions = _with_rank(
                transitions, incoming_rank, base_rank
            ).selectExpr("target AS node", "fraction * rank AS received")
            incoming_rank, metrics = materialize_and_measure(
                sum_by_key(contributions, ["node"]),
                checkpoint,
                total="coalesce(sum(received), 0)",
            )
            base_rank = (1 - metrics["total"]) / n_nodes
            checkpoint.release_all_but(nodes, transitions, incoming_rank)
        return materialize(
            _with_rank(nodes, incoming_rank, base_rank).select(
                "node", "incoming", "rank"
            )
        )


def _with_rank(df: DataFrame, incoming_rank: DataFrame, base_rank: float) -> DataFrame:
    rank_expr = f"coalesce(received, 0) + {base_rank!r}D AS rank"
    return lookup(df, incoming_rank, ["node"], "left").selectExpr("*", rank_expr)
