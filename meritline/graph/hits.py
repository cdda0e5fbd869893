"""HITS hub and authority scores (Kleinberg, 1999) for many independent graphs at once."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritline.graph.propagation import propagate
from meritline.operators.relational import sum_by_key, lookup, get_shuffle_partitions
from meritline.sources.scratch import (
    Materialize,
    materialize,
    materialize_and_measure,
    temporary_tables,
)

# Each step multiplies scores by at most the total weight, so for total weights up to 1e15,
# this many two-step iterations cannot overflow a double.
_ITERATIONS_PER_RESCALING = 10
_LINKS_PER_BUNDLE = 250_000


def compute_hits(
    links: DataFrame, iterations: int = 10, links_per_task: int = 1_000_000
) -> DataFrame:
    """Compute ``authority`` and ``hub`` scores per ``graph`` and ``node``; each sums to 1 per graph.

    ``links`` has ``(graph, source, target, weight)``. A graph of up to ``links_per_task`` links is
    shuffled once and runs all iterations in a single task. Larger graphs use iterative joins.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    with temporary_tables(links.sparkSession) as checkpoint:
        links = checkpoint(links.select("graph", "source", "target", "weight"))
        all_valid = (
            "every(source IS NOT NULL AND target IS NOT NULL AND (weight > 0) IS TRUE)"
        )
        graph_stats, metrics = materialize_and_measure(
            links.groupBy("graph").agg(
                F.expr("count(*) AS n"),
                F.expr(f"count(*) <= {links_per_task} AND {all_valid} AS fits"),
            ),
            checkpoint,
            small="coalesce(sum(if(fits, n, 0)), 0)",
            large="count_if(NOT fits)",
        )
        oversized = checkpoint(graph_stats.where("NOT fits").select("graph"))
        small, large = (
            lookup(links, oversized, ["graph"], how) for how in ("anti", "semi")
        )
        scores = _score_with_numpy(
            small.where("graph IS NOT NULL"), metrics["small"], iterations
        )
        if metrics["large"]:
            scores = scores.unionByName(
                _score_with_joins(large, iterations, checkpoint)
            )
        return materialize(scores)


def _score_with_numpy(links: DataFrame, n_links: int, iterations: int) -> DataFrame:
    """Hash-partition whole graphs into buckets and run vectorized HITS on each bucket."""

    def score_bucket(pdf: pd.DataFrame) -> pd.DataFrame:
        graph_idx, graph_ids = pd.factorize(pdf["graph"])
        member_idx, member_ids = pd.factorize(pd.concat([pdf["source"], pdf["target"]]))
        endpoints, nodes = pd.factorize(
            np.tile(graph_idx, 2) * len(member_ids) + member_idx
        )
        source, target = np.split(endpoints, 2)
        graph_idx, member_idx = np.divmod(nodes, len(member_ids))
        weight = pdf["weight"].to_numpy(float)

        def update_scores(
            values: np.ndarray, src: np.ndarray, dst: np.ndarray
        ) -> np.ndarray:
            sums = np.bincount(dst, weight * values[src], len(nodes))
            return sums / pd.Series(sums).groupby(graph_idx).sum().to_numpy()[graph_idx]

        hub = np.ones(len(nodes))
        for _ in range(iterations):
            authority = update_scores(hub, source, target)
            hub = update_scores(authority, target, source)
        return pd.DataFrame(
            {
                "graph": graph_ids[graph_idx],
                "node": member_ids[member_idx],
                "authority": authority,
                "hub": hub,
            }
        )

    n_buckets = max(n_links // _LINKS_PER_BUNDLE, get_shuffle_partitions(links))
    schema = links.selectExpr(
        "graph", "source AS node", "0D AS authority", "0D AS hub"
    ).schema
    bucketed = links.selectExpr("*", f"pmod(xxhash64(graph), {n_buckets}) AS bundle")
    return (
        bucketed.repartition(n_buckets, "bundle")
        .groupBy("bundle")
        .applyInPandas(score_bucket, schema)
    )


def _score_with_joins(
    links: DataFrame, iterations: int, materialize_result: Materialize
) -> DataFrame:
    """Run HITS with iterative joins.

    Normalization commutes with propagation, so it is deferred while the scores cannot overflow.
    """
    with temporary_tables(links.sparkSession) as checkpoint:
        # A surrogate key per (graph, node) keeps rows narrow in the repeated joins.
        nodes = checkpoint(
            links.selectExpr("graph", "explode(array(source, target)) AS member")
            .distinct()
            .selectExpr("*", "monotonically_increasing_id() AS node")
        )
        for endpoint in ("source", "target"):
            node_ids = nodes.selectExpr(
                "graph", f"member AS {endpoint}", f"node AS {endpoint}_node"
            )
            links = lookup(links, node_ids, [endpoint, "graph"])
        forward = checkpoint(
            links.selectExpr("source_node AS source", "target_node AS target", "weight")
        )
        backward = forward.selectExpr("target AS source", "source AS target", "weight")

        hub = nodes.selectExpr("node", "1D AS value")
        for iteration in range(0, iterations, _ITERATIONS_PER_RESCALING):
            steps = [forward, backward] * min(
                _ITERATIONS_PER_RESCALING, iterations - iteration
            )
            authority = checkpoint(propagate(hub, steps[:-1], checkpoint))
            scores = _normalize_scores(
                nodes,
                authority,
                propagate(authority, [backward], checkpoint),
                checkpoint,
            )
            checkpoint.release_all_but(nodes, forward, scores)
            hub = scores.selectExpr("node", "hub AS value")
        return materialize_result(
            scores.selectExpr("graph", "member AS node", "authority", "hub")
        )


def _normalize_scores(
    nodes: DataFrame, authority: DataFrame, hub: DataFrame, checkpoint: Materialize
) -> DataFrame:
    raw_scores = checkpoint(
        nodes.join(authority.withColumnRenamed("value", "authority"), "node", "left")
        .join(hub.withColumnRenamed("value", "hub"), "node", "left")
        .fillna(0, ["authority", "hub"])
    )
    totals = sum_by_key(
        raw_scores.selectExpr("graph", "authority AS authorities", "hub AS hubs"),
        ["graph"],
    )
    return checkpoint(
        lookup(raw_scores, totals, ["graph"]).selectExpr(
            "graph",
            "member",
            "node",
            "authority / authorities AS authority",
            "hub / hubs AS hub",
        )
    )
