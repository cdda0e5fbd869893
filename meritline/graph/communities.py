"""Modularity-based community detection on weighted, undirected graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritline.graph.components import connected_components
from meritline.operators.relational import sum_by_key, lookup
from meritline.sources.scratch import (
    Materialize,
    materialize,
    materialize_and_measure,
    temporary_tables,
)

# Number of hash buckets used to break ties between merge candidates for the same partner.
_TRANCHES = 64


def find_communities(edges: DataFrame) -> DataFrame:
    """Return the ``degree`` and ``community`` of each ``node`` in the edges ``(a, b, weight)``.

    Each node is first grouped with the neighbour on its highest-weight edge. Communities are then
    merged many-to-one while modularity increases, and the graph is contracted after every pass.
    Only adjacent communities merge, so every community is connected. The algorithm is
    deterministic, and each community is labelled with its minimum node id.
    """
    with temporary_tables(edges.sparkSession) as checkpoint:
        arcs, metrics = materialize_and_measure(
            edges.selectExpr("stack(2, a, b, b, a) AS (community, partner)", "weight"),
            checkpoint,
            total="coalesce(sum(weight), 1)",
        )
        members = checkpoint(
            arcs.groupBy("community", F.expr("community AS node")).agg(
                F.expr("sum(weight) AS degree"),
                F.expr("min(struct(-weight, partner)).partner AS strongest"),
            )
        )
        merges = connected_components(
            members.selectExpr("node AS a", "strongest AS b"), checkpoint
        )
        while not merges.isEmpty():
            members = checkpoint(_relabel(members, merges, "community"))
            contracted = _relabel(
                _relabel(arcs, merges, "community"), merges, "partner"
            )
            arcs = checkpoint(sum_by_key(contracted, ["community", "partner"]))
            checkpoint.release_all_but(members, arcs)
            merges = checkpoint(_mergers(arcs, metrics["total"], checkpoint))
        labelled = _relabel(
            members, members.groupBy("community").agg(F.min("node")), "community"
        )
        return materialize(labelled.select("node", "degree", "community"))


def _relabel(df: DataFrame, label_mapping: DataFrame, column: str) -> DataFrame:
    """Replace the labels in ``column`` using the (old, new) pairs in ``label_mapping``."""
    joined = lookup(df, label_mapping.toDF(column, "new_name"), [column], "left")
    return joined.withColumn(column, F.coalesce("new_name", column)).drop("new_name")


def _mergers(arcs: DataFrame, total: int, keep: Materialize) -> DataFrame:
    """Select ``(community, partner)`` merges that together increase modularity.

    Each community merges into its best partner, which does not move in this pass. Every merge adds
    to the partner's volume and reduces the gain of the next. Candidates are therefore ranked by
    gain per unit of volume, highest first, and accepted while their gain exceeds the penalty from
    all candidates that may precede them.
    """
    candidates = keep(
        _select_merges_by_popularity(keep(_find_best_partners(arcs, total))).selectExpr(
            "*",
            f"struct(-round(gain / volume, 2), pmod(hash(community), {_TRANCHES})) AS tranche",
        )
    )
    window = "OVER (PARTITION BY partner ORDER BY tranche)"
    bucket_totals = (
        candidates.groupBy("partner", "tranche")
        .agg(F.expr("sum(volume) AS joining"), F.expr("min(community) AS least"))
        .selectExpr(
            "*", f"sum(joining) {window} AS joined", f"first(least) {window} AS head"
        )
    )
    return (
        lookup(candidates, bucket_totals, ["partner", "tranche"])
        .filter(f"community = head OR gain > volume * (joined - volume) / {total}")
        .select("community", "partner")
    )


def _find_best_partners(arcs: DataFrame, total: int) -> DataFrame:
    """Return the ``volume``, best ``partner`` and ``gain`` of communities with a positive gain."""
    volumes = sum_by_key(
        arcs.selectExpr("community", "double(weight) AS volume"), ["community"]
    )
    cross_arcs = lookup(arcs.filter("community <> partner"), volumes, ["community"])
    return (
        lookup(cross_arcs, volumes.toDF("partner", "its_volume"), ["partner"])
        .selectExpr("*", f"weight - volume * its_volume / {total} AS gain")
        .filter("gain > 0")
        .groupBy("community", "volume")
        .agg(
            F.expr("min(struct(-gain, partner)).partner AS partner"),
            F.expr("max(gain) AS gain"),
        )
    )


def _select_merges_by_popularity(choices: DataFrame) -> DataFrame:
    """Keep merges into a partner with a higher in-degree that has no such merge of its own."""
    priorities = (
        choices.selectExpr("stack(2, partner, 1, community, 0) AS (community, chosen)")
        .groupBy("community")
        .agg(F.expr("struct(sum(chosen), xxhash64(community), community) AS standing"))
    )
    ranked = lookup(choices, priorities, ["community"])
    ranked = lookup(ranked, priorities.toDF("partner", "its_standing"), ["partner"])
    eligible = ranked.filter("standing < its_standing").select(*choices.columns)
    return lookup(
        eligible, eligible.selectExpr("community AS partner"), ["partner"], "left_anti"
    )
