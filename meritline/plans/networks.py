"""Reports on the user, account and tag graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritline.graph.communities import find_communities
from meritline.graph.components import connected_components
from meritline.graph.distance import find_nearest_sources
from meritline.graph.hits import compute_hits
from meritline.graph.pagerank import page_rank
from meritline.operators import identity, networks
from meritline.operators.relational import lookup, select_by_key, with_group_size
from meritline.plans.forum import ForumDataset


def mutual_acceptance_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users who accept each other's answers, a sign of reputation gaming."""
    return networks.mutual_acceptance_pairs(
        networks.build_acceptance_edges(ForumDataset(spark, data_dir).index)
    )


def expert_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank on the acceptance graph, so acceptance by an expert carries more weight."""
    ranks = page_rank(
        networks.build_acceptance_edges(ForumDataset(spark, data_dir).index)
    )
    return ranks.selectExpr(
        "node AS user_id", "incoming AS n_accepted", "rank AS authority"
    )


def topic_authority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute HITS scores per topic, with answerers as authorities and askers as hubs."""
    scores = compute_hits(
        networks.build_answer_edges(ForumDataset(spark, data_dir).index)
    )
    return scores.selectExpr("graph AS tag", "node AS user_id", "authority", "hub")


def committer_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's nearest committer in the acceptance graph and the distance in hops."""
    forum = ForumDataset(spark, data_dir)
    edges = networks.build_acceptance_edges(forum.index).selectExpr(
        "source AS a", "target AS b"
    )
    committers = select_by_key(forum.accounts, forum.memberships.select("committer_id"))
    distances = find_nearest_sources(
        edges, committers.selectExpr("user_id AS node").distinct()
    )
    return distances.selectExpr("node AS user_id", "hops", "nearest AS nearest_user_id")


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that share a forum or committer identity, directly or transitively."""
    registrations = ForumDataset(spark, data_dir).table("accounts")
    claims = identity.extract_identity_claims(registrations)
    # Linking each account to the claim's lowest account ID connects them without a pairwise join.
    min_account_ids = claims.groupBy("claim").agg(F.expr("min(account_id) AS b"))
    edges = (
        lookup(claims, min_account_ids, ["claim"])
        .selectExpr("account_id AS a", "b")
        .filter("a <> b")
    )
    clusters = with_group_size(connected_components(edges), ["component"], "size")
    accounts = registrations.selectExpr("account_id AS node").distinct()
    return accounts.join(clusters, "node", "left").selectExpr(
        "node AS account_id",
        "coalesce(component, node) AS cluster_id",
        "coalesce(size, 1) AS cluster_size",
    )


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tag pairs that co-occur on questions, with their association strength."""
    return networks.tag_cooccurrence(ForumDataset(spark, data_dir).index)


def tag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tags into fields of expertise by community detection on the co-occurrence graph."""
    tag_pairs = networks.count_tag_pairs(
        networks.count_tag_sets(ForumDataset(spark, data_dir).index)
    )
    communities = find_communities(
        tag_pairs.selectExpr("tag_a AS a", "tag_b AS b", "n_both AS weight")
    )
    return with_group_size(
        communities, ["community"], "community_size"
    ).withColumnRenamed("node", "tag")
