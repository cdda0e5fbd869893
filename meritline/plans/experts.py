"""Expert search and user matching reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meritline.operators import (
    attribution,
    experts,
    identity,
    parsing,
    similarity,
    topics,
)
from meritline.plans.forum import ForumDataset
from meritline.plans.rollups import top_answerers_by_tag


def find_topic_experts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts per topic, with their ranking metrics and projects."""
    forum = ForumDataset(spark, data_dir)
    counts = topics.sum_by_user_and_tag(
        forum.answer_credits, forum.acceptance_credits, forum.vote_credits
    )
    return experts.find_topic_experts(forum.scored_accounts, counts)


def project_topic_expertise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each open-source project's top five forum topics by its committers' answer count."""
    forum = ForumDataset(spark, data_dir)
    return experts.project_topic_expertise(
        identity.map_projects_to_users(forum.accounts, forum.memberships),
        topics.sum_by_user_and_tag(forum.answer_credits, forum.acceptance_credits),
    )


def location_topic_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three answerers per location and topic."""
    forum = ForumDataset(spark, data_dir)
    return experts.location_topic_leaders(
        forum.users("reputation", "user_location"),
        topics.sum_by_user_and_tag(forum.answer_credits),
    )


def route_open_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to three top answerers for each unanswered question."""
    forum = ForumDataset(spark, data_dir)
    top_answerers = top_answerers_by_tag(spark, data_dir)
    return experts.route_open_questions(forum.posts, forum.index, top_answerers)


def user_post_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's deduplicated posts, acceptances and votes, without per-tag fan-out."""
    forum = ForumDataset(spark, data_dir)
    return experts.user_post_totals(forum.index, forum.votes)


def suggest_identity_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match forum users by name to committers that are not linked to an account."""
    forum = ForumDataset(spark, data_dir)
    committers = parsing.ingest_committers(forum.lines("committers"))
    return identity.suggest_identity_links(
        committers, forum.accounts, forum.users("display_name")
    )


def similar_experts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five similar users per answerer, based on overlap in answered topics."""
    answer_facts = attribution.answer_tag_facts(ForumDataset(spark, data_dir).posts)
    return similarity.find_similar_users(answer_facts.select("user_id", "tag"))
