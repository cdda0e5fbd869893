"""Row-level reports that attribute posts, acceptances and votes to users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meritline.operators import attribution
from meritline.plans.forum import ForumDataset


def owned_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return question records that have an owner, with parsed tags and without deduplication."""
    return attribution.filter_owned_questions(
        ForumDataset(spark, data_dir).posts
    ).selectExpr(
        "post_id",
        "user_id",
        "created_on",
        "accepted_answer_id",
        "tags",
        "view_count",
        "loaded_at",
    )


def owned_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return answer records that have an owner, with their own tags and without deduplication."""
    return attribution.filter_owned_answers(
        ForumDataset(spark, data_dir).posts
    ).selectExpr("post_id", "user_id", "created_on", "parent_id", "tags", "loaded_at")


def post_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup from post ID to owner, type and tags for attributing votes and acceptances."""
    return ForumDataset(spark, data_dir).index


def inherit_answer_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return owned answers with their tags, falling back to the parent question's tags."""
    return attribution.inherit_answer_tags(
        ForumDataset(spark, data_dir).posts
    ).selectExpr(
        "post_id",
        "user_id",
        "parent_id",
        "created_on",
        "loaded_at",
        "tags",
        "inherited",
    )


def resolve_accepted_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each acceptance with the answer's author and the question's date and tags."""
    forum = ForumDataset(spark, data_dir)
    return attribution.resolve_accepted_answers(forum.posts, forum.index)


def attribute_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each credited vote with the owner, type and tags of its post."""
    forum = ForumDataset(spark, data_dir)
    return attribution.attribute_votes(forum.votes, forum.index).drop("posted_on")


def post_tag_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each question and answer to its author, with one row per tag."""
    return attribution.post_tag_facts(ForumDataset(spark, data_dir).posts)


def accepted_tag_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each accepted answer to its author, with one row per question tag."""
    forum = ForumDataset(spark, data_dir)
    return attribution.accepted_tag_facts(forum.posts, forum.index)


def vote_tag_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each vote to the owner of its post, with one row per tag."""
    forum = ForumDataset(spark, data_dir)
    return attribution.vote_tag_facts(forum.votes, forum.index)
