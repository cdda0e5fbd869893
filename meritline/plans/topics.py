"""Profile metrics, computed for all forum users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meritline.operators import topics
from meritline.plans.forum import ForumDataset
from meritline.sources.scratch import materialize


def user_topic_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all-time questions and answers per user and topic."""
    return topics.sum_by_user_and_tag(ForumDataset(spark, data_dir).post_credits)


def user_topic_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all-time accepted answers per user and topic."""
    return topics.sum_by_user_and_tag(ForumDataset(spark, data_dir).acceptance_credits)


def user_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all-time questions, answers and accepted answers per user and topic."""
    forum = ForumDataset(spark, data_dir)
    return topics.sum_by_user_and_tag(forum.post_credits, forum.acceptance_credits)


def topic_vote_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count upvotes and downvotes received on questions and on answers per user and topic."""
    return topics.sum_by_user_and_tag(ForumDataset(spark, data_dir).vote_credits)


def user_topic_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count votes received per user, topic, post type and direction for the profile charts."""
    return topics.user_topic_votes(topic_vote_matrix(spark, data_dir))


def user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each user's questions, answers, acceptances, upvotes and downvotes across topics."""
    return topics.user_totals(
        topics.sum_by_user(ForumDataset(spark, data_dir).all_credits)
    )


def topic_activity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count question votes, answer votes and accepted answers per user and topic with votes."""
    forum = ForumDataset(spark, data_dir)
    counts = topics.sum_by_user_and_tag(forum.vote_credits, forum.acceptance_credits)
    return topics.topic_activity_matrix(counts)


def expertise_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each user's answers in each topic."""
    return topics.expertise_share(
        topics.sum_by_user_and_tag(ForumDataset(spark, data_dir).answer_credits)
    )


def weighted_topic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's topic shares, weighted by the votes and acceptances on their answers."""
    return topics.weighted_topic_share(
        topics.sum_by_user_and_tag(ForumDataset(spark, data_dir).all_credits)
    )


def topic_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the profile percentile: a user's answer votes against the topic's answer counts."""
    forum = ForumDataset(spark, data_dir)
    counts = topics.sum_by_user_and_tag(forum.answer_credits, forum.vote_credits)
    answer_metrics = counts.selectExpr("user_id", "tag", "answers", "a_up", "a_down")
    return topics.topic_percentile(materialize(answer_metrics))


def topic_percentile_by_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each answerer's percentile within a topic by answer count."""
    counts = topics.sum_by_user_and_tag(ForumDataset(spark, data_dir).answer_credits)
    return topics.topic_percentile(counts, basis="answers")
