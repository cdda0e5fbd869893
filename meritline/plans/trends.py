"""Trend reports for topics and users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meritline.operators import trends
from meritline.plans.forum import ForumDataset


def tag_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly activity, question share and growth per tag, including inactive months."""
    return trends.tag_monthly_trend(ForumDataset(spark, data_dir).posts)


def tag_answer_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return answered and accepted question counts and time to first answer per tag."""
    return trends.tag_answer_health(ForumDataset(spark, data_dir).index)


def rolling_user_upvotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily, rolling 30-day and cumulative upvotes per user."""
    forum = ForumDataset(spark, data_dir)
    return trends.rolling_user_upvotes(forum.votes, forum.index)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly contributor retention, with cohorts defined by month of first post."""
    return trends.cohort_retention(ForumDataset(spark, data_dir).posts)


def yearly_leaderboard_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten answerers per tag and year, with their year-over-year rank change."""
    return trends.yearly_leaderboard_moves(ForumDataset(spark, data_dir).posts)


def reputation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's reputation history (SCD Type 2), with the delta at each change."""
    return trends.reputation_history(ForumDataset(spark, data_dir).table("forum_users"))


def reputation_at_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each answer with its author's last known reputation as of its creation date."""
    forum = ForumDataset(spark, data_dir)
    return trends.reputation_at_answer(forum.index, forum.table("forum_users"))
