"""Account profiles and charts for the web front end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meritline.jobs import publishing
from meritline.operators import profiles, topics
from meritline.plans.forum import ForumDataset
from meritline.plans.topics import topic_activity_matrix, user_totals
from meritline.sources import catalog
from meritline.sources.scratch import create_scratch_dir


def build_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full nested profile of every account and return the profile table."""
    forum = ForumDataset(spark, data_dir)
    store = forum.new_store()
    with store.transaction() as tx:
        counts = tx.keep(topics.sum_by_user_and_tag(forum.all_credits))
        histogram = topics.answer_histogram(counts)
        user_profiles = profiles.build_profiles(
            forum.scored_accounts, counts, histogram
        )
        tx.replace(catalog.PROFILES, user_profiles, in_ranges=True)
    return store.read(catalog.PROFILES)


def answer_profile_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each profile request with its account's score, projects and totals, if found."""
    forum = ForumDataset(spark, data_dir)
    return profiles.resolve_profile_requests(
        forum.table("profile_requests"),
        forum.scored_accounts,
        user_totals(spark, data_dir),
    )


def export_profile_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each account's topic chart as JSON, then read back and return the documents."""
    activity = topic_activity_matrix(spark, data_dir)
    path = f"{create_scratch_dir(spark)}/charts"
    publishing.write_charts(
        profiles.build_topic_charts(ForumDataset(spark, data_dir).accounts, activity),
        path,
    )
    return publishing.read_charts(spark, path)
