"""Reports computed from sketches and pre-aggregated counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meritline.operators import summaries
from meritline.plans.forum import ForumDataset
from meritline.plans.rollups import tag_answer_upvotes
from meritline.sources import catalog


def approx_tag_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly sketches and estimate each topic's distinct answerers per year and overall."""
    forum = ForumDataset(spark, data_dir)
    sketches = summaries.monthly_answerer_sketches(forum.posts)
    store = forum.new_store()
    store.add(catalog.ANSWERER_SKETCHES, sketches)
    return summaries.estimate_answerers_by_period(store.read(catalog.ANSWERER_SKETCHES))


def approx_topic_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of answer upvotes per user in each topic."""
    return summaries.topic_thresholds(tag_answer_upvotes(spark, data_dir))


def approx_vote_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of the delay from post to upvote, per topic and post type."""
    forum = ForumDataset(spark, data_dir)
    return summaries.vote_delay_percentiles(forum.votes, forum.index)


def approx_vote_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (user, topic) pairs that receive at least 1 in 10,000 of all credited votes."""
    forum = ForumDataset(spark, data_dir)
    return summaries.vote_heavy_hitters(forum.votes, forum.index)
