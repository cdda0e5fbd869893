"""Reports that train and apply a model. ``cutoff`` is the first day excluded from training."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritline.codes import QUESTION
from meritline.models import (
    acceptance,
    recommendation,
    reputation,
    segments,
    tagging,
    voting,
)
from meritline.operators import attribution, parsing, topics
from meritline.operators.relational import get_latest_records
from meritline.plans.forum import ForumDataset
from meritline.sources import catalog
from meritline.sources.scratch import materialize


def predict_answer_acceptance(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 1, 1)
) -> DataFrame:
    """Train on answers before ``cutoff`` and predict the acceptance probability of newer ones."""
    return acceptance.predict_answer_acceptance(
        ForumDataset(spark, data_dir).index, cutoff
    )


def recommend_topics(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 1, 1)
) -> DataFrame:
    """Recommend five new topics to each answerer using collaborative filtering."""
    answers = attribution.answer_tag_facts(ForumDataset(spark, data_dir).posts)
    answer_counts = (
        answers.filter(f"day < DATE '{cutoff}'")
        .groupBy("user_id", "tag")
        .agg(F.expr("count(*) AS answers"))
    )
    return recommendation.recommend_topics(answer_counts)


def cluster_experts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster established answerers into twelve segments by topic distribution."""
    return segments.cluster_experts(
        topics.sum_by_user_and_tag(ForumDataset(spark, data_dir).answer_credits)
    )


def estimate_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reputation from activity, so users missing from the dump need not default to 0."""
    forum = ForumDataset(spark, data_dir)
    users = forum.users("reputation")
    return reputation.estimate_reputation(forum.posts, forum.votes, forum.index, users)


def suggest_question_tags(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 10, 1)
) -> DataFrame:
    """Suggest three tags for each new or untagged inbox question, based on question text."""
    posts = parsing.ingest_posts(
        ForumDataset(spark, data_dir).lines("posts"), with_text=True
    )
    # A post of any type can supersede a question, so keep all rows but only the questions' text.
    text_exprs = [
        f"if(post_type = {QUESTION}, {column}, NULL) AS {column}"
        for column in ("title", "body")
    ]
    versioned_posts = catalog.with_dump_version(posts).selectExpr(
        "post_id", "post_type", "created_on", "tags", *text_exprs, "version"
    )
    latest_posts = get_latest_records(tagging.with_words(versioned_posts), ["post_id"])
    questions = materialize(latest_posts.filter(f"post_type = {QUESTION}"))
    is_training = f"size(tags) > 0 AND created_on < DATE '{cutoff}'"
    return tagging.suggest_tags(
        questions.filter(is_training), questions.filter(f"NOT ({is_training})")
    )


def flag_unusual_voting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's most anomalous topic, flagging bursty or sustained upvoting."""
    forum = ForumDataset(spark, data_dir)
    return voting.flag_unusual_voting(forum.votes, forum.index)
