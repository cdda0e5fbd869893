"""Daily and all-time counts per user and tag, leaderboards and timelines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meritline.codes import ANSWER, QUESTION
from meritline.jobs import ledger, readback
from meritline.operators import rollups
from meritline.operators.relational import select_by_key
from meritline.plans.forum import ForumDataset
from meritline.sources import catalog
from meritline.sources.scratch import materialize


def daily_question_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum question views per asker and question creation date."""
    return rollups.daily_question_views(ForumDataset(spark, data_dir).posts)


def daily_tag_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count questions and answers per day, author and tag in a single table."""
    return rollups.daily_tag_posts(ForumDataset(spark, data_dir).posts)


def daily_tag_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count questions per day, asker and tag."""
    return daily_tag_posts(spark, data_dir).filter(f"post_type = {QUESTION}")


def daily_tag_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count answers per day, answerer and tag."""
    return daily_tag_posts(spark, data_dir).filter(f"post_type = {ANSWER}")


def daily_tag_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted answers per question creation date, answerer and tag."""
    forum = ForumDataset(spark, data_dir)
    return rollups.daily_tag_accepted(forum.posts, forum.index)


def daily_tag_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count votes received per day, post owner, tag, post type and vote type."""
    forum = ForumDataset(spark, data_dir)
    return rollups.daily_tag_votes(forum.votes, forum.index)


def tag_user_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all-time questions per tag and user."""
    return rollups.count_posts_by_tag_and_user(
        ForumDataset(spark, data_dir).posts, QUESTION
    )


def tag_user_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all-time answers per tag and user."""
    return rollups.count_posts_by_tag_and_user(
        ForumDataset(spark, data_dir).posts, ANSWER
    )


def tag_question_upvotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all-time upvotes on questions per tag and asker."""
    return _leaderboard_counts(ForumDataset(spark, data_dir), "question_up")


def tag_question_downvotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all-time downvotes on questions per tag and asker."""
    return _leaderboard_counts(ForumDataset(spark, data_dir), "question_down")


def tag_answer_upvotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all-time upvotes on answers per tag and answerer."""
    return _leaderboard_counts(ForumDataset(spark, data_dir), "answer_up")


def tag_answer_downvotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all-time downvotes on answers per tag and answerer."""
    return _leaderboard_counts(ForumDataset(spark, data_dir), "answer_down")


def tag_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct answerers and askers per tag."""
    return rollups.tag_population(ForumDataset(spark, data_dir).posts)


def top_answerers_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users in each tag by answer count."""
    top_answerers = rollups.tag_leaderboard(tag_user_answers(spark, data_dir), k=10)
    return top_answerers.selectExpr("tag", "pos", "user_id", "cnt")


def tag_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all answerers in each tag by answer count."""
    ranked = rollups.tag_leaderboard(tag_user_answers(spark, data_dir))
    return ranked.selectExpr("tag", "pos", "user_id", "cnt")


def tag_vote_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users in each tag by upvotes and by downvotes, separately for questions and answers."""
    forum = ForumDataset(spark, data_dir)
    return rollups.tag_leaderboard(
        rollups.count_votes_by_tag_and_user(forum.votes, forum.index)
    )


def activity_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's daily time series of views, posts, acceptances and votes, newest first."""
    forum = ForumDataset(spark, data_dir)
    return rollups.activity_timeline(
        {
            "views": rollups.daily_question_views(forum.posts),
            "posts": rollups.daily_tag_posts(forum.posts),
            "accepted": rollups.daily_tag_accepted(forum.posts, forum.index),
            "votes": rollups.daily_tag_votes(forum.votes, forum.index),
        }
    )


def requested_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily vote counts keyed by user, then read back those for the requested profiles."""
    forum = ForumDataset(spark, data_dir)
    store = forum.new_store()
    daily_votes = rollups.daily_tag_votes(forum.votes, forum.index)
    store.add(catalog.DAILY_VOTES_BY_USER, daily_votes, merged=True)
    requested_accounts = select_by_key(
        forum.accounts, forum.table("profile_requests").select("account_id")
    )
    user_ids = materialize(
        requested_accounts.select("user_id").filter("user_id IS NOT NULL")
    )
    return store.read(catalog.DAILY_VOTES_BY_USER, user_ids).selectExpr(
        "user_id", "tag", "post_type", "vote_type", "day", "cnt"
    )


def fetch_topic_tables(
    spark: SparkSession,
    data_dir: str,
    tags: Sequence[str] = ("404", "null", "雲ゼロ", "no-such-topic"),
) -> DataFrame:
    """Populate the tables keyed by topic, then fetch ``tags`` and the tag with the most answerers.

    Earlier loads are written first, then the latest load is applied incrementally.
    """
    forum = ForumDataset(spark, data_dir)
    store = forum.new_store()
    tables = (
        *readback.TOPIC_TABLES,
        catalog.DAILY_TAG_POSTS,
        catalog.DAILY_VOTES_BY_USER,
    )
    source_dfs = [
        df.withColumn("newest", df.selectExpr("max(loaded_at)").scalar())
        for df in (catalog.with_history_version(forum.posts), forum.votes)
    ]
    for load_filter in ("loaded_at < newest", "loaded_at = newest"):
        with store.transaction() as tx:
            ledger.record_activity(
                tx, *[df.filter(load_filter) for df in source_dfs], tables
            )
    answerer_counts = store.read(catalog.TAG_USER_ANSWERS).groupBy("tag").count()
    top_tag_rows = answerer_counts.orderBy(answerer_counts["count"].desc(), "tag").take(
        1
    )
    return readback.fetch_topics(
        store.snapshot(), *tags, *[row.tag for row in top_tag_rows]
    )


def _leaderboard_counts(forum: ForumDataset, leaderboard: str) -> DataFrame:
    return rollups.count_votes_by_tag_and_user(
        forum.votes, forum.index, leaderboard
    ).drop("board")
