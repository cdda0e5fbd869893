"""Daily and all-time aggregates of attributed activity, and the rankings built on them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritline.codes import ANSWER, DOWNVOTE, QUESTION, UPVOTE
from meritline.operators import attribution
from meritline.operators.ranking import number_rows, top_k
from meritline.operators.relational import (
    sum_by_key,
    estimate_num_partitions,
    union_all,
)

# Maps each vote leaderboard to the post type and vote type it counts.
VOTE_LEADERBOARDS = {
    "question_up": (QUESTION, UPVOTE),
    "question_down": (QUESTION, DOWNVOTE),
    "answer_up": (ANSWER, UPVOTE),
    "answer_down": (ANSWER, DOWNVOTE),
}
DAILY_VOTE_KEY = ("day", "user_id", "tag", "post_type", "vote_type")


def daily_question_views(posts: DataFrame) -> DataFrame:
    """Sum question views per author and creation day, regardless of tags."""
    views = attribution.filter_owned_questions(posts).selectExpr(
        "created_on AS day", "user_id", "view_count AS cnt"
    )
    return sum_by_key(views, ["day", "user_id"])


def daily_tag_posts(posts: DataFrame) -> DataFrame:
    """Count questions and answers per day, author, tag and post type."""
    facts = attribution.post_tag_facts(posts).repartition(
        estimate_num_partitions(posts), "user_id", "tag"
    )
    return _count_by_key(facts, "day", "user_id", "tag", "post_type")


def daily_tag_accepted(posts: DataFrame, post_index: DataFrame) -> DataFrame:
    """Count accepted answers per question creation day, answerer and tag."""
    return _count_by_key(
        attribution.accepted_tag_facts(posts, post_index), "day", "user_id", "tag"
    )


def daily_tag_votes(votes: DataFrame, post_index: DataFrame) -> DataFrame:
    """Count votes received per day, post owner, tag, post type and vote type.

    Few rows share a key, so they are only aggregated after the shuffle. Partitioning by user and
    tag colocates their days, which compresses far better than shuffling on the full key.
    """
    tag_votes = attribution.vote_tag_counts(
        attribution.count_daily_votes(votes), post_index
    )
    return sum_by_key(
        tag_votes.repartition(estimate_num_partitions(votes), "user_id", "tag"),
        DAILY_VOTE_KEY,
    )


def count_posts_by_tag_and_user(posts: DataFrame, post_type: int) -> DataFrame:
    """Count all-time questions or answers per tag and user."""
    facts = attribution.post_tag_facts(posts).filter(f"post_type = {post_type}")
    return _count_by_key(facts, "tag", "user_id")


def count_votes_by_tag_and_user(
    votes: DataFrame, post_index: DataFrame, *boards: str
) -> DataFrame:
    """Count all-time votes per board, tag and user; ``boards`` defaults to ``VOTE_LEADERBOARDS``.

    Votes are pre-aggregated to one row per post, and the index join reuses that partitioning.
    """
    selected_boards = {
        board: VOTE_LEADERBOARDS[board] for board in boards or VOTE_LEADERBOARDS
    }
    vote_types = sorted({vote_type for _, vote_type in selected_boards.values()})
    post_vote_counts = (
        votes.filter(f"vote_type IN ({', '.join(map(str, vote_types))})")
        .groupBy("post_id")
        .agg(
            *[
                F.expr(f"count_if(vote_type = {code}) AS type_{code}")
                for code in vote_types
            ]
        )
    )
    stack_args = ", ".join(
        f"'{board}', if(post_type = {post_type}, type_{vote_type}, 0)"
        for board, (post_type, vote_type) in selected_boards.items()
    )
    tag_votes = (
        post_vote_counts.join(attribution.filter_vote_targets(post_index), "post_id")
        .selectExpr(
            "user_id",
            "tags",
            f"stack({len(selected_boards)}, {stack_args}) AS (board, cnt)",
        )
        .filter("cnt > 0")
        .selectExpr("board", "explode(tags) AS tag", "user_id", "cnt")
    )
    return sum_by_key(tag_votes, ["board", "tag", "user_id"])


def sum_daily_counts(
    daily_df: DataFrame, post_type: int, vote_type: int | None = None
) -> DataFrame:
    """Sum one series of a daily post or vote table across all days, per tag and user."""
    series = daily_df.filter(f"post_type = {post_type}")
    if vote_type is not None:
        series = series.filter(f"vote_type = {vote_type}")
    return (
        series.groupBy("tag", "user_id")
        .agg(F.expr("sum(cnt) AS cnt"))
        .filter("cnt <> 0")
    )


def tag_leaderboard(counts: DataFrame, k: int | None = None) -> DataFrame:
    """Rank users by ``cnt`` within each tag, and board if present; ties go to the lower user ID.

    Returns the top ``k`` of each group, or the full ranking if ``k`` is not given.
    """
    group_cols = [column for column in ("board", "tag") if column in counts.columns]
    order_by = ["cnt DESC", "user_id"]
    return (
        number_rows(counts, group_cols, order_by)
        if k is None
        else top_k(counts, group_cols, order_by, k)
    )


def tag_population(posts: DataFrame) -> DataFrame:
    """Count each tag's answerers, askers and users who are both, and its answers and questions."""
    user_counts = (
        attribution.post_tag_facts(posts)
        .groupBy("tag", "user_id")
        .agg(
            F.expr(f"count_if(post_type = {ANSWER}) AS answered"),
            F.expr(f"count_if(post_type = {QUESTION}) AS asked"),
        )
    )
    return user_counts.groupBy("tag").agg(
        F.expr("count_if(answered > 0) AS n_answerers"),
        F.expr("count_if(asked > 0) AS n_askers"),
        F.expr("count_if(answered > 0 AND asked > 0) AS n_both"),
        F.expr("sum(answered) AS answers"),
        F.expr("sum(asked) AS questions"),
    )


def activity_timeline(series: Mapping[str, DataFrame]) -> DataFrame:
    """Union the named daily tables and number each timeline's days, most recent first.

    A timeline has at most one row per day, so even the most active user's window is small. Tables
    are numbered separately, so one already partitioned by user and tag is not shuffled again.
    """

    def get_dimension_cols(daily_df: DataFrame) -> list[str]:
        return [
            column
            for column in ("tag", "post_type", "vote_type")
            if column in daily_df.columns
        ]

    def number_days(name: str, daily_df: DataFrame) -> DataFrame:
        # Put user_id first because Spark sorts fastest when the leading key has high cardinality.
        partition_cols = ", ".join(["user_id", *get_dimension_cols(daily_df)])
        pos_expr = f"bigint(row_number() OVER (PARTITION BY {partition_cols} ORDER BY day DESC)) AS pos"
        return daily_df.selectExpr("*", pos_expr).withColumn("series", F.lit(name))

    timelines = union_all(
        number_days(name, daily_df) for name, daily_df in series.items()
    )
    return timelines.select(
        "series", "user_id", *get_dimension_cols(timelines), "day", "cnt", "pos"
    )


def _count_by_key(facts: DataFrame, *key: str) -> DataFrame:
    return facts.groupBy(*key).agg(F.expr("count(*) AS cnt"))
