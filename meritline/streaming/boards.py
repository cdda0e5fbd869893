"""Leaderboards updated incrementally from a stream of votes.

Votes are attributed using the store's ``POST_INDEX``, which must already be populated. Each
micro-batch looks up its posts in the index, updates the affected totals in the state store, and
writes only the affected leaderboards.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritline.codes import UPVOTE
from meritline.operators import attribution, rollups
from meritline.operators.ranking import top_k
from meritline.operators.relational import sum_by_key
from meritline.sources import catalog
from meritline.sources.partitioning import TableSpec
from meritline.sources.store import Store, Transaction
from meritline.streaming.runner import ChainedQueries, start_counter_stream


def start_tag_leaderboard_stream(
    store: Store, votes: DataFrame, k: int = 10, every: str | None = None
) -> ChainedQueries:
    """Publish each tag's ``k`` most upvoted answerers after every micro-batch."""

    def compute_deltas(batch_df: DataFrame) -> DataFrame:
        return rollups.count_votes_by_tag_and_user(
            batch_df, _lookup_post_index(store, batch_df), "answer_up"
        ).drop("board")

    upvotes = _filter_upvotes(store, votes)
    schema = "tag string, user_id bigint, cnt bigint"
    publish = partial(_update_leaderboard, catalog.TAG_LEADERBOARD, k)
    return start_counter_stream(
        store, "tag_leaderboard", upvotes, compute_deltas, schema, publish, every
    )


def start_trending_tags_stream(
    store: Store,
    votes: DataFrame,
    k: int = 10,
    weeks: int = 4,
    every: str | None = None,
) -> ChainedQueries:
    """Publish the ``k`` most upvoted tags per sliding window of ``weeks`` weeks.

    A window starts every Monday. A late-arriving vote updates every window that contains its
    event date, no matter how long ago the window ended.
    """

    def compute_deltas(batch_df: DataFrame) -> DataFrame:
        attributed = attribution.attribute_daily_vote_counts(
            batch_df, _lookup_post_index(store, batch_df)
        )
        weekly_counts = sum_by_key(
            attributed.selectExpr(
                "trunc(day, 'week') AS week", "explode(tags) AS tag", "cnt"
            ),
            ["week", "tag"],
        )
        window_starts = ", ".join(
            f"week - {7 * weeks_back}" for weeks_back in range(weeks)
        )
        deltas = weekly_counts.selectExpr(
            f"explode(array({window_starts})) AS period_start", "tag", "cnt AS upvotes"
        )
        return sum_by_key(deltas, ["period_start", "tag"])

    upvotes = _filter_upvotes(store, votes)
    schema = "period_start date, tag string, upvotes bigint"
    publish = partial(_update_leaderboard, catalog.TRENDING_TAGS, k)
    return start_counter_stream(
        store, "trending_tags", upvotes, compute_deltas, schema, publish, every
    )


def _filter_upvotes(store: Store, votes: DataFrame) -> DataFrame:
    if not store.snapshot().has(catalog.POST_INDEX):
        raise ValueError("the store has no post index to credit votes by")
    return votes.filter(f"vote_type = {UPVOTE}")


def _lookup_post_index(store: Store, votes: DataFrame) -> DataFrame:
    return store.read(catalog.POST_INDEX, votes.select("post_id"))


def _update_leaderboard(
    board: TableSpec, k: int, tx: Transaction, totals: DataFrame
) -> None:
    """Upsert the top ``k`` of each group affected by the updated ``totals`` (group, member, count).

    Counts only increase, so a member can be in the new top ``k`` only if it was in the previous
    one or its count was just updated. No other totals are read or ranked.
    """
    group_col, member_col, count_col = totals.columns
    leaders = tx.read(board, totals.select(group_col)).selectExpr(
        *totals.columns, "false AS gained"
    )
    candidates = (
        leaders.union(totals.selectExpr("*", "true"))
        .groupBy(group_col, member_col)
        .agg(F.max(count_col).alias(count_col), F.max("gained").alias("gained"))
    )
    top_members = top_k(candidates, [group_col], [f"{count_col} DESC", member_col], k)
    changed_expr = f"any(gained) OVER (PARTITION BY {group_col}) AS changed"
    tx.add(board, top_members.selectExpr("*", changed_expr).filter("changed"))
