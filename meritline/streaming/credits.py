"""Incrementally update attribution, vote counts and scores from streams of typed records."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meritline.codes import DOWNVOTE, UPVOTE
from meritline.jobs.ledger import record_activity
from meritline.operators import identity, parsing
from meritline.operators.relational import lookup, union_all
from meritline.sources import catalog
from meritline.sources.partitioning import TableSpec
from meritline.sources.store import Store, Transaction
from meritline.streaming.runner import follow, start_stateful_stream


def start_activity_stream(
    store: Store,
    posts: DataFrame,
    votes: DataFrame | None = None,
    tables: Collection[TableSpec] = catalog.ROLLUPS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the post index and the rollup ``tables`` from streams of posts and votes.

    A row that arrives before the post it references is stored as an unresolved link and attributed
    once that post arrives. Both streams run in one query, so the store has a single writer.
    """
    streams = {"posts": posts} if votes is None else {"posts": posts, "votes": votes}
    combined = union_all(
        df.selectExpr("*", f"'{kind}' AS kind") for kind, df in streams.items()
    )

    def apply_batch(tx: Transaction, batch_df: DataFrame) -> None:
        new_posts = catalog.with_history_version(
            parsing.with_tags(batch_df.filter("kind = 'posts'"))
        )
        new_votes = None if votes is None else batch_df.filter("kind = 'votes'")
        record_activity(tx, new_posts, new_votes, tables)

    return follow(store, "activity", combined, apply_batch, every)


def start_vote_count_stream(
    store: Store, votes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Count deduplicated votes per post. A newer version of a vote retracts the previous one.

    The state store holds every version of a vote with the timestamp of its micro-batch, which
    identifies the version that was counted before the current batch.
    """
    vote_versions = (
        votes.selectExpr("*", "current_timestamp() AS batch")
        .groupBy("vote_id")
        .agg(
            F.expr("collect_set(struct(loaded_at, post_id, vote_type, batch)) AS seen")
        )
        .selectExpr("seen", "current_timestamp() AS present")
    )

    def apply_updates(tx: Transaction, updates_df: DataFrame) -> None:
        signed_votes = updates_df.selectExpr(
            "array_max(seen) AS new",
            "array_max(filter(seen, d -> d.batch <> present)) AS old",
        ).selectExpr(
            "stack(2, new.post_id, new.vote_type, 1, old.post_id, old.vote_type, -1)"
            " AS (post_id, vote_type, sign)"
        )
        deltas = signed_votes.filter("post_id IS NOT NULL").selectExpr(
            "post_id",
            f"if(vote_type = {UPVOTE}, sign, 0) AS upvotes",
            f"if(vote_type = {DOWNVOTE}, sign, 0) AS downvotes",
            f"if(vote_type IN ({UPVOTE}, {DOWNVOTE}), 0, sign) AS other_votes",
        )
        tx.add(
            catalog.VOTE_TALLIES, deltas.selectExpr("*", "upvotes - downvotes AS net")
        )

    return start_stateful_stream(
        store, "vote_tallies", vote_versions, apply_updates, every
    )


def start_score_stream(
    store: Store,
    snapshots: DataFrame,
    accounts: DataFrame,
    memberships: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Score each resolved account from its user's latest snapshot, regardless of arrival order.

    ``accounts`` and ``memberships`` are used only to initialize the score table on the first run.
    """
    if not store.snapshot().has(catalog.ACCOUNT_SCORES):
        accounts_with_projects = identity.with_projects(accounts, memberships)
        initial_df = accounts_with_projects.selectExpr(
            "*", "0 AS reputation", "NULL AS snapshot_at"
        )
        store.add(catalog.ACCOUNT_SCORES, identity.with_contributor_score(initial_df))

    def apply_batch(tx: Transaction, batch_df: DataFrame) -> None:
        existing_df = tx.read(catalog.ACCOUNT_SCORES, batch_df.select("user_id"))
        newer_df = lookup(
            existing_df.drop("reputation", "score"),
            identity.get_latest_users(batch_df, "reputation"),
            ["user_id"],
            where="snapshot_at IS NULL OR loaded_at > snapshot_at",
        )
        updates_df = newer_df.drop("snapshot_at").withColumnRenamed(
            "loaded_at", "snapshot_at"
        )
        tx.add(catalog.ACCOUNT_SCORES, identity.with_contributor_score(updates_df))

    return follow(store, "scores", snapshots, apply_batch, every)
