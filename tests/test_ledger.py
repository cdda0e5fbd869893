"""Test that incremental credit attribution produces the same tables as a full recompute."""

import random

import pytest
from meritline.jobs.ledger import record_activity
from meritline.operators import parsing
from meritline.plans import audits_sql, credits_sql, rollups_sql
from meritline.sources import catalog
from tests.support import answer, make_df, make_question, rows, vote

EXPECTED_SQL = {
    catalog.POST_INDEX: credits_sql.POST_INDEX,
    catalog.UNRESOLVED_LINKS: f"""
        SELECT kind, target_id, reason, count(*) AS cnt
        FROM ({audits_sql.UNRESOLVED_REFERENCES}) GROUP BY ALL""",
    catalog.DAILY_VOTES_BY_USER: rollups_sql.DAILY_TAG_VOTES,
    catalog.DAILY_VOTES_BY_TAG: rollups_sql.DAILY_TAG_VOTES,
    **{
        table: getattr(rollups_sql, table.name.upper())
        for table in (*catalog.POST_ROLLUPS, *catalog.VOTE_BOARD_TABLES.values())
    },
}


def ingest_batch(store, posts=None, votes=None, tables=catalog.ROLLUPS, show=()):
    """Ingest a batch and return the rows it added to each table in ``show``."""
    if posts is not None:
        posts = parsing.with_tags(make_df(store.spark, "forum_posts", posts))
        posts = catalog.with_history_version(posts)
    if votes is not None:
        votes = make_df(store.spark, "forum_votes", votes)
    with store.transaction() as tx:
        record_activity(tx, posts, votes, tables)
        return [rows(tx.added[table]) for table in show]


def test_batch_writes_only_changed_rows(store):
    table = catalog.DAILY_VOTES_BY_USER
    posts = [
        make_question(1, 4, "<old>"),
        answer(2, 7, 1),
        make_question(3, 4, "<other>"),
        answer(4, 7, 3),
    ]
    ingest_batch(store, posts, [vote(1, 2), vote(2, 4)], [table])
    batch = [make_question(1, 4, "<new>", load=2), posts[2]]
    vote_deltas, index_rows = ingest_batch(
        store, batch, tables=[table], show=[table, catalog.POST_INDEX]
    )
    assert [(user_id, tag, cnt) for _, user_id, tag, *_, cnt in vote_deltas] == [
        (7, "new", 1),
        (7, "old", -1),
    ]
    assert [post_id for post_id, *_ in index_rows] == [1, 2]


def test_rollup_selection_must_include_dependencies_and_cannot_change(store):
    with pytest.raises(ValueError, match="derived from daily_tag_posts"):
        ingest_batch(store, tables=[catalog.TAG_USER_ANSWERS])
    ingest_batch(store, tables=[catalog.DAILY_TAG_POSTS])
    with pytest.raises(ValueError, match="this store maintains"):
        ingest_batch(store)
