"""Test streaming queries under restarts, batch replays, failures and late-arriving data."""

import os
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from meritline.operators import attribution, identity, parsing
from meritline.sources import catalog
from meritline.sources.files import Location
from meritline.sources.store import Store
from meritline.sources.tables import SCHEMAS
from meritline.streaming import boards, credits
from meritline.streaming.runner import read_table_stream
from tests.sample_forum import ACCOUNTS, voted
from tests.support import (
    answer,
    make_arrow_table,
    day,
    make_df,
    moment,
    make_question,
    rows,
    vote,
    write_dump,
)


class LandingDir:
    """Landing directory for an input table's Parquet files."""

    def __init__(self, spark, root, table):
        self.spark = spark
        self.table = table
        self.folder = root / table
        self.folder.mkdir()

    def land(self, *records):
        file_count = len(list(self.folder.iterdir()))
        path = self.folder / f"{file_count}.parquet"
        pq.write_table(make_arrow_table(SCHEMAS[self.table], records), path)
        os.utime(path, (file_count + 1, file_count + 1))

    def stream(self):
        return read_table_stream(
            self.spark, str(self.folder), self.table, files_per_batch=1
        )


def run_with_replay(start_query, monkeypatch):
    """Fail the query right after its first batch is published, then restart to force a replay."""
    original_publish = Store.publish

    def publish_and_fail(store, manifest):
        original_publish(store, manifest)
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "publish", publish_and_fail)
        start_query().awaitTermination()
    start_query().awaitTermination()


def run_until_rename_into(dir_name, start_query, monkeypatch):
    """Run a query and fail it right after it renames a path into the named directory."""
    original_move_to = Location.move_to

    def move_and_fail(self, target):
        original_move_to(self, target)
        if dir_name in Path(target.path).parts:
            raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Location, "move_to", move_and_fail)
        start_query().awaitTermination()


@pytest.fixture
def votes(spark, tmp_path):
    return LandingDir(spark, tmp_path, "forum_votes")


@pytest.fixture
def index(spark, store):
    posts = [
        make_question(1, 4, "<a>"),
        answer(2, 7, 1),
        answer(3, 9, 1),
        make_question(4, 4, "<b>"),
    ]
    versioned = catalog.with_history_version(
        parsing.with_tags(make_df(spark, "forum_posts", posts))
    )
    store.add(catalog.POST_INDEX, attribution.post_index(versioned))


def test_unresolved_votes_are_attributed_to_latest_post_version(
    spark, store, tmp_path, votes, monkeypatch
):
    posts = LandingDir(spark, tmp_path, "forum_posts")
    table = catalog.DAILY_VOTES_BY_USER

    def start_query():
        return credits.start_activity_stream(
            store, posts.stream(), votes.stream(), [table]
        )

    votes.land(vote(1, 2), vote(1, 2))
    posts.land(answer(2, 7, 1))
    run_with_replay(start_query, monkeypatch)
    assert rows(store.read(table)) == []
    assert rows(store.read(catalog.UNRESOLVED_LINKS), "kind", "cnt") == [
        ("answer", 1),
        ("vote", 2),
    ]

    posts.land(make_question(1, 4, "<new>", load=3))
    posts.land(make_question(1, 4, "<stale>", load=2), answer(2, 9, 1, load=2))
    start_query().awaitTermination()
    assert rows(store.read(table)) == [(day(1), 9, "new", 2, 2, 2)]
    assert rows(store.read(catalog.UNRESOLVED_LINKS)) == []


def test_vote_counts_deduplicate_by_latest_version(store, votes, monkeypatch):
    votes.land(vote(1, 10), vote(1, 10), vote(2, 10, 3, load=5), vote(3, 11))
    votes.land(vote(1, 10), vote(2, 10, 2, load=4), vote(3, 12, 5, load=2))
    run_with_replay(
        lambda: credits.start_vote_count_stream(store, votes.stream()), monkeypatch
    )
    assert rows(store.read(catalog.VOTE_TALLIES)) == [
        (10, 1, 1, 0, 0),
        (12, 0, 0, 1, 0),
    ]


def test_leaderboard_counts_votes_received_outside_top_k(
    store, votes, index, monkeypatch
):
    def start_query():
        return boards.start_tag_leaderboard_stream(store, votes.stream(), k=1)

    votes.land(*[vote(1, 2)] * 3, *[vote(2, 3)] * 2, vote(3, 1))
    run_with_replay(start_query, monkeypatch)
    assert rows(store.read(catalog.TAG_LEADERBOARD)) == [("a", 1, 7, 3)]
    votes.land(*[vote(4, 3)] * 2)
    votes.land(vote(5, 2, vote_type=3))
    start_query().awaitTermination()
    assert rows(store.read(catalog.TAG_LEADERBOARD)) == [("a", 1, 9, 4)]


def test_deltas_emitted_before_crash_are_counted_exactly_once(
    store, votes, index, monkeypatch
):
    def start_query():
        return boards.start_tag_leaderboard_stream(store, votes.stream())

    votes.land(vote(1, 2), vote(2, 2))
    run_until_rename_into("gains", start_query, monkeypatch)
    votes.land(vote(3, 2))
    start_query().awaitTermination()
    assert rows(store.read(catalog.TAG_LEADERBOARD)) == [("a", 1, 7, 3)]
    # Only the RocksDB state store writes changelog files.
    assert list(Path(store.root).rglob("*.changelog"))
    assert store.spark.streams.active == []


def test_stream_restarts_after_interrupted_first_checkpoint_write(store, votes, index):
    # Simulate the temp file left behind by the interrupted write.
    offsets_dir = Path(store.root, "streams/tag_leaderboard_totals/checkpoint/offsets")
    write_dump(offsets_dir, ".0.unfinished.tmp", [])
    votes.land(vote(1, 2))
    boards.start_tag_leaderboard_stream(store, votes.stream()).awaitTermination()
    assert rows(store.read(catalog.TAG_LEADERBOARD)) == [("a", 1, 7, 1)]


def test_leaderboard_stream_publishes_until_stopped(store, votes, index):
    votes.land(vote(1, 2))
    query = boards.start_tag_leaderboard_stream(store, votes.stream(), every="1 second")
    try:
        deadline = time.time() + 120
        while (
            not store.snapshot().has(catalog.TAG_LEADERBOARD) and time.time() < deadline
        ):
            assert not query.awaitTermination(0.2)
    finally:
        query.stop()
    assert rows(store.read(catalog.TAG_LEADERBOARD)) == [("a", 1, 7, 1)]
    assert store.spark.streams.active == []


def test_late_votes_update_their_event_time_windows(store, votes, index, monkeypatch):
    sunday, monday = 11, 12
    votes.land(vote(1, 1, on=monday))
    votes.land(vote(2, 4, on=sunday), vote(3, 4, on=sunday))
    run_with_replay(
        lambda: boards.start_trending_tags_stream(store, votes.stream(), k=1, weeks=2),
        monkeypatch,
    )
    assert rows(store.read(catalog.TRENDING_TAGS)) == [
        (day(monday - 14), 1, "b", 2),
        (day(monday - 7), 1, "b", 2),
        (day(monday), 1, "a", 1),
    ]


def test_stale_snapshot_does_not_update_score(spark, store, tmp_path):
    snapshots = LandingDir(spark, tmp_path, "forum_users")
    accounts = identity.resolve_accounts(make_df(spark, "accounts", ACCOUNTS[:2]))
    members = make_df(spark, "project_members", [("bob", "kafka")])
    files_per_run = []
    for reputation, load in ((50, 2), (80, 1)):
        snapshots.land(
            {"user_id": 9, "reputation": reputation, "loaded_at": moment(load)}
        )
        credits.start_score_stream(
            store, snapshots.stream(), accounts, members
        ).awaitTermination()
        files_per_run.append(set(store.read(catalog.ACCOUNT_SCORES).inputFiles()))
    assert files_per_run[0] == files_per_run[1]
    scores = store.read(catalog.ACCOUNT_SCORES).selectExpr(
        "account_id", "score", "bigint(snapshot_at)"
    )
    assert rows(scores) == [("a1", 50, moment(2).timestamp()), ("a2", 100, None)]
