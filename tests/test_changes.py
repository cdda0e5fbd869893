"""Test the count change feed against a hand-computed history."""

import pytest

from meritline import cli
from meritline.sources import catalog
from meritline.sources.store import Store
from tests.support import (
    answer,
    make_df,
    moment,
    make_question,
    rows,
    vote,
    write_tables,
)

POSTS = [
    answer(2, 7, 1, load=1),
    make_question(1, 4, "<old>", accepts=2, load=2),
    make_question(1, 4, "<new>", load=3, view_count=5),
    answer(2, 9, 1, load=5),
]
VOTES = [vote(1, 2, load=1), vote(2, 2, load=4), vote(3, 99, load=6)]
KEY_COLUMNS = ("table_name", "day", "user_id", "tag", "post_type", "vote_type")


def publish(store, directory, last_load):
    posts, votes = (
        [r for r in t if r["loaded_at"] <= moment(last_load)] for t in (POSTS, VOTES)
    )
    data_dir = write_tables(directory, forum_posts=posts, forum_votes=votes)
    cli.main(["publish", "--store", store.root, "--data", data_dir], store.spark)


@pytest.fixture(scope="module")
def fed(spark, tmp_path_factory):
    store = Store(spark, tmp_path_factory.mktemp("store"))
    for last_load in 2, 6:
        publish(store, tmp_path_factory.mktemp("loads"), last_load)
    return store


def test_zero_view_count_is_recorded_as_a_row(fed):
    views_df = fed.read(catalog.COUNT_CHANGES).filter(
        "table_name = 'daily_question_views'"
    )
    actual = rows(views_df, "old_cnt", "new_cnt", "outcome")
    assert actual == [(None, 0, "inserted"), (0, 5, "updated")]


def test_publish_is_idempotent(fed, tmp_path):
    publish(fed, tmp_path, 6)
    assert fed.snapshot().manifest.revision == 2


def test_publish_rejects_rollups_written_by_another_job(spark, store, tmp_path):
    table = catalog.TAG_USER_ANSWERS
    store.add(table, make_df(spark, table.schema, [("a", 1, 1)]))
    with pytest.raises(ValueError, match="without being published"):
        publish(store, tmp_path, 6)
