"""Test the CLI end to end, from dump files to profiles, against hand-computed values."""

import json
import shutil

import pytest

from meritline import cli
from meritline.jobs import ledger, publishing
from meritline.operators import profiles
from meritline.plans.registry import REPORTS
from meritline.sources import catalog
from meritline.sources.store import Store
from tests.sample_forum import ACCOUNTS, voted, write_sample_dumps
from tests.support import day, make_df, rows, write_dump, write_tables


def write_sample_config(base_dir):
    """Write the sample forum and a config whose paths include a directory, a file and a URI."""
    tables_dir = write_tables(base_dir / "tables", accounts=ACCOUNTS)
    paths = write_sample_dumps(base_dir) | {
        "store": base_dir / "store",
        "accounts": f"{tables_dir}/accounts.parquet",
        "committers": base_dir / "committers" / "committers.txt",
        "votes": (base_dir / "votes").as_uri(),
    }
    write_dump(base_dir / "committers", "committers.txt.old", ["dee\tDee D\tignored"])
    (base_dir / "load.toml").write_text(
        "".join(f'{key} = "{path}"\n' for key, path in paths.items())
    )
    return str(base_dir / "load.toml")


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("forum")
    cli.main(["load", write_sample_config(base_dir)], spark)
    return base_dir


@pytest.fixture(scope="module")
def loaded(spark, root):
    return Store(spark, root / "store")


@pytest.fixture
def copy(spark, root, tmp_path):
    """Return a copy of the loaded store for tests that modify it."""
    return Store(spark, shutil.copytree(root / "store", tmp_path / "copy"))


def test_post_rollups(loaded):
    assert rows(loaded.read(catalog.DAILY_QUESTION_VIEWS)) == [
        (day(1), 4, 15),
        (day(4), -1, 7),
    ]
    assert rows(loaded.read(catalog.DAILY_TAG_POSTS)) == [
        (day(1), 4, "java", 1, 2),
        (day(1), 4, "sql", 1, 1),
        (day(2), 7, "java", 2, 1),
        (day(2), 7, "sql", 2, 1),
        (day(2), 9, "java", 2, 1),
        (day(2), 9, "sql", 2, 1),
        (day(3), 9, "java", 2, 1),
        (day(5), 37, "java", 2, 1),
    ]
    accepted = rows(loaded.read(catalog.DAILY_TAG_ACCEPTED))
    assert accepted == [(day(1), 9, "java", 2), (day(1), 9, "sql", 1)]
    assert rows(loaded.read(catalog.TAG_USER_QUESTIONS)) == [
        ("java", 4, 2),
        ("sql", 4, 1),
    ]
    answers = rows(loaded.read(catalog.TAG_USER_ANSWERS))
    assert answers == [
        ("java", 7, 1),
        ("java", 9, 2),
        ("java", 37, 1),
        ("sql", 7, 1),
        ("sql", 9, 1),
    ]


def test_vote_rollups(loaded):
    votes_by_user = rows(loaded.read(catalog.DAILY_VOTES_BY_USER))
    assert [cnt for *_, cnt in votes_by_user] == [1] * 15
    assert rows(loaded.read(catalog.DAILY_VOTES_BY_TAG)) == votes_by_user
    assert {
        board: rows(loaded.read(t)) for board, t in catalog.VOTE_BOARD_TABLES.items()
    } == {
        "question_up": [("java", 4, 1), ("sql", 4, 1)],
        "question_down": [("java", 4, 1)],
        "answer_up": [("java", 7, 2), ("java", 9, 1), ("sql", 7, 2), ("sql", 9, 1)],
        "answer_down": [("java", 7, 1), ("sql", 7, 1)],
    }


def test_summary_cards(loaded):
    two_thirds = pytest.approx(200 / 3)
    assert rows(profiles.build_summary_cards(loaded.read(catalog.PROFILES))) == [
        ("a1", 1200, "hive, spark", 0, 3, 3, 2, 2, "java", two_thirds, two_thirds),
        ("a2", 350, "kafka", 0, 2, 0, 4, 2, "java", 50.0, 100.0),
        ("a3", 10, "", 3, 0, 0, 2, 3, None, None, None),
        ("a4", 0, "", 0, 1, 0, 0, 0, "java", 100.0, None),
        ("a5", 0, "", 0, 0, 0, 0, 0, None, None, None),
    ]


def test_profile_command_prints_nested_profile(spark, loaded, capsys):
    cli.main(["profile", "--store", loaded.root, "a1", "unknown"], spark)
    profile = json.loads(capsys.readouterr().out)
    assert profile["topic_accepted"] == [
        {"tag": "java", "cnt": 2},
        {"tag": "sql", "cnt": 1},
    ]
    assert profile["topic_questions"] == []
    assert profile["percentiles"][1] == {"tag": "sql", "percentile": 100.0}
    assert list(profile["vote_matrix"][0].values()) == ["java", 0, 0, 1, 1]


def test_load_archives_input_files_and_rerun_is_a_noop(loaded, root):
    assert [path.name for path in (root / "posts_done").iterdir()] == ["posts.txt"]
    assert list((root / "votes").iterdir()) == []
    revision = loaded.snapshot().manifest.revision
    cli.main(["load", str(root / "load.toml")], loaded.spark)
    assert loaded.snapshot().manifest.revision == revision


def test_streaming_ingestion_matches_batch_load(spark, loaded, tmp_path):
    cli.main(["follow", write_sample_config(tmp_path)], spark)
    streaming_store = Store(spark, tmp_path / "store")
    extra_tables = (catalog.UNRESOLVED_LINKS, catalog.REJECTED_LINES, catalog.PROFILES)
    for table in (*catalog.PUBLISHED, *extra_tables):
        assert rows(streaming_store.read(table)) == rows(loaded.read(table)), table.name


def test_backfill_command_repairs_all_tables_affected_by_date_range(
    spark, loaded, copy
):
    table = catalog.DAILY_VOTES_BY_USER
    # Simulate corruption: remove one vote and add five spurious ones.
    corrupt_deltas = [(day(7), 7, "java", 2, 2, -1), (day(9), 9, "sql", 2, 2, 5)]
    with copy.transaction() as tx:
        ledger.add_with_dependent_rollups(
            tx, table, make_df(spark, table.schema, corrupt_deltas)
        )
        publishing.refresh_profiles(tx)
    assert rows(copy.read(catalog.PROFILES), "up") != rows(
        loaded.read(catalog.PROFILES), "up"
    )
    cli.main(["backfill", "--store", copy.root, "2015-01-07", "2015-01-31"], spark)
    for table in (*catalog.VOTE_ROLLUPS, catalog.PROFILES):
        assert rows(copy.read(table)) == rows(loaded.read(table)), table.name


def test_topic_command_lists_tag_entries_per_table(spark, loaded, capsys):
    cli.main(["topic", "--store", loaded.root, "sql", "SQL", "sql"], spark)
    entries = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert {entry["tag"] for entry in entries} == {"sql"}
    upvotes = [
        entry for entry in entries if entry["table_name"] == "tag_answer_upvotes"
    ]
    assert [(e["pos"], e["user_id"], e["cnt"]) for e in upvotes] == [
        (1, 7, 2),
        (2, 9, 1),
    ]


def test_report_commands(spark, root, capsys):
    cli.main(["reports"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        REPORTS
    )
    output_dir = str(root / "out")
    cli.main(
        [
            "report",
            "resolve_accounts",
            "--data",
            str(root / "tables"),
            "--out",
            output_dir,
        ],
        spark,
    )
    assert spark.read.parquet(output_dir).count() == len(ACCOUNTS)
