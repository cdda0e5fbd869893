"""Test physical plan properties that matter for performance at scale."""

import re

import pytest

from meritline.plans.registry import REPORTS
from meritline.sources import store
from tests.support import get_final_plan, physical_plan, settings


def get_report_plan(spark, data_dir, name):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        return get_final_plan(REPORTS[name](spark, data_dir))


@pytest.mark.parametrize(
    "name", ["parse_post_lines", "parse_vote_lines", "ingest_users"]
)
def test_lines_are_parsed_once_without_shuffle(spark, data_dir, name):
    plan = get_report_plan(spark, data_dir, name)
    assert plan.count("regexp_replace(line_text") == plan.count("from_xml(") == 1
    assert "Exchange" not in plan


def test_vote_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    plan = get_report_plan(spark, tiny_dir, "tag_answer_upvotes")
    (scan,) = [line for line in plan.splitlines() if "forum_votes.parquet" in line]
    assert "EqualTo(vote_type,2)" in scan
    assert "ReadSchema: struct<post_id:bigint,vote_type:int>" in scan


@pytest.mark.parametrize("name", ["vote_tag_facts", "daily_tag_votes", "user_totals"])
def test_posts_and_votes_are_not_broadcast_despite_small_size_estimates(
    spark, tiny_dir, name
):
    assert "Broadcast" not in get_report_plan(spark, tiny_dir, name)


def test_post_index_self_join_computes_index_once(spark, tiny_dir):
    expected_scans = 2  # One for questions and one for answers.
    plan = get_report_plan(spark, tiny_dir, "acceptance_audit")
    assert plan.count("FileScan") == expected_scans


def test_votes_are_partially_aggregated_by_post_before_first_shuffle(spark, tiny_dir):
    plan = get_report_plan(spark, tiny_dir, "topic_vote_matrix")
    pre_shuffle_plan = plan[: plan.index("forum_votes.parquet")].rpartition("Exchange")[
        2
    ]
    assert re.search(
        r"HashAggregate\(keys=\[post_id#\d+L\], functions=\[partial", pre_shuffle_plan
    )


def test_user_totals_scans_posts_once_for_questions_and_once_for_all_posts(
    spark, tiny_dir
):
    assert (
        get_report_plan(spark, tiny_dir, "user_totals").count("forum_posts.parquet")
        == 2
    )


def test_profiles_are_range_partitioned_once(spark, tiny_dir, monkeypatch):
    plans, original_write = [], store.write_parquet

    def capture_plan_and_write(df, *args):
        plans.append(physical_plan(df))
        original_write(df, *args)

    monkeypatch.setattr(store, "write_parquet", capture_plan_and_write)
    REPORTS["build_user_profiles"](spark, tiny_dir)
    assert [plan.count("rangepartitioning") for plan in plans] == [1]


def test_tag_labels_avoids_window_functions(spark, tiny_dir):
    assert "Window" not in get_report_plan(spark, tiny_dir, "tag_labels")
