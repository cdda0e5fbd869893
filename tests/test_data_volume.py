"""Test that large intermediate results use minimal shuffles and bounded partition sizes."""

import re

import pytest

from meritline.graph import hits
from meritline.models import voting
from meritline.operators import attribution, relational
from meritline.plans.registry import REPORTS
from tests.support import (
    day,
    make_df,
    physical_plan,
    make_question,
    rows,
    vote,
    write_tables,
)


@pytest.fixture
def report(spark, tmp_path):
    """Return a report runner for one question with three early upvotes and one late upvote."""
    votes = [vote(n, 1, on=n) for n in (1, 2, 3, 40)]
    data_dir = write_tables(
        tmp_path, forum_posts=[make_question(1, 4, "<a>")], forum_votes=votes
    )
    return lambda name: REPORTS[name](spark, data_dir)


def test_vote_deduplication_scales_partition_count_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(relational, "_BYTES_PER_TASK", 64)
    partition_counts = []
    for n_votes in 1000, 4000:
        votes_df = make_df(spark, "forum_votes", [vote(n, 1) for n in range(n_votes)])
        _, shuffle_plan = physical_plan(attribution.deduplicate_votes(votes_df)).split(
            "Exchange"
        )
        partition_counts.append(relational.estimate_num_partitions(votes_df))
        assert (
            "Aggregate" not in shuffle_plan
            and f", {partition_counts[-1]})" in shuffle_plan
        )
    assert partition_counts[1] > 3.9 * partition_counts[0]


def test_hits_uses_joins_only_for_graphs_too_large_for_one_task(spark, monkeypatch):
    small_graph = [(1, 2, 1), (3, 2, 2), (3, 2**62 + 1, 1)]
    graphs = {
        "a": small_graph,
        "b": small_graph[:2],
        "large": [*small_graph, (2, 1, 5)],
    }
    link_rows = [(name, *link) for name, graph in graphs.items() for link in graph]
    links_df = make_df(
        spark, "graph string, source long, target long, weight long", link_rows
    )
    expected = rows(hits.compute_hits(links_df, 2, links_per_task=0))
    joined_link_counts = set()
    original_propagate = hits.propagate

    def propagate_spy(values, steps, keep):
        joined_link_counts.add(steps[0].count())
        return original_propagate(values, steps, keep)

    monkeypatch.setattr(hits, "propagate", propagate_spy)
    actual = rows(hits.compute_hits(links_df, 2, links_per_task=3))
    assert joined_link_counts == {4}
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2:] for row in actual] == [
        pytest.approx(row[2:], rel=1e-12) for row in expected
    ]


def test_early_upvotes_are_aggregated_into_one_row_before_scoring(report, monkeypatch):
    scored_dfs, score_days = [], voting._with_surprise
    monkeypatch.setattr(
        voting, "_with_surprise", lambda df: scored_dfs.append(df) or score_days(df)
    )
    assert rows(report("flag_unusual_voting"), "upvotes", "peak_day") == [(4, day(40))]
    assert rows(scored_dfs[0], "day", "upvotes", "late") == [
        (day(3), 3, 0),
        (day(40), 1, 1),
    ]


def test_daily_votes_are_partitioned_by_user_and_tag_before_aggregation(report):
    _, last_shuffle, *_ = physical_plan(report("daily_tag_votes")).split("Exchange")
    assert re.match(r" hashpartitioning\(user_id#\d+L, tag#\d+, \d+\)", last_shuffle)
    assert "partial_sum" not in last_shuffle


def test_timeline_row_numbering_reuses_vote_aggregation_partitioning(report):
    timeline_df = report("activity_timeline").filter("series = 'votes'")
    timeline_plan, daily_votes_plan = map(
        physical_plan, (timeline_df, report("daily_tag_votes"))
    )
    assert timeline_plan.count("Exchange") == daily_votes_plan.count("Exchange")
    assert rows(timeline_df, "pos", "day") == [
        (1, day(40)),
        (2, day(3)),
        (3, day(2)),
        (4, day(1)),
    ]


def test_load_overlap_audit_shuffles_by_id_once_without_partial_aggregation(report):
    overlap_df = report("load_overlap_audit").filter("kind = 'votes'")
    _, _, id_shuffle = physical_plan(overlap_df).split("Exchange")
    assert "vote_id" in id_shuffle and "Aggregate" not in id_shuffle
    assert rows(overlap_df, "n_rows", "n_new") == [(4, 4)]
