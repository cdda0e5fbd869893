"""Test trend, expert and audit reports on small datasets against hand-computed results."""

import pytest

from meritline.plans.registry import REPORTS
from tests.support import answer, day, moment, make_question, rows, write_tables


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, posts, **extra_tables):
        return REPORTS[name](
            spark, write_tables(tmp_path, forum_posts=posts, **extra_tables)
        )

    return run_report


def test_answer_health_deduplicates_questions_and_measures_time_to_first_answer(report):
    posts = [
        *[make_question(1, 4, "<a><a>", accepts=11, on=10)] * 2,
        *[answer(11, 7, 1, on=19), answer(12, 8, 1, on=12)],
        *[make_question(2, 4, "<a>", accepts=11, on=10), answer(21, 7, 2, on=3)],
        *[make_question(3, 4, "<a><b>", on=10), answer(31, 7, 3, on=15)],
        *[make_question(4, 4, "<a>", on=10), answer(41, 7, 4, on=23)],
        *[make_question(5, 4, "<a><c>", on=10), answer(51, None, 5, on=11)],
    ]
    assert rows(report("tag_answer_health", posts)) == [
        ("a", 5, 4, 1, 3.5, 5.0),
        ("b", 1, 1, 0, 5.0, 5.0),
        ("c", 1, 0, 0, None, None),
    ]


def test_rank_change_uses_ranks_outside_top_ten_but_only_consecutive_years(report):
    user_days = [(user, 1) for user in range(1, 13)] + [
        (12, 400),
        (12, 400),
        (1, 400),
        (20, 400),
    ]
    user_days += [(12, 1200)]
    answers = [
        answer(100 + n, user, 1, on=day_no)
        for n, (user, day_no) in enumerate(user_days)
    ]
    assert rows(
        report("yearly_leaderboard_moves", [make_question(1, 4, "<a>"), *answers])
    ) == [
        *[("a", 2015, pos, pos, 1, None, None) for pos in range(1, 11)],
        ("a", 2016, 1, 12, 2, 12, 11),
        ("a", 2016, 2, 1, 1, 1, -1),
        ("a", 2016, 3, 20, 1, None, None),
        ("a", 2018, 1, 12, 1, None, None),
    ]


def test_reputation_as_of_join_uses_only_snapshots_before_answer_date(report):
    snapshots = [
        {"user_id": 7, "reputation": 50, "loaded_at": moment(1)},
        {"user_id": 7, "reputation": 5, "loaded_at": moment(9)},
    ]
    first_load_day = 367
    answers = [answer(10 + n, 7, 1, on=first_load_day + n) for n in (0, 1, 8, 9)]
    posts = [make_question(1, 4, "<a>"), *answers, answer(30, 8, 1), answer(31, -1, 1)]
    result = report("reputation_at_answer", posts, forum_users=snapshots * 2)
    assert day(first_load_day) == moment(1).date()
    assert rows(result, "post_id", "reputation") == [
        (10, None),
        (11, 50),
        (18, 50),
        (19, 5),
        (30, None),
    ]


def test_open_questions_are_routed_by_tag_coverage(report):
    user_question_pairs = [(7, 1)] * 5 + [
        (8, 1),
        (8, 2),
        (9, 2),
        (9, 2),
        (6, 2),
        (6, 2),
        (5, 2),
    ]
    posts = [
        *[make_question(1, 4, "<a>"), make_question(2, 4, "<b>")],
        *[
            answer(100 + n, user, parent)
            for n, (user, parent) in enumerate(user_question_pairs)
        ],
        *[
            make_question(3, 4, "<a><b><a>"),
            make_question(4, 7, "<a>"),
            make_question(5, 4, "<new>"),
        ],
        *[make_question(6, 4, "<a>"), answer(60, None, 6)],
    ]
    assert rows(report("route_open_questions", posts)) == [
        (3, 1, 8, 2, 2),
        (3, 2, 7, 1, 5),
        (3, 3, 6, 1, 2),
        (4, 1, 8, 1, 1),
    ]


def test_acceptance_audit_assigns_first_matching_status(report):
    posts = [
        *[make_question(1, 4, "<a>", accepts=11, on=5), answer(11, 7, 1, on=8)],
        *[make_question(2, 4, "<a>", accepts=21, on=5), answer(21, 4, 2, on=4)],
        *[make_question(3, 4, "<a>", accepts=31), answer(31, 0, 3)],
        make_question(4, 7, "<a>", accepts=11),
        make_question(5, 4, "<a>", accepts=1),
        *[make_question(6, 4, "<a>", accepts=61), answer(61, None, 6)],
        *[make_question(7, 4, "<a>", accepts=11), make_question(7, 4, "<a>", load=2)],
    ]
    assert rows(report("acceptance_audit", posts)) == [
        (1, 4, 11, 7, 3, "ok"),
        (2, 4, 21, 4, -1, "self"),
        (3, 4, 31, 0, 0, "no_real_owner"),
        (4, 7, 11, 7, 7, "other_question"),
        (5, 4, 1, 4, 4, "not_an_answer"),
        (6, 4, 61, None, None, "unresolved"),
    ]
