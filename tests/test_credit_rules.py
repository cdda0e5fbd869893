"""Test edge cases of the credit attribution rules against hand-computed values."""

import pytest

from meritline.operators import attribution, profiles, rollups, topics
from meritline.plans import topics as topic_reports
from meritline.plans.forum import ForumDataset
from meritline.sources.scratch import materialize
from tests.support import answer, day, moment, make_question, rows, vote, write_tables


@pytest.fixture
def forum_of(spark, tmp_path):
    def build_forum(posts, votes=(), **extra_tables):
        return ForumDataset(
            spark,
            write_tables(
                tmp_path, forum_posts=posts, forum_votes=votes, **extra_tables
            ),
        )

    return build_forum


def compute_credits(forum):
    """Return rows of (user ID, tag, questions, answers, accepted answers, upvotes)."""
    counts_df = topics.sum_by_user_and_tag(forum.all_credits).selectExpr(
        "*", "q_up + a_up AS up"
    )
    return rows(counts_df, "user_id", "tag", "questions", "answers", "accepted", "up")


def test_user_zero_earns_only_vote_credits_and_system_user_gets_only_views(forum_of):
    posts = [
        make_question(1, 0, "<a>", view_count=3),
        make_question(2, -1, "<a>", view_count=4),
    ]
    forum = forum_of(posts, [vote(1, 1), vote(2, 2)])
    assert compute_credits(forum) == [(0, "a", 0, 0, 0, 1)]
    assert rows(rollups.daily_question_views(forum.posts)) == [
        (day(1), -1, 4),
        (day(1), 0, 3),
    ]


def test_answer_with_own_tags_is_counted_but_earns_no_vote_or_acceptance_credit(
    forum_of,
):
    forum = forum_of(
        [make_question(1, 4, "<a>", accepts=2), answer(2, 7, 1, tags="<own>")],
        [vote(1, 2)],
    )
    assert compute_credits(forum) == [(4, "a", 1, 0, 0, 0), (7, "own", 0, 1, 0, 0)]


def test_duplicate_question_is_recounted_without_duplicating_answers_or_votes(forum_of):
    forum = forum_of(
        [*[make_question(1, 4, "<a><a>", accepts=2)] * 3, answer(2, 7, 1)], [vote(1, 2)]
    )
    assert compute_credits(forum) == [(4, "a", 6, 0, 0, 0), (7, "a", 0, 2, 6, 2)]


def test_untagged_posts_are_indexed_but_earn_no_credit(forum_of):
    posts = [
        make_question(1, 4, None, accepts=2),
        answer(2, 7, 1),
        make_question(3, 4, ""),
    ]
    forum = forum_of(posts, [vote(1, 2), vote(2, 3)])
    assert rows(forum.index, "post_id", "tags") == [(1, []), (2, []), (3, [])]
    assert compute_credits(forum) == []


def test_answers_inherit_tags_from_latest_owned_version_and_acceptances_from_their_row(
    forum_of,
):
    versions = [
        make_question(1, 4, "<old>", accepts=2, on=1, load=1),
        make_question(1, 4, "<new>", load=2),
        make_question(1, None, "<ownerless>", load=3),
    ]
    forum = forum_of([*versions, answer(2, 7, 1, on=9)])
    assert rows(attribution.answer_tag_facts(forum.posts), "day", "tag") == [
        (day(9), "new")
    ]
    accepted_df = attribution.accepted_tag_facts(forum.posts, forum.index)
    assert rows(accepted_df) == [(1, 2, day(1), 7, "old")]


def test_weighted_share_can_exceed_100_and_empty_population_gives_percentile_0(
    spark, forum_of
):
    posts = [
        make_question(1, 4, "<a>"),
        answer(2, 7, 1),
        make_question(3, 4, "<b>"),
        answer(4, 0, 3),
    ]
    data_dir = forum_of(
        posts, [vote(1, 2), vote(2, 2, 5), vote(3, 2, 3), vote(4, 4)]
    ).data_dir
    assert rows(topic_reports.weighted_topic_share(spark, data_dir)) == [
        (7, "a", 300.0)
    ]
    percentiles = rows(topic_reports.topic_percentile(spark, data_dir))
    assert percentiles == [(0, "b", 1, 0, 0, 0.0), (7, "a", 3, 1, 1, 100.0)]


def test_ascii_labels_change_display_names_without_merging_tags(forum_of):
    account = {"account_id": "a", "created_at": moment(1), "forum_id": " 04 "}
    forum = forum_of([make_question(1, 4, "<café><café><caf>")], accounts=[account])
    counts_df = materialize(topics.sum_by_user_and_tag(forum.all_credits))
    accounts_df = forum.scored_accounts
    histogram_df = topics.answer_histogram(counts_df)
    (profile,) = profiles.build_profiles(
        accounts_df, counts_df, histogram_df, ascii_labels=True
    ).collect()
    assert [tuple(entry) for entry in profile.topic_questions] == [
        ("caf", 1),
        ("caf", 2),
    ]
