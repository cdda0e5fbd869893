"""Test which input lines are accepted, ignored or rejected. The invalid lines are synthetic."""

import pytest

from meritline.operators import parsing
from tests.sample_forum import row
from tests.support import day, make_df, rows

WRAPPER_LINES = [
    "",
    " \t",
    "\N{BYTE ORDER MARK}<?xml version='1.0'?>",
    "<posts>",
    " </votes> ",
    "<users>",
]

EXPECTED_STATUSES = {
    "posts": {
        row(Id=1, PostTypeId=9, on=1): "accepted",
        row(Id=1, PostTypeId=1, on=1, LastEditorUserId="x"): "accepted",
        "<comments>": "malformed",
        '<row Id="1" PostTypeId="1" CreationDate="2015-01-01" Title="a & b" />': "malformed",
        row(): "missing_field",
        row(Id="", PostTypeId="x", on=1): "missing_field",
        row(id=1, PostTypeId=1, on=1): "missing_field",
        row(Id=1, PostTypeId=1, on=1, OwnerUserId=""): "bad_number",
        row(Id=1, PostTypeId=1, on=1, Score=" 5"): "bad_number",
        row(Id=1, PostTypeId=2**31, CreationDate="never"): "bad_number",
        row(Id=1, PostTypeId=1, CreationDate="2014-02-30T00:00:00"): "bad_date",
    },
    "votes": {
        row(Id="x", PostId=1, on=1): "accepted",
        row(Id=1, VoteTypeId=2, on=1): "missing_field",
        row(PostId=1, VoteTypeId="", on=1): "bad_number",
        row(PostId=1, CreationDate="2015-1-1"): "bad_date",
    },
    "users": {
        row(Id=-1, CreationDate="never"): "accepted",
        row(Reputation=5): "missing_field",
        row(Id=1, Age="30.0"): "bad_number",
    },
    "committers": {
        "ann\t \tspark": "accepted",
        "ann\t\tspark": "missing_field",
        " \tAnn\tspark": "missing_field",
        "ann\tAnn\t , ": "missing_field",
        "ann Ann spark": "missing_field",
    },
}


def lines(spark, *texts):
    return make_df(spark, "line_text string", [(text,) for text in texts])


@pytest.mark.parametrize("kind", EXPECTED_STATUSES)
def test_validate_lines_assigns_first_matching_status(spark, kind):
    expected = EXPECTED_STATUSES[kind] | dict.fromkeys(WRAPPER_LINES, "ignored")
    validated_df = parsing.validate_lines(lines(spark, *expected), kind)
    assert dict(rows(validated_df, "line_text", "verdict")) == expected


def test_missing_attributes_use_defaults(spark):
    posts_df = parsing.ingest_posts(lines(spark, row(Id="+01", PostTypeId=2, on=3)))
    assert rows(posts_df) == [(1, 2, None, day(3), None, None, None, 0, 0, 0, 0, 0, [])]
    votes_df = parsing.ingest_votes(lines(spark, row(Id="x", PostId=7, on=3)))
    assert rows(votes_df) == [(None, 7, -1, day(3))]


def test_user_text_is_not_trimmed_and_capitalised_location_takes_precedence(spark):
    users_df = parsing.ingest_users(
        lines(spark, row(location="b", Id=1, DisplayName=" A ", Location=""))
    )
    assert rows(users_df) == [(1, 0, " A ", "", None, None)]


def test_committer_parsing_skips_repeated_tabs_and_blank_projects(spark):
    committers_df = parsing.ingest_committers(
        lines(spark, " ann \t\tAnn A\t a, ,A,a\r\tretired")
    )
    assert rows(committers_df) == [("ann", "Ann A", ["a", "A", "a"])]
