"""Synthetic input tables with a high rate of nulls, duplicates and other edge cases."""

import random
from datetime import timedelta

from tests.sample_forum import row
from tests.support import moment, make_post, vote

TAGS = [
    None,
    None,
    None,
    None,
    "",
    "<a>",
    "<b><a>",
    "<c><c>",
    " <A>< é ><ｚ><𝔷><\"\x07'>",
    "<><>",
]
DAYS = [1, 2, 31, 32, 366, 2922, 2923, 3700]
NAMES = [None, "", "Ann Smith", "ann smyth", " Anne Smith", "Änn"]
LOCATIONS = [None, " ", "Oslo", "\tOSLO", "Öl"]
COMMITTERS = ["ann", "Ann", " ann", "bob", "cy", "7", "", " "]
PROJECTS = ["p", "P", " q", "ｚ", "𝔷"]
FORUM_IDS = [None, "", "x", "1.0", "-1", "0", "1", " +02\t", "3", "7", "8", str(2**63)]


def generate_edge_case_activity(rng, num_forums):
    """Generate posts and votes for forums of five post IDs each.

    Versions of the same post can differ in type, owner, tags and links.
    """
    posts, votes = [], []
    for base_id in range(0, 10 * num_forums, 10):
        ids = range(base_id, base_id + 5)
        for load in range(rng.randint(3, 12)):
            record = make_post(
                rng.choice(ids),
                rng.choice([1, 1, 2, 2, 2, 5]),
                rng.choice([None, -1, 0, *range(1, 9)]),
                rng.choice(TAGS),
                on=rng.choice(DAYS),
                load=load,
                parent_id=rng.choice([None, *ids]),
                accepted_answer_id=rng.choice([None, *ids]),
                view_count=rng.choice([None, 0, 2**40]),
            )
            posts += [record] * rng.choice([1, 1, 1, 2])
        for load in range(8):
            vote_type = rng.choice([2, 2, 3, 5, -1])
            vote_day = rng.choice(DAYS)
            record = vote(rng.choice(ids), rng.choice(ids), vote_type, vote_day, load)
            votes += [record] * rng.randint(1, 2)
    return posts, votes


def generate_edge_case_tables():
    """Generate rows for all input tables, keyed by table name."""
    rng = random.Random(8)
    posts, votes = generate_edge_case_activity(rng, 600)
    posts.append(make_post(-5, 2, 1, "<known to one user>"))
    return {
        "forum_posts": posts,
        "forum_votes": votes,
        **_generate_user_tables(rng),
        **_generate_line_tables(rng.choice),
    }


def _generate_user_tables(rng):
    choice = rng.choice
    around_midnight = [moment(0) + timedelta(hours=n) for n in (-13, -1, 0, 11, 30)]
    snapshots = [
        (
            user_id,
            choice([-2, 5, 5, 90]),
            choice(NAMES),
            choice(LOCATIONS),
            None,
            None,
            timestamp,
        )
        for user_id in range(-1, 8)
        for timestamp in rng.sample(around_midnight, 3)
    ]
    account_ids = [f"{letter}{n}" for letter in "aAｚ𝔷" for n in range(9)]
    claimed_committer_ids = [None] * 9 + COMMITTERS
    return {
        "forum_users": snapshots + snapshots[::4],
        "project_members": [
            (choice(COMMITTERS[:4]), choice(PROJECTS)) for _ in range(16)
        ],
        "accounts": [
            (
                choice(account_ids),
                choice(NAMES),
                moment(n),
                choice(FORUM_IDS),
                choice(claimed_committer_ids),
            )
            for n in range(40)
        ],
        "profile_requests": [
            (n, choice([None, "", *account_ids]), moment(n)) for n in range(90)
        ]
        * 2,
    }


def _generate_line_tables(choice):
    def make_xml_line(**candidates):
        attributes = {name: choice(values) for name, values in candidates.items()}
        return row(
            **{name: value for name, value in attributes.items() if value is not None}
        )

    def make_post_line():
        id_fields = dict.fromkeys(
            ("Id", "ParentId", "AcceptedAnswerId"), [None, "", *range(60)]
        )
        owner_ids = [None, -1, 1, 2]
        return make_xml_line(
            PostTypeId=[1, 2, 5],
            OwnerUserId=owner_ids,
            Tags=TAGS[:8],
            on=DAYS,
            **id_fields,
        )

    def make_vote_line():
        return make_xml_line(
            Id=[None, "x", 1], PostId=[None, 3], VoteTypeId=[None, "", 2], on=DAYS
        )

    def make_user_line():
        return make_xml_line(Id=range(5, 14), Reputation=[None, 5], DisplayName=NAMES)

    def make_committer_line():
        fields = [
            choice([*COMMITTERS, "unclaimed"]),
            choice(NAMES) or "",
            choice(["p, q,,P", " ", "r"]),
        ]
        return "\t".join(fields)

    def generate_lines(make_line):
        return [
            (
                file_name,
                moment(load),
                line_no,
                choice([make_line(), make_line(), make_line()[:-9], ""]),
            )
            for file_name, load in (("b", 1), ("c", 2), ("a", 2))
            for line_no in range(1, 150)
        ]

    return {
        "post_lines": generate_lines(make_post_line),
        "vote_lines": generate_lines(make_vote_line),
        "user_lines": generate_lines(make_user_line),
        "committer_lines": generate_lines(make_committer_line),
    }
