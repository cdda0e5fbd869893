"""A synthetic forum dataset that is small enough to verify by hand.

Post 6 has no owner, which orphans answer 7. Post 8 belongs to the system user and post 10 has an
unscored post type. Votes 2 and 5 are neither upvotes nor downvotes, and votes 9 to 11 cannot be
attributed to a user.
"""

from tests.support import day, moment, write_dump


def row(**attributes):
    """Build an XML dump row. ``on`` is the day number used for ``CreationDate``."""
    if "on" in attributes:
        attributes["CreationDate"] = f"{day(attributes.pop('on'))}T09:00:00.000"
    escaped = {
        k: str(v).replace("<", "&lt;").replace(">", "&gt;")
        for k, v in attributes.items()
    }
    return (
        "  <row "
        + "".join(f'{name}="{value}" ' for name, value in escaped.items())
        + "/>"
    )


def question_xml(post_id, tags, on=1, **attributes):
    return row(Id=post_id, PostTypeId=1, on=on, Tags=tags, **attributes)


def answer_xml(post_id, parent_id, user_id, on=1):
    return row(Id=post_id, PostTypeId=2, ParentId=parent_id, OwnerUserId=user_id, on=on)


def voted(vote_id, post_id, vote_type=2, on=6):
    return row(Id=vote_id, PostId=post_id, VoteTypeId=vote_type, on=on)


DUMPS = {
    "posts": [
        '<?xml version="1.0" encoding="utf-8"?>',
        "<posts>",
        question_xml(1, "<java><sql>", OwnerUserId=4, AcceptedAnswerId=3, ViewCount=10),
        question_xml(2, "<java>", OwnerUserId=4, AcceptedAnswerId=5, ViewCount=5),
        answer_xml(3, 1, 9, on=2),
        answer_xml(4, 1, 7, on=2),
        answer_xml(5, 2, 9, on=3),
        question_xml(6, "<c#>", on=3, ViewCount=99),
        answer_xml(7, 6, 7, on=4),
        question_xml(8, "<java>", on=4, OwnerUserId=-1, ViewCount=7),
        answer_xml(9, 8, 37, on=5),
        row(Id=10, PostTypeId=5, OwnerUserId=4, on=5),
        "</posts>",
    ],
    "votes": [
        "<votes>",
        *[
            voted(1, 1),
            voted(2, 1, 5),
            voted(3, 2, 3),
            voted(4, 3),
            voted(5, 3, 1),
            voted(6, 4),
        ],
        *[
            voted(7, 4, on=7),
            voted(8, 4, 3, on=7),
            voted(9, 8),
            voted(10, 7),
            voted(11, 99),
        ],
        "</votes>",
    ],
    "users": [
        "<users>",
        row(Id=4, Reputation=10, DisplayName="Four"),
        row(Id=7, Reputation=250, DisplayName="Seven", Age=30),
        row(Id=9, Reputation=1000, DisplayName="Nine", EmailHash="abc"),
        row(Id="x"),
        "</users>",
    ],
    "committers": ["ann\tAnn A\tspark, hive,spark", "bob\tBob B\tkafka", "cy\tCy C"],
}

ACCOUNTS = [
    ("a1", "A One", moment(1), "9", "ann"),
    ("a2", "A Two", moment(1), "7", "bob"),
    ("a3", "A Three", moment(1), "4", "cy"),
    ("a4", "A Four", moment(1), "37", "nobody"),
    ("a5", "A Five", moment(1), None, None),
]


def write_sample_dumps(root):
    """Write each sample dump to its own directory and return the directory paths by dump type."""
    return {
        kind: write_dump(root / kind, f"{kind}.txt", lines)
        for kind, lines in DUMPS.items()
    }
