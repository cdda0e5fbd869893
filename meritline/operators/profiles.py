"""Build account profiles, with all of an account's display data in one nested row.

``accounts`` here are scored accounts, with ``account_id``, ``user_id``, ``score`` and
``projects``. Array columns hold one entry per tag, regardless of the number of posts and votes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritline.functions.text import ascii_label
from meritline.operators import topics
from meritline.operators.relational import lookup, hint_sort_merge_join

# In the expressions below, ``t`` is one element of a user's ``topics`` array.
_TOTAL_EXPRS = {
    "questions": "t.questions",
    "answers": "t.answers",
    "accepted": "t.accepted",
    "up": "t.q_up + t.a_up",
    "down": "t.q_down + t.a_down",
}
_SERIES_EXPRS = {
    "topic_questions": "t.questions",
    "topic_answers": "t.answers",
    "topic_accepted": "t.accepted",
    "question_upvotes": "t.q_up",
    "question_downvotes": "t.q_down",
    "answer_upvotes": "t.a_up",
    "answer_downvotes": "t.a_down",
}
_HAS_VOTES = "t.q_up + t.q_down + t.a_up + t.a_down > 0"
# Maps each array column to its topic filter and the struct fields that follow the tag.
_LIST_COLUMN_SPECS = {
    **{
        name: (f"{count} > 0", f"{count} AS cnt")
        for name, count in _SERIES_EXPRS.items()
    },
    "vote_matrix": (_HAS_VOTES, "t.q_up, t.q_down, t.a_up, t.a_down"),
    "activity_matrix": (
        _HAS_VOTES,
        "t.q_up + t.q_down AS question_votes, t.a_up + t.a_down AS answer_votes, t.accepted",
    ),
    "shares": ("t.answers > 0", "t.answers / answers * 100 AS pct"),
    "percentiles": ("t.a_up + t.a_down > 0", "t.percentile"),
}

CARD_COLUMNS = ("score", "projects", *topics.TOTAL_COLUMNS)


def build_profiles(
    accounts: DataFrame,
    topic_counts: DataFrame,
    histogram: DataFrame,
    ascii_labels: bool = False,
) -> DataFrame:
    """Build the full profile of every account, range-partitioned by ``account_id``.

    ``topic_counts`` holds every kind of count for at least these accounts' users. It is read twice
    and should be materialized. ``histogram`` is the ``answer_histogram`` of all users.

    Each user's topics are collected into one array, from which all eleven array columns are
    derived. Accounts without activity get zeros and empty arrays. ``ascii_labels`` only affects
    how tags are displayed, not how they are counted.
    """
    percentiles_df = topics.with_answerer_percentile(
        topic_counts, histogram, "a_up + a_down"
    )
    fields = "questions, answers, accepted, q_up, q_down, a_up, a_down, percentile"
    # Profiles are stored in account order. Shuffling before expansion moves a third of the bytes.
    nested_df = _with_topics(accounts, percentiles_df, fields).repartitionByRange(
        "account_id"
    )
    if ascii_labels:
        ascii_topics = F.transform(
            "topics", lambda t: t.withField("tag", ascii_label(t["tag"]))
        )
        nested_df = nested_df.withColumn("topics", ascii_topics)
    total_exprs = [
        f"aggregate(topics, 0L, (total, t) -> total + {count}) AS {name}"
        for name, count in _TOTAL_EXPRS.items()
    ]
    array_exprs = [
        f"transform(filter(topics, t -> {predicate}), t -> struct(t.tag, {fields})) AS {name}"
        for name, (predicate, fields) in _LIST_COLUMN_SPECS.items()
    ]
    totals_df = nested_df.selectExpr(
        "account_id", "score", "projects", "topics", *total_exprs
    )
    return totals_df.selectExpr("account_id", *CARD_COLUMNS, *array_exprs)


def build_summary_cards(profiles: DataFrame) -> DataFrame:
    """Return each profile's summary metrics and most answered topic; ties go to the first tag."""
    max_answers = "array_max(topic_answers.cnt)"
    top_index = f"int(array_position(topic_answers.cnt, {max_answers})) - 1"
    top_tag_df = profiles.selectExpr(
        "*",
        f"get(topic_answers, {top_index}).tag AS top_tag",
        f"get(shares, {top_index}).pct AS top_pct",
    )
    percentile = (
        "get(filter(percentiles, p -> p.tag = top_tag), 0).percentile AS top_percentile"
    )
    return top_tag_df.selectExpr(
        "account_id", *CARD_COLUMNS, "top_tag", "top_pct", percentile
    )


def resolve_profile_requests(
    requests: DataFrame, accounts: DataFrame, totals: DataFrame
) -> DataFrame:
    """Join distinct requests to account cards; unmatched ones get ``found`` false and nulls."""
    cards = lookup(accounts, totals, ["user_id"], "left").fillna(
        0, list(topics.TOTAL_COLUMNS)
    )
    responses = lookup(
        requests.distinct(),
        cards.selectExpr("account_id", *CARD_COLUMNS),
        ["account_id"],
        "left",
    )
    return responses.selectExpr(
        "request_id",
        "account_id",
        "requested_at",
        "score IS NOT NULL AS found",
        *CARD_COLUMNS,
    )


def build_topic_charts(accounts: DataFrame, activity: DataFrame) -> DataFrame:
    """Return each account's activity matrix as parallel arrays in tag order, with ASCII labels."""
    series = ("question_votes", "answer_votes", "accepted")
    return _with_topics(accounts, activity, ", ".join(series)).select(
        "account_id",
        F.transform("topics.tag", lambda tag: ascii_label(tag)).alias("labels"),
        *[f"topics.{name}" for name in series],
    )


def _with_topics(accounts: DataFrame, topic_stats: DataFrame, fields: str) -> DataFrame:
    """Add ``topics``, a possibly empty array of the user's ``topic_stats`` rows sorted by tag."""
    user_topics = topic_stats.groupBy("user_id").agg(
        F.expr(f"sort_array(collect_list(struct(tag, {fields}))) AS topics")
    )
    joined_df = lookup(accounts, hint_sort_merge_join(user_topics), ["user_id"], "left")
    return joined_df.withColumn("topics", F.expr("coalesce(topics, array())"))
