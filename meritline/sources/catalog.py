"""Definitions of the tables that jobs maintain in the store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritline.codes import ANSWER, QUESTION
from meritline.operators.relational import sum_by_key, get_latest_records
from meritline.operators.rollups import DAILY_VOTE_KEY, VOTE_LEADERBOARDS
from meritline.sources.partitioning import (
    TableSpec,
    calendar_year,
    id_range,
    hash_bucket,
    utc_day,
)
from meritline.sources.store import Snapshot

# Sort key for record versions. Rows from a dump always sort after rows from the typed history.
_VERSION = (
    "version struct<from_dump:boolean,at:timestamp,file_name:string,line_no:bigint>"
)


def with_dump_version(df: DataFrame) -> DataFrame:
    """Add ``version`` to parsed dump rows, ordered by file mtime, file name and line number."""
    version = "struct(true AS from_dump, file_mtime AS at, file_name, line_no)"
    return df.withColumn("version", F.expr(version))


def with_history_version(df: DataFrame) -> DataFrame:
    """Add ``version`` to typed history rows, ordered by their ``loaded_at`` timestamp."""
    version = (
        "struct(false AS from_dump, loaded_at AS at, '' AS file_name, 0L AS line_no)"
    )
    return df.withColumn("version", F.expr(version))


def merge_keep_latest(
    *key: str, version: str = "version"
) -> Callable[[DataFrame], DataFrame]:
    """Return an upsert merge function. An older version never replaces a newer one."""
    return lambda df: get_latest_records(df, key, version)


def merge_sum_counts(
    *key: str, keep_zero: bool = False
) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that sums counters by key.

    Negative counts act as retractions. All-zero rows are dropped unless ``keep_zero`` is set.
    """

    def merge(df: DataFrame) -> DataFrame:
        any_nonzero = " OR ".join(
            f"{column} <> 0" for column in df.columns if column not in key
        )
        return (
            sum_by_key(df, key)
            if keep_zero
            else sum_by_key(df, key).filter(any_nonzero)
        )

    return merge


def apply_erasures(
    snapshot: Snapshot, df: DataFrame, rule: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    """Apply an ``operators.privacy`` rule to incoming rows if the store has any erased users."""
    return rule(df, snapshot.read(ERASED_USERS)) if snapshot.has(ERASED_USERS) else df


def _id_partitioned_table(
    name: str, schema: str, key: str, *secondary_sort: str, **rule
) -> TableSpec:
    return TableSpec(name, schema, (id_range(key),), (key, *secondary_sort), **rule)


def _tag_user_count_table(name: str) -> TableSpec:
    return TableSpec(
        name,
        "tag string, user_id bigint, cnt bigint",
        partition_by=(hash_bucket("tag"),),
        layout=("tag", "cnt DESC", "user_id"),
        merge=merge_sum_counts("tag", "user_id"),
    )


# Users and project memberships.

USERS = _id_partitioned_table(
    "users",
    "user_id bigint, reputation bigint, display_name string, user_location string, age int,"
    f" email_hash string, {_VERSION}",
    "user_id",
    merge=merge_keep_latest("user_id"),
)
MEMBERSHIPS = TableSpec(
    "memberships",
    "committer_id string, project string",
    partition_by=(hash_bucket("committer_id"),),
    layout=("committer_id", "project"),
    merge=lambda df: df.distinct(),
)
ERASED_USERS = _id_partitioned_table(
    "erased_users", "user_id bigint", "user_id", merge=lambda df: df.distinct()
)

# Ingestion logs.

LOADED_FILES = TableSpec(
    "loaded_files",
    "name string, kind string, modified_ms bigint, size bigint",
    layout=("name",),
)
REJECTED_LINES = TableSpec(
    "rejected_lines",
    "kind string, file_name string, line_no bigint, line_text string, reason string",
)
VOTE_DELIVERIES = TableSpec(
    "vote_deliveries", "vote_id bigint, post_id bigint, vote_type int, created_on date"
)

# State that incremental loads use to resolve and reassign attribution.

_ENTRY = (
    "post_id bigint, post_type int, user_id bigint, created_on date, parent_id bigint,"
    " accepted_answer_id bigint, tags array<string>"
)
POST_DELIVERIES = _id_partitioned_table(
    "post_deliveries", f"{_ENTRY}, view_count bigint, {_VERSION}", "post_id", "version"
)
POST_INDEX = _id_partitioned_table(
    "post_index", _ENTRY, "post_id", replace_by=("post_id",)
)
# Reverse index from a post to the posts that reference it as their parent or accepted answer.
POST_REFERRERS = _id_partitioned_table(
    "post_referrers",
    "target_id bigint, as_parent boolean, post_id bigint",
    "target_id",
    "post_id",
)
DAILY_POST_VOTES = _id_partitioned_table(
    "daily_post_votes",
    "post_id bigint, day date, vote_type int, cnt bigint",
    "post_id",
    merge=merge_sum_counts("post_id", "day", "vote_type"),
)
# Counts of stored records with an unresolved reference, by target post and reason.
UNRESOLVED_LINKS = _id_partitioned_table(
    "unresolved_links",
    "kind string, target_id bigint, reason string, cnt bigint",
    "target_id",
    merge=merge_sum_counts("kind", "target_id", "reason"),
)

# Post rollups.

DAILY_QUESTION_VIEWS = TableSpec(
    "daily_question_views",
    "day date, user_id bigint, cnt bigint",
    partition_by=(id_range("user_id"),),
    layout=("user_id", "day DESC"),
    merge=merge_sum_counts("day", "user_id", keep_zero=True),
)
DAILY_TAG_POSTS = TableSpec(
    "daily_tag_posts",
    "day date, user_id bigint, tag string, post_type int, cnt bigint",
    partition_by=(id_range("user_id"),),
    layout=("user_id", "day DESC", "tag"),
    merge=merge_sum_counts("day", "user_id", "tag", "post_type"),
    series=("user_id", "tag"),
)
DAILY_TAG_ACCEPTED = TableSpec(
    "daily_tag_accepted",
    "day date, user_id bigint, tag string, cnt bigint",
    partition_by=(id_range("user_id"),),
    layout=("user_id", "day DESC", "tag"),
    merge=merge_sum_counts("day", "user_id", "tag"),
    series=("user_id", "tag"),
)
TAG_USER_QUESTIONS = _tag_user_count_table("tag_user_questions")
TAG_USER_ANSWERS = _tag_user_count_table("tag_user_answers")

POST_ROLLUPS = (
    DAILY_QUESTION_VIEWS,
    DAILY_TAG_POSTS,
    DAILY_TAG_ACCEPTED,
    TAG_USER_QUESTIONS,
    TAG_USER_ANSWERS,
)

# Vote rollups.

_DAILY_VOTES = (
    "day date, user_id bigint, tag string, post_type int, vote_type int, cnt bigint"
)
DAILY_VOTES_BY_USER = TableSpec(
    "daily_votes_by_user",
    _DAILY_VOTES,
    partition_by=(id_range("user_id"), calendar_year("day")),
    layout=("user_id", "day DESC", "tag"),
    merge=merge_sum_counts(*DAILY_VOTE_KEY),
    series=("user_id", "tag"),
)
DAILY_VOTES_BY_TAG = TableSpec(
    "daily_votes_by_tag",
    _DAILY_VOTES,
    partition_by=(hash_bucket("tag"),),
    layout=("tag", "day DESC", "user_id"),
    merge=merge_sum_counts(*DAILY_VOTE_KEY),
    series=("user_id", "tag"),
)
VOTE_BOARD_TABLES = {
    "question_up": _tag_user_count_table("tag_question_upvotes"),
    "question_down": _tag_user_count_table("tag_question_downvotes"),
    "answer_up": _tag_user_count_table("tag_answer_upvotes"),
    "answer_down": _tag_user_count_table("tag_answer_downvotes"),
}

VOTE_ROLLUPS = (DAILY_VOTES_BY_USER, DAILY_VOTES_BY_TAG, *VOTE_BOARD_TABLES.values())

ROLLUPS = (*POST_ROLLUPS, *VOTE_ROLLUPS)
# Maps each all-time table to the daily table and filter it is aggregated from.
ALL_TIME_SERIES = {
    TAG_USER_QUESTIONS: (DAILY_TAG_POSTS, {"post_type": QUESTION}),
    TAG_USER_ANSWERS: (DAILY_TAG_POSTS, {"post_type": ANSWER}),
    **{
        VOTE_BOARD_TABLES[leaderboard]: (
            DAILY_VOTES_BY_USER,
            {"post_type": post_type, "vote_type": vote_type},
        )
        for leaderboard, (post_type, vote_type) in VOTE_LEADERBOARDS.items()
    },
}
# The 13 tables that a full load publishes for downstream consumers.
PUBLISHED = (USERS, MEMBERSHIPS, *ROLLUPS)
# Source rollups for profiles.
DAILY_CREDIT = (DAILY_TAG_POSTS, DAILY_TAG_ACCEPTED, DAILY_VOTES_BY_USER)

# Profiles and the state needed to refresh them incrementally, without a full scan.

ACCOUNTS = TableSpec(
    "accounts",
    "account_id string, user_id bigint, committer_id string",
    partition_by=(id_range("user_id"), hash_bucket("committer_id")),
    layout=("user_id", "account_id"),
)
TOPIC_COUNTS = TableSpec(
    "topic_counts",
    "user_id bigint, tag string, questions bigint, answers bigint, accepted bigint,"
    " q_up bigint, q_down bigint, a_up bigint, a_down bigint",
    partition_by=(id_range("user_id"),),
    layout=("user_id", "tag"),
    merge=merge_sum_counts("user_id", "tag"),
)
# Number of users (``n``) per tag and answer count.
ANSWER_HISTOGRAM = TableSpec(
    "answer_histogram",
    "tag string, answers bigint, n bigint",
    partition_by=(hash_bucket("tag"),),
    layout=("tag", "answers"),
    merge=merge_sum_counts("tag", "answers"),
)
# Answer votes per tag and user. Profiles rank this value against the histogram for percentiles.
STANDINGS = TableSpec(
    "standings",
    "tag string, user_id bigint, standing bigint",
    partition_by=(hash_bucket("tag"),),
    layout=("tag", "user_id"),
    merge=merge_sum_counts("tag", "user_id"),
)
_SERIES = "array<struct<tag:string,cnt:bigint>>"
PROFILES = TableSpec(
    "profiles",
    "account_id string, score bigint, projects string,"
    " questions bigint, answers bigint, accepted bigint, up bigint, down bigint,"
    f" topic_questions {_SERIES}, topic_answers {_SERIES}, topic_accepted {_SERIES},"
    f" question_upvotes {_SERIES}, question_downvotes {_SERIES},"
    f" answer_upvotes {_SERIES}, answer_downvotes {_SERIES},"
    " vote_matrix array<struct<tag:string,q_up:bigint,q_down:bigint,a_up:bigint,a_down:bigint>>,"
    " activity_matrix"
    " array<struct<tag:string,question_votes:bigint,answer_votes:bigint,accepted:bigint>>,"
    " shares array<struct<tag:string,pct:double>>,"
    " percentiles array<struct<tag:string,percentile:double>>",
    partition_by=(hash_bucket("account_id"),),
    layout=("account_id",),
    replace_by=("account_id",),
)

# Tables written by the other batch jobs.

LATEST_DAILY_VIEWS = _id_partitioned_table(
    "latest_daily_views",
    "user_id bigint, day date, cnt bigint, loaded_at timestamp",
    "user_id",
    merge=merge_keep_latest("user_id", "day", version="loaded_at"),
)
COUNT_CHANGES = TableSpec(
    "count_changes",
    "loaded_at timestamp, table_name string, day date, user_id bigint, tag string, post_type int,"
    " vote_type int, old_cnt bigint, new_cnt bigint, outcome string",
    partition_by=(utc_day("loaded_at"),),
    layout=("loaded_at",),
    small_pages=False,
)
ANSWERER_SKETCHES = TableSpec(
    "answerer_sketches",
    "tag string, month_start date, answers bigint, answerers binary",
)

# Tables written by the streaming jobs.

CURRENT_POSTS = _id_partitioned_table(
    "current_posts",
    f"{_ENTRY}, score bigint, view_count bigint, {_VERSION}",
    "post_id",
    merge=merge_keep_latest("post_id"),
)
INGESTED_VOTES = TableSpec(
    "ingested_votes", f"file_name string, line_no bigint, {VOTE_DELIVERIES.schema}"
)
VOTE_TALLIES = _id_partitioned_table(
    "vote_tallies",
    "post_id bigint, upvotes bigint, downvotes bigint, other_votes bigint, net bigint",
    "post_id",
    merge=merge_sum_counts("post_id"),
)
ACCOUNT_SCORES = TableSpec(
    "account_scores",
    "account_id string, reputation bigint, score bigint, snapshot_at timestamp,"
    " user_id bigint, n_projects bigint",
    partition_by=(id_range("user_id"),),
    layout=("user_id", "account_id"),
    replace_by=("account_id",),
)
TAG_LEADERBOARD = TableSpec(
    "tag_leaderboard",
    "tag string, pos bigint, user_id bigint, cnt bigint",
    partition_by=(hash_bucket("tag"),),
    layout=("tag", "pos"),
    replace_by=("tag",),
)
TRENDING_TAGS = TableSpec(
    "trending_tags",
    "period_start date, pos bigint, tag string, upvotes bigint",
    partition_by=(calendar_year("period_start"),),
    layout=("period_start", "pos"),
    replace_by=("period_start",),
)

ALL_TABLES = (
    *[value for value in globals().copy().values() if isinstance(value, TableSpec)],
    *VOTE_BOARD_TABLES.values(),
)
