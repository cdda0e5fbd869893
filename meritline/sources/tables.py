"""Input tables for the reports, each stored as a ``<name>.parquet`` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_LINES_SCHEMA = (
    "file_name string, file_mtime timestamp, line_no bigint, line_text string"
)

SCHEMAS = {
    # Landing tables: one row per line of a raw dump file.
    "post_lines": _LINES_SCHEMA,
    "vote_lines": _LINES_SCHEMA,
    "user_lines": _LINES_SCHEMA,
    "committer_lines": _LINES_SCHEMA,
    # Previously ingested data: one row per record version, typed but not cleaned.
    "forum_posts": (
        "post_id bigint, post_type int, user_id bigint, created_on date, parent_id bigint,"
        " accepted_answer_id bigint, tags_raw string, score bigint, view_count bigint,"
        " answer_count bigint, comment_count bigint, favorite_count bigint, loaded_at timestamp"
    ),
    "forum_votes": (
        "vote_id bigint, post_id bigint, vote_type int, created_on date, loaded_at timestamp"
    ),
    "forum_users": (
        "user_id bigint, reputation bigint, display_name string, user_location string, age int,"
        " email_hash string, loaded_at timestamp"
    ),
    "project_members": "committer_id string, project string",
    # Profile service tables: registrations and requests.
    "accounts": (
        "account_id string, full_name string, created_at timestamp, forum_id string,"
        " committer_id string"
    ),
    "profile_requests": "request_id bigint, account_id string, requested_at timestamp",
}

LINE_TABLES = {
    "posts": "post_lines",
    "votes": "vote_lines",
    "users": "user_lines",
    "committers": "committer_lines",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
