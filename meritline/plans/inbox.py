"""Reports on the raw inbox lines that are pending ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meritline.operators import audits, parsing
from meritline.operators.relational import union_all
from meritline.plans.forum import ForumDataset
from meritline.sources import catalog
from meritline.sources.tables import LINE_TABLES


def dump_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the inbox files in load order, with their sizes and row counts."""
    forum = ForumDataset(spark, data_dir)
    return audits.build_file_manifest(
        {kind: forum.table(name) for kind, name in LINE_TABLES.items()}
    )


def dump_attribute_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the attributes in the XML dumps and their values to detect schema drift."""
    forum = ForumDataset(spark, data_dir)
    return audits.profile_attributes(
        {kind: forum.lines(kind) for kind in parsing.XML_FIELDS}
    )


def parse_post_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid post line into a typed row."""
    return parsing.ingest_posts(
        ForumDataset(spark, data_dir).lines("posts")
    ).selectExpr(
        "file_name",
        "line_no",
        "post_id",
        "post_type",
        "user_id",
        "created_on",
        "parent_id",
        "accepted_answer_id",
        "tags_raw",
        "tags",
        "score",
        "view_count",
        "answer_count",
        "comment_count",
        "favorite_count",
    )


def parse_vote_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid vote line into a typed row."""
    return parsing.ingest_votes(ForumDataset(spark, data_dir).lines("votes")).drop(
        "file_mtime"
    )


def ingest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid user line into a typed row, including earlier versions of a user."""
    return parsing.ingest_users(ForumDataset(spark, data_dir).lines("users")).drop(
        "file_mtime"
    )


def ingest_committers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid committer lines into one row per project, with source file and line number."""
    committers = parsing.ingest_committers(
        ForumDataset(spark, data_dir).lines("committers")
    )
    return committers.selectExpr(
        "file_name", "line_no", "committer_id", "explode(projects) AS project"
    )


def rejected_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the inbox lines that fail validation and return the quarantine table."""
    forum = ForumDataset(spark, data_dir)
    rejected = union_all(
        parsing.get_rejected_rows(parsing.validate_lines(forum.lines(kind), kind), kind)
        for kind in LINE_TABLES
    )
    store = forum.new_store()
    store.add(catalog.REJECTED_LINES, rejected.hint("rebalance"))
    return store.read(catalog.REJECTED_LINES)
