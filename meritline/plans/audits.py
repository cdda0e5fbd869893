"""Data quality reports on the loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meritline.operators import audits, links
from meritline.operators.relational import union_all
from meritline.plans.forum import ForumDataset


def unresolved_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List answers, acceptances and votes left uncredited by an unresolved reference, and why."""
    forum = ForumDataset(spark, data_dir)
    all_links = links.extract_post_links(forum.posts, "loaded_at").unionByName(
        links.extract_vote_links(forum.votes, "loaded_at")
    )
    return links.unresolved_links(all_links, forum.posts, forum.index)


def acceptance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every acceptance, flagging self-acceptances and invalid targets."""
    return audits.acceptance_audit(ForumDataset(spark, data_dir).index)


def tag_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's usage count and ASCII chart label, flagging label collisions."""
    return audits.tag_labels(ForumDataset(spark, data_dir).posts)


def load_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, changed and unchanged records in each load."""
    forum = ForumDataset(spark, data_dir)
    id_columns = {"posts": "post_id", "votes": "vote_id", "users": "user_id"}
    return union_all(
        audits.audit_load_overlap(forum.table(f"forum_{kind}"), id_column).selectExpr(
            f"'{kind}' AS kind", "*"
        )
        for kind, id_column in id_columns.items()
    )
