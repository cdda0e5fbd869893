"""Reports on accounts, their projects and their scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meritline.operators import identity
from meritline.plans.forum import ForumDataset


def resolve_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate accounts, keeping the earliest registration of each."""
    return ForumDataset(spark, data_dir).accounts


def contributor_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account as its forum reputation plus 100 points per open-source project."""
    return ForumDataset(spark, data_dir).scored_accounts.selectExpr(
        "account_id", "user_id", "committer_id", "reputation", "n_projects", "score"
    )


def account_project_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's open-source projects as a comma-separated string."""
    forum = ForumDataset(spark, data_dir)
    return identity.with_projects(forum.accounts, forum.memberships).select(
        "account_id", "projects"
    )


def contributor_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all accounts by score and add their overall percentile."""
    return identity.rank_contributors(ForumDataset(spark, data_dir).scored_accounts)
