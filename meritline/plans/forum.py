"""Input DataFrames shared by the reports."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from meritline.operators import attribution, identity, parsing, topics
from meritline.sources.scratch import create_scratch_dir
from meritline.sources.store import Store
from meritline.sources.tables import LINE_TABLES, read_table


class ForumDataset:
    """Lazy DataFrames over a directory of input tables. No data is computed or persisted here."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """Read an input table without transforming it."""
        return read_table(self.spark, self.data_dir, name)

    def lines(self, kind: str) -> DataFrame:
        """Read the raw inbox lines for posts, votes, users or committers."""
        return self.table(LINE_TABLES[kind])

    def new_store(self) -> Store:
        """Create an empty store in the shared scratch directory, for reports that write tables."""
        return Store(self.spark, create_scratch_dir(self.spark))

    @cached_property
    def posts(self) -> DataFrame:
        """All loaded post records, with parsed tags and the load timestamp as ``version``."""
        return parsing.with_tags(self.table("forum_posts")).selectExpr(
            "*", "loaded_at AS version"
        )

    @cached_property
    def votes(self) -> DataFrame:
        return self.table("forum_votes")

    @cached_property
    def memberships(self) -> DataFrame:
        return self.table("project_members")

    @cached_property
    def index(self) -> DataFrame:
        return attribution.post_index(self.posts)

    @cached_property
    def accounts(self) -> DataFrame:
        return identity.resolve_accounts(self.table("accounts"))

    def users(self, *columns: str) -> DataFrame:
        """Return the given columns from each forum user's latest snapshot."""
        return identity.get_latest_users(self.table("forum_users"), *columns)

    @cached_property
    def scored_accounts(self) -> DataFrame:
        linked = identity.link_identities(
            self.accounts, self.users("reputation"), self.memberships
        )
        return identity.with_contributor_score(linked)

    @cached_property
    def post_credits(self) -> DataFrame:
        return topics.post_credits(self.posts)

    @cached_property
    def answer_credits(self) -> DataFrame:
        return topics.answer_credits(self.posts)

    @cached_property
    def acceptance_credits(self) -> DataFrame:
        return topics.acceptance_credits(self.posts, self.index)

    @cached_property
    def vote_credits(self) -> DataFrame:
        return topics.vote_credits(self.votes, self.index)

    @cached_property
    def all_credits(self) -> DataFrame:
        return topics.all_credits(self.posts, self.votes)
