"""Incrementally maintain a store's post index and rollups as posts and votes arrive in any order.

After any sequence of batches, the tables match a full recompute over all rows. New rows add credit
and can also reattribute existing credit: a late-arriving question resolves pending answers and
votes, and a new version of a post moves its credit to a different owner or different tags.

Each batch therefore selects its *context*, the stored post deliveries whose credit it may change,
and runs the regular batch operators on that context with and without the new rows. The delta is
added to the stored counts as a new revision. Every stored table is read by key, so a batch decodes
only the pages containing its context and writes only its changes, regardless of history size.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritline.codes import QUESTION
from meritline.operators import attribution, links, privacy, rollups
from meritline.operators.relational import negate_measures, union_all
from meritline.session import run_concurrently
from meritline.sources import catalog
from meritline.sources.partitioning import TableSpec
from meritline.sources.store import Snapshot, Transaction


class _IndexedPosts(NamedTuple):
    """A set of post deliveries and the post index built from them."""

    rows: DataFrame
    index: DataFrame


class _PostUpdate(NamedTuple):
    new: DataFrame
    # The context without and with the new rows. ``before`` is None for a store's first posts.
    before: _IndexedPosts | None
    after: _IndexedPosts
    # Inserted or updated index entries.
    entered: DataFrame

    def difference(
        self, count_fn: Callable[[_IndexedPosts], DataFrame]
    ) -> Iterator[DataFrame]:
        """Yield rows whose ``cnt`` sums to the change the new posts cause in ``count_fn``."""
        yield count_fn(self.after)
        if self.before is not None:
            yield negate_measures(count_fn(self.before), "cnt")


class _VoteUpdate(NamedTuple):
    """Daily counts of new votes, with their posts' current index entries or else deliveries."""

    tallies: DataFrame
    voted: _IndexedPosts


class _Batch(NamedTuple):
    # Snapshot of the store before this batch.
    earlier: Snapshot
    posts: _PostUpdate | None
    votes: _VoteUpdate | None


def record_activity(
    tx: Transaction,
    posts: DataFrame | None = None,
    votes: DataFrame | None = None,
    tables: Collection[TableSpec] = catalog.ROLLUPS,
) -> None:
    """Ingest a batch of versioned posts, votes, or both. Call at most once per transaction.

    ``tables`` lists the rollups to maintain and must be the same for every batch of a store. The
    post index and the unresolved links are always maintained.
    """
    _validate_rollup_selection(tx, tables)
    spark = tx.store.spark
    post_update, vote_counts = run_concurrently(
        spark,
        [
            lambda: None if posts is None else _index_posts(tx, posts),
            lambda: None if votes is None else _aggregate_daily_votes(tx, votes),
        ],
    )
    vote_update = (
        None
        if vote_counts is None
        else _lookup_voted_posts(tx, vote_counts, post_update)
    )
    batch = _Batch(tx.before, post_update, vote_update)

    def update_table(table: TableSpec) -> None:
        if deltas := list(_DELTA_FUNCTIONS[table](batch)):
            add_with_dependent_rollups(tx, table, union_all(deltas))

    maintained_tables = _DELTA_FUNCTIONS.keys() & {catalog.UNRESOLVED_LINKS, *tables}
    tasks = [partial(update_table, table) for table in maintained_tables]
    if post_update:
        tasks.append(
            partial(
                tx.add,
                catalog.POST_REFERRERS,
                _extract_post_references(post_update.new),
            )
        )
    run_concurrently(spark, tasks)


def add_with_dependent_rollups(
    tx: Transaction, table: TableSpec, deltas: DataFrame
) -> None:
    """Append deltas to a daily table and propagate them to the store's dependent rollups."""
    written_df = tx.add(table, deltas)

    def update_rollup(rollup: TableSpec, series: dict[str, int] | None) -> None:
        tx.add(
            rollup,
            rollups.sum_daily_counts(written_df, **series) if series else written_df,
            merged=True,
        )

    tasks = [
        partial(update_rollup, rollup, series)
        for rollup, (daily_table, series) in _DEPENDENT_ROLLUPS.items()
        if daily_table == table
        and rollup.name in tx.manifest.settings.get("rollups", ())
    ]
    run_concurrently(tx.store.spark, tasks)


def _validate_rollup_selection(tx: Transaction, tables: Collection[TableSpec]) -> None:
    for rollup, (daily, _) in _DEPENDENT_ROLLUPS.items():
        if rollup in tables and daily not in tables:
            raise ValueError(
                f"some of the chosen rollups are derived from {daily.name}"
            )
    names = sorted(table.name for table in tables)
    maintained = tx.manifest.settings.setdefault("rollups", names)
    if maintained != names:
        raise ValueError(f"this store maintains the rollups {maintained}, not {names}")


def _index_posts(tx: Transaction, posts: DataFrame) -> _PostUpdate:
    """Append the post deliveries and update the post index."""

    def upsert_index(entries: DataFrame) -> DataFrame:
        return tx.add(catalog.POST_INDEX, entries)

    def build_index(df: DataFrame) -> _IndexedPosts:
        return _IndexedPosts(df, tx.keep(attribution.post_index(df)))

    posts = catalog.apply_erasures(tx, posts, privacy.disown)
    append_deliveries = partial(tx.add, catalog.POST_DELIVERIES, posts)
    if not tx.before.has(catalog.POST_DELIVERIES):
        write_initial_index = partial(upsert_index, attribution.post_index(posts))
        new_posts, index = run_concurrently(
            tx.store.spark, [append_deliveries, write_initial_index]
        )
        return _PostUpdate(new_posts, None, _IndexedPosts(new_posts, index), index)

    new_posts = append_deliveries()
    context = read_related_posts(tx, new_posts)
    before, after = run_concurrently(
        tx.store.spark,
        [
            partial(build_index, context),
            partial(build_index, context.unionByName(new_posts)),
        ],
    )
    join_condition = " AND ".join(
        f"old.{column} <=> now.{column}" for column in after.index.columns
    )
    changed_df = after.index.alias("now").join(
        before.index.alias("old"), F.expr(join_condition), "left_anti"
    )
    return _PostUpdate(new_posts, before, after, upsert_index(changed_df))


def read_related_posts(
    tx: Transaction, new_posts: DataFrame, voted_posts: DataFrame | None = None
) -> DataFrame:
    """Read all prior deliveries of the posts affected by ``new_posts`` and of their neighbours.

    A post is affected if it or its question is redelivered, or if it is in ``voted_posts``. Its
    neighbours are its parent questions and the questions that accept it. A neighbour's own context
    may be incomplete, but equally so with and without the new rows, so the error cancels out.

    Each set of ids is materialized before use. Spark then knows its size and, if it is small,
    broadcasts it to filter the stored deliveries without a shuffle.
    """
    snapshot = tx.before

    def read_referrer_ids(ids: DataFrame, condition: str) -> DataFrame:
        return _ids(
            snapshot.read(catalog.POST_REFERRERS, ids.toDF("target_id")).filter(
                condition
            )
        )

    answer_ids = read_referrer_ids(
        _ids(attribution.filter_owned_questions(new_posts)), "as_parent"
    )
    # Answers accepted by new questions also need correct index entries, so treat them as affected.
    affected_ids = [_ids(new_posts), answer_ids, _ids(new_posts, "accepted_answer_id")]
    affected_ids = tx.keep(
        union_all(
            affected_ids if voted_posts is None else [*affected_ids, _ids(voted_posts)]
        ).distinct()
    )
    neighbour_ids = [
        _ids(new_posts, "parent_id"),
        _ids(snapshot.read(catalog.POST_DELIVERIES, affected_ids), "parent_id"),
        read_referrer_ids(affected_ids, "NOT as_parent"),
    ]
    context_ids = tx.keep(union_all([affected_ids, *neighbour_ids]).distinct())
    return tx.keep(snapshot.read(catalog.POST_DELIVERIES, context_ids))


def _extract_post_references(posts: DataFrame) -> DataFrame:
    unpivot_expr = (
        "stack(2, parent_id, true, accepted_answer_id, false) AS (target_id, as_parent)"
    )
    return posts.selectExpr("post_id", unpivot_expr).filter("target_id IS NOT NULL")


def _aggregate_daily_votes(tx: Transaction, votes: DataFrame) -> DataFrame:
    vote_counts = attribution.count_daily_votes(tx.add(catalog.VOTE_DELIVERIES, votes))
    return tx.add(catalog.DAILY_POST_VOTES, vote_counts, merged=True)


def _lookup_voted_posts(
    tx: Transaction, vote_counts: DataFrame, post_update: _PostUpdate | None
) -> _VoteUpdate:
    if post_update and post_update.before is None:
        return _VoteUpdate(vote_counts, post_update.after)
    voted_ids = tx.keep(_ids(vote_counts).distinct())
    index = tx.keep(tx.read(catalog.POST_INDEX, voted_ids))
    # Deliveries are only needed to determine why a post is missing from the index.
    unindexed_ids = tx.keep(voted_ids.join(index, "post_id", "left_anti"))
    deliveries = tx.read(catalog.POST_DELIVERIES, unindexed_ids)
    return _VoteUpdate(vote_counts, _IndexedPosts(deliveries, index))


def _compute_view_deltas(batch: _Batch) -> Iterator[DataFrame]:
    if batch.posts:
        yield rollups.daily_question_views(batch.posts.new)


def _compute_post_deltas(batch: _Batch) -> Iterator[DataFrame]:
    """Count new questions and recount the context's answers. Questions are never reattributed."""
    if batch.posts:
        yield _with_unit_count(
            attribution.post_tag_facts(batch.posts.new).filter(
                f"post_type = {QUESTION}"
            )
        )
        yield from batch.posts.difference(
            lambda p: _with_unit_count(attribution.answer_tag_facts(p.rows))
        )


def _compute_acceptance_deltas(batch: _Batch) -> Iterator[DataFrame]:
    if batch.posts:
        yield from batch.posts.difference(
            lambda p: _with_unit_count(attribution.accepted_tag_facts(*p))
        )


def _compute_vote_deltas(batch: _Batch) -> Iterator[DataFrame]:
    """Reattribute prior votes on changed posts, and attribute new votes using the updated index."""
    if batch.posts and batch.earlier.has(catalog.DAILY_POST_VOTES):
        affected_votes = batch.earlier.read(
            catalog.DAILY_POST_VOTES, _ids(batch.posts.entered)
        )
        yield from batch.posts.difference(
            lambda p: attribution.vote_tag_counts(affected_votes, p.index)
        )
    if batch.votes:
        yield attribution.vote_tag_counts(batch.votes.tallies, batch.votes.voted.index)


def _compute_link_deltas(batch: _Batch) -> Iterator[DataFrame]:
    """Record new unresolved links, and retry pending links that target new or changed posts."""
    if batch.posts:
        candidate_links = _with_unit_count(links.extract_post_links(batch.posts.new))
        if batch.earlier.has(catalog.UNRESOLVED_LINKS):
            target_ids = (
                _ids(batch.posts.new).union(_ids(batch.posts.entered)).toDF("target_id")
            )
            pending_links = batch.earlier.read(catalog.UNRESOLVED_LINKS, target_ids)
            candidate_links = union_all([candidate_links, pending_links])
            yield negate_measures(pending_links, "cnt")
        yield links.count_missing_targets(candidate_links, *batch.posts.after)
    if batch.votes:
        candidate_links = batch.votes.tallies.selectExpr(
            "'vote' AS kind", "post_id AS target_id", "cnt"
        )
        yield links.count_missing_targets(candidate_links, *batch.votes.voted)


def _ids(df: DataFrame, column: str = "post_id") -> DataFrame:
    return df.selectExpr(f"{column} AS post_id").filter("post_id IS NOT NULL")


def _with_unit_count(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", "1 AS cnt")


_DELTA_FUNCTIONS: dict[TableSpec, Callable[[_Batch], Iterator[DataFrame]]] = {
    catalog.DAILY_QUESTION_VIEWS: _compute_view_deltas,
    catalog.DAILY_TAG_POSTS: _compute_post_deltas,
    catalog.DAILY_TAG_ACCEPTED: _compute_acceptance_deltas,
    catalog.DAILY_VOTES_BY_USER: _compute_vote_deltas,
    catalog.UNRESOLVED_LINKS: _compute_link_deltas,
}

# Rollups that are sums over a daily table, so they can be updated from its deltas alone.
_DEPENDENT_ROLLUPS = {
    **catalog.ALL_TIME_SERIES,
    catalog.DAILY_VOTES_BY_TAG: (catalog.DAILY_VOTES_BY_USER, None),
}
