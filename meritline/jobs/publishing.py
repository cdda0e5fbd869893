"""Publish profiles and charts for the web front end, and look up individual profiles."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritline.jobs import readback
from meritline.operators import identity, privacy, profiles, topics
from meritline.operators.relational import lookup, select_by_range, union_all
from meritline.session import run_concurrently, create_local_dataframe
from meritline.sources import catalog
from meritline.sources.files import escape_glob
from meritline.sources.store import Snapshot, Store, Transaction

CHART_SCHEMA = (
    "account_id string, labels array<string>, question_votes array<bigint>,"
    " answer_votes array<bigint>, accepted array<bigint>"
)


def publish_profiles(
    store: Store, registrations: DataFrame, ascii_labels: bool = False
) -> None:
    """Build profiles for the given accounts from the store's users, memberships and daily tables.

    Subsequent batch and streaming loads keep the profiles up to date. Later calls therefore only
    build profiles for accounts that are new or whose linked ids changed, and delete those no longer
    listed. Unchanged accounts make this a no-op. Changing ``ascii_labels`` forces a full rebuild.
    """
    resolved_accounts = catalog.ACCOUNTS.conform(
        identity.resolve_accounts(registrations)
    )

    def get_accounts(snapshot: Snapshot) -> DataFrame:
        return catalog.apply_erasures(snapshot, resolved_accounts, privacy.unlink)

    def label_setting_matches(snapshot: Snapshot) -> bool:
        return snapshot.manifest.settings.get("ascii_labels") == ascii_labels

    current_snapshot = store.snapshot()
    if (
        label_setting_matches(current_snapshot)
        and _diff_accounts(current_snapshot, get_accounts(current_snapshot)).isEmpty()
    ):
        return
    with store.transaction() as tx:
        update_fn = (
            _apply_account_changes if label_setting_matches(tx) else rebuild_profiles
        )
        tx.manifest.settings["ascii_labels"] = ascii_labels
        update_fn(tx, get_accounts(tx))


def _diff_accounts(snapshot: Snapshot, accounts: DataFrame) -> DataFrame:
    """Return the symmetric difference of ``accounts`` (flagged ``is_new``) and the stored rows."""
    stored_df = snapshot.read(catalog.ACCOUNTS).selectExpr("*", "false AS is_new")
    return (
        stored_df.unionByName(accounts.selectExpr("*", "true AS is_new"))
        .groupBy(*accounts.columns)
        .agg(F.expr("any(is_new) AS is_new"), F.expr("count(*) AS sides"))
        .filter("sides = 1")
        .drop("sides")
    )


def _apply_account_changes(tx: Transaction, accounts: DataFrame) -> None:
    """Append new accounts and profiles, rewriting a table only if rows must be deleted from it."""
    diff_df = tx.keep(_diff_accounts(tx, accounts))
    new_df, stale_df = (
        diff_df.filter(condition).drop("is_new")
        for condition in ("is_new", "NOT is_new")
    )
    if stale_df.isEmpty():
        tx.add(catalog.ACCOUNTS, new_df)
    else:
        tx.replace(catalog.ACCOUNTS, accounts)

    new_profiles = _build_profiles(tx, new_df)
    if lookup(
        stale_df, new_df.select("account_id"), ["account_id"], "left_anti"
    ).isEmpty():
        tx.add(catalog.PROFILES, new_profiles)
    else:
        stale_ids = stale_df.select("account_id")
        retained_profiles = lookup(
            tx.read(catalog.PROFILES), stale_ids, ["account_id"], "left_anti"
        )
        tx.replace(
            catalog.PROFILES,
            retained_profiles.unionByName(catalog.PROFILES.conform(new_profiles)),
        )


def rebuild_profiles(tx: Transaction, accounts: DataFrame) -> None:
    """Overwrite the resolved accounts, their profiles and the tables used to refresh them."""
    spark = tx.store.spark
    input_tables = {
        catalog.ACCOUNTS: accounts,
        catalog.TOPIC_COUNTS: readback.topic_counts(tx),
    }
    run_concurrently(
        spark, [partial(tx.replace, *item) for item in input_tables.items()]
    )
    topic_counts = tx.read(catalog.TOPIC_COUNTS)
    derived_tables = {
        catalog.ANSWER_HISTOGRAM: topics.answer_histogram(topic_counts),
        catalog.STANDINGS: topics.standings(topic_counts),
    }
    run_concurrently(
        spark, [partial(tx.replace, *item) for item in derived_tables.items()]
    )
    # Use full scans: the complete set of accounts spans every page, so key filters prune nothing.
    identity_dfs = map(tx.read, (catalog.ACCOUNTS, catalog.USERS, catalog.MEMBERSHIPS))
    user_ids = tx.keep(tx.read(catalog.ACCOUNTS).select("user_id").distinct())
    profiles_df = profiles.build_profiles(
        identity.with_contributor_score(identity.link_identities(*identity_dfs)),
        tx.keep(lookup(topic_counts, user_ids, ["user_id"], "left_semi")),
        tx.read(catalog.ANSWER_HISTOGRAM),
        tx.manifest.settings["ascii_labels"],
    )
    tx.replace(catalog.PROFILES, profiles_df, in_ranges=True)


def refresh_profiles(tx: Transaction) -> None:
    """Incrementally refresh the profiles the transaction may affect, if the store has profiles.

    An account is affected if its user or committer has new rows or changed counts, or if other
    users' answers have shifted one of its percentiles. Only affected profiles are written.
    """
    if not tx.has(catalog.ACCOUNTS):
        return
    user_dfs = [tx.added[catalog.USERS]] if catalog.USERS in tx.added else []
    if tx.added.keys() & catalog.DAILY_CREDIT:
        daily_deltas = {table: tx.changes(table) for table in catalog.DAILY_CREDIT}
        user_dfs += _update_topic_counts(tx, readback.sum_daily_credit(daily_deltas))

    key_dfs = []
    if user_dfs:
        key_dfs.append(
            tx.keep(union_all(df.select("user_id") for df in user_dfs).distinct())
        )
    if catalog.MEMBERSHIPS in tx.added:
        key_dfs.append(tx.added[catalog.MEMBERSHIPS].select("committer_id"))
    if key_dfs:
        affected_accounts = tx.keep(
            union_all(tx.read(catalog.ACCOUNTS, keys) for keys in key_dfs).distinct()
        )
        tx.add(catalog.PROFILES, _build_profiles(tx, affected_accounts))


def _update_topic_counts(tx: Transaction, deltas: DataFrame) -> list[DataFrame]:
    """Apply the deltas and return DataFrames containing every affected ``user_id``."""
    deltas = tx.add(catalog.TOPIC_COUNTS, deltas, merged=True)
    _, affected_standings = run_concurrently(
        tx.store.spark,
        [
            partial(tx.add, catalog.STANDINGS, topics.standings(deltas), merged=True),
            partial(_update_answer_histogram, tx, deltas.filter("answers <> 0")),
        ],
    )
    return [deltas, affected_standings]


def _update_answer_histogram(tx: Transaction, answered: DataFrame) -> DataFrame:
    """Move answerers to their new histogram bins and return standings whose percentile changes."""
    previous_counts = tx.before.read(
        catalog.TOPIC_COUNTS, answered.select("user_id", "tag")
    )
    deltas = tx.add(
        catalog.ANSWER_HISTOGRAM,
        topics.compute_histogram_deltas(previous_counts, answered),
    )
    histogram = tx.before.read(catalog.ANSWER_HISTOGRAM, deltas.select("tag"))
    changed_ranges = tx.keep(topics.find_changed_percentile_ranges(histogram, deltas))
    standings = tx.before.read(catalog.STANDINGS, changed_ranges.select("tag"))
    return select_by_range(standings, changed_ranges, ["tag"], "standing")


def _build_profiles(tx: Transaction, accounts: DataFrame) -> DataFrame:
    users, memberships, topic_counts = run_concurrently(
        tx.store.spark,
        [
            lambda: tx.read(catalog.USERS, accounts.select("user_id")),
            lambda: tx.read(catalog.MEMBERSHIPS, accounts.select("committer_id")),
            lambda: tx.keep(tx.read(catalog.TOPIC_COUNTS, accounts.select("user_id"))),
        ],
    )
    return profiles.build_profiles(
        identity.with_contributor_score(
            identity.link_identities(accounts, users, memberships)
        ),
        topic_counts,
        tx.read(catalog.ANSWER_HISTOGRAM, topic_counts.select("tag")),
        tx.manifest.settings["ascii_labels"],
    )


def fetch_profiles(store: Store, *account_ids: str) -> DataFrame:
    """Return the stored profiles of the given accounts, pruning other partitions and pages."""
    keys_df = create_local_dataframe(
        store.spark, [{"account_id": a} for a in account_ids], "account_id string"
    )
    return store.read(catalog.PROFILES, keys_df)


def write_charts(charts: DataFrame, path: str) -> None:
    """Write charts to a new directory in JSON Lines format."""
    charts.write.json(path)


def read_charts(spark: SparkSession, path: str) -> DataFrame:
    """Read exported charts. Malformed records raise an error instead of becoming null rows."""
    return spark.read.schema(CHART_SCHEMA).json(escape_glob(path), mode="FAILFAST")
