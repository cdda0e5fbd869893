"""Test merge semantics, atomicity and partition layout of stored tables."""

import re

import pyarrow.parquet as pq
import pytest
from meritline.operators import skipping
from meritline.sources.catalog import merge_sum_counts, merge_keep_latest
from meritline.sources.partitioning import (
    PartitionGranularity,
    TableSpec,
    calendar_year,
    id_range,
    hash_bucket,
)
from meritline.sources.store import Store
from tests.support import (
    day,
    get_final_plan,
    make_df,
    count_records_read,
    rows,
    settings,
)

ID_PARTITIONING = (id_range("id"),)
NAMES_TABLE = TableSpec(
    "names",
    "id bigint, name string, version int",
    ID_PARTITIONING,
    merge=merge_keep_latest("id"),
)
COUNTS_TABLE = TableSpec(
    "counts", "id bigint, cnt bigint", ID_PARTITIONING, ("id",), merge_sum_counts("id")
)


def add(store, table, *records):
    store.add(table, make_df(store.spark, table.schema, records))


def get_partition_filters(df):
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        fresh_plan = get_final_plan(df.select("*"))
    return re.search(r"PartitionFilters: \[(.*?)\], PushedFilters", fresh_plan)[1]


def test_upsert_replaces_whole_rows_and_ignores_stale_versions(store):
    add(store, NAMES_TABLE, (1, "old", 1), (2, "newest", 5))
    add(
        store,
        NAMES_TABLE,
        (1, None, 2),
        (2, "stale", 4),
        (3, "first", 1),
        (3, "second", 2),
    )
    assert rows(store.read(NAMES_TABLE)) == [
        (1, None, 2),
        (2, "newest", 5),
        (3, "second", 2),
    ]
    keys_df = make_df(store.spark, "id bigint", [(2,), (2,), (None,), (9,)])
    assert rows(store.read(NAMES_TABLE, keys_df)) == [(2, "newest", 5)]


def test_merge_sums_counts_and_drops_zero_totals(store):
    add(store, COUNTS_TABLE, (1, 2), (2, 3))
    add(store, COUNTS_TABLE, (1, -2), (2, 1))
    assert rows(store.read(COUNTS_TABLE)) == [(2, 4)]


def test_snapshot_is_isolated_from_later_writes(store):
    add(store, COUNTS_TABLE, (1, 1))
    snapshot = store.snapshot()
    add(store, COUNTS_TABLE, (1, 5))
    store.replace(COUNTS_TABLE, make_df(store.spark, COUNTS_TABLE.schema, [(2, 2)]))
    assert (rows(snapshot.read(COUNTS_TABLE)), rows(store.read(COUNTS_TABLE))) == (
        [(1, 1)],
        [(2, 2)],
    )


def test_second_concurrent_commit_fails(spark, store):
    with pytest.raises(FileExistsError), store.transaction() as tx:
        tx.add(COUNTS_TABLE, make_df(spark, COUNTS_TABLE.schema, [(1, 10)]))
        add(Store(spark, store.root), COUNTS_TABLE, (1, 1))
    assert rows(store.read(COUNTS_TABLE)) == [(1, 1)]


def test_reopened_store_loads_latest_revision(spark, store):
    for revision in range(1, 12):
        with store.transaction():
            pass
        assert Store(spark, store.root).snapshot().manifest.revision == revision


def test_read_prunes_on_any_partition_column_after_multiple_appends(spark, tmp_path):
    partition_fields = (id_range("id"), hash_bucket("name"), calendar_year("day"))
    table = TableSpec("events", "id bigint, name string, day date", partition_fields)
    store = Store(
        spark, tmp_path, PartitionGranularity(ids_per_range=10, name_buckets=4)
    )
    events = [
        (n, f"n{m}", day(day_no))
        for n in range(30)
        for m in range(20)
        for day_no in (1, 400, 800)
    ]
    for batch in range(3):
        add(store, table, *events[600 * batch : 600 * (batch + 1)], (None, None, None))
    for i, column_ddl in enumerate(table.schema.split(", ")):
        result = store.read(table, make_df(spark, column_ddl, [(events[-1][i],)]))
        assert count_records_read(spark, result.collect) < len(events) / 2
        assert rows(result) == sorted(
            event for event in events if event[i] == events[-1][i]
        )
        assert re.search(
            rf"revision#\d+ <= 3.*{partition_fields[i].name}#\d+ = ",
            get_partition_filters(result),
        )
    assert store.read(table).count() == len(events) + 3


def test_large_key_set_falls_back_to_dynamic_partition_pruning(
    spark, store, monkeypatch
):
    monkeypatch.setattr(skipping, "_MAX_SPANS", 3)
    store.add(COUNTS_TABLE, spark.range(0, 2**22, 1024).selectExpr("id", "1 AS cnt"))
    result = store.read(COUNTS_TABLE, spark.range(0, 2**20, 2048))
    assert "dynamicpruningexpression(id_range" in get_partition_filters(result)
    assert rows(result) == [(n, 1) for n in range(0, 2**20, 2048)]


def test_partition_count_is_bounded_for_scattered_ids(spark, tmp_path):
    store = Store(spark, tmp_path, PartitionGranularity(max_ranges=5))
    store.add(
        COUNTS_TABLE, spark.range(500).selectExpr("xxhash64(id) AS id", "1 AS cnt")
    )
    assert len(list(tmp_path.glob("counts/*/revision=1/id_range=*"))) == 5


def test_replace_by_overwrites_all_rows_with_matching_key(store):
    table = TableSpec(
        "groups", "id bigint, member string", ID_PARTITIONING, replace_by=("id",)
    )
    add(store, table, (1, "a"), (1, "b"), (2, "c"))
    add(store, table, (1, "d"))
    assert rows(store.read(table)) == [(1, "d"), (2, "c")]
