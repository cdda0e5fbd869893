"""Test that key lookups return exactly the matching rows with any data-skipping filter."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from meritline.operators import skipping
from meritline.operators.relational import select_by_range
from meritline.operators.skipping import covering_ranges, fetch_by_key
from meritline.sources.partitioning import TableSpec, id_range
from tests.support import day, make_df, moment, count_records_read, rows


@given(
    st.lists(st.tuples(st.integers(-(10**6), 10**6), st.integers(0, 999)), min_size=1)
)
def test_ranges_cover_every_span(starts_and_widths):
    spans = [(start, start + width) for start, width in starts_and_widths]
    ranges = covering_ranges(spans, 5)
    assert all(any(a <= low and high <= b for a, b in ranges) for low, high in spans)


def test_ranges_respect_limit_and_exclude_widest_gaps():
    clustered_keys = [10**9 * n + 1000 * m for n in range(200) for m in range(10)]
    ranges = covering_ranges([(key, key) for key in clustered_keys], 256)
    assert ranges == [(10**9 * n, 10**9 * n + 9000) for n in range(200)]
    assert len(covering_ranges([(2**n, 2**n) for n in range(60)], 8)) == 8


@pytest.mark.parametrize(
    "kind, values",
    [
        ("bigint", [-(2**63), -300, -1, 0, 255, 256, 2**63 - 1]),
        (
            "string",
            ["", " ", "it's", "\\", '"', "${x}", "雲ゼロ", "null", "\0", "a", "A", "%"],
        ),
        ("date", [day(1), day(2), day(4000)]),
        ("timestamp", [moment(1), moment(2)]),
    ],
)
def test_fetch_by_key_matches_edge_case_keys_exactly(spark, kind, values):
    df = make_df(
        spark, f"key {kind}, n int", [(v, n) for n, v in enumerate([*values, None])]
    )
    keys_df = make_df(
        spark, f"key {kind}", [(value,) for value in [*values[1:], None] * 2]
    )
    assert rows(fetch_by_key(df, keys_df), "n") == [(n,) for n in range(1, len(values))]
    assert rows(fetch_by_key(df, keys_df.limit(0))) == []


def test_lookup_of_dense_recent_and_sparse_old_ids_skips_pages(spark, store):
    table = TableSpec("sorted", "id bigint", layout=("id",))
    store.add(table, spark.range(0, 500_000, 1, 1))
    keys = [*range(0, 480_000, 9_600), *range(480_000, 500_000)]
    result = store.read(table, make_df(spark, "id bigint", [(key,) for key in keys]))
    assert count_records_read(spark, result.collect) < 20_000 + 52 * 256
    assert rows(result) == [(key,) for key in keys]


def test_large_table_uses_multiple_scans_for_scattered_ids(spark, store, monkeypatch):
    monkeypatch.setattr(skipping, "_BYTES_PER_SCAN", 2**16)
    table = TableSpec("sorted", "id bigint", (id_range("id"),), ("id",))
    store.add(table, spark.range(0, 2**22, 4, 2))
    keys = range(0, 2**22, 7000)
    result = store.read(table, make_df(spark, "id bigint", [(key,) for key in keys]))
    assert count_records_read(spark, result.collect) <= len(keys) * 256 < 2**20 / 6
    assert rows(result) == [(key,) for key in keys]


def test_fetch_by_key_matches_invalid_utf8_key(spark):
    # The bytes are deliberately not UTF-8.
    df = spark.sql("SELECT explode(array(string(X'ff'), string(X'fe'))) AS key")
    result = fetch_by_key(df, df.filter("hex(key) = 'FF'"))
    assert rows(result.selectExpr("hex(key)")) == [("FF",)]


def test_range_join_matches_brute_force(spark):
    ranges = [("a", 0, 1), ("a", 3, 4), ("a", 7, 40), ("a", 64, None), ("b", 15, 16)]
    records = [(group, n) for group in "abc" for n in [*range(1, 130), 2**63 - 1]]
    result = select_by_range(
        make_df(spark, "tag string, n bigint", records),
        make_df(spark, "tag string, above bigint, up_to bigint", ranges),
        ["tag"],
        "n",
    )
    assert rows(result) == [
        (group, n)
        for group, n in records
        if any(group == tag and low < n <= (high or n) for tag, low, high in ranges)
    ]
