"""Data skipping for key lookups in sorted Parquet, so cost scales with the keys, not the table.

A join alone makes Spark decode every row. The keys are therefore also summarized as literal
predicates of bounded size, which let Spark prune partitions and Parquet skip row groups and pages.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from datetime import date
from heapq import nlargest
from itertools import batched, pairwise

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StringType

from meritline.operators.relational import select_by_key, union_all

# IDs within this distance are likely to share a Parquet page, so they are grouped into one span.
_NEAR = 256
# Limits the number of spans collected to the driver.
_MAX_SPANS = 2**15
# Limits the number of ranges or values in a scan predicate, which Spark has to compile.
_MAX_TERMS = 256
# Large tables are read with multiple scans, each covering its own range of IDs.
_BYTES_PER_SCAN, _MAX_SCANS = 128 * 2**20, 64
# Spark pushes longer IN lists down as sets, so Parquet cannot skip the pages between their values.
_LIST_LENGTH = 10


def fetch_by_key(
    table: DataFrame, keys: DataFrame, partitions: Sequence[str] = ()
) -> DataFrame:
    """Run ``select_by_key`` with data skipping on files sorted by the first column of ``keys``.

    ``partitions`` lists the columns of ``keys`` that the table is partitioned by. If there are too
    many keys to summarize, dynamic partition pruning still applies. ``keys`` is evaluated twice.
    """
    for partition_col in partitions:
        # Dynamic partition pruning requires a filter on the other side of the join.
        keys = keys.filter(f"{partition_col} >= 0")
    return select_by_key(
        union_all(map(table.where, _build_key_predicates(table, keys, partitions))),
        keys,
    )


def covering_ranges(
    spans: Collection[tuple[int, int]], max_ranges: int
) -> list[tuple[int, int]]:
    """Cover all spans with up to ``max_ranges`` inclusive ranges, excluding the widest gaps."""
    spans = _merge_overlapping_spans(spans)
    gaps = [
        (b[0] - a[1], i)
        for i, (a, b) in enumerate(pairwise(spans), 1)
        if b[0] - a[1] > _NEAR
    ]
    gaps = nlargest(max_ranges - 1, gaps)
    # A gap only justifies an extra term if it is significant relative to the width read anyway.
    covered_width = spans[-1][1] - spans[0][0] - sum(width for width, _ in gaps)
    split_points = [
        0,
        *sorted(i for width, i in gaps if width * max_ranges > covered_width),
        len(spans),
    ]
    return [
        (spans[start][0], spans[end - 1][1]) for start, end in pairwise(split_points)
    ]


def _build_key_predicates(
    table: DataFrame, keys: DataFrame, partitions: Sequence[str]
) -> list[str]:
    """Build SQL predicates such that each key matches exactly one and most other rows none."""
    column = keys.schema[0].name
    data_type = keys.schema[0].dataType
    is_integral = isinstance(data_type, IntegralType)
    key_expr = f"binary({column})" if isinstance(data_type, StringType) else column
    max_spans = _MAX_SPANS if is_integral else _MAX_TERMS
    spans = (
        keys.filter(f"{column} IS NOT NULL")
        .groupBy(
            *partitions, F.expr(f"{column} div {_NEAR}" if is_integral else column)
        )
        .agg(F.expr(f"min({key_expr}) AS low"), F.expr(f"max({key_expr}) AS high"))
        .take(max_spans + 1)
    )
    if not 0 < len(spans) <= max_spans:
        return ["true" if spans else "false"]
    if isinstance(data_type, StringType | DateType):
        in_lists = batched(sorted(span.low for span in spans), _LIST_LENGTH)
        return [
            _any_of_sql(
                (_in_list_sql(column, values) for values in in_lists), partitions, spans
            )
        ]
    if not is_integral:
        return [_any_of_sql(["true"], partitions, spans)]

    size_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    num_scans = min(size_bytes // _BYTES_PER_SCAN + 1, _MAX_SCANS)
    ranges = covering_ranges(
        [(span.low, span.high) for span in spans], num_scans * _MAX_TERMS
    )
    return [
        _any_of_sql(
            (_between_sql(column, *bounds) for bounds in scan_ranges),
            partitions,
            [
                span
                for span in spans
                if scan_ranges[0][0] <= span.low <= scan_ranges[-1][1]
            ],
        )
        for scan_ranges in batched(ranges, _MAX_TERMS)
    ]


def _any_of_sql(
    terms: Iterable[str], partitions: Sequence[str], spans: Collection[Row]
) -> str:
    """Combine the terms with OR, restricted to the partitions that contain the spans."""
    partition_filters = [
        _in_list_sql(name, {span[name] for span in spans}) for name in partitions
    ]
    return " AND ".join([*partition_filters, f"({' OR '.join(terms)})"])


def _merge_overlapping_spans(
    spans: Collection[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Sort the spans and merge overlaps, which can occur between different partitions."""
    merged = []
    for low, high in sorted(spans):
        if merged and low <= merged[-1][1]:
            low = merged[-1][0]
            high = max(high, merged.pop()[1])
        merged.append((low, high))
    return merged


def _between_sql(column: str, low: int, high: int) -> str:
    return (
        f"{column} = {low}L"
        if low == high
        else f"({column} >= {low}L AND {column} <= {high}L)"
    )


def _in_list_sql(column: str, values: Collection[int | bytes | date]) -> str:
    return f"{column} IN ({', '.join(map(_sql_literal, sorted(values)))})"


def _sql_literal(value: int | bytes | date) -> str:
    if isinstance(value, bytes | bytearray):
        return f"string(X'{value.hex()}')"
    return f"DATE '{value}'" if isinstance(value, date) else str(value)
