"""Table specifications: partition columns, sort order and merge behavior."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from meritline.operators.ranking import parse_sort_order


@dataclass(frozen=True)
class PartitionGranularity:
    """Partition and page sizing for a store's tables, fixed when the store is first written.

    ID and date ranges are numbered modulo ``max_ranges`` to bound the partition count for sparse
    values. A Parquet page is the smallest unit that a key lookup has to decode.
    """

    ids_per_range: int = 2**20
    max_ranges: int = 1024
    name_buckets: int = 8
    rows_per_page: int = 256


@dataclass(frozen=True)
class PartitionTransform:
    """A partition column derived from a source ``column``.

    ``formula`` is a SQL expression template with placeholders for ``PartitionGranularity`` fields.
    """

    name: str
    column: str
    formula: str


def id_range(column: str) -> PartitionTransform:
    """Partition by ID range, so that new IDs touch few partitions."""
    formula = f"greatest(bigint({column}), 0L) div {{ids_per_range}} % {{max_ranges}}"
    return PartitionTransform(f"{column}_range", column, formula)


def hash_bucket(column: str) -> PartitionTransform:
    """Partition a string column into hash buckets."""
    return PartitionTransform(
        f"{column}_bucket",
        column,
        f"pmod(xxhash64(string({column})), {{name_buckets}})",
    )


def calendar_year(column: str) -> PartitionTransform:
    """Partition a date column by calendar year."""
    return PartitionTransform(
        f"{column}_year", column, f"pmod(coalesce(year({column}), 0), {{max_ranges}})"
    )


def utc_day(column: str) -> PartitionTransform:
    """Partition a timestamp column by UTC day, regardless of the session time zone."""
    formula = f"pmod(coalesce(unix_seconds({column}) div 86400, 0), {{max_ranges}})"
    return PartitionTransform(f"{column}_day", column, formula)


@dataclass(frozen=True)
class TableSpec:
    """Specification of a stored table. Without ``merge`` or ``replace_by`` it is append-only.

    Reads may filter on any columns whose values are the same across all versions of a row.
    """

    name: str
    schema: str
    partition_by: tuple[PartitionTransform, ...] = ()
    # Sort order within a file. Filters on the first column benefit from page skipping.
    layout: tuple[str, ...] = ()
    # Merges the rows of all revisions into one row per key.
    merge: Callable[[DataFrame], DataFrame] | None = None
    # Overwrite key: a revision's rows replace all earlier rows that match on these columns.
    replace_by: tuple[str, ...] = ()
    # Columns that identify a daily time series. Row keys rarely repeat in such a table, so it is
    # merged only after a shuffle. Its layout must consist of key columns.
    series: tuple[str, ...] = ()
    # Small pages are slow to write and scan, and only help when a lookup matches few rows.
    small_pages: bool = True

    @cached_property
    def fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def partition_columns(self) -> list[str]:
        return [transform.name for transform in self.partition_by]

    def sort_order(self) -> list[Column]:
        return parse_sort_order([*self.partition_columns, *self.layout])

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns and cast them to the declared types."""
        return df.selectExpr(
            *[
                f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self.fields
            ]
        )

    def place(self, df: DataFrame, granularity: PartitionGranularity) -> DataFrame:
        """Add the partition columns whose source columns are present in ``df``."""
        transforms = [t for t in self.partition_by if t.column in df.columns]
        return df.selectExpr(
            "*",
            *[
                f"int({t.formula.format(**asdict(granularity))}) AS {t.name}"
                for t in transforms
            ],
        )

    def current(self, df: DataFrame) -> DataFrame:
        """Merge rows from multiple ``revision`` values into the table's current state."""
        if self.replace_by:
            rank_expr = f"rank() OVER (PARTITION BY {', '.join(self.replace_by)} ORDER BY revision DESC)"
            df = df.selectExpr("*", f"{rank_expr} AS _age").filter("_age = 1")
        df = df.selectExpr(*self.fields.names)
        return self.merge(df).selectExpr(*self.fields.names) if self.merge else df
