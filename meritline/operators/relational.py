"""Joins, unions and deduplication that stay parallel under data skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SAMPLED_SHARE = 0.01
_HOT_SHARE = 0.01
# This much Parquet data holds up to about a million rows of IDs and counts.
_BYTES_PER_TASK = 4 * 2**20
_UNKNOWN_SIZE = 2**62


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    where: str = "true",
) -> DataFrame:
    """Join ``rows``, which may have skewed keys, to a ``table`` with few rows per key.

    Adaptive query execution (AQE) splits skewed partitions only if both sides of the join come
    directly from a shuffle and nothing downstream relies on its partitioning. That rules out a
    table just aggregated by the join key, as well as a join followed by a group-by on that key.
    Adding a hash of the key to the condition gives the join its own shuffles, so it can always be
    split. No broadcast is forced: Spark only broadcasts a side that is under its size threshold.

    ``where`` is an additional SQL join condition.
    """
    key_aliases = {key: f"_table_{key}" for key in on}
    key_conditions = [f"{key} = {alias}" for key, alias in key_aliases.items()]
    hash_condition = (
        f"hash({', '.join(key_aliases)}) = hash({', '.join(key_aliases.values())})"
    )
    condition = " AND ".join([*key_conditions, hash_condition, f"({where})"])
    joined_df = rows.join(table.withColumnsRenamed(key_aliases), F.expr(condition), how)
    return joined_df.drop(*key_aliases.values())


def salted_lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a ``lookup`` on rows with known skew, salting hot keys to spread them over all tasks.

    A small job first samples ``rows`` to find up to 100 frequent values of the first join key.
    Rows with those values are salted, and their few matches in ``table`` are replicated for every
    salt. Sampling only affects partitioning, never the join result.
    """
    key = on[0]
    frequent_items = (
        rows.select(key).sample(_SAMPLED_SHARE, seed=1).freqItems([key], _HOT_SHARE)
    )
    hot_keys = frequent_items.first()[0]
    is_hot = F.col(key).isNull() | F.col(key).isin(
        [value for value in hot_keys if value is not None]
    )
    num_salts = get_shuffle_partitions(rows)
    # Include the partition ID in the salt so that identical rows are spread out too.
    salt = F.expr(f"pmod(hash(*) + bigint(spark_partition_id()), {num_salts})")
    all_salts = F.expr(f"sequence(0L, {num_salts - 1})")
    return lookup(
        rows.withColumn("_salt", F.when(is_hot, salt).otherwise(0)),
        table.withColumn(
            "_salt", F.explode(F.when(is_hot, all_salts).otherwise(F.lit([0])))
        ),
        [*on, "_salt"],
        how,
    ).drop("_salt")


def repartition_for_fanout(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a small input over all tasks so that AQE cannot coalesce it before a fan-out."""
    return rows.repartition(get_shuffle_partitions(rows), key)


def hint_sort_merge_join(side: DataFrame) -> DataFrame:
    """Hint a sort-merge join, for cases where both sides grow with the data.

    Spark estimates an unmaterialized side from its compressed input, which can be 30x too low.
    """
    return side.hint("merge")


def select_by_key(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``table`` to ``keys`` on all the columns of ``keys``."""
    return lookup(table, keys.distinct(), keys.columns, "left_semi")


def select_by_range(
    rows: DataFrame, ranges: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return rows whose positive ``value_col`` is in an ``(above, up_to]`` range of their group.

    A null ``up_to`` means no upper bound. The join key includes the value's log2 bucket, so that
    a row in a large group is not compared with every range of that group.
    """
    log2_buckets = "sequence(floor(log2(above + 1)), coalesce(floor(log2(up_to)), 63))"
    return lookup(
        rows.selectExpr("*", f"floor(log2({value_col})) AS _octave"),
        ranges.selectExpr(
            *group_cols, "above", "up_to", f"explode({log2_buckets}) AS _octave"
        ),
        [*group_cols, "_octave"],
        "left_semi",
        f"{value_col} > above AND (up_to IS NULL OR {value_col} <= up_to)",
    ).drop("_octave")


def with_group_size(rows: DataFrame, group_cols: Sequence[str], name: str) -> DataFrame:
    """Add the row count of each row's group, without shuffling a whole group to one task."""
    return lookup(
        rows, rows.groupBy(*group_cols).agg(F.expr(f"count(*) AS {name}")), group_cols
    )


def get_latest_records(
    rows: DataFrame, key: Sequence[str], version: str = "version"
) -> DataFrame:
    """Return the row with the highest ``version`` per key, deduplicating map-side first."""
    value_cols = ", ".join(column for column in rows.columns if column not in key)
    latest_record = F.expr(f"max_by(struct({value_cols}), {version}) AS newest")
    return rows.groupBy(*key).agg(latest_record).selectExpr(*key, "newest.*")


def sum_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sum all non-key columns by ``key``, treating nulls as 0."""
    measures = [column for column in rows.columns if column not in key]
    return rows.groupBy(*key).agg(
        *[F.expr(f"sum(coalesce({m}, 0)) AS {m}") for m in measures]
    )


def negate_measures(rows: DataFrame, *measures: str) -> DataFrame:
    """Negate the measures, so that adding the rows to an aggregate retracts them."""
    return rows.withColumns({measure: F.expr(f"-{measure}") for measure in measures})


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(rows: DataFrame) -> int:
    """Estimate a partition count that bounds the source data per task for ``rows``.

    Use it to repartition before grouping by a high-cardinality key. Otherwise Spark runs a partial
    hash aggregation on each input split, which barely reduces the data and spills.
    """
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    size_bytes = sum(
        leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())
    )
    if size_bytes >= _UNKNOWN_SIZE:
        return get_shuffle_partitions(rows)
    return max(
        size_bytes // _BYTES_PER_TASK + 1,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
