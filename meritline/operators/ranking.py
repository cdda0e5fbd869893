"""Compute ranks, percentiles and quantiles without sorting a whole group in one task.

Sort orders are lists of column names, each optionally followed by ``DESC``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritline.operators.relational import lookup
from meritline.sources.scratch import Materialize, materialize


def parse_sort_order(order_by: Sequence[str]) -> list[Column]:
    """Convert a sort order such as ``["cnt DESC", "user_id"]`` to sort expressions."""
    return [
        F.desc(term.removesuffix(" DESC")) if term.endswith(" DESC") else F.asc(term)
        for term in order_by
    ]


def top_k(
    rows: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with the row number in ``pos``.

    Spark plans this as a window group limit, so each task emits only its local top ``k`` per
    group. If ``k`` exceeds the threshold for that optimization, all rows are ranked instead.
    """
    if k > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return number_rows(rows, group_cols, order_by).filter(f"pos <= {k}")
    ranked_df = rows.selectExpr(
        "*", f"row_number() OVER ({_window_spec_sql(group_cols, order_by)}) AS pos"
    )
    return ranked_df.filter(f"pos <= {k}").withColumn("pos", F.expr("bigint(pos)"))


def number_rows(
    rows: DataFrame, group_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``pos``, the 1-based row number within each group. ``order_by`` must leave no ties.

    Range partitioning splits a large group into evenly sized sorted runs. They are materialized
    before being counted, because the range boundaries are resampled on every execution.
    """
    sort_exprs = parse_sort_order([*group_cols, *order_by])
    sorted_runs = (
        rows.repartitionByRange(*sort_exprs)
        .sortWithinPartitions(*sort_exprs)
        .selectExpr(
            "*",
            "spark_partition_id() AS run",
            "monotonically_increasing_id() AS serial",
        )
    )
    return number_sorted_runs(materialize(sorted_runs), group_cols, "pos")


def number_sorted_runs(
    sorted_runs: DataFrame,
    group_cols: Sequence[str],
    output_col: str,
    materialize_fn: Materialize = materialize,
) -> DataFrame:
    """Replace the ``run`` and ``serial`` columns with a 1-based row number per group.

    ``sorted_runs`` must be materialized, with ``run`` ordering the runs of a group and ``serial``
    increasing without gaps within a run. The window only processes one summary row per run.
    """
    offsets = (
        sorted_runs.groupBy(*group_cols, "run")
        .agg(F.expr("count(*) AS n"), F.expr("max(serial) AS last"))
        .selectExpr(
            *group_cols,
            "run",
            f"sum(n) OVER ({_window_spec_sql(group_cols, ['run'])}) - last AS offset",
        )
    )
    joined_df = lookup(sorted_runs, materialize_fn(offsets), [*group_cols, "run"])
    return joined_df.withColumn(output_col, F.expr("serial + offset")).drop(
        "run", "serial", "offset"
    )


def count_below(
    rows: DataFrame, population: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``n_below``, the count of members with a lower value, and ``n_users``, the group size.

    Each ``population`` row represents ``n`` members, and a value in ``rows`` need not occur in it.
    Both inputs are aggregated into one histogram. It stays small, because counts that sum to N
    have at most sqrt(2N) distinct values.
    """
    weighted_values = population.selectExpr(*group_cols, value_col, "n").unionByName(
        rows.selectExpr(*group_cols, value_col, "0 AS n")
    )
    histogram = weighted_values.groupBy(*group_cols, value_col).agg(
        F.expr("sum(n) AS n")
    )
    cumulative_counts = with_cumulative_counts(
        histogram, group_cols, value_col
    ).selectExpr(*group_cols, value_col, "n_up_to - n AS n_below", "n_all AS n_users")
    return lookup(rows, cumulative_counts, [*group_cols, value_col])


def with_cumulative_counts(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add the running total ``n_up_to`` and the group total ``n_all`` of a histogram's ``n``."""
    window = _window_spec_sql(group_cols, [value_col])
    return histogram.selectExpr(
        "*",
        f"sum(n) OVER ({window} ROWS UNBOUNDED PRECEDING) AS n_up_to",
        f"sum(n) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS n_all",
    )


def _window_spec_sql(group_cols: Sequence[str], order_by: Sequence[str]) -> str:
    partition_clause = f"PARTITION BY {', '.join(group_cols)} " if group_cols else ""
    return f"{partition_clause}ORDER BY {', '.join(order_by)}"
