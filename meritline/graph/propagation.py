"""Repeated products of a sparse matrix and a vector, as joins."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritline.operators.relational import lookup
from meritline.sources.scratch import Materialize

# Longer plans share the shuffle of the links between more steps, but take longer to optimize.
_STEPS_PER_PLAN = 7


def propagate(
    values: DataFrame, steps: Iterable[DataFrame], keep: Materialize
) -> DataFrame:
    """Send each node's ``value`` along one table of links after another, summing at the targets."""
    for done, links in enumerate(steps):
        if done and done % _STEPS_PER_PLAN == 0:
            values = keep(values)
        # Stating what the joins would infer for some steps lets all steps share one shuffle.
        links = links.filter("source IS NOT NULL AND target IS NOT NULL")
        values = (
            lookup(links, values.withColumnRenamed("node", "source"), ["source"])
            .groupBy(F.expr("target AS node"))
            .agg(F.expr("sum(weight * value) AS value"))
        )
    return values
