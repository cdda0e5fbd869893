"""Distinct counts, quantiles and heavy hitters computed from mergeable sketches and aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritline.codes import UPVOTE
from meritline.operators import attribution, topics
from meritline.operators.ranking import with_cumulative_counts
from meritline.sources.scratch import materialize

PERCENTILE_LEVELS = (50, 90, 99)


def monthly_answerer_sketches(posts: DataFrame, precision: int = 13) -> DataFrame:
    """Return the answer count and a HyperLogLog sketch of answerers per tag and month.

    A sketch has ``2 ** precision`` registers. The default takes 4 KB at most and is typically
    within 1.2% of the true count.
    """
    return (
        attribution.answer_tag_facts(posts)
        .groupBy("tag", F.expr("trunc(day, 'month') AS month_start"))
        .agg(
            F.expr("count(*) AS answers"),
            F.expr(f"hll_sketch_agg(user_id, {precision}) AS answerers"),
        )
    )


def estimate_answerers_by_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate each tag's distinct answerers per year and overall."""
    period_expr = (
        "explode(array(lpad(string(year(month_start)), 4, '0'), 'all')) AS period"
    )
    return (
        sketches.selectExpr("*", period_expr)
        .groupBy("tag", "period")
        .agg(
            F.expr("sum(answers) AS answers"),
            F.expr("hll_sketch_estimate(hll_union_agg(answerers)) AS n_answerers"),
        )
    )


def topic_thresholds(
    counts: DataFrame, levels: Sequence[int] = PERCENTILE_LEVELS, accuracy: int = 10_000
) -> DataFrame:
    """Estimate percentiles of ``cnt`` across each tag's users, with rank error 1 / accuracy."""
    fractions = ", ".join(f"{level / 100}D" for level in levels)
    tag_percentiles = counts.groupBy("tag").agg(
        F.expr("count(*) AS n_users"),
        F.expr(f"percentile_approx(cnt, array({fractions}), {accuracy}) AS marks"),
    )
    stack_args = ", ".join(f"{level}, marks[{i}]" for i, level in enumerate(levels))
    return tag_percentiles.selectExpr(
        "tag", "n_users", f"stack({len(levels)}, {stack_args}) AS (level, threshold)"
    ).selectExpr("tag", "level", "n_users", "threshold")


def vote_delay_percentiles(
    votes: DataFrame, index: DataFrame, levels: Sequence[int] = PERCENTILE_LEVELS
) -> DataFrame:
    """Compute percentiles of the days between a post and its upvotes, per tag and post type.

    Delays are whole days, so an exact histogram is as compact as a quantile sketch.
    """
    histogram = (
        attribution.attribute_daily_vote_counts(
            votes.filter(f"vote_type = {UPVOTE}"), index
        )
        .selectExpr(
            "explode(tags) AS tag",
            "post_type",
            "greatest(datediff(day, posted_on), 0) AS delay",
            "cnt",
        )
        .groupBy("tag", "post_type", "delay")
        .agg(F.expr("sum(cnt) AS n"))
    )
    percentile_exprs = [
        F.expr(
            f"min(delay) FILTER (WHERE 100 * n_up_to >= {level} * n_all) AS p{level}_days"
        )
        for level in levels
    ]
    return (
        with_cumulative_counts(histogram, ["tag", "post_type"], "delay")
        .groupBy("tag", "post_type")
        .agg(F.expr("sum(n) AS n_votes"), *percentile_exprs)
    )


def vote_heavy_hitters(
    votes: DataFrame, index: DataFrame, one_in: int = 10_000
) -> DataFrame:
    """Return the (user, tag) pairs that receive at least ``1 / one_in`` of all credited votes.

    Votes must be aggregated per post anyway to look up the post owner. The result is small
    enough to sum exactly, so no frequency sketch is needed.
    """
    post_vote_counts = votes.groupBy("post_id").agg(F.expr("count(*) AS votes"))
    credits = post_vote_counts.join(attribution.filter_vote_targets(index), "post_id")
    counts = materialize(
        topics.sum_by_user_and_tag(credits.selectExpr("user_id", "tags", "votes"))
    )
    total = counts.selectExpr("sum(votes)").scalar()
    return counts.withColumn("total_votes", total).filter(
        f"votes * {one_in} >= total_votes"
    )
