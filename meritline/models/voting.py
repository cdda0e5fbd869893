"""Detect users whose standing in a topic depends on anomalous upvotes.

A new post may receive many votes, but the rate normally drops after a settling period. Upvotes
after that period are *late*. Two anomalies are detected. In a *burst*, one user's old posts receive
far more upvotes on a single day than that user's history predicts. In a *stream*, the excess is
sustained over many days, so it only shows in a comparison with the topic's other users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritline.codes import UPVOTE
from meritline.operators import attribution
from meritline.operators.relational import (
    sum_by_key,
    lookup,
    hint_sort_merge_join,
    estimate_num_partitions,
)
from meritline.sources.scratch import materialize

# Shrinkage strength: each fitted effect is regularized with this many zero-effect observations.
_PRIOR_DAYS = 10
# Minimum number of other users in a topic required for a peer baseline.
_MIN_PEERS = 5


def flag_unusual_voting(
    votes: DataFrame,
    index: DataFrame,
    settle_days: int = 14,
    min_surprise: float = 4.0,
    min_excess_share: float = 0.2,
    min_peer_gap: float = 5.0,
) -> DataFrame:
    """Return one row per upvoted user with their most suspicious topic, its metrics and a flag.

    ``surprise`` is -log10 of the probability that any of the user's days in the topic would have
    as many late upvotes as ``peak_day``. Days that reach ``min_surprise`` are ``unusual_days``, and
    ``excess_share`` is their upvotes above expectation as a fraction of the user's ``upvotes``.
    ``peer_gap`` is the z-score of the user's log upvotes per post against the topic's other users.
    ``suspicion`` is the larger of these two metrics, each divided by its threshold. At 1 or above
    the user is ``flagged`` and ``pattern`` names the anomaly. Votes are deduplicated first.
    """
    index = materialize(
        index.select("post_id", "post_type", "user_id", "created_on", "tags")
    )
    tag_upvotes = attribution.attribute_daily_vote_counts(
        attribution.deduplicate_votes(votes).filter(f"vote_type = {UPVOTE}"), index
    ).selectExpr(
        "user_id",
        "explode(array_distinct(tags)) AS tag",
        "day",
        "cnt AS upvotes",
        f"if(datediff(day, posted_on) > {settle_days}, cnt, 0) AS late",
    )
    # Co-locate the rows of each user and tag so that downstream shuffles compress well.
    series = _daily_late_upvotes(
        tag_upvotes.repartition(estimate_num_partitions(votes), "user_id", "tag")
    )
    days = _with_surprise(
        materialize(series.sortWithinPartitions("user_id", "tag", "day"))
    )
    is_unusual = f"surprise >= {min_surprise}"
    user_tag_stats = days.groupBy("user_id", "tag").agg(
        F.expr("sum(upvotes) AS upvotes"),
        F.expr(f"count_if({is_unusual}) AS unusual_days"),
        F.expr(
            f"round(sum(if({is_unusual}, late - expected, 0)) / sum(upvotes), 6) AS excess_share"
        ),
        F.expr("max(struct(surprise, late AS peak_upvotes, day AS peak_day)) AS peak"),
    )
    burst_score = f"excess_share / {min_excess_share}"
    stream_score = f"peer_gap / {min_peer_gap}"
    scored = _with_peer_gap(user_tag_stats, index).selectExpr(
        "*", f"greatest({burst_score}, {stream_score}) AS suspicion"
    )
    most_suspicious = scored.groupBy("user_id").agg(
        F.expr("max_by(struct(*), struct(suspicion, tag)) AS row")
    )
    return most_suspicious.selectExpr("row.*").selectExpr(
        "user_id",
        "suspicion >= 1 AS flagged",
        f"CASE WHEN suspicion >= 1 THEN if({burst_score} > {stream_score}, 'burst', 'stream') END AS pattern",
        "suspicion",
        "tag",
        "upvotes",
        "peer_gap",
        "unusual_days",
        "excess_share",
        "peak.*",
    )


def _daily_late_upvotes(tag_upvotes: DataFrame) -> DataFrame:
    """Aggregate per user and tag into one row per day of ``late`` upvotes and one for the rest.

    Only late upvotes are scored daily. The rest only need their total and last day.
    """
    return (
        tag_upvotes.filter("day IS NOT NULL")
        .groupBy("user_id", "tag", F.expr("if(late > 0, day, NULL) AS late_day"))
        .agg(
            F.expr("sum(upvotes) AS upvotes"),
            F.expr("max(if(late > 0, NULL, day)) AS last_day"),
        )
        .selectExpr(
            "user_id",
            "tag",
            "coalesce(late_day, last_day) AS day",
            "upvotes",
            "if(late_day IS NULL, 0, upvotes) AS late",
        )
    )


def _with_peer_gap(user_tag_stats: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``peer_gap``, the leave-one-out z-score of log upvotes per post within the topic."""
    post_counts = (
        index.selectExpr("user_id", "explode(array_distinct(tags)) AS tag")
        .groupBy("user_id", "tag")
        .agg(F.expr("count(*) AS posts"))
    )
    upvote_rates = materialize(
        user_tag_stats.join(
            hint_sort_merge_join(post_counts), ["user_id", "tag"]
        ).selectExpr("*", "log1p(upvotes / posts) AS yield")
    )
    tag_totals = sum_by_key(
        upvote_rates.selectExpr(
            "tag", "1 AS n", "yield AS total", "yield * yield AS squares"
        ),
        ["tag"],
    )
    peer_mean = "try_divide(total - yield, n - 1)"
    # Floor the variance at 1 so that a few similar peers do not inflate the z-score.
    peer_stddev = f"sqrt(greatest(try_divide(squares - yield * yield, n - 1) - pow({peer_mean}, 2), 1))"
    gap_expr = f"if(n > {_MIN_PEERS}, round((yield - {peer_mean}) / {peer_stddev}, 6), 0) AS peer_gap"
    return lookup(upvote_rates, tag_totals, ["tag"]).selectExpr(
        *user_tag_stats.columns, gap_expr
    )


def _with_surprise(days: DataFrame) -> DataFrame:
    """Model log(late upvotes) as topic, day and user effects, and score each day against the fit.

    The log transform limits the influence of bursts on the baseline, and the user effect excludes
    the day being scored. The tail is geometric, which tolerates far more dispersion than Poisson.
    """
    log_counts = days.selectExpr("*", "if(late > 0, ln(late), NULL) AS level")
    topic_effects = log_counts.groupBy("tag").agg(
        F.expr(f"sum(level) / (count(level) + {_PRIOR_DAYS}) AS topic_effect")
    )
    log_counts = lookup(log_counts, materialize(topic_effects), ["tag"])
    day_effects = log_counts.groupBy("day").agg(
        F.expr(
            f"sum(level - topic_effect) / (count(level) + {10 * _PRIOR_DAYS}) AS day_effect"
        )
    )
    log_counts = lookup(log_counts, materialize(day_effects), ["day"]).selectExpr(
        "*", "level - topic_effect - day_effect AS residual"
    )
    # Each window partition holds one row per day for a user and tag.
    window = "OVER (PARTITION BY user_id, tag)"
    history = log_counts.selectExpr(
        "*",
        f"count(level) {window} AS n_days",
        f"sum(residual) {window} - residual AS other_residuals",
    )
    fitted = f"level - residual + other_residuals / (n_days - 1 + {_PRIOR_DAYS})"
    # The 1.25 floor gives even low-activity users a 20% chance of a second upvote on a day.
    with_expected = history.selectExpr(
        "*", f"round(greatest(exp({fitted}), 1.25), 6) AS expected"
    )
    surprise = "(1 - late) * log10(1 - 1 / expected) - log10(n_days)"
    return with_expected.selectExpr("*", f"greatest({surprise}, 0) AS surprise")
