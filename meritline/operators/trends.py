"""Activity and reputation over time.

Window inputs are first aggregated to one row per day, month or load, so partition size is
bounded by the number of periods rather than by the activity of a user or tag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritline.codes import ANSWER, QUESTION, UPVOTE
from meritline.operators import attribution
from meritline.operators.ranking import with_cumulative_counts, number_rows
from meritline.operators.relational import sum_by_key, lookup, hint_sort_merge_join


def tag_monthly_trend(posts: DataFrame) -> DataFrame:
    """Return each tag's gap-filled monthly activity, with its share of all questions and growth."""
    user_counts = (
        attribution.post_tag_facts(posts)
        .groupBy("tag", F.expr("trunc(day, 'month') AS month_start"), "user_id")
        .agg(
            F.expr(f"count_if(post_type = {QUESTION}) AS questions"),
            F.expr(f"count_if(post_type = {ANSWER}) AS answers"),
            F.expr("1 AS n_users"),
        )
    )
    window = "OVER (PARTITION BY tag ORDER BY month_start)"
    active_months = sum_by_key(
        user_counts.drop("user_id"), ["tag", "month_start"]
    ).selectExpr(
        "*",
        f"coalesce(int(months_between(lead(month_start) {window}, month_start)), 1) AS span",
    )
    # Fill gaps by exploding each active month into itself plus zero-count rows up to the next one.
    all_months = active_months.selectExpr(
        "*", "explode(sequence(0, span - 1)) AS later"
    ).selectExpr(
        "tag",
        "add_months(month_start, later) AS month_start",
        *[f"if(later = 0, {c}, 0) AS {c}" for c in ("questions", "answers", "n_users")],
    )
    return all_months.selectExpr("*", f"lag(questions) {window} AS before").selectExpr(
        *all_months.columns,
        "try_divide(questions, sum(questions) OVER (PARTITION BY month_start)) * 100"
        " AS question_pct",
        "try_divide(questions - before, before) AS growth",
    )


def tag_answer_health(index: DataFrame) -> DataFrame:
    """Return asked, answered and accepted question counts and days to first answer, per tag."""
    answered_questions = (
        attribution.join_answers_to_questions(index)
        .groupBy(F.expr("parent_id AS post_id"))
        .agg(
            F.expr("greatest(min(datediff(created_on, asked_on)), 0) AS wait"),
            F.expr("any(accepted) AS settled"),
        )
    )
    wait_histogram = (
        index.filter(f"post_type = {QUESTION}")
        .join(hint_sort_merge_join(answered_questions), "post_id", "left")
        .selectExpr("explode(array_distinct(tags)) AS tag", "wait", "settled")
        .groupBy("tag", "wait")
        .agg(
            F.expr("count(*) AS asked"),
            F.expr("count(wait) AS n"),
            F.expr("count_if(settled) AS settled"),
        )
    )
    lower_median = "min(wait) FILTER (WHERE 2 * n_up_to >= n_all)"
    upper_median = "min(wait) FILTER (WHERE 2 * n_up_to > n_all)"
    return (
        with_cumulative_counts(wait_histogram, ["tag"], "wait")
        .groupBy("tag")
        .agg(
            F.expr("sum(asked) AS n_questions"),
            F.expr("sum(n) AS n_answered"),
            F.expr("sum(settled) AS n_accepted"),
            F.expr(f"({lower_median} + {upper_median}) / 2 AS median_wait_days"),
            F.expr("try_divide(sum(wait * n), sum(n)) AS mean_wait_days"),
        )
    )


def rolling_user_upvotes(
    votes: DataFrame, index: DataFrame, days: int = 30
) -> DataFrame:
    """Return each user's daily upvotes, with a rolling sum over ``days`` and a running total."""
    daily_upvotes = (
        attribution.attribute_daily_vote_counts(
            votes.filter(f"vote_type = {UPVOTE}"), index
        )
        .groupBy("user_id", "day")
        .agg(F.expr("sum(cnt) AS upvotes"))
    )
    window_spec = "PARTITION BY user_id ORDER BY day"
    return daily_upvotes.selectExpr(
        "*",
        f"sum(upvotes) OVER ({window_spec} RANGE {days - 1} PRECEDING) AS last_{days}_days",
        f"sum(upvotes) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS running_total",
    )


def cohort_retention(posts: DataFrame) -> DataFrame:
    """Compute the share of each monthly cohort that posts in each month since its first post."""
    user_months = (
        posts.filter(f"post_type IN ({QUESTION}, {ANSWER}) AND user_id > 0")
        .selectExpr("user_id", "trunc(created_on, 'month') AS month")
        .distinct()
        .selectExpr("month", "min(month) OVER (PARTITION BY user_id) AS cohort_start")
    )
    cohorts = user_months.groupBy(
        "cohort_start",
        F.expr("int(months_between(month, cohort_start)) AS months_since"),
    ).agg(F.expr("count(*) AS n_active"))
    # Every member is active in the first month, so the maximum count is the cohort size.
    with_size = cohorts.selectExpr(
        "*", "max(n_active) OVER (PARTITION BY cohort_start) AS cohort_size"
    )
    return with_size.selectExpr("*", "n_active / cohort_size AS retention")


def yearly_leaderboard_moves(posts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` answerers per tag and year, with their rank in the previous year."""
    yearly_counts = (
        attribution.answer_tag_facts(posts)
        .groupBy("tag", F.expr("year(day) AS post_year"), "user_id")
        .agg(F.expr("count(*) AS cnt"))
    )
    ranked = number_rows(yearly_counts, ["tag", "post_year"], ["cnt DESC", "user_id"])
    prev_ranks = ranked.selectExpr(
        "tag", "post_year + 1 AS post_year", "user_id", "pos AS previous_pos"
    )
    top_k = ranked.filter(f"pos <= {k}").join(
        prev_ranks, ["tag", "post_year", "user_id"], "left"
    )
    return top_k.selectExpr(
        "tag",
        "post_year",
        "pos",
        "user_id",
        "cnt",
        "previous_pos",
        "previous_pos - pos AS gain",
    )


def reputation_history(snapshots: DataFrame) -> DataFrame:
    """Build each user's SCD Type 2 reputation history. The current row has a null ``valid_to``."""
    window = "OVER (PARTITION BY user_id ORDER BY valid_from)"
    return (
        snapshots.selectExpr("user_id", "loaded_at AS valid_from", "reputation")
        .distinct()
        .selectExpr("*", f"reputation - lag(reputation) {window} AS delta")
        .filter("delta IS DISTINCT FROM 0")
        .selectExpr("*", f"lead(valid_from) {window} AS valid_to")
        .select("user_id", "valid_from", "valid_to", "reputation", "delta")
    )


def reputation_at_answer(index: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Join each answer to its author's latest snapshot from before the UTC day it was posted.

    This as-of join is a lookup on ``user_id`` into the user's validity intervals, of which there
    is at most one per day with a snapshot.
    """
    next_day = "date_from_unix_date(int(floor(unix_seconds(loaded_at) / 86400)) + 1) AS known_from"
    intervals = (
        snapshots.groupBy("user_id", F.expr(next_day))
        .agg(
            F.expr("max_by(reputation, loaded_at) AS reputation"),
            F.expr("max(loaded_at) AS snapshot_at"),
        )
        .selectExpr(
            "*",
            "lead(known_from) OVER (PARTITION BY user_id ORDER BY known_from) AS known_until",
        )
    )
    answers = index.filter(f"post_type = {ANSWER} AND user_id > 0").selectExpr(
        "post_id", "user_id", "created_on"
    )
    in_range = (
        "created_on >= known_from AND (known_until IS NULL OR created_on < known_until)"
    )
    return lookup(answers, intervals, ["user_id"], "left", in_range).drop(
        "known_from", "known_until"
    )
