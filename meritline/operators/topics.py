"""All-time metrics per user and topic, and the shares and percentiles derived from them.

A *credits* DataFrame has ``user_id``, ``tags`` and one or more count columns. Any combination of
credits can be aggregated in a single shuffle by ``sum_by_user_and_tag`` or ``sum_by_user``.
*Topic counts* are the output of ``sum_by_user_and_tag``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritline.codes import ANSWER, DOWNVOTE, QUESTION, SYSTEM_USER, UPVOTE
from meritline.operators import attribution
from meritline.operators.ranking import count_below
from meritline.operators.relational import sum_by_key, union_all

TOTAL_COLUMNS = ("questions", "answers", "accepted", "up", "down")
HAS_VOTES = "q_up + q_down + a_up + a_down > 0"

# Profiles count every vote other than an upvote as "down", including favorites.
_VOTE_DIRECTIONS = {
    "up": f"vote_type = {UPVOTE}",
    "down": f"vote_type <> {UPVOTE}",
    "down_strict": f"vote_type = {DOWNVOTE}",
}
# Maps each vote count column to its post type and vote direction.
VOTE_COUNT_COLUMNS = {
    "q_up": (QUESTION, "up"),
    "q_down": (QUESTION, "down"),
    "a_up": (ANSWER, "up"),
    "a_down": (ANSWER, "down"),
    "q_down_strict": (QUESTION, "down_strict"),
    "a_down_strict": (ANSWER, "down_strict"),
}


def post_credits(posts: DataFrame) -> DataFrame:
    """Return credits with ``questions`` and ``answers`` counts."""
    return attribution.get_authored_posts(posts).selectExpr(
        "user_id",
        "tags",
        f"int(post_type = {QUESTION}) AS questions",
        f"int(post_type = {ANSWER}) AS answers",
    )


def answer_credits(posts: DataFrame) -> DataFrame:
    """Return credits with only an ``answers`` count."""
    answers = attribution.get_authored_posts(posts).filter(f"post_type = {ANSWER}")
    return answers.selectExpr("user_id", "tags", "1 AS answers")


def acceptance_credits(posts: DataFrame, index: DataFrame) -> DataFrame:
    """Return credits with an ``accepted`` count."""
    accepted_answers = attribution.resolve_accepted_answers(posts, index)
    return accepted_answers.selectExpr("user_id", "tags", "1 AS accepted")


def vote_credits(votes: DataFrame, index: DataFrame) -> DataFrame:
    """Return credits with ``VOTE_COUNT_COLUMNS``, aggregating votes per post before the join."""
    credited = _count_votes_per_post(votes).join(
        attribution.filter_vote_targets(index), "post_id"
    )
    return credited.selectExpr("user_id", "tags", *_vote_count_exprs("post_type"))


def all_credits(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """Return post, acceptance and vote credits together, resolving answers only once.

    Instead of being joined to the post index, acceptances and votes are keyed by their target
    ``post_id`` and co-partitioned with the post records in one shuffle. All three are
    pre-aggregated, so a post has one row for its votes, one per tag it was accepted under, and
    one per distinct version.
    """
    post_struct = (
        "struct(post_id, user_id, post_type, tags, if(indexable, version, NULL) AS version,"
        " 1 AS written, 0 AS accepted)"
    )
    accept_struct = (
        "struct(accepted_answer_id AS post_id, NULL AS user_id, NULL AS post_type,"
        " array(tag) AS tags, NULL AS version, 0 AS written, 1 AS accepted)"
    )
    accept_tags = (
        f"if(post_type = {QUESTION} AND accepted_answer_id IS NOT NULL, tags, array())"
    )
    post_counts = (
        attribution.resolve_posts(posts)
        .selectExpr(
            f"inline(array({post_struct}) || transform({accept_tags}, tag -> {accept_struct}))"
        )
        .groupBy("post_id", "user_id", "post_type", "tags")
        .agg(
            F.expr("max(version) AS version"),
            F.expr("sum(written) AS written"),
            F.expr("sum(accepted) AS accepted"),
        )
    )
    latest_entry = (
        "max_by(struct(user_id, post_type, tags), version) OVER (PARTITION BY post_id)"
    )
    is_eligible = f"""CASE WHEN written > 0 THEN user_id > 0
                     WHEN accepted > 0 THEN entry.user_id > 0
                     ELSE entry.user_id <> {SYSTEM_USER} END"""
    return (
        union_all([post_counts, _count_votes_per_post(votes)])
        .selectExpr("*", f"{latest_entry} AS entry")
        .filter(is_eligible)
        .selectExpr(
            "coalesce(user_id, entry.user_id) AS user_id",
            "coalesce(tags, entry.tags) AS tags",
            f"if(post_type = {QUESTION}, written, 0) AS questions",
            f"if(post_type = {ANSWER}, written, 0) AS answers",
            "accepted",
            *_vote_count_exprs("entry.post_type"),
        )
    )


def _count_votes_per_post(votes: DataFrame) -> DataFrame:
    return votes.groupBy("post_id").agg(
        *[
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in _VOTE_DIRECTIONS.items()
        ]
    )


def _vote_count_exprs(post_type_col: str) -> list[str]:
    return [
        f"if({post_type_col} = {post_type}, {direction}, 0) AS {column}"
        for column, (post_type, direction) in VOTE_COUNT_COLUMNS.items()
    ]


def sum_by_user_and_tag(*credits: DataFrame) -> DataFrame:
    """Sum credits by user and tag."""
    exploded = union_all(credits).selectExpr("* EXCEPT (tags)", "explode(tags) AS tag")
    return sum_by_key(exploded, ["user_id", "tag"])


def sum_by_user(*credits: DataFrame) -> DataFrame:
    """Sum credits by user, weighting each row by its number of tags to avoid an explode."""
    tagged = union_all(credits).filter("size(tags) > 0")
    count_cols = [
        column for column in tagged.columns if column not in ("user_id", "tags")
    ]
    weighted = tagged.selectExpr(
        "user_id", *[f"{c} * size(tags) AS {c}" for c in count_cols]
    )
    return sum_by_key(weighted, ["user_id"])


def pivot_daily_posts(daily_posts: DataFrame) -> DataFrame:
    """Pivot the ``cnt`` of a daily post table into ``questions`` and ``answers``."""
    return daily_posts.selectExpr(
        "day",
        "user_id",
        "tag",
        f"if(post_type = {QUESTION}, cnt, 0) AS questions",
        f"if(post_type = {ANSWER}, cnt, 0) AS answers",
    )


def pivot_daily_votes(daily_votes: DataFrame) -> DataFrame:
    """Pivot the ``cnt`` of a daily vote table into ``VOTE_COUNT_COLUMNS``."""
    count_exprs = [
        f"if(post_type = {post_type} AND {_VOTE_DIRECTIONS[direction]}, cnt, 0) AS {column}"
        for column, (post_type, direction) in VOTE_COUNT_COLUMNS.items()
    ]
    return daily_votes.selectExpr("day", "user_id", "tag", *count_exprs)


def user_totals(per_user_counts: DataFrame) -> DataFrame:
    """Return each user's ``TOTAL_COLUMNS``. Totals sum over tags, so a post counts once per tag."""
    vote_exprs = ("q_up + a_up AS up", "q_down + a_down AS down")
    return per_user_counts.selectExpr(
        "user_id", "questions", "answers", "accepted", *vote_exprs
    )


def user_topic_votes(counts: DataFrame, strict: bool = False) -> DataFrame:
    """Unpivot vote counts, dropping zeros. With ``strict``, only downvotes count as down."""
    down_suffix = "down_strict" if strict else "down"
    stack_args = (
        f"{QUESTION}, 'up', q_up, {QUESTION}, 'down', q_{down_suffix}, "
        f"{ANSWER}, 'up', a_up, {ANSWER}, 'down', a_{down_suffix}"
    )
    unpivoted = counts.selectExpr(
        "user_id", "tag", f"stack(4, {stack_args}) AS (post_type, direction, cnt)"
    )
    return unpivoted.filter("cnt > 0")


def topic_activity_matrix(counts: DataFrame) -> DataFrame:
    """Return total question votes, answer votes and acceptances per user and topic with votes."""
    return counts.filter(HAS_VOTES).selectExpr(
        "user_id",
        "tag",
        "q_up + q_down AS question_votes",
        "a_up + a_down AS answer_votes",
        "accepted",
    )


def expertise_share(counts: DataFrame) -> DataFrame:
    """Compute the percentage of each user's answers that fall in each topic.

    Each window partition has one row per tag, regardless of how many answers the user has.
    """
    pct_expr = "answers / sum(answers) OVER (PARTITION BY user_id) * 100 AS pct"
    return counts.filter("answers > 0").selectExpr(
        "user_id", "tag", "answers", pct_expr
    )


def weighted_topic_share(counts: DataFrame) -> DataFrame:
    """Compute a topic's answer votes and acceptances per 100 of the user's answers and acceptances."""
    ratio_terms = counts.selectExpr(
        "user_id",
        "tag",
        f"if({HAS_VOTES}, a_up + a_down + accepted, 0) AS drawn",
        "sum(answers + accepted) OVER (PARTITION BY user_id) AS effort",
    )
    return ratio_terms.filter("drawn > 0 AND effort > 0").selectExpr(
        "user_id", "tag", "drawn / effort * 100 AS pct"
    )


def answer_histogram(counts: DataFrame) -> DataFrame:
    """Count the users (``n``) per tag and positive number of ``answers``."""
    return (
        counts.filter("answers > 0")
        .groupBy("tag", "answers")
        .agg(F.expr("count(*) AS n"))
    )


def standings(counts: DataFrame) -> DataFrame:
    """Return nonzero answer vote counts, or their deltas, per tag and user as ``standing``."""
    return counts.selectExpr("tag", "user_id", "a_up + a_down AS standing").filter(
        "standing <> 0"
    )


def compute_histogram_deltas(counts: DataFrame, count_deltas: DataFrame) -> DataFrame:
    """Return unaggregated histogram deltas (``n``) from adding ``count_deltas`` to ``counts``."""
    dfs = [
        counts.selectExpr("user_id", "tag", "answers AS old"),
        count_deltas.selectExpr("user_id", "tag", "answers AS gain"),
    ]
    merged = sum_by_key(union_all(dfs), ["user_id", "tag"])
    return merged.selectExpr(
        "tag", "stack(2, old, -1L, old + gain, 1L) AS (answers, n)"
    ).filter("answers > 0")


def find_changed_percentile_ranges(
    histogram: DataFrame, histogram_deltas: DataFrame
) -> DataFrame:
    """Find each tag's ``standing`` ranges whose percentile changes when the deltas are applied.

    A range runs from ``above`` (exclusive) to ``up_to``, which is null if unbounded. If a tag's
    answerer count is unchanged, only values between a user's old and new answer count are affected.
    """
    dfs = [
        histogram.selectExpr("tag", "answers", "n AS old", "n AS new"),
        histogram_deltas.selectExpr("tag", "answers", "n AS new"),
    ]
    window = "OVER (PARTITION BY tag ORDER BY answers)"
    old_percentile, new_percentile = (
        _percentile_sql(
            f"sum({column}) {window}", f"sum({column}) OVER (PARTITION BY tag)"
        )
        for column in ("old", "new")
    )
    return (
        sum_by_key(union_all(dfs), ["tag", "answers"])
        .selectExpr("tag", "answers", f"{old_percentile} <> {new_percentile} AS moved")
        .selectExpr("*", f"moved <> lag(moved, 1, false) {window} AS turns")
        .filter("turns")
        .selectExpr(
            "tag", "moved", "answers AS above", f"lead(answers) {window} AS up_to"
        )
        .filter("moved")
        .drop("moved")
    )


def with_answerer_percentile(
    df: DataFrame, histogram: DataFrame, basis: str
) -> DataFrame:
    """Add the ``percentile`` of the expression ``basis`` in the tag's ``answer_histogram``."""
    distribution = histogram.withColumnRenamed("answers", "standing")
    ranked = count_below(
        df.withColumn("standing", F.expr(basis)), distribution, ["tag"], "standing"
    )
    percentile = F.expr(_percentile_sql("n_below", "n_users"))
    return ranked.withColumn("percentile", percentile).drop("standing")


def topic_percentile(counts: DataFrame, basis: str = "answer_votes") -> DataFrame:
    """Compute the percentage of a topic's answerers with an answer count below the user's ``basis``.

    Profiles use ``"answer_votes"``, the votes received on the user's answers, so a few highly
    voted answers can rank as high as many ordinary ones. ``"answers"`` compares answer counts
    directly.
    """
    basis_expr = {"answer_votes": "a_up + a_down", "answers": "answers"}[basis]
    scores = counts.selectExpr("user_id", "tag", f"{basis_expr} AS {basis}").filter(
        f"{basis} > 0"
    )
    return with_answerer_percentile(scores, answer_histogram(counts), basis)


def _percentile_sql(n_below: str, n_users: str) -> str:
    return f"if({n_below} = 0, 0D, {n_below} / {n_users} * 100)"
