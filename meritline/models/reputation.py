"""Activity-based reputation estimates for active users who are missing from the user dump."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritline.models.linear import build_feature_vector, linear_predictor_sql
from meritline.operators import topics
from meritline.operators.relational import sum_by_key, union_all
from meritline.sources.scratch import materialize_and_measure

_COUNT_COLUMNS = ("questions", "answers", "accepted", *topics.VOTE_COUNT_COLUMNS)
_FEATURES = (
    *[f"log1p({column})" for column in _COUNT_COLUMNS],
    "log1p(questions + answers)",
    "log1p(q_up + a_up)",
    "pow(log1p(q_up + a_up), 2)",
    "log1p(up_over_tags)",
)


def estimate_reputation(
    posts: DataFrame,
    votes: DataFrame,
    post_index: DataFrame,
    users: DataFrame,
    holdout_modulus: int = 5,
) -> DataFrame:
    """Regress log reputation on log activity and return an ``estimate`` for each user.

    Covers every user with attributed activity and ``user_id > 0``. ``users`` must have one
    ``reputation`` per user. ``split`` is ``train``, ``test`` (held out) or ``unknown`` (no known
    reputation).
    """
    credits = union_all(
        [
            topics.post_credits(posts),
            topics.acceptance_credits(posts, post_index),
            topics.vote_credits(votes, post_index),
        ]
    )
    activity = sum_by_key(
        credits.filter("user_id > 0 AND size(tags) > 0").selectExpr(
            "user_id", *_COUNT_COLUMNS, "(q_up + a_up) * size(tags) AS up_over_tags"
        ),
        ["user_id"],
    )
    split_sql = f"""CASE WHEN reputation IS NULL THEN 'unknown'
                     WHEN user_id % {holdout_modulus} = 0 THEN 'test'
                     ELSE 'train' END AS split"""
    examples, metrics = materialize_and_measure(
        activity.join(users, "user_id", "left").selectExpr("*", split_sql),
        n="count_if(split = 'train')",
    )
    prediction_sql = "0D"
    if metrics["n"]:
        train_df = examples.filter("split = 'train'").select(
            build_feature_vector(_FEATURES),
            F.expr("log1p(greatest(reputation, 0)) AS label"),
        )
        model = LinearRegression(solver="normal", regParam=1e-3).fit(train_df)
        prediction_sql = linear_predictor_sql(model, _FEATURES)
    # Cap the log prediction at 44: reputation is a signed 64-bit value, and ln(2**63) < 44.
    estimate_sql = f"expm1(least(greatest({prediction_sql}, 0), 44)) AS estimate"
    return examples.selectExpr("user_id", "split", "reputation", estimate_sql)
