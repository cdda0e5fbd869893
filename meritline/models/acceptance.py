"""Answer acceptance prediction from timing, competing answers and author history."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritline.models.linear import build_feature_vector, linear_predictor_sql
from meritline.operators import attribution
from meritline.operators.ranking import with_cumulative_counts
from meritline.operators.relational import sum_by_key, lookup
from meritline.sources.scratch import materialize, materialize_and_measure

_FEATURES = (
    "ln(n_answers)",
    "1 / n_answers",
    "log1p(n_earlier)",
    "ln(n_same_day)",
    "double(post_id = first_of_day)",
    "log1p(greatest(delay, 0))",
    "double(delay < 0)",
    "double(own_question)",
    # The author's actual vs. expected acceptances, both excluding this answer (leave-one-out).
    "ln((all_won - won + 1) / (all_fair_share - fair_share + 2))",
    "log1p(greatest(all_fair_share - fair_share, 0))",
)


def predict_answer_acceptance(post_index: DataFrame, cutoff: date) -> DataFrame:
    """Fit a logistic regression on answers created before ``cutoff`` and score the rest.

    The ``accepted`` flag of scored answers is returned for evaluation but never leaks into features.
    """
    examples, metrics = materialize_and_measure(
        _build_examples(post_index, cutoff),
        n="count(label)",
        won="coalesce(sum(label), 0)",
    )
    if 0 < metrics["won"] < metrics["n"]:
        train_df = examples.filter("label IS NOT NULL").select(
            "label", build_feature_vector(_FEATURES)
        )
        model = LogisticRegression(regParam=1e-3, maxIter=50, tol=1e-4).fit(train_df)
        probability_sql = f"1 / (1 + exp(-({linear_predictor_sql(model, _FEATURES)})))"
    else:
        probability_sql = f"{(metrics['won'] + 1) / (metrics['n'] + 2)}D"
    return examples.filter("label IS NULL").selectExpr(
        "post_id", "user_id", "accepted", f"{probability_sql} AS probability"
    )


def _build_examples(post_index: DataFrame, cutoff: date) -> DataFrame:
    """Build feature inputs for answers with ``user_id > 0``. Only training rows have a ``label``."""
    answers = materialize(
        attribution.join_answers_to_questions(post_index).selectExpr(
            "post_id",
            "user_id",
            "parent_id",
            "accepted",
            "datediff(created_on, asked_on) AS delay",
            "user_id = asker_id AS own_question",
            f"if(created_on < DATE '{cutoff}', double(accepted), NULL) AS label",
        )
    )
    daily_counts = answers.groupBy("parent_id", "delay").agg(
        F.expr("count(*) AS n"), F.expr("min(post_id) AS first_of_day")
    )
    competition_stats = with_cumulative_counts(
        daily_counts, ["parent_id"], "delay"
    ).selectExpr(
        "parent_id",
        "delay",
        "first_of_day",
        "n AS n_same_day",
        "n_up_to - n AS n_earlier",
        "n_all AS n_answers",
    )
    answer_features = lookup(
        answers.filter("user_id > 0"), competition_stats, ["parent_id", "delay"]
    ).selectExpr(
        "*",
        "coalesce(label, 0) AS won",
        "if(label IS NULL, 0, 1 / n_answers) AS fair_share",
    )
    author_stats = sum_by_key(
        answer_features.selectExpr(
            "user_id", "won AS all_won", "fair_share AS all_fair_share"
        ),
        ["user_id"],
    )
    return lookup(answer_features, author_stats, ["user_id"])
