"""Helpers for Spark ML linear models whose features are SQL expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column
from pyspark.sql import functions as F


def build_feature_vector(features: Sequence[str]) -> Column:
    """Assemble SQL expressions into the ``features`` vector column used for training."""
    return array_to_vector(F.expr(f"array({', '.join(features)})")).alias("features")


def linear_predictor_sql(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[str]
) -> str:
    """Return the fitted linear predictor as SQL.

    Scoring then runs as generated code, without shipping the model to executors.
    """
    terms = [
        f"{float(w)!r}D * ({sql})"
        for w, sql in zip(model.coefficients.toArray(), features)
    ]
    return " + ".join([f"{model.intercept!r}D", *terms])
