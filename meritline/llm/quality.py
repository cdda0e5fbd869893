"""Document quality filtering with two heuristic rules and boosted trees over text statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritline.llm.blocks import Columns, annotate
from meritline.llm.boosting import BoostingParams, Forest, fit_forest
from meritline.llm.columns import unique_column_name
from meritline.llm.text_statistics import MONOTONE_CONSTRAINTS, compute_text_statistics

_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, quality double"
)


@dataclass(frozen=True)
class QualityRules:
    """The length, repetition and model score thresholds that a document must meet to be kept."""

    forest: Forest
    min_quality: float = 0.5
    min_words: int = 20
    max_repeat_percent: int = 30

    def judge(self, texts: pa.Array) -> Columns:
        counts, features = compute_text_statistics(texts)
        quality = self.forest.probability(features)
        base_failed = counts["n_words"] < self.min_words
        base_failed |= (
            100 * counts["n_repeat_words"] > self.max_repeat_percent * counts["n_words"]
        )
        passed = ~base_failed & (quality >= self.min_quality)
        return {
            **counts,
            "base_failed": base_failed,
            "kept": passed,
            "quality": quality,
        }


def fit_quality_forest(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    monotone_constraints: Mapping[str, int] = MONOTONE_CONSTRAINTS,
    boosting_params: BoostingParams = BoostingParams(),
) -> Forest:
    """Train the quality model on ``labels (doc_id, quality)``, where 1 is good and 0 is bad.

    At most ``max_training_rows`` labelled ids are sampled by hash, so the model does not depend on
    how the tables are partitioned. Only their features are collected to the driver.
    ``monotone_constraints`` maps feature names to the direction in which the score is monotonic.

    Null labels and ids are ignored. A duplicate id uses its lowest label and one of its texts. With
    no usable labels every document scores 0.5, so only the heuristic rules reject documents.
    """
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("min(double(quality)) AS label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_training_rows)
    )
    labelled_df = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    features_df = annotate(
        labelled_df, _extract_features, "features array<double>", ["doc_id", "label"]
    )
    training_df = features_df.groupBy("doc_id", "label").agg(
        F.min("features").alias("features")
    )
    table = training_df.toArrow().sort_by("doc_id")
    features = (
        pc.list_flatten(table["features"])
        .to_numpy()
        .reshape(-1, len(MONOTONE_CONSTRAINTS))
    )
    constraints = [monotone_constraints.get(name, 0) for name in MONOTONE_CONSTRAINTS]
    return fit_forest(features, table["label"].to_numpy(), constraints, boosting_params)


def evaluate_quality(
    docs: DataFrame, rules: QualityRules, carry: Sequence[str] | None = None
) -> DataFrame:
    """Add the ``compute_text_statistics`` counts, ``base_failed``, ``kept`` and a ``quality`` score.

    Each row's full text is evaluated independently, without a shuffle, so duplicate rows and null
    ids need no special handling. Null or empty text has no words and fails. ``carry`` lists the
    columns to pass through, by default all that are not overwritten. Empty input returns no rows.
    """
    return annotate(docs, rules.judge, _RESULT_SCHEMA, carry)


def filter_by_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, unchanged."""
    flag_col = unique_column_name("kept", docs.columns)
    flagged_df = annotate(
        docs,
        lambda texts: {flag_col: rules.judge(texts)["kept"]},
        f"{flag_col} boolean",
    )
    return flagged_df.filter(flag_col).drop(flag_col)


def _extract_features(texts: pa.Array) -> Columns:
    _, features = compute_text_statistics(texts)
    return {
        "features": pa.FixedSizeListArray.from_arrays(
            features.ravel(), features.shape[1]
        )
    }
