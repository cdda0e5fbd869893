"""Test text statistics against a Python reference and boosted trees against held-out labels."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from meritline.llm import queries
from meritline.llm.boosting import fit_forest
from meritline.llm.quality import (
    QualityRules,
    fit_quality_forest,
    evaluate_quality,
    filter_by_quality,
)
from meritline.llm.text_statistics import compute_text_statistics
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_records,
    random_sentence,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_df, rows

LABELS_SCHEMA = "doc_id bigint, quality int"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


@pytest.fixture(scope="module")
def untrained(spark):
    return QualityRules(
        fit_quality_forest(documents(spark, []), make_df(spark, LABELS_SCHEMA, []))
    )


@pytest.fixture(scope="module")
def noisy_sample():
    rng = np.random.default_rng(4)
    features = rng.uniform(-1, 1, (3000, 3))
    margin = 3 * features[:, 0] + 2 * np.sin(9 * features[:, 0]) - 3 * features[:, 1]
    return (
        features,
        (margin + 4 * np.abs(features[:, 2]) - 2 > rng.logistic(size=3000)) * 1.0,
    )


def test_counts_and_base_rules_match_reference(spark, untrained):
    rng = random.Random(4)
    fragments = ["a", "b", "é#", " ", " ", "\n", "\r\n", "<|>", "A "]
    texts = ["".join(rng.choices(fragments, k=n)) for n in range(0, 300, 3)]
    texts += [" ".join(random_sentence(rng, n, 3)) for n in range(5, 200, 5)] + [
        "a b c d e f g h"
    ] * 2
    records = [*enumerate(texts), *EDGE_CASE_ROWS]
    docs = with_conflicting_columns(documents(spark, records), "N_WORDS", "kept")
    scored_df = evaluate_quality(docs, untrained)
    assert scored_df.columns == [
        "doc_id",
        "text",
        "odd.name",
        *COUNT_COLUMNS,
        "kept",
        "quality",
    ]
    expected = [(doc_id, *reference_quality_counts(text)) for doc_id, text in records]
    assert rows(scored_df, "doc_id", *COUNT_COLUMNS, "kept") == sort_records(
        (*r, not r[-1]) for r in expected
    )


def test_filter_preserves_schema_and_row_values(spark, untrained):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "kept", "quality")
    filtered_df = filter_by_quality(docs, QualityRules(untrained.forest, min_words=13))
    assert filtered_df.columns == docs.columns
    assert rows(filtered_df, "doc_id", "kept") == [
        (n, "extra") for n in (None, -5, 9007, 9007, 9008)
    ]
    assert rows(filter_by_quality(documents(spark, []), untrained)) == []


def test_forest_is_accurate_and_respects_monotonic_constraints(noisy_sample):
    features, labels = noisy_sample

    def probability_deltas(forest, feature_index):
        grid = np.repeat(features[:50, None, :], 200, axis=1)
        grid[:, :, feature_index] = np.linspace(-2, 2, 200)
        return np.diff(forest.probability(grid.reshape(-1, 3)).reshape(50, 200))

    unconstrained, constrained = (
        fit_forest(features[:2000], labels[:2000], d) for d in ([0, 0, 0], [1, -1, 0])
    )
    assert probability_deltas(unconstrained, 0).min() < -0.05
    assert (
        probability_deltas(constrained, 0).min() >= -1e-12
        and probability_deltas(constrained, 1).max() <= 1e-12
    )
    assert (
        probability_deltas(constrained, 2).min()
        < 0
        < probability_deltas(constrained, 2).max()
    )
    assert (
        (constrained.probability(features[2000:]) > 0.5) == labels[2000:]
    ).mean() > 0.78


def test_fit_with_edge_case_labels_is_independent_of_partitioning(spark):
    rng = random.Random(5)
    records = [
        (n, (" " if n % 2 else " ### ").join(random_sentence(rng, 30)))
        for n in range(80)
    ]
    labels = [(n, n % 2) for n in range(80)] + [
        (1, 0),
        (2, None),
        (None, 1),
        (9007, 1),
        (9001, 0),
    ]
    docs = documents(spark, records + EDGE_CASE_ROWS)
    labels_df = make_df(spark, LABELS_SCHEMA, labels)
    forests = [
        fit_quality_forest(docs.repartition(n), labels_df, max_training_rows=60)
        for n in (1, 5)
    ]
    assert list(forests[0].value) == list(forests[1].value)
    filtered_df = filter_by_quality(
        documents(spark, records[2:]), QualityRules(forests[0])
    )
    assert rows(filtered_df) == records[3::2]


def test_accuracy_on_held_out_documents(spark, data_dir):
    docs, labels = (
        queries.read_corpus_table(spark, data_dir, t) for t in ("documents", "labels")
    )
    forest = fit_quality_forest(docs, labels.filter("doc_id % 3 != 0"))
    scored_df = evaluate_quality(docs, QualityRules(forest), carry=["doc_id"]).drop(
        "quality"
    )
    held_out_df = scored_df.join(labels, "doc_id").filter(
        "doc_id % 3 = 0 AND NOT base_failed"
    )
    confusion_matrix = Counter(rows(held_out_df, "quality", "kept"))
    assert confusion_matrix[1, True] > 30 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 4 * confusion_matrix[0, True]


def test_report_matches_reference_counts_and_tree_traversal(spark, tiny_dir):
    records = rows(
        queries.read_corpus_table(spark, tiny_dir, "documents"), "doc_id", "text"
    )
    forest = queries.quality_rules(spark, tiny_dir).forest

    def leaf_value(node, features):
        while forest.left[node] != node:
            node = forest.left[node] + (
                features[forest.feature[node]] > forest.threshold[node]
            )
        return forest.value[node]

    def expected_row(text):
        (features,), counts = compute_text_statistics(pa.array([text]))[
            1
        ], reference_quality_counts(text)
        margin = forest.prior + sum(leaf_value(root, features) for root in forest.roots)
        return (
            *counts,
            not counts[-1] and margin >= 0,
            pytest.approx(1 / (1 + np.exp(-margin))),
        )

    assert rows(queries.quality_filter_report(spark, tiny_dir)) == [
        (n, *expected_row(t)) for n, t in records
    ]
