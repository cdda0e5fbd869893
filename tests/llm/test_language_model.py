"""Test the Bloom filter and the unigram and n-gram models against exact-count references."""

import random
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest

from meritline.llm import arrays, queries
from meritline.llm.bloom import LogFrequencyFilter, LogScale, build_slice
from meritline.llm.ngram_model import score_documents, train_ngram_model
from meritline.llm.unigram_model import compute_unigram_scores
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    sort_records,
    random_sentence,
    with_conflicting_columns,
    split_words,
)
from tests.support import physical_plan, rows

WEIGHTS = (0.4, 0.2)


def tokens(text):
    return (*split_words(ascii_lower(text)), None)


def fit_reference_unigram(train_records):
    counts = Counter(token for _, text in train_records for token in tokens(text))
    denominator = counts.total() + len(counts) + 1

    def score(text):
        log_prob = sum(
            log10((counts[token] + 1) / denominator) for token in tokens(text)
        )
        return sum(token in counts for token in tokens(text)), counts.total(), log_prob

    return score


def fit_reference_ngram(train_records):
    counts = Counter(
        sequence[start : start + n]
        for sequence in (tokens(text) for _, text in train_records)
        for n in (1, 2, 3)
        for start in range(len(sequence) - n + 1)
    )
    denominator = (
        sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1) + 1
    )

    def quantised_count(ngram):
        return counts[ngram] and (3 * 2 ** (counts[ngram].bit_length() - 1) - 1) / 2

    def score(text):
        sequence, log_prob = tokens(text), 0
        for i in range(len(sequence)):
            prob = (quantised_count(sequence[i : i + 1]) + 1) / denominator
            for context_len, weight in enumerate(WEIGHTS[:i], 1):
                if context_count := quantised_count(sequence[i - context_len : i]):
                    prob += weight * (
                        quantised_count(sequence[i - context_len : i + 1])
                        / context_count
                        - prob
                    )
            log_prob += log10(prob)
        return log_prob

    return score


@pytest.fixture(scope="module")
def records():
    rng = random.Random(3)
    return [
        *EDGE_CASE_ROWS,
        *[(n, " ".join(random_sentence(rng, 60, 200))) for n in range(120)],
    ]


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    keys, absent_keys = np.split(arrays.mix64(np.arange(100_000)), 2)
    levels = LogScale().quantise(np.random.default_rng(3).zipf(2, len(keys)))
    words = build_slice(keys, levels, bits_per_entry=12)
    bloom_filter = LogFrequencyFilter(words, np.array([0, len(words)]))
    assert (bloom_filter.levels(keys) >= levels).all()
    assert (bloom_filter.levels(keys) > levels).mean() < 0.02
    assert 0 < (bloom_filter.levels(absent_keys) > 0).mean() < 0.02


def test_log_scale_quantises_by_powers_of_two():
    assert list(LogScale().quantise(np.array([0, 1, 2, 3, 4, 7, 8]))) == [
        0,
        1,
        2,
        2,
        3,
        3,
        4,
    ]
    assert list(LogScale().expected_count(np.arange(4))) == [0, 1, 2.5, 5.5]


@pytest.mark.parametrize("broadcast_bytes", [0, 100_000, 2**30])
def test_large_filter_scores_match_reference_for_any_broadcast_size(
    spark, records, broadcast_bytes
):
    train_records = records[::2]
    model = train_ngram_model(
        documents(spark, train_records),
        WEIGHTS,
        bits_per_entry=1000,
        broadcast_bytes=broadcast_bytes,
    )
    docs = with_conflicting_columns(documents(spark, records), "score", "to")
    score = fit_reference_ngram(train_records)
    assert rows(score_documents(docs, model)) == [
        (doc_id, text, len(tokens(text)), pytest.approx(score(text), rel=1e-5))
        for doc_id, text in sort_records(records)
    ]


def test_broadcast_is_bounded_and_plan_is_independent_of_corpus_size(spark, records):
    arrow_operators = []
    for train_records in records[-3:], records:
        docs = documents(spark, train_records)
        model = train_ngram_model(docs, WEIGHTS, broadcast_bytes=8000)
        assert (
            0
            < model.frequent.filter.words.nbytes
            <= 8000 + 8 * len(model.frequent.floors)
        )
        arrow_operators.append(
            re.findall(r"\w+InArrow", physical_plan(score_documents(docs, model)))
        )
    assert arrow_operators[0] == arrow_operators[1] and model.frequent.floors.min() > 1
    assert rows(score_documents(docs, model)) == rows(
        score_documents(docs.repartition(7), model)
    )


@pytest.mark.parametrize("broadcast_words", [0, 30, 10**6])
def test_unigram_scores_are_exact_for_any_broadcast_size(
    spark, records, broadcast_words
):
    train_records = records[::2]
    result_df = compute_unigram_scores(
        documents(spark, records), documents(spark, train_records), broadcast_words
    )
    score = fit_reference_unigram(train_records)
    expected = sort_records((doc_id, *score(text)) for doc_id, text in set(records))
    assert rows(
        result_df, "document.doc_id", "n_known", "train_tokens", "base_score"
    ) == [
        (*fields, pytest.approx(log_prob, rel=1e-10)) for *fields, log_prob in expected
    ]


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, [(1, "a b")])
    model = train_ngram_model(empty_df)
    assert rows(score_documents(empty_df, model)) == []
    assert rows(score_documents(single_doc_df, model), "n_tokens", "score") == [(3, 0)]
    assert rows(compute_unigram_scores(single_doc_df, empty_df).drop("document")) == [
        (0, 0, 0)
    ]


def test_ngram_model_outperforms_unigram_on_held_out_documents(spark, tiny_dir):
    corpus = rows(
        queries.read_corpus_table(spark, tiny_dir, "documents"), "doc_id", "text"
    )
    held_out_ids = {
        doc_id for doc_id, _ in corpus if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    score = fit_reference_unigram(
        [record for record in corpus if record[0] not in held_out_ids]
    )
    actual = rows(queries.language_model_scores(spark, tiny_dir))
    expected = [
        (n, n in held_out_ids, len(tokens(text)), *score(text)) for n, text in corpus
    ]
    assert [row[:-1] for row in actual] == [
        (*fields, pytest.approx(log_prob, rel=1e-10)) for *fields, log_prob in expected
    ]
    assert (
        sum(
            ngram - unigram
            for _, is_held_out, *_, unigram, ngram in actual
            if is_held_out
        )
        > 0
    )
