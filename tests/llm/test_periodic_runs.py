"""Test the grammar and periodic run detection against word-by-word comparison on synthetic texts."""

import random
from hashlib import sha256
from itertools import groupby, product
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from meritline.llm.blocks import BLOCK_BYTES
from meritline.llm.periodic_runs import find_periodic_runs
from meritline.llm.queries import periodic_run_report
from meritline.llm.recompression import Grammar
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_records,
    with_conflicting_columns,
    split_words,
)
from tests.support import physical_plan, rows


def reference_periodic_runs(words, min_repeats=4, min_words=6):
    word_ids = np.unique(words, return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        match_mask = np.concatenate(
            [[False], word_ids[period:] == word_ids[:-period], [False]]
        )
        for start, end in np.flatnonzero(np.diff(match_mask)).reshape(-1, 2).tolist():
            if end + period - start >= max(min_words, min_repeats * period):
                period_by_span.setdefault((start, end + period - start), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda r: (r[0], r[2]),
    )


def reference_collapse_runs(words, runs):
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_positions)


def reference_report_row(doc_id, words):
    runs = reference_periodic_runs(words)
    longest_run = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    longest_stats = (
        (*longest_run, 1000 * longest_run[1] // longest_run[2])
        if longest_run
        else (None,) * 4
    )
    texts = "".join("{},{},{}\n".format(*run) for run in runs), reference_collapse_runs(
        words, runs
    )
    return (
        doc_id,
        len(runs),
        *longest_stats,
        *[sha256(text.encode()).hexdigest() for text in texts],
    )


def generate_nested_runs(rng, depth=3):
    """Generate a word sequence with periodic runs nested up to `depth` levels."""
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 2))
    parts = [generate_nested_runs(rng, depth - 1) * rng.randint(1, 5) for _ in range(2)]
    return [*parts[0], *parts[1][rng.randint(0, 1) :]]


@pytest.fixture(scope="module")
def records():
    rng, fibonacci = random.Random(4), ["a", "ab"]
    while len(fibonacci[-1]) < 2000:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [
        *product("ab", repeat=9),
        *[generate_nested_runs(rng) for _ in range(150)],
        *fibonacci,
    ]
    return [
        *EDGE_CASE_ROWS,
        *enumerate(map(" ".join, texts)),
        (9100, "a a a a a a x b b\tb b b\nb"),
    ]


@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 2), max_size=4), st.integers(1, 5)),
        max_size=5,
    )
)
def test_longest_common_extensions_match_brute_force(segments):
    sequence = [symbol for pattern, repeats in segments for symbol in pattern * repeats]
    first, second = np.triu_indices(len(sequence) + 1, 1)
    grammar = Grammar(np.array(sequence, np.int64))
    expected_after = [
        len(commonprefix([sequence[a:], sequence[b:]])) for a, b in zip(first, second)
    ]
    expected_before = [
        len(commonprefix([sequence[:a][::-1], sequence[:b][::-1]]))
        for a, b in zip(first, second)
    ]
    assert grammar.match_after(first, second).tolist() == expected_after
    assert grammar.match_before(first, second).tolist() == expected_before


@pytest.mark.parametrize("limits", [(4, 6), (2, 2), (3, 20)])
def test_runs_and_collapsed_texts_match_brute_force(spark, records, limits):
    docs = with_conflicting_columns(documents(spark, records), "runs", "Collapsed")
    result_df = find_periodic_runs(docs, *limits)
    assert result_df.columns == [
        "doc_id",
        "text",
        "odd.name",
        "n_words",
        "runs",
        "collapsed",
    ]
    expected = []
    for doc_id, text in sort_records(records):
        runs = reference_periodic_runs(split_words(text), *limits)
        expected.append(
            (doc_id, text, runs, reference_collapse_runs(split_words(text), runs))
        )
    assert rows(result_df, "doc_id", "text", "runs", "collapsed") == expected


def test_report_selects_earliest_longest_run(spark, records):
    expected = sort_records(
        reference_report_row(doc_id, split_words(text)) for doc_id, text in records
    )
    assert rows(periodic_run_report(documents(spark, records))) == expected


def test_runs_do_not_cross_document_boundaries(spark):
    docs = documents(
        spark, [(n, "x y " * (3 + n // 5)) for n in range(10)], partitions=1
    )
    runs_per_doc = [
        runs for _, runs in rows(find_periodic_runs(docs), "doc_id", "runs")
    ]
    assert [(runs, len(list(group))) for runs, group in groupby(runs_per_doc)] == [
        ([], 5),
        ([(0, 8, 2)], 5),
    ]


def test_text_longer_than_a_block_is_searched_in_full(spark):
    pattern = [f"word{n}" for n in range(50_001)]
    text = " ".join(["so"] * 300_000 + pattern * 4 + pattern[:7] + ["end"])
    assert len(text) > BLOCK_BYTES
    (result,) = find_periodic_runs(documents(spark, [(1, text)])).collect()
    assert result.runs == [(0, 300_000, 1), (300_000, 200_011, 50_001)]
    assert result.collapsed == " ".join(["so", *pattern, "end"])


def test_handles_empty_input_avoids_shuffle_and_validates_min_repeats(spark):
    assert rows(periodic_run_report(documents(spark, []))) == []
    docs = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    assert "Exchange" not in physical_plan(periodic_run_report(docs))
    with pytest.raises(ValueError, match="twice"):
        find_periodic_runs(docs, min_repeats=1)
