"""Test near-duplicate grouping against a brute-force all-pairs reference."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from meritline.llm import queries
from meritline.llm.near_dedup import (
    LshForest,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    apply_random_edits,
    sort_records,
    random_sentence,
    with_conflicting_columns,
    split_words,
)
from tests.support import rows
from tests.test_graph import reference_connected_components


def shingles(text):
    words = split_words(ascii_lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def reference_duplicate_groups(records, threshold):
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in records]
    valid_sets = [
        (doc_id, ngrams)
        for doc_id, ngrams in shingle_sets
        if ngrams and doc_id is not None
    ]
    roots = reference_connected_components(
        [
            (a, b)
            for (a, x), (b, y) in combinations(valid_sets, 2)
            if (overlap := len(x & y))
            and overlap >= Fraction(str(threshold)) * (len(x) + len(y) - overlap)
        ]
    )
    return sort_records(
        (n, len(ngrams), roots.get(n, n), roots.get(n, n) == n)
        for n, ngrams in shingle_sets
    )


def generate_edge_case_corpus():
    rng = random.Random(7)
    original, template, shared_prefix = (random_sentence(rng, 200) for _ in range(3))
    texts = [original] * 40 + [
        apply_random_edits(rng, original, rng.randint(1, 5)) for _ in range(120)
    ]
    # Variants of a text not in the corpus, each with one close match among many weaker ones.
    for _ in range(25):
        texts.append(apply_random_edits(rng, template, 3))
        texts.append(apply_random_edits(rng, texts[-1], 3))
    texts.append(random_sentence(rng, 200))
    for _ in range(30):
        texts.append(apply_random_edits(rng, texts[-1], 3))
    texts += [
        shared_prefix + random_sentence(rng, rng.randint(10, 100)) for _ in range(40)
    ]
    for length in 21, 20:
        at_threshold_words = [f"x{length}-{n}" for n in range(24)]
        texts += [at_threshold_words, at_threshold_words[:length]]
    rng.shuffle(texts)
    return [
        *enumerate(map(" ".join, texts)),
        *EDGE_CASE_ROWS,
        (None, " ".join(original)),
    ]


@pytest.mark.parametrize(
    "threshold, forest",
    [(0.85, LshForest()), (0.8, LshForest(region_size=2))],
    ids=["default forest", "everything crowded"],
)
def test_groups_match_brute_force(spark, threshold, forest):
    records = generate_edge_case_corpus()
    docs = with_conflicting_columns(documents(spark, records), "size", "node", "kept")
    result_df = find_near_duplicates(docs, threshold, forest=forest)
    assert rows(result_df) == reference_duplicate_groups(records, threshold)


def test_drop_near_duplicates_keeps_min_id_and_all_columns(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "kept")
    assert rows(drop_near_duplicates(docs)) == rows(docs.filter("NOT doc_id <=> 9005"))


def test_handles_empty_input(spark):
    assert rows(find_near_duplicates(documents(spark, []))) == []


def test_report_matches_brute_force_on_sample_documents(spark, data_dir):
    records = rows(
        queries.read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    assert rows(queries.near_duplicates(spark, data_dir)) == reference_duplicate_groups(
        records, 0.85
    )
