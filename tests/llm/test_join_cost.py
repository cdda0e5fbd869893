"""Test how similarity join comparison and shuffle costs scale, using synthetic corpora."""

import random
from contextlib import contextmanager
from itertools import combinations
from unittest.mock import patch

import pytest

from meritline.llm.key_filter import bloom_might_contain
from meritline.llm.line_dedup import _rank_line_tokens, remove_similar_lines
from meritline.llm.near_dedup import find_near_duplicates
from meritline.llm.prefix_filter import JaccardThreshold, Postings
from meritline.llm.token_order import ExactTokenOrder
from meritline.sources.scratch import materialize
from tests.llm.corpus import documents
from tests.support import rows


@contextmanager
def counting_comparisons():
    """Record, per candidate join, the number of entry pairs sharing a join key before filtering."""
    comparison_counts = []
    original_candidate_pairs = Postings.candidate_pairs

    def candidate_pairs_spy(postings, also):
        comparison_counts.append(
            postings.workload().selectExpr("sum(comparisons)").first()[0] or 0
        )
        return original_candidate_pairs(postings, also)

    with patch.object(Postings, "candidate_pairs", candidate_pairs_spy):
        yield comparison_counts
    print("comparisons:", comparison_counts)


def make_fixed_vocabulary_docs(spark, n_lines):
    rng = random.Random(3)
    vocabulary = [f"w{n}" for n in range(2000)]
    lines = [
        " ".join(rng.sample(vocabulary, rng.randint(5, 40))) for _ in range(n_lines)
    ]
    return documents(spark, [(n, "\n".join(lines[n::100])) for n in range(100)])


def make_near_duplicate_docs(spark, n_docs, n_changes):
    rng, texts = random.Random(4), []
    for doc_id in range(n_docs):
        changed_positions = set(rng.sample(range(300), n_changes))
        texts.append(
            " ".join(
                f"own{doc_id}-{i}" if i in changed_positions else f"w{i}"
                for i in range(300)
            )
        )
    return documents(spark, list(enumerate(texts)))


@pytest.fixture(scope="module")
def line_comparisons(spark):
    """Count comparisons for 4,000 and 16,000 lines with frequent-token pairing, 16,000 without."""
    with counting_comparisons() as comparison_counts:
        for n_lines, frequent_from in (4000, 10), (16_000, 10), (16_000, 10**9):
            docs = make_fixed_vocabulary_docs(spark, n_lines)
            remove_similar_lines(docs, order=ExactTokenOrder(frequent_from))
    return comparison_counts


def test_frequent_token_pairing_avoids_most_line_comparisons(line_comparisons):
    _, large_count, unpaired_count = line_comparisons
    assert large_count < unpaired_count / 5


@pytest.mark.xfail(
    strict=True, reason="a fixed vocabulary leaves a quadratic term: 6.4 times"
)
def test_comparisons_grow_less_than_6x_for_4x_lines(line_comparisons):
    small_count, large_count, _ = line_comparisons
    assert large_count < 6 * small_count


@pytest.mark.parametrize("n_docs", [500, 2000])
def test_cluster_below_threshold_needs_few_comparisons(spark, n_docs):
    with counting_comparisons() as comparison_counts:
        assert (
            find_near_duplicates(make_near_duplicate_docs(spark, n_docs, 8))
            .filter("NOT kept")
            .isEmpty()
        )
    assert comparison_counts[0] < n_docs * (n_docs - 1) / 2 / 20


def test_tiling_bounds_comparisons_per_key_without_losing_pairs(spark):
    # All sets share their rarest token, but every third has too few shareable tokens to match.
    entries_df = spark.range(300).selectExpr(
        "id AS set_id",
        "10 AS size",
        "0 AS position",
        "7L AS token",
        "if(id % 3 = 0, 8, 10) AS shareable",
        "CAST(NULL AS array<long>) AS partners",
        "false AS settled",
    )
    tiled = Postings.of(entries_df, JaccardThreshold(0.8)).tiled(materialize, side=20)
    max_per_key, total = (
        tiled.workload().selectExpr("max(comparisons)", "sum(comparisons)").first()
    )
    assert max_per_key < 2 * 20**2 and total == 200**2
    assert rows(tiled.candidate_pairs()) == list(
        combinations([n for n in range(300) if n % 3], 2)
    )


def test_token_order_stays_exact_with_large_vocabulary(spark):
    singleton_text = "\n".join(
        " ".join(f"x{n}-{i}" for i in range(1000)) for n in range(400)
    )
    repeated_words = [f"w{count}" for count in range(2, 40)]
    repeated_text = " ".join(
        f"w{count}" for count in range(2, 40) for _ in range(count - 1)
    )
    docs = documents(
        spark, [(1, "\n".join(repeated_words)), (2, repeated_text), (3, singleton_text)]
    )
    ranked_df = _rank_line_tokens(
        docs.withColumnRenamed("doc_id", "document"), ExactTokenOrder()
    )
    codes = [tokens[0] for _, tokens in rows(ranked_df.filter("place.document = 1"))]
    assert codes == sorted(set(codes)) and len(codes) == len(repeated_words)


@pytest.mark.parametrize("max_words, most_others", [(2**20, 2000), (1, 100_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, max_words, most_others
):
    df = spark.range(100_000).selectExpr("nullif(id, 0) AS id")
    keys_df = df.filter("id IS NULL OR id % 50 = 0")
    filtered_df = df.filter(bloom_might_contain(keys_df, "id", max_words))
    assert keys_df.exceptAll(filtered_df).isEmpty()
    assert filtered_df.count() - keys_df.count() < most_others


def test_empty_bloom_filter_rejects_all_rows(spark):
    assert spark.range(100).filter(bloom_might_contain(spark.range(0), "id")).isEmpty()
