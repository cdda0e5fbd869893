"""Test benchmark matching against a brute-force comparison of every pair of positions."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from meritline.llm import queries
from meritline.llm.decontamination import (
    find_benchmark_matches,
    get_longest_matches,
    remove_contaminated,
    count_matched_words,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    sort_records,
    with_conflicting_columns,
)
from tests.support import make_df, rows

ITEMS_SCHEMA = "item_id bigint, text string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_ngram_hits(records, items, ngram_size=10):
    """Yield each document's ID, word count, matched word count and matching item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        item_words = words(text)
        for start in range(
            max(len(item_words) - ngram_size + 1, 1) if item_words else 0
        ):
            item_ids_by_ngram[tuple(item_words[start : start + ngram_size])].add(
                item_id
            )
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in records:
        doc_words = words(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(doc_words) - length + 1):
                if ids := item_ids_by_ngram.get(
                    tuple(doc_words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ids
        yield doc_id, len(doc_words), len(matched_positions), matched_ids


def find_maximal_matches(text, items, ngram_size):
    doc = words(text)
    for item_id, item in ((item_id, words(text)) for item_id, text in set(items)):
        for doc_pos, item_pos in (
            (a, b) for a in range(len(doc)) for b in range(len(item))
        ):
            if doc[doc_pos] == item[item_pos] and not (
                doc_pos and item_pos and doc[doc_pos - 1] == item[item_pos - 1]
            ):
                pairs = zip(
                    doc[doc_pos : doc_pos + len(item)] + [0], item[item_pos:] + [1]
                )
                length = next(n for n, (x, y) in enumerate(pairs) if x != y)
                if length >= min(ngram_size, len(item)):
                    yield doc_pos, length, item_id, item_pos


@pytest.mark.parametrize(
    "benchmark_bytes", [2**20, 600], ids=["one pass", "several passes"]
)
def test_finds_all_maximal_matches_and_counts_matched_words(spark, benchmark_bytes):
    rng = random.Random(9)

    def random_text(length):
        separators = rng.choices([" ", ", ", "_\n"], k=length)
        return "".join(rng.choice("aAb") + separator for separator in separators)

    items = [
        *enumerate(map(random_text, [3, 5, 6, 7, 12, 25])),
        (6, "a " * 20),
        (7, "ONE"),
        (7, "ONE"),
    ]
    items += [(8, None), (9, "?!"), (10, "long7917 long7918 long0"), (10, "çödé 😀")]
    records = [
        *enumerate(map(random_text, range(60))),
        (70, "a " * 40),
        *EDGE_CASE_ROWS,
    ]
    docs = with_conflicting_columns(
        documents(spark, records), "row", "matches", "found"
    )
    matches_df = find_benchmark_matches(
        docs, make_df(spark, ITEMS_SCHEMA, items), 6, None, benchmark_bytes
    )
    assert matches_df.columns == [
        "doc_id",
        "text",
        "row",
        "found",
        "odd.name",
        "n_words",
        "matches",
    ]
    assert rows(
        matches_df, "doc_id", "n_words", count_matched_words(), "matches"
    ) == sort_records(
        (*counts[:3], sorted(find_maximal_matches(text, items, 6)))
        for counts, (_, text) in zip(reference_ngram_hits(records, items, 6), records)
    )


def test_removes_contaminated_docs_and_finds_longest_match_per_item(spark):
    item = [f"w{n}" for n in range(30)]
    benchmark = make_df(spark, "item_id string, text string", [("q1", " ".join(item))])
    excerpts = [
        item[:9],
        item[9:18],
        ["so", *item[5:15]],
        ["as", "in", *item[3:20]],
        item[3:20],
    ]
    docs = with_conflicting_columns(
        documents(spark, enumerate(map(" ".join, excerpts))), "matches"
    )
    assert rows(remove_contaminated(docs, benchmark)) == rows(docs.filter("doc_id < 2"))
    assert rows(get_longest_matches(find_benchmark_matches(docs, benchmark))) == [
        ("q1", 17, 3, 2, 3)
    ]


def test_handles_empty_tables_and_null_item_id(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    null_id_items = make_df(spark, ITEMS_SCHEMA, [(None, "one")])
    assert rows(remove_contaminated(docs, make_df(spark, ITEMS_SCHEMA, []))) == rows(
        docs
    )
    assert rows(remove_contaminated(documents(spark, []), null_id_items)) == []
    assert remove_contaminated(docs, null_id_items).count() == len(EDGE_CASE_ROWS) - 4


def test_report_matches_brute_force_on_sample_data(spark, data_dir):
    records = rows(
        queries.read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    items = rows(
        queries.read_corpus_table(spark, data_dir, "benchmark"), "item_id", "text"
    )

    def hash_ids(ids):
        return hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()

    actual = rows(
        queries.benchmark_contamination(spark, data_dir).drop("longest_match")
    )
    assert actual == [
        (*counts, len(ids), hash_ids(ids), bool(ids))
        for *counts, ids in reference_ngram_hits(records, items)
    ]
    assert any(row[-1] for row in actual)
