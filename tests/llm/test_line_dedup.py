"""Test line deduplication against a reference that compares each line with all earlier lines."""

import random
import re
from fractions import Fraction

import pytest

from meritline.llm import queries
from meritline.llm.line_dedup import _rank_line_tokens, remove_similar_lines
from meritline.llm.token_order import ExactTokenOrder, BucketedTokenOrder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    sort_records,
    random_sentence,
    with_conflicting_columns,
)
from tests.support import get_final_plan, rows


def reference_line_dedup(records, threshold=0.8, min_tokens=1):
    p, q = Fraction(str(threshold)).as_integer_ratio()
    seen_sets, deduped_texts = set(), {}
    for doc_id, text in sort_records(set(records)):
        kept_lines = []
        for line in (text or "").split("\n"):
            tokens = frozenset(re.findall(r"[^ \t\r]+", line))
            if len(tokens) < min_tokens or not any(
                (p + q) * len(tokens & other) >= p * (len(tokens) + len(other))
                for other in seen_sets
            ):
                kept_lines.append(line)
            if len(tokens) >= min_tokens:
                seen_sets.add(tokens)
        deduped_texts[doc_id, text] = text and "\n".join(kept_lines)
    return sort_records(
        (doc_id, deduped_texts[doc_id, text]) for doc_id, text in records
    )


def generate_edge_case_corpus():
    rng = random.Random(8)
    lines = [random_sentence(rng, rng.randint(0, 9), 12) for _ in range(500)]
    for length in 10, 20, 47, 48, 96, 100, 300:
        original = [f"u{n}" for n in rng.sample(range(2000), length)]
        for _ in range(40):
            lines.append(apply_random_edits(rng, original, rng.randint(0, length // 7)))
            lines.append(lines[-1][: length - rng.randint(0, length // 4)])
    lines += [["All", "rights", "reserved"]] * 300
    lines += [
        f"page generated by our own content system at time {n}".split()
        for n in range(99)
    ]
    rng.shuffle(lines)
    texts = [rng.choice([" ", " ", "\t", "  ", " \r"]).join(line) for line in lines]
    return [(n, "\n".join(texts[n::150])) for n in range(150)] + EDGE_CASE_ROWS


@pytest.mark.parametrize(
    "rule, tuning",
    [
        ({}, {}),
        ({"threshold": 0.6, "min_tokens": 4}, {"large_family": 2}),
        ({}, {"order": ExactTokenOrder(frequent_from=2), "large_family": 10_000}),
        (
            {"threshold": 0.45},
            {"order": BucketedTokenOrder(frequent_from=70), "large_family": 2},
        ),
    ],
    ids=[
        "defaults",
        "looser, with small families",
        "all tokens paired",
        "some tokens paired",
    ],
)
def test_removes_exactly_the_lines_similar_to_an_earlier_line(spark, rule, tuning):
    records = generate_edge_case_corpus()
    docs = with_conflicting_columns(
        documents(spark, records), "document", "row", "staying"
    )
    result_df = remove_similar_lines(docs, **rule, **tuning)
    assert result_df.columns == docs.columns
    assert rows(result_df, "doc_id", "text") == reference_line_dedup(records, **rule)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_final_plan(result_df)
    )


def test_removed_lines_still_match_later_lines_and_threshold_is_inclusive(spark):
    records = [
        (1, "a b c d\n\nx"),
        (2, "e d c b a\n\nX\nx x"),
        (3, "b c d e"),
        (4, "a b c"),
    ]
    actual = rows(remove_similar_lines(documents(spark, records)))
    assert actual == [(1, "a b c d\n\nx"), (2, "\nX"), (3, ""), (4, "a b c")]


@pytest.mark.parametrize(
    "order", [BucketedTokenOrder(), ExactTokenOrder()], ids=["slots", "exact"]
)
def test_rare_tokens_sort_first_and_rank_table_is_not_copied_per_row(spark, order):
    docs = documents(
        spark, [(1, "common rare usual\nrare" + "\nusual" * 5 + "\ncommon" * 50)]
    )
    ranked_df = _rank_line_tokens(docs.withColumnRenamed("doc_id", "document"), order)
    tokens = [line_tokens for _, line_tokens in rows(ranked_df)]
    assert tokens[0] == tokens[1] + tokens[2] + tokens[-1]
    assert "AS codes" not in get_final_plan(ranked_df)


def test_long_document_keeps_blank_lines_and_is_split_once(spark):
    lines = [
        line
        for n in range(20_000)
        for line in (f"entry{n}", "", " \t", "the same footer")
    ]
    result_df = remove_similar_lines(documents(spark, [(1, "\n".join(lines))] * 2))
    kept_lines = lines[:4] + [line for line in lines[4:] if line != "the same footer"]
    assert rows(result_df) == [(1, "\n".join(kept_lines))] * 2
    assert "lambdafunction(split(" not in get_final_plan(result_df)


def test_report_counts_removed_characters(spark, tiny_dir):
    records = rows(
        queries.read_corpus_table(spark, tiny_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, len(text), len(text) - len(deduped_text), deduped_text)
        for (doc_id, text), (_, deduped_text) in zip(
            records, reference_line_dedup(records)
        )
    ]
    assert rows(queries.line_dedup(spark, tiny_dir)) == expected
    assert any(n_removed for _, _, n_removed, _ in expected)


def test_handles_empty_input(spark):
    assert rows(remove_similar_lines(documents(spark, []))) == []
