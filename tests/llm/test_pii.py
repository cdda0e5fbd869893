"""Test the PII patterns against reference regexes and the tagger against held-out examples.

All addresses, numbers, names and secrets in this module are synthetic.
"""

import hashlib
import random
import re
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meritline.llm import arrays, crf, queries
from meritline.llm.pii import find_pii, fit_tagger, mask_pii, build_span_report
from meritline.llm.pii_examples import _fill_template, generate_labelled_examples
from meritline.llm.pii_patterns import PATTERNS, passes_luhn
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_records,
    with_conflicting_columns,
)
from tests.support import make_df, rows

EXAMPLES_SCHEMA = (
    "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
)
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# PII in the sample documents: emails, IP addresses, card numbers, phone numbers and secrets.
INJECTED_PII_PATTERN = r"[a-z.0-9]+@[a-z.0-9]+com|\d+(\.\d+){3}|\b\d{16}\b|\+1 \(\d+\) [\d-]+|\b[0-9a-f]{40}\b"


def is_valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def generate_labeled_example(rng):
    def random_word():
        return "".join(rng.choices("abcdéfgh", k=rng.randint(2, 8)))

    def random_digits(*group_sizes):
        return "-".join("".join(rng.choices("0123456789", k=n)) for n in group_sizes)

    kind, cue, value = rng.choice(
        [
            ("phone", "", random_digits(3, 3, 4)),
            ("name", "Dr. ", f"{random_word().title()} {random_word().title()}"),
            ("secret", "password: ", random_word()),
            (None, "", random_digits(4, 2, 2)),
            (None, "", f"{random_word().title()} {random_word().title()}"),
            (None, "", f"{random_word()}: {random_word()}"),
        ]
    )
    prefix = "".join(f"{random_word()} " for _ in range(rng.randrange(5))) + cue
    text = (
        prefix + value + "".join(f" {random_word()}" for _ in range(rng.randrange(5)))
    )
    return text, [(kind, len(prefix), len(prefix + value))] if kind else []


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(10)
    edge_cases = [
        (None, None),
        ("", []),
        ("plain", None),
        ("plain", [(None, 0, 1), None]),
    ]
    return fit_tagger(
        make_df(
            spark,
            EXAMPLES_SCHEMA,
            [generate_labeled_example(rng) for _ in range(500)] + edge_cases,
        )
    )


@pytest.fixture(scope="module")
def small_field():
    rng = np.random.default_rng(10)
    model = crf.Crf(*(rng.normal(size=shape) for shape in ((7, 4, 3), (3, 3), (3,))))
    offsets = arrays.lengths_to_offsets(np.array([2, 0, 5, 1, 5, 3]))
    return model, rng.integers(1, 4, offsets[-1]), offsets


def score_all_paths(model, symbols):
    padded = (
        [crf.OUTSIDE_STATE] * crf.CONTEXT_RADIUS
        + list(symbols)
        + [crf.OUTSIDE_STATE] * crf.CONTEXT_RADIUS
    )
    return {
        path: model.initial[path[0]]
        + sum(model.transition[state_pair] for state_pair in pairwise(path))
        + sum(
            model.emission[d, padded[i + d], s]
            for i, s in enumerate(path)
            for d in range(7)
        )
        for path in product(range(3), repeat=len(symbols))
    }


def test_viterbi_matches_brute_force_search(small_field):
    model, symbols, offsets = small_field
    path_scores = [
        score_all_paths(model, symbols[a:b]) for a, b in pairwise(offsets) if a < b
    ]
    best_states = [
        state for scores in path_scores for state in max(scores, key=scores.get)
    ]
    assert list(model.decode(symbols, offsets)) == best_states


def test_likelihood_gradient_matches_finite_differences(small_field):
    model, symbols, offsets = small_field
    rng = np.random.default_rng(11)
    states = rng.integers(0, 3, len(symbols))
    weights = [model.emission, model.transition, model.initial]
    direction = [rng.normal(size=weight.shape) for weight in weights]

    def log_likelihood(step):
        perturbed_model = crf.Crf(*(w + step * d for w, d in zip(weights, direction)))
        total = 0
        for a, b in ((a, b) for a, b in pairwise(offsets) if a < b):
            scores = score_all_paths(perturbed_model, symbols[a:b])
            total += scores[tuple(states[a:b])] - np.logaddexp.reduce(
                list(scores.values())
            )
        return total

    batch = crf._PackedSequences(symbols, offsets)
    gradient = crf._likelihood_gradient(
        model, batch, np.eye(3)[states[batch.positions]]
    )
    slope = sum((g * d).sum() for g, d in zip(gradient, direction))
    assert slope == pytest.approx(
        (log_likelihood(1e-6) - log_likelihood(-1e-6)) / 2e-6, rel=1e-5
    )


def test_luhn_checksum():
    assert passes_luhn("4111111111111111") and passes_luhn("79927398713")
    assert not passes_luhn("4111111111111112")


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*"a_@.-+ (0é٣", "@b.c", "1.", "255.", "256", "007", "0000"])
    )
)
def test_patterns_match_reference_regexes(fragments):
    text = "".join(fragments * 2)
    for pattern in PATTERNS:
        matches = re.finditer(REFERENCE_PATTERNS[pattern.kind], text)
        assert pattern.find(text) == [
            m.span() for m in matches if is_valid(pattern.kind, m[0])
        ]


def test_patterns_take_linear_time_on_long_runs():
    for text in "a" * 10**6 + "@", "1" * 10**6 + ".1.1.1", "+1" + " " * 10**6:
        assert [span for pattern in PATTERNS for span in pattern.find(text)] == []


def test_tagger_finds_exact_spans_in_held_out_examples(spark, tagger):
    rng = random.Random(11)
    examples = [generate_labeled_example(rng) for _ in range(400)]
    docs = documents(spark, [(n, text) for n, (text, _) in enumerate(examples)])
    predictions = rows(find_pii(docs, tagger), "doc_id", "spans")
    is_correct = [
        [span[:3] for span in spans] == examples[n][1] for n, spans in predictions
    ]
    assert np.mean(is_correct) > 0.98


def test_pattern_spans_are_preserved_and_tagger_spans_added(spark, tagger):
    text = (
        "😀 1.2.3.4@b.org or +1 555-010-0199\nand 555-010-0123 pays 4111 1111 1111 1111"
    )
    docs = with_conflicting_columns(documents(spark, [(1, text), (2, None)]), "spans")
    spans_template = "email:2:15,ip:2:9,phone:19:34,{}card:57:76"
    digests = [
        hashlib.sha256(spans.encode()).hexdigest()
        for spans in (spans_template.format(""), "")
    ]
    assert rows(build_span_report(find_pii(docs, tagger))) == [
        (1, 1, 1, 1, 1, digests[0], spans_template.format("phone:39:51,")),
        (2, 0, 0, 0, 0, digests[1], ""),
    ]
    assert rows(mask_pii(docs, tagger)) == [
        (1, "😀 <email> or <phone>\nand <phone> pays <card>", "extra", "extra"),
        (2, None, "extra", "extra"),
    ]


def test_handles_edge_case_rows_and_empty_tables(spark, tagger):
    untrained_tagger = fit_tagger(make_df(spark, EXAMPLES_SCHEMA, []))
    assert rows(
        mask_pii(documents(spark, EDGE_CASE_ROWS), untrained_tagger)
    ) == sort_records(EDGE_CASE_ROWS)
    assert find_pii(documents(spark, EDGE_CASE_ROWS, 20), tagger).count() == len(
        EDGE_CASE_ROWS
    )
    assert rows(find_pii(documents(spark, []), tagger)) == []


def test_report_matches_patterns_and_covers_injected_pii_with_few_false_positives(
    spark, data_dir
):
    docs = queries.read_corpus_table(spark, data_dir, "documents")
    report_rows = queries.pii_report(spark, data_dir).join(docs, "doc_id").collect()
    for row in report_rows:
        pattern_spans = [
            (kind, *match.span())
            for kind, pattern in REFERENCE_PATTERNS.items()
            for match in re.finditer(pattern, row.text)
            if is_valid(kind, match[0])
        ]
        serialized = ",".join(
            "{}:{}:{}".format(*span)
            for span in sorted(pattern_spans, key=lambda s: s[1])
        )
        counts = [
            sum(span[0] == kind for span in pattern_spans)
            for kind in REFERENCE_PATTERNS
        ]
        assert row[1:6] == (*counts, hashlib.sha256(serialized.encode()).hexdigest())
        spans = [
            tuple(map(int, span.split(":")[1:]))
            for span in row.spans.split(",")
            if span
        ]
        for match in re.finditer(INJECTED_PII_PATTERN, row.text):
            assert any(
                start <= match.start() and match.end() <= end for start, end in spans
            )
    rows_without_digits = [row for row in report_rows if not re.search(r"\d", row.text)]
    assert (
        sum(bool(row.spans) for row in rows_without_digits)
        <= len(rows_without_digits) / 500
    )


@pytest.mark.xfail(
    strict=True, reason="the tagger notices only a quarter of these values"
)
def test_tagger_generalizes_to_unseen_formats(spark, tiny_dir):
    unseen_templates = [
        "###.###.####",
        "### ### ####",
        "#### ###### #####",
        "api_key=" + "_" * 24,
        "Ms ^~",
    ]
    rng = random.Random(12)
    docs = queries.read_corpus_table(spark, tiny_dir, "documents")
    values = [
        _fill_template(template, rng)
        for template in unseen_templates
        for _ in range(40)
    ]
    test_docs = documents(
        spark, [(n, f"they wrote {v} on a note") for n, v in enumerate(values)]
    )
    predictions = rows(
        find_pii(test_docs, fit_tagger(generate_labelled_examples(docs))),
        "doc_id",
        "spans",
    )
    detected = np.reshape(
        [bool(spans) for _, spans in predictions], (len(unseen_templates), -1)
    )
    assert detected.mean() > 0.3
