"""Test that a synthetic text larger than any block or shard is processed without truncation."""

import pytest

from meritline.llm.blocks import BLOCK_BYTES
from meritline.llm.decontamination import find_benchmark_matches, count_matched_words
from meritline.llm.ngram_model import score_documents, train_ngram_model
from meritline.llm.pii import find_pii, fit_tagger
from meritline.llm.quality import QualityRules, fit_quality_forest, evaluate_quality
from meritline.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.corpus import documents
from tests.llm.test_pii import EXAMPLES_SCHEMA
from tests.support import make_df, rows

N_WORDS = 600_000
SHARED_SUFFIX = (
    "and these twelve last words are all that the two texts share: me@example.org"
)
BODY = "".join(f"w{n}" + (" " if n % 50 else "\n") for n in range(N_WORDS))


@pytest.fixture(scope="module")
def docs(spark):
    assert len(BODY) > 2 * BLOCK_BYTES
    return documents(spark, [(1, SHARED_SUFFIX), (2, BODY + SHARED_SUFFIX)])


def test_every_word_is_counted_and_scored(spark, docs):
    rules = QualityRules(
        fit_quality_forest(docs, make_df(spark, "doc_id bigint, quality int", []))
    )
    assert rows(evaluate_quality(docs, rules), "n_words") == [(13,), (N_WORDS + 13,)]
    scored_df = score_documents(docs, train_ngram_model(docs))
    assert rows(scored_df, "n_tokens") == [(14,), (N_WORDS + 14,)]


def test_finds_matches_at_end_of_text(spark, docs):
    deduped_lengths_df = remove_duplicate_substrings(docs).selectExpr(
        "doc_id", "octet_length(kept)"
    )
    assert rows(deduped_lengths_df) == [(1, len(SHARED_SUFFIX)), (2, len(BODY))]
    benchmark_df = make_df(
        spark, "item_id string, text string", [("item", SHARED_SUFFIX)]
    )
    assert rows(find_benchmark_matches(docs, benchmark_df), count_matched_words()) == [
        (15,),
        (15,),
    ]
    pii_df = find_pii(docs, fit_tagger(make_df(spark, EXAMPLES_SCHEMA, [])))
    assert rows(pii_df, "spans.end") == [
        ([len(SHARED_SUFFIX)],),
        ([len(BODY + SHARED_SUFFIX)],),
    ]
