"""Queries that run the corpus operators on a directory of tables and report one row per input row.

The directory contains ``documents (doc_id, text, source)``, ``labels (doc_id, quality, toxic)``,
``benchmark (item_id, text)``, ``pages (page_id, url, html)`` and
``embeddings (vec_id, embedding)``, each as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meritline.llm.columns import document_key
from meritline.llm.conversation_trie import build_prefix_trie
from meritline.llm.decontamination import find_benchmark_matches, count_matched_words
from meritline.llm.embedding_dedup import find_embedding_duplicates
from meritline.llm.line_dedup import remove_similar_lines
from meritline.llm.near_dedup import find_near_duplicates
from meritline.llm.ngram_model import score_documents, train_ngram_model
from meritline.llm.packing import compute_near_dedup_packing_metadata, pack_documents
from meritline.llm.periodic_runs import find_periodic_runs
from meritline.llm.pii import find_pii, fit_tagger, build_span_report
from meritline.llm.pii_examples import NUM_EXAMPLES, generate_labelled_examples
from meritline.llm.quality import QualityRules, fit_quality_forest, evaluate_quality
from meritline.llm.substring_dedup import remove_duplicate_substrings
from meritline.llm.token_files import read_token_files, write_token_files
from meritline.llm.tokenizing import Encoder
from meritline.llm.unigram_model import compute_unigram_scores
from meritline.llm.url_filter import Rule, classify_urls
from meritline.operators.relational import lookup
from meritline.sources.scratch import create_scratch_dir

END_OF_DOCUMENT_ID = 1
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
_ARTICLE = r"(?is)<article\b[^>]*>(.*?)(?:</article>|\z)"
# An article's heading only repeats the start of its text, so it is stripped along with the tags.
_MARKUP = r"(?is)<h1\b[^>]*>.*?</h1>|<[^<>]*>"
# HTML entities to unescape. The ampersand must come last to avoid double unescaping.
_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#x27;": "'", "&amp;": "&"}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_word_encoder(tokenizer_dir: str | None = None) -> Encoder:
    """Load the lowercasing BPE tokenizer with end-of-word markers, by default from ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Encoder(os.path.join(directory, "word_bpe_49k.json"), by_word=True)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50+ byte repeats of earlier documents; report removal counts and a digest of the rest."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_duplicate_substrings(docs, min_bytes=50).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    output_dir = create_scratch_dir(spark)
    write_token_files(docs, output_dir, load_word_encoder(), END_OF_DOCUMENT_ID)
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's unigram and n-gram log probability, using a 6/7 training split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    docs = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    is_held_out = F.expr("crc32(string(doc_id)) % 7 <=> 2")
    training_df = docs.filter(~is_held_out)
    unigram_scores = compute_unigram_scores(docs, training_df)
    ngram_scores = score_documents(docs, train_ngram_model(training_df))
    ngram_scores = ngram_scores.withColumn("document", document_key()).drop("text")
    return lookup(ngram_scores, unigram_scores, ["document"]).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def quality_filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the heuristics and the model."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return evaluate_quality(docs, quality_rules(spark, data_dir), carry=["doc_id"])


def quality_rules(spark: SparkSession, data_dir: str) -> QualityRules:
    """Return the default rules with a model trained on the labelled documents in ``data_dir``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return QualityRules(
        fit_quality_forest(docs, read_corpus_table(spark, data_dir, "labels"))
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each document chunk."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_documents(
        compute_near_dedup_packing_metadata(docs, load_word_encoder())
    )


def url_filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, by URL rule or by host reputation."""
    pages = read_corpus_table(spark, data_dir, "pages")
    classified_df = classify_urls(
        pages.select("page_id", "url"), get_page_labels(spark, data_dir), URL_RULES
    )
    return classified_df.drop("url")


def get_page_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``url`` of each page with labelled text, and a ``bad`` flag for low quality or toxic.

    Labels are keyed by document, so each page is joined to the documents whose full text equals its
    article text, ignoring whitespace. Conflicting labels on duplicate texts are resolved by majority
    vote, and ties count as bad. Blank text never matches.
    """
    docs, labels, pages = (
        read_corpus_table(spark, data_dir, name)
        for name in ("documents", "labels", "pages")
    )
    labels = labels.selectExpr("doc_id", "quality = 0 OR toxic = 1 AS bad").distinct()
    doc_digests = docs.filter(F.col("text").rlike(r"\S")).select(
        "doc_id", _text_digest(F.col("text"))
    )
    labels_by_digest = (
        lookup(doc_digests, labels.filter("bad IS NOT NULL"), ["doc_id"])
        .groupBy("digest")
        .agg(F.expr("2 * count_if(bad) >= count(*) AS bad"))
    )
    page_digests = pages.select(
        "url", _text_digest(_extract_article_text(F.col("html")))
    )
    return lookup(page_digests, labels_by_digest, ["digest"]).select("url", "bad")


def _extract_article_text(html: Column) -> Column:
    article_html = F.array_join(F.regexp_extract_all(html, F.lit(_ARTICLE), 1), "")
    text = F.regexp_replace(article_html, _MARKUP, "")
    for entity, character in _ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def _text_digest(text: Column) -> Column:
    """Hash the text with whitespace removed, since HTML does not preserve it."""
    return F.unhex(F.sha2(F.regexp_replace(text, r"\s+", ""), 256)).alias("digest")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at a similarity threshold of 0.85."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), threshold=0.85
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near duplicates of earlier lines; return each text and its removed character count."""
    docs = read_corpus_table(spark, data_dir, "documents")
    docs = docs.selectExpr(
        "doc_id", "text", "bigint(coalesce(length(text), 0)) AS n_chars"
    )
    return remove_similar_lines(docs).selectExpr(
        "doc_id",
        "n_chars",
        "n_chars - coalesce(length(text), 0) AS n_chars_removed",
        "text",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark, and which items it matches."""
    docs = read_corpus_table(spark, data_dir, "documents")
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    matches_df = find_benchmark_matches(docs, benchmark, min_words=10, carry=["doc_id"])
    item_ids = F.array_distinct(
        F.array_compact(F.col("matches.item_id").cast("array<string>"))
    )
    return matches_df.select(
        "doc_id",
        "n_words",
        count_matched_words().alias("n_hit"),
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array(item_ids), ","), 256).alias("items_sha256"),
        F.expr("size(matches) > 0 AS contaminated"),
        F.expr("coalesce(array_max(matches.length), 0L) AS longest_match"),
    )


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document, using the patterns and a tagger trained on synthetic data."""
    docs = read_corpus_table(spark, data_dir, "documents")
    tagger = fit_tagger(
        generate_labelled_examples(docs), max_training_rows=NUM_EXAMPLES
    )
    return build_span_report(find_pii(docs, tagger, carry=["doc_id"]))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and near-duplicate cluster at a cosine similarity of 0.9."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_embedding_duplicates(embeddings, threshold=0.9)


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's longest periodic run, with digests of all runs and the collapsed text."""
    runs_df = find_periodic_runs(docs, min_repeats=4, min_words=6, carry=["doc_id"])
    longest_run = "get(runs, int(array_position(runs.length, array_max(runs.length))) - 1) AS longest"
    run_lines = "transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, char(10)))"
    return runs_df.selectExpr("*", longest_run).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "longest.*",
        "1000 * longest.length div longest.period AS exponent_milli",
        f"sha2(array_join({run_lines}, ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )


def prefix_trie_report(
    turns: DataFrame, conv_ids: DataFrame | None = None
) -> DataFrame:
    """Return each prefix trie node with a digest of the ids of the conversations that end there."""
    trie = build_prefix_trie(turns, conv_ids)
    nodes = trie.nodes.drop("n_words").join(
        trie.ending_digests(), ["conv_id", "depth"], "left"
    )
    return nodes.withColumn(
        "ends_sha256", F.expr("coalesce(ends_sha256, sha2('', 256))")
    )
