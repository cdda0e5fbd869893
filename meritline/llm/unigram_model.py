"""Exact unigram scores with add-one smoothing, the baseline for the approximate n-gram model."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritline.llm import arrays
from meritline.llm.blocks import Columns, annotate, map_text_blocks
from meritline.llm.columns import document_key
from meritline.llm.words import LOWERCASE_TABLE, hash_strings, split_words
from meritline.operators.relational import lookup
from meritline.sources.scratch import materialize

_COUNT_BLOCK_BYTES = 8 * 2**20


def compute_unigram_scores(
    docs: DataFrame, train_docs: DataFrame, broadcast_words: int = 2**20
) -> DataFrame:
    """Score each distinct document using token counts from ``train_docs``.

    Tokenization matches ``ngram_model``, and tokens are identified by 64-bit hashes. Returns the
    ``document`` key, ``n_known`` (tokens seen in training), ``train_tokens`` (N) and ``base_score``,
    the sum of log10((count + 1) / (N + V + 1)) for V distinct training tokens. A null or empty text
    contains only the end-of-text token.

    Counts for up to ``broadcast_words`` of the most frequent words are broadcast to avoid skew from
    hot keys. Occurrences of the remaining words are joined to the counts table.
    """
    block_counts = map_text_blocks(
        train_docs, _count_block, "word long, count long", _COUNT_BLOCK_BYTES
    )
    counts = materialize(
        block_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_texts = train_docs.count()
    # A power-of-two histogram gives the totals and a count threshold that fits the broadcast limit.
    histogram = counts.groupBy(
        F.expr("shiftleft(1L, int(log2(count)))").alias("least")
    ).agg(F.count("*").alias("words"), F.sum("count").alias("tokens"))
    n_tokens = n_texts
    n_words = 0
    threshold = np.iinfo(np.int64).max
    for bucket_min, bucket_words, bucket_tokens in sorted(
        histogram.collect(), reverse=True
    ):
        n_tokens = n_tokens + bucket_tokens
        n_words = n_words + bucket_words
        threshold = bucket_min if n_words <= broadcast_words else threshold
    denominator = n_tokens + n_words + (n_texts > 0) + 1

    frequent_words = counts.where(F.col("count") >= threshold).toArrow()
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        (
            pd.Index(frequent_words["word"].to_numpy()),
            np.append(frequent_words["count"].to_numpy(), 0),
        )
    )
    partial_scores = materialize(
        annotate(
            docs.select(document_key().alias("document"), "text"),
            lambda texts: _score_frequent_words(
                texts, *broadcast_counts.value, n_texts, denominator
            ),
            "n_known long, base_score double, other_words array<long>",
            ["document"],
        ).dropDuplicates(["document"])
    )
    rare_word_scores = lookup(
        partial_scores.selectExpr("document", "explode(other_words) AS word"),
        counts.where(F.col("count") < threshold),
        ["word"],
    ).selectExpr("document", "1L AS n_known", "log10(count + 1) AS base_score")
    return (
        partial_scores.drop("other_words")
        .unionByName(rare_word_scores)
        .groupBy("document")
        .agg(F.sum("n_known").alias("n_known"), F.sum("base_score").alias("base_score"))
        .withColumn("train_tokens", F.lit(n_tokens).cast("long"))
    )


def _count_block(texts: pa.Array) -> Columns:
    words = split_words(texts, LOWERCASE_TABLE)
    return {
        "word": hash_strings(words.vocabulary).view(np.int64),
        "count": np.bincount(words.ids),
    }


def _score_frequent_words(
    texts: pa.Array,
    frequent_hashes: pd.Index,
    counts: np.ndarray,
    n_end_tokens: int,
    denominator: int,
) -> Columns:
    """Score texts, treating words outside ``frequent_hashes`` as out of vocabulary.

    ``counts`` has a trailing 0, so a lookup miss (index -1) gets a count of zero.
    """
    words = split_words(texts, LOWERCASE_TABLE)
    hashes = hash_strings(words.vocabulary).view(np.int64)
    vocab_counts = counts[frequent_hashes.get_indexer(hashes)]
    rare_positions = np.flatnonzero((vocab_counts == 0)[words.ids])
    rare_offsets = np.searchsorted(rare_positions, words.offsets)
    log_numerators = words.total(np.log10(vocab_counts + 1)) + np.log10(
        n_end_tokens + 1
    )
    return {
        "n_known": words.counts - np.diff(rare_offsets) + (n_end_tokens > 0),
        "base_score": log_numerators - (words.counts + 1) * np.log10(denominator),
        "other_words": arrays.to_list_array(
            hashes[words.ids[rare_positions]], rare_offsets
        ),
    }
