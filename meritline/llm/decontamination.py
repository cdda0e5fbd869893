"""Detect benchmark contamination in training documents using suffix arrays.

Each task builds a word-level suffix array for one shard of documents at a time. Every suffix of
every benchmark item is looked up by binary search, narrowing its range one word at a time until
nothing matches. The corpus is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritline.llm import arrays
from meritline.llm.blocks import Columns, annotate
from meritline.llm.columns import columns_except, quoted
from meritline.llm.packets import estimate_corpus_bytes
from meritline.llm.suffix_sort import build_suffix_array
from meritline.llm.words import TokenizedTexts, build_translation_table, split_words
from meritline.sources.scratch import materialize

# A word is a run of ASCII digits, ASCII letters and non-ASCII characters.
_WORD_BYTES = build_translation_table(
    bytes(b for b in range(128) if not chr(b).isalnum())
)
_END_OF_DOCUMENT = 0
_UNMATCHED_SYMBOL = -1


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    carry: Sequence[str] | None = None,
    benchmark_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Add each document's ``n_words`` and its ``matches`` against ``benchmark (item_id, text)``.

    A match ``(start, length, item_id, item_start)``, measured in words, is an exact match that
    cannot be extended in either direction. It spans at least ``min_words`` words, or an entire
    shorter item. A-Z is lowercased, and ASCII punctuation separates words like whitespace.

    Rows are processed independently, so duplicate rows and null ids need no special handling. A
    null text has no words, and an item without words matches nothing. ``carry`` lists the columns
    to pass through, by default all that the new columns do not replace. Long texts are searched in
    full, and empty input returns no rows.

    About ``benchmark_bytes`` of items are broadcast at a time; larger benchmarks take more passes.
    """
    carry = columns_except(
        docs.columns if carry is None else carry, ["n_words", "matches"]
    )
    return _search_corpus(docs, benchmark, min_words, carry, benchmark_bytes).select(
        *[F.col("row")[name].alias(name) for name in carry], "n_words", "matches"
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    benchmark_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Return, unchanged, the rows for which ``find_benchmark_matches`` finds no match."""
    annotated_docs = _search_corpus(
        docs, benchmark, min_words, docs.columns, benchmark_bytes
    )
    return annotated_docs.filter("size(matches) = 0").select("row.*")


def get_longest_matches(annotated_docs: DataFrame) -> DataFrame:
    """Return each matched item's longest match and its location, breaking ties by lowest doc_id."""
    matches = annotated_docs.selectExpr("doc_id", "inline(matches)")
    match_struct = "struct(length, doc_id, start, item_start)"
    longest = F.expr(
        f"min_by({match_struct}, struct(-length, doc_id, start, item_start)) AS longest"
    )
    return matches.groupBy("item_id").agg(longest).select("item_id", "longest.*")


def count_matched_words() -> Column:
    """Count the words of a document that are covered by at least one of its ``matches``."""
    return F.expr("""
        aggregate(
            matches,
            named_struct('words', 0L, 'reach', 0L),
            (seen, m) -> named_struct(
                'words',
                seen.words + greatest(0L, m.start + m.length - greatest(m.start, seen.reach)),
                'reach',
                greatest(seen.reach, m.start + m.length)),
            seen -> seen.words)""")


def _search_corpus(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int,
    carry: Sequence[str],
    chunk_bytes: int,
) -> DataFrame:
    """Return the ``carry`` columns as a ``row`` struct, with ``n_words`` and sorted ``matches``."""
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    matches_type = f"array<struct<start: long, length: long, item_id: {id_type}, item_start: long>>"
    rows = docs.select(
        F.struct(*map(quoted, carry or ["doc_id"])).alias("row"),
        "text",
        F.array().cast(matches_type).alias("matches"),
    )
    items = benchmark.selectExpr("item_id", "string(text) AS text").distinct()
    n_chunks = estimate_corpus_bytes(benchmark) // chunk_bytes + 1
    for chunk_id in range(n_chunks):
        chunk = items.filter(
            f"pmod(xxhash64(item_id, text), {n_chunks}) = {chunk_id}"
        ).toArrow()
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            _BenchmarkIndex(chunk, min_words)
        )
        is_last = chunk_id == n_chunks - 1
        rows = annotate(
            rows,
            lambda texts, broadcast_index=broadcast_index: _search_shard(
                texts, broadcast_index.value
            ),
            f"n_words long, found {matches_type}",
            ["row", "matches"] if is_last else ["row", "matches", "text"],
        )
        rows = rows.withColumn("matches", F.expr("sort_array(matches || found)")).drop(
            "found"
        )
        rows = rows if is_last else materialize(rows)
    return rows


class _BenchmarkIndex:
    """Tokenized benchmark items and their suffixes that are long enough to produce a match."""

    def __init__(self, table: pa.Table, min_words: int):
        self.ids = table["item_id"].combine_chunks()
        self.words = split_words(table["text"].combine_chunks(), _WORD_BYTES)
        min_lengths = np.minimum(self.words.counts, min_words)[self.words.owners]
        valid_starts = np.flatnonzero(self.words.words_left() >= min_lengths)
        self.suffixes = valid_starts + self.words.owners[valid_starts]
        self.needed = min_lengths[valid_starts]


def _append_terminators(
    words: TokenizedTexts, symbols: np.ndarray, terminator: int
) -> tuple[np.ndarray, np.ndarray]:
    """Insert ``terminator`` after each text and return the new symbols and text offsets."""
    offsets = words.offsets + np.arange(len(words.offsets))
    return np.insert(symbols, words.offsets[1:], terminator), offsets


def _search_shard(texts: pa.Array, index: _BenchmarkIndex) -> Columns:
    words = split_words(texts, _WORD_BYTES)
    corpus, doc_offsets = _append_terminators(words, words.ids + 1, _END_OF_DOCUMENT)
    vocab_mapping = pc.add(pc.index_in(index.words.vocabulary, words.vocabulary), 1)
    symbols = vocab_mapping.fill_null(_UNMATCHED_SYMBOL).to_numpy()[index.words.ids]
    queries, item_offsets = _append_terminators(index.words, symbols, _UNMATCHED_SYMBOL)

    raw_matches = [
        np.zeros((3, 0), np.int64),
        *_find_maximal_matches(corpus, queries, index),
    ]
    raw_matches = np.concatenate(raw_matches, axis=1)
    corpus_pos, query_pos, length = raw_matches[:, np.argsort(raw_matches[0])]
    item_indices = arrays.find_segment_ids(item_offsets, query_pos)
    matches = arrays.to_struct_array(
        start=corpus_pos
        - doc_offsets[arrays.find_segment_ids(doc_offsets, corpus_pos)],
        length=length,
        item_id=index.ids.take(item_indices),
        item_start=query_pos - item_offsets[item_indices],
    )
    return {
        "n_words": words.counts,
        "found": arrays.to_list_array(
            matches, np.searchsorted(corpus_pos, doc_offsets)
        ),
    }


def _find_maximal_matches(
    corpus: np.ndarray, queries: np.ndarray, index: _BenchmarkIndex
) -> Iterator[np.ndarray]:
    """Yield three-row arrays of (corpus position, query position, length), by ascending length."""
    suffix_array = build_suffix_array(corpus)
    query_starts = index.suffixes
    min_lengths = index.needed
    low = np.zeros_like(query_starts)
    high = np.full_like(query_starts, len(corpus))
    depth = 0
    while len(query_starts):
        targets = queries[query_starts + depth]
        next_low = _batch_lower_bound(corpus[depth:], suffix_array, low, high, targets)
        next_high = _batch_lower_bound(
            corpus[depth:], suffix_array, next_low, high, targets + 1
        )
        # Suffixes that leave the search range at this step match exactly ``depth`` words.
        is_long_enough = min_lengths <= depth
        for start, end in (low, next_low), (next_high, high):
            counts = (end - start)[is_long_enough]
            corpus_pos = suffix_array[
                arrays.concat_ranges(start[is_long_enough], counts)
            ]
            query_pos = np.repeat(query_starts[is_long_enough], counts)
            is_left_maximal = corpus[corpus_pos - 1] != queries[query_pos - 1]
            yield np.stack([corpus_pos, query_pos, np.full_like(corpus_pos, depth)])[
                :, is_left_maximal
            ]
        active = next_low < next_high
        query_starts = query_starts[active]
        min_lengths = min_lengths[active]
        low = next_low[active]
        high = next_high[active]
        depth += 1


def _batch_lower_bound(
    symbols: np.ndarray,
    suffix_array: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Find each target's lower bound in its suffix array range, by vectorized binary search."""
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        mid = (low[active] + high[active]) // 2
        is_below = symbols[suffix_array[mid]] < targets[active]
        low[active[is_below]] = mid[is_below] + 1
        high[active[~is_below]] = mid[~is_below]
        active = active[low[active] < high[active]]
    return low
