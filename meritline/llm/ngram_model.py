"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended to each text.
Every n-gram in the training data is counted and stored, without pruning. The most frequent n-grams
go into a fixed-size filter that is broadcast. The rest are looked up in the slices that store them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meritline.llm import arrays, packets
from meritline.llm.blocks import Columns, map_text_blocks
from meritline.llm.bloom import LogFrequencyFilter, LogScale, build_slice, get_slice_ids
from meritline.llm.words import LOWERCASE_TABLE, split_words
from meritline.llm.workspace import working_tables
from meritline.operators.relational import get_shuffle_partitions
from meritline.sources.scratch import materialize_and_measure

_END_TOKEN = 1
_COUNT_BLOCK_BYTES = 4 * 2**20


@dataclass(frozen=True)
class Smoothing:
    """Jelinek-Mercer interpolation over add-one smoothed unigrams.

    Each entry in ``weights`` is the weight of the next higher order's relative frequency, applied
    only if its context was seen in training. The model order is therefore ``len(weights) + 1``.
    """

    weights: tuple[float, ...]
    scale: LogScale
    n_tokens: int
    n_types: int

    def score(
        self, ngram_levels: np.ndarray, position: np.ndarray, offsets: np.ndarray
    ) -> Columns:
        """Score texts from ``ngram_levels[n - 1]``, the level of the n-gram ending at each token."""
        levels = ngram_levels[0]
        probability = (self.scale.expected_count(levels) + 1) / (
            self.n_tokens + self.n_types + 1
        )
        for context_len, weight in enumerate(self.weights, start=1):
            context_levels = np.where(position >= context_len, np.roll(levels, 1), 0)
            # An n-gram cannot be more frequent than its parts, so capping removes many false positives.
            levels = np.minimum(
                np.minimum(levels, context_levels), ngram_levels[context_len]
            )
            context_count = np.maximum(self.scale.expected_count(context_levels), 1)
            frequency = self.scale.expected_count(levels) / context_count
            probability += weight * (context_levels > 0) * (frequency - probability)
        score = arrays.segment_reduce(
            np.add, np.log10(np.minimum(probability, 1)), offsets
        )
        return {"n_tokens": np.diff(offsets), "score": score}


@dataclass(frozen=True)
class FrequentNgrams:
    """A filter of the n-grams whose level is at least their slice's threshold in ``floors``."""

    filter: LogFrequencyFilter
    floors: np.ndarray

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each key's level, plus the indices and slice ids of rare keys, sorted by slice."""
        levels = self.filter.levels(keys)
        slice_ids = get_slice_ids(keys, len(self.floors))
        rare_indices = np.flatnonzero(levels < self.floors[slice_ids])
        rare_indices = rare_indices[np.argsort(slice_ids[rare_indices], kind="stable")]
        return levels, rare_indices, slice_ids[rare_indices]


@dataclass(frozen=True)
class NgramModel:
    """The frequent n-gram filter, a table of filter slices for the rest, and smoothing parameters."""

    frequent: FrequentNgrams
    slices: DataFrame
    smoothing: Smoothing


def train_ngram_model(
    docs: DataFrame,
    weights: Sequence[float] = (0.3,),
    scale: LogScale = LogScale(),
    bits_per_entry: int = 12,
    text_bytes_per_slice: int = 8 * 2**20,
    broadcast_bytes: int = 16 * 2**20,
) -> NgramModel:
    """Count all n-grams up to order ``len(weights) + 1`` and store the counts in a filter.

    Counts are pre-aggregated per block before the shuffle, so a frequent n-gram costs one value per
    block. The number of slices scales with the corpus, and each is built by one task. Each slice
    contributes as many of its most frequent n-grams as fit in its share of ``broadcast_bytes``.

    A null or empty text contains only the end token, and duplicate rows are counted each time.
    Empty input produces a model with no vocabulary, in which every token has probability 1.
    """
    corpus_bytes = packets.estimate_corpus_bytes(docs)
    n_slices = max(
        corpus_bytes // text_bytes_per_slice + 1, get_shuffle_partitions(docs)
    )
    partial_counts = map_text_blocks(
        docs,
        partial(_count_block, len(weights) + 1, n_slices),
        "to long, key array<long>, count array<int>",
        _COUNT_BLOCK_BYTES,
    )
    with working_tables(docs.sparkSession):
        slices, metrics = materialize_and_measure(
            packets.receive(
                partial_counts,
                partial(
                    _build_filter_slice,
                    scale,
                    bits_per_entry,
                    broadcast_bytes // n_slices,
                ),
                "to long, floor int, frequent binary, words binary, n_tokens long, n_types long",
            ),
            n_tokens="coalesce(sum(n_tokens), 0)",
            n_types="coalesce(sum(n_types), 0)",
        )
    smoothing = Smoothing(
        tuple(weights), scale, metrics["n_tokens"], metrics["n_types"]
    )
    return NgramModel(
        _collect_frequent_ngrams(slices, n_slices),
        slices.select("to", "words"),
        smoothing,
    )


def score_documents(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Return ``doc_id``, ``text``, ``n_tokens`` and the log10 ``score`` for each input row.

    Each document shard first probes the broadcast filter, which resolves all hot keys. It then sends
    its remaining distinct n-grams to their slices and receives one byte per n-gram in response.

    A null or empty text contains only the end token, and a long text is scored in full in one task.
    Null ids, duplicate ids and duplicate rows are scored normally. Other columns are ignored, and
    empty input returns no rows.
    """
    docs = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    smoothing = model.smoothing
    frequent_bc = docs.sparkSession.sparkContext.broadcast(model.frequent)
    shards, _ = packets.assign_shards(docs, _COUNT_BLOCK_BYTES)
    requests = packets.receive(
        shards,
        lambda shard: _build_lookup_requests(smoothing, frequent_bc.value, shard),
        "to long, sender long, key array<long>",
    )
    responses = packets.cogroup_with_packets(
        model.slices,
        requests,
        _serve_lookup_requests,
        "to long, sender long, levels binary",
    )
    return packets.cogroup_with_packets(
        shards,
        responses,
        lambda shard, received: _score_shard(
            smoothing, frequent_bc.value, shard, received
        ),
        "doc_id long, text string, n_tokens long, score double",
    )


def _compute_ngram_keys(
    texts: pa.Array, order: int
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return the key of the n-gram ending at each token for each n, token positions and text offsets.

    Only unigram keys are even. A key is invalid where the position is less than n - 1.
    """
    words = split_words(texts, LOWERCASE_TABLE)
    offsets = words.offsets + np.arange(len(words.offsets))
    keys = [np.insert(words.hashes(), words.offsets[1:], _END_TOKEN) << 1]
    for _ in range(1, order):
        keys.append(
            arrays.mix64(np.roll(keys[-1], 1) * arrays.GOLDEN_GAMMA + keys[0]) | 1
        )
    return (
        keys,
        arrays.concat_ranges(np.zeros(len(texts), np.int64), words.counts + 1),
        offsets,
    )


def _count_block(order: int, n_slices: int, texts: pa.Array) -> Columns:
    keys, position, _ = _compute_ngram_keys(texts, order)
    valid_keys = [
        order_keys[position >= context_len]
        for context_len, order_keys in enumerate(keys)
    ]
    keys, counts = np.unique(np.concatenate(valid_keys), return_counts=True)
    return packets.pack(
        get_slice_ids(keys, n_slices), key=keys.view(np.int64), count=counts
    )


def _build_filter_slice(
    scale: LogScale, bits_per_entry: int, share: int, received: pa.Table
) -> Columns:
    keys, inverse = np.unique(
        packets.unpack(received, "key").view(np.uint64), return_inverse=True
    )
    counts = np.bincount(inverse, packets.unpack(received, "count"))
    levels = scale.quantise(counts)
    unigram_counts = counts[keys & 1 == 0]
    entries_at_or_above = np.cumsum(np.bincount(levels, levels)[::-1])[::-1]
    min_level = np.count_nonzero(entries_at_or_above * bits_per_entry > 8 * share)
    is_frequent = levels >= min_level
    return {
        "to": [received["to"][0].as_py()],
        "floor": [min_level],
        "frequent": [
            build_slice(
                keys[is_frequent], levels[is_frequent], bits_per_entry
            ).tobytes()
        ],
        "words": [
            build_slice(
                keys[~is_frequent], levels[~is_frequent], bits_per_entry
            ).tobytes()
        ],
        "n_tokens": [int(unigram_counts.sum())],
        "n_types": [len(unigram_counts)],
    }


def _collect_frequent_ngrams(slices: DataFrame, n_slices: int) -> FrequentNgrams:
    """Collect the frequent n-gram filter. Empty slices get a floor of 0, so they are never queried."""
    collected = slices.select("to", "floor", "frequent").toArrow().sort_by("to")
    data, offsets = arrays.to_byte_buffer(collected["frequent"].combine_chunks())
    sizes, floors = np.zeros((2, n_slices), np.int64)
    slice_ids = collected["to"].to_numpy()
    sizes[slice_ids], floors[slice_ids] = (
        np.diff(offsets) // 8,
        collected["floor"].to_numpy(),
    )
    filter_words = data.view(np.uint64)
    return FrequentNgrams(
        LogFrequencyFilter(filter_words, arrays.lengths_to_offsets(sizes)), floors
    )


def _factorize_keys(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in first-seen order and each token's key index per n-gram order."""
    encoded = pa.array(np.concatenate(keys)).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().reshape(
        len(keys), -1
    )


def _sort_shard(shard: pa.Table) -> dict[str, pa.Array]:
    """Sort a shard, since responses are matched by position and shuffle order is nondeterministic."""
    shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return {name: shard[name].combine_chunks() for name in ("doc_id", "text")}


def _build_lookup_requests(
    smoothing: Smoothing, frequent: FrequentNgrams, shard: pa.Table
) -> Columns:
    keys, _, _ = _compute_ngram_keys(
        _sort_shard(shard)["text"], len(smoothing.weights) + 1
    )
    keys, _ = _factorize_keys(keys)
    _, rare_indices, slice_ids = frequent.look_up(keys)
    return packets.pack(
        slice_ids, shard["to"][0].as_py(), key=keys[rare_indices].view(np.int64)
    )


def _serve_lookup_requests(filter_slice: pa.Table, questions: pa.Table) -> Columns:
    filter_words = np.frombuffer(filter_slice["words"][0].as_py(), np.uint64)
    bloom_filter = LogFrequencyFilter(filter_words, np.array([0, len(filter_words)]))
    levels = bloom_filter.levels(packets.unpack(questions, "key").view(np.uint64))
    request_sizes = questions["key"].combine_chunks().value_lengths().to_numpy()
    return {
        "to": questions["sender"].to_numpy(),
        "sender": questions["to"].to_numpy(),
        "levels": arrays.to_binary_array(
            levels, arrays.lengths_to_offsets(request_sizes)
        ),
    }


def _score_shard(
    smoothing: Smoothing, frequent: FrequentNgrams, shard: pa.Table, responses: pa.Table
) -> Columns:
    columns = _sort_shard(shard)
    keys, position, offsets = _compute_ngram_keys(
        columns["text"], len(smoothing.weights) + 1
    )
    keys, key_indices = _factorize_keys(keys)
    levels, rare_indices, _ = frequent.look_up(keys)
    levels[rare_indices], _ = arrays.to_byte_buffer(
        responses.sort_by("sender")["levels"].combine_chunks()
    )
    return columns | smoothing.score(levels[key_indices], position, offsets)
