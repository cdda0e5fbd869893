"""Exact substring deduplication across documents, using suffix arrays.

A single suffix array over the corpus would shuffle every suffix. Only suffixes that start with the
same *window* of ``min_bytes`` bytes need to be compared, so they are partitioned into buckets by the
window's *anchor*, or minimizer: the minimum hash of its k-grams (Roberts et al., 2004). Adjacent
windows usually share an anchor and are shuffled together as one *piece* of text.

1. Count the anchors. A window whose anchor occurs once in the corpus cannot be a duplicate.
2. Shuffle all remaining pieces to the bucket of their anchor.
3. Sort each bucket's suffixes blockwise, using a difference cover to break long ties. Equal windows
   are then adjacent, and all except those in the earliest document are duplicates.
4. Shuffle the duplicate spans back to their documents and remove them.

Hashes are only used for partitioning. Duplicates are detected by exact byte comparison.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from meritline.llm import arrays, packets
from meritline.llm.blocks import Columns
from meritline.llm.suffix_sort import ByteText, iter_sorted_suffix_blocks
from meritline.llm.words import hash_strings

_ANCHORS_SCHEMA = "to long, sender long, anchor array<int>, pieces array<int>"
_SHARED_ANCHORS_SCHEMA = "to long, sender long, anchor array<int>, hot array<boolean>"
_PIECES_SCHEMA = (
    "to long, sender long, piece binary, has_text array<boolean>, doc_id array<long>,"
    " start array<int>, length array<int>"
)
_REPEATS_SCHEMA = "to long, start array<int>, length array<int>"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"

# Number of positions per chunk when computing anchors, sized to fit in the CPU cache.
_STRIDE = 2**15
# Only periodic text has longer runs of one anchor. Splitting it yields mostly duplicate pieces.
_WINDOWS_PER_PIECE = 64


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = 4 * 2**20,
    hot_pieces: int = 2048,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` bytes that occur in a document with a lower id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as UTF-8
    byte offsets with exclusive ends, and the ``kept`` bytes. ``kept`` is binary because a span may
    end mid-character. Matches never cross documents and are all computed on the original input.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and rows with a null id are excluded from matching. Other columns are ignored, and empty input
    returns no rows.

    Each task holds ``shard_bytes`` of text or one long document. Identical pieces are deduplicated
    before the shuffle. To limit skew, an anchor with more than ``hot_pieces`` pieces has its windows
    distributed individually across all buckets. Neither setting affects the result.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    docs = docs.selectExpr("bigint(doc_id) AS doc_id", "binary(string(text)) AS text")
    shards, n_buckets = packets.assign_shards(docs, shard_bytes)
    layout = _Layout(min_bytes, n_buckets)

    anchor_counts = packets.receive(
        shards, partial(_count_anchors, layout), _ANCHORS_SCHEMA
    )
    shared_anchors = packets.receive(
        anchor_counts, partial(_find_shared_anchors, hot_pieces), _SHARED_ANCHORS_SCHEMA
    )
    pieces = packets.cogroup_with_packets(
        shards, shared_anchors, partial(_send_pieces, layout), _PIECES_SCHEMA
    )
    repeats = packets.receive(
        pieces, partial(_find_repeats, min_bytes), _REPEATS_SCHEMA
    )
    return packets.cogroup_with_packets(
        shards, repeats, _remove_repeats, _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _Layout:
    window: int
    buckets: int


class _Shard:
    """A shard's concatenated texts, in a deterministic order across stages and task retries."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["to"][0].as_py()
        self.doc_ids = rows["doc_id"].combine_chunks()
        self.data, self.offsets = arrays.to_byte_buffer(rows["text"].combine_chunks())

    def runs(self, layout: _Layout) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, window count and anchor key of each run of windows sharing an anchor.

        An anchor key packs the bucket number in the upper 32 bits and a hash in the lower 32 bits.
        """
        change_points, minimizers = _find_minimizers(self.data, layout.window)
        start_limits = np.maximum(
            self.offsets[1:] - layout.window + 1, self.offsets[:-1]
        )
        bounds = np.sort(np.concatenate([change_points, self.offsets, start_limits]))
        bounds = bounds[arrays.run_start_mask(bounds)]
        starts, n_windows = bounds[:-1], np.diff(bounds)
        doc_idx = arrays.find_segment_ids(self.offsets, starts)
        has_id = self.doc_ids.is_valid().to_numpy(zero_copy_only=False)
        is_valid = (starts < start_limits[doc_idx]) & has_id[doc_idx]
        starts = starts[is_valid]
        n_windows = n_windows[is_valid]
        hashes = arrays.mix64(
            minimizers[arrays.find_segment_ids(change_points, starts)]
        )
        return (
            starts,
            n_windows,
            _make_anchor_keys((hashes >> 32) % layout.buckets, hashes),
        )

    def doc_id_at(self, positions: np.ndarray) -> np.ndarray:
        return self.doc_ids.fill_null(0).to_numpy()[
            arrays.find_segment_ids(self.offsets, positions)
        ]

    def slices(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        views = pa.LargeListViewArray.from_arrays(starts, lengths, self.data)
        return arrays.to_binary_array(
            views.flatten().to_numpy(), arrays.lengths_to_offsets(lengths)
        )


def _make_anchor_keys(buckets: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return buckets.astype(np.int64) << 32 | hashes.astype(np.uint32)


def _find_minimizers(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions where the sliding-window minimum hash changes, and the new minimums."""
    gram_size = 8 * max(1, window // 16)
    grams_per_window = window - gram_size + 1
    change_points = [np.zeros(0, np.int64)]
    minimizers = [np.zeros(0, np.uint64)]
    for chunk_start in range(0, len(data) - window + 1, _STRIDE):
        chunk = data[chunk_start : chunk_start + _STRIDE + window - 1]
        uint64_hashes = (
            np.ndarray(len(chunk) - 7, "<u8", chunk, strides=1) * arrays.GOLDEN_GAMMA
        )
        uint64_hashes ^= uint64_hashes >> 32
        min_hashes = np.zeros(len(chunk) - gram_size + 1, np.uint64)
        for step in range(0, gram_size, 8):
            min_hashes += uint64_hashes[step : step + len(min_hashes)]
            min_hashes *= arrays.GOLDEN_GAMMA
        grams_covered = 1
        while grams_covered < grams_per_window:
            step = min(grams_covered, grams_per_window - grams_covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            grams_covered += step
        run_starts = np.flatnonzero(arrays.run_start_mask(min_hashes))
        change_points.append(chunk_start + run_starts)
        minimizers.append(min_hashes[run_starts])
    change_points = np.concatenate(change_points)
    minimizers = np.concatenate(minimizers)
    run_starts = arrays.run_start_mask(minimizers)
    return change_points[run_starts], minimizers[run_starts]


def _count_anchors(layout: _Layout, rows: pa.Table) -> Columns:
    shard = _Shard(rows)
    anchors, piece_counts = np.unique(shard.runs(layout)[2], return_counts=True)
    return packets.pack(
        anchors >> 32,
        shard.number,
        anchor=anchors.astype(np.int32),
        pieces=piece_counts,
    )


def _find_shared_anchors(hot_pieces: int, received: pa.Table) -> Columns:
    anchors = packets.unpack(received, "anchor")
    _, group_ids = np.unique(anchors, return_inverse=True)
    piece_counts = np.bincount(group_ids, packets.unpack(received, "pieces"))[group_ids]
    is_shared = piece_counts > 1
    return packets.pack(
        packets.unpack_senders(received, "anchor")[is_shared],
        received["to"][0].as_py(),
        anchor=anchors[is_shared],
        hot=piece_counts[is_shared] > hot_pieces,
    )


def _send_pieces(layout: _Layout, rows: pa.Table, answers: pa.Table) -> Columns:
    shard = _Shard(rows)
    starts, n_windows, anchors = shard.runs(layout)
    shared_keys = _make_anchor_keys(
        packets.unpack_senders(answers, "anchor"), packets.unpack(answers, "anchor")
    )
    is_hot_key = packets.unpack(answers, "hot").astype(bool)
    is_cold_run = _is_in(anchors, shared_keys[~is_hot_key])
    is_hot_run = _is_in(anchors, shared_keys[is_hot_key])

    stride = np.where(is_hot_run, 1, _WINDOWS_PER_PIECE)
    n_pieces = (is_cold_run | is_hot_run) * -(-n_windows // stride)
    run_idx = arrays.owners(arrays.lengths_to_offsets(n_pieces))
    offset_in_run = stride[run_idx] * arrays.concat_ranges(
        np.zeros_like(n_pieces), n_pieces
    )
    starts = starts[run_idx] + offset_in_run
    lengths = (
        np.minimum(stride[run_idx], n_windows[run_idx] - offset_in_run)
        + layout.window
        - 1
    )
    pieces = shard.slices(starts, lengths)
    doc_ids = shard.doc_id_at(starts)
    buckets = anchors[run_idx] >> 32
    buckets[is_hot_run[run_idx]] = (
        hash_strings(pieces.filter(is_hot_run[run_idx])) % layout.buckets
    )

    # Copies in the shard's later documents are known duplicates, so send only their spans, without
    # text, through a single bucket.
    _, distinct_idx, min_doc_ids = _deduplicate_pieces(pieces, doc_ids)
    is_first = doc_ids == min_doc_ids[distinct_idx]
    dup_starts, dup_ends = arrays.merge_intervals(
        starts[~is_first], (starts + lengths - 1)[~is_first]
    )
    packed = packets.pack(
        np.concatenate([buckets[is_first], np.full(len(dup_starts), shard.number)]),
        shard.number,
        piece=pa.concat_arrays(
            [pieces.filter(is_first), pa.nulls(len(dup_starts), pieces.type)]
        ),
        has_text=np.repeat([True, False], [is_first.sum(), len(dup_starts)]),
        doc_id=np.concatenate([doc_ids[is_first], np.zeros_like(dup_starts)]),
        start=np.concatenate([starts[is_first], dup_starts]),
        length=np.concatenate([lengths[is_first], dup_ends + 1 - dup_starts]),
    )
    return packed | {"piece": packets.compress(packed["piece"])}


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _deduplicate_pieces(
    pieces: pa.Array, doc_ids: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct pieces, each input's index into them, and their minimum document ids."""
    encoded = pieces.dictionary_encode()
    distinct_idx = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, distinct_idx, doc_ids)
    return encoded.dictionary, distinct_idx, min_doc_ids


def _find_repeats(window: int, received: pa.Table) -> Columns:
    lengths = packets.unpack(received, "length")
    global_starts = packets.unpack_senders(received, "start") << 32 | packets.unpack(
        received, "start"
    )
    text_idx = np.flatnonzero(packets.unpack(received, "has_text"))
    pieces = packets.decompress(received, "piece", lengths[text_idx])
    doc_ids = packets.unpack(received, "doc_id")[text_idx]
    distinct_pieces, distinct_idx, min_doc_ids = _deduplicate_pieces(pieces, doc_ids)
    data, offsets = arrays.to_byte_buffer(distinct_pieces)
    repeated_starts = _find_repeated_windows(
        ByteText(data), offsets, min_doc_ids, window
    )

    # In a piece's earliest document, remove only its repeated windows. Remove other copies in full.
    is_first = doc_ids == min_doc_ids[distinct_idx]
    first_idx = text_idx[is_first]
    piece_idx = distinct_idx[is_first]
    bounds = np.searchsorted(repeated_starts, offsets)
    counts = np.diff(bounds)[piece_idx]
    window_starts = repeated_starts[arrays.concat_ranges(bounds[piece_idx], counts)]
    window_starts += np.repeat(global_starts[first_idx] - offsets[piece_idx], counts)
    # Use inclusive ends so that intervals from adjacent documents are not merged.
    starts, inclusive_ends = arrays.merge_intervals(
        np.concatenate([window_starts, np.delete(global_starts, first_idx)]),
        np.concatenate(
            [window_starts + window, np.delete(global_starts + lengths, first_idx)]
        )
        - 1,
    )
    return packets.pack(
        starts >> 32, start=starts.astype(np.int32), length=inclusive_ends + 1 - starts
    )


def _find_repeated_windows(
    text: ByteText, offsets: np.ndarray, doc_ids: np.ndarray, window: int
) -> np.ndarray:
    """Return the sorted starts of windows that also occur in a piece with a lower document id."""
    positions = arrays.concat_ranges(offsets[:-1], np.diff(offsets) - window + 1)
    repeated_starts = [np.zeros(0, np.int64)]
    for suffixes in iter_sorted_suffix_blocks(text, positions):
        matches_previous = text.equals_previous(suffixes, window)
        in_run = matches_previous | np.roll(matches_previous, -1)
        suffixes = suffixes[in_run]
        is_run_start = ~matches_previous[in_run]
        suffix_doc_ids = doc_ids[arrays.find_segment_ids(offsets, suffixes)]
        min_doc_ids = np.minimum.reduceat(suffix_doc_ids, np.flatnonzero(is_run_start))
        repeated_starts.append(
            suffixes[suffix_doc_ids > min_doc_ids[np.cumsum(is_run_start) - 1]]
        )
    return np.sort(np.concatenate(repeated_starts))


def _remove_repeats(rows: pa.Table, repeats: pa.Table) -> Columns:
    shard = _Shard(rows)
    starts = packets.unpack(repeats, "start").astype(np.int64)
    # Shift each document by its index so that spans do not merge across document boundaries.
    starts += arrays.find_segment_ids(shard.offsets, starts)
    starts, ends = arrays.merge_intervals(
        starts, starts + packets.unpack(repeats, "length")
    )
    shifted_offsets = shard.offsets + np.arange(len(shard.offsets))
    doc_idx = arrays.find_segment_ids(shifted_offsets, starts)
    span_offsets = np.searchsorted(starts, shifted_offsets)

    span_bounds = np.column_stack([starts - doc_idx, ends - doc_idx]).ravel()
    run_lengths = np.diff(span_bounds, prepend=0, append=len(shard.data))
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    kept_offsets = (
        shard.offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets]
    )
    spans = arrays.to_struct_array(
        start=starts - shifted_offsets[doc_idx], end=ends - shifted_offsets[doc_idx]
    )
    return {
        "doc_id": shard.doc_ids,
        "n_bytes": np.diff(shard.offsets),
        "removed": arrays.to_list_array(spans, span_offsets),
        "kept": arrays.to_binary_array(shard.data[keep_mask], kept_offsets),
    }
