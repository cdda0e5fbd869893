"""In-memory suffix sorting within a single task.

``iter_sorted_suffix_blocks`` follows Kärkkäinen, "Fast BWT in small space by blockwise suffix
sorting" (2007). ``build_suffix_array`` uses prefix doubling, following Larsson and Sadakane (2007).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from meritline.llm import arrays

# Difference cover: every residue modulo PERIOD is the difference of two of its members.
PERIOD = 31
DIFFERENCE_COVER = (0, 1, 3, 8, 12, 18)

# Lookup table of the smallest shift that moves two positions (modulo PERIOD) into the cover.
_COMMON_STEP = np.array(
    [
        [
            min(
                s
                for s in range(PERIOD)
                if (a + s) % PERIOD in DIFFERENCE_COVER
                and (b + s) % PERIOD in DIFFERENCE_COVER
            )
            for b in range(PERIOD)
        ]
        for a in range(PERIOD)
    ]
)
_SAMPLES_PER_BLOCK = 32


class ByteText:
    """A byte string that supports unaligned 8-byte reads at any position."""

    def __init__(self, data: np.ndarray):
        self.size = len(data)
        padded = np.concatenate([data, np.zeros(PERIOD + 8, np.uint8)])
        self._eights = np.ndarray(self.size + PERIOD, "<u8", padded, strides=1)

    def read(self, positions: np.ndarray, length: int = 8) -> np.ndarray:
        """Read up to 8 bytes at each position as big-endian integers, preserving sort order."""
        return self._eights[positions].byteswap(inplace=True) >> (64 - 8 * length)

    def equals_previous(self, suffixes: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of suffixes whose first ``length`` bytes match the previous entry's."""
        candidates = np.arange(1, len(suffixes))
        # Adjacent sorted suffixes tend to share a prefix, so compare from the end first.
        for depth in reversed(range(0, length, 8)):
            width = min(8, length - depth)
            current = suffixes[candidates] + depth
            previous = suffixes[candidates - 1] + depth
            candidates = candidates[
                self.read(current, width) == self.read(previous, width)
            ]
        mask = np.zeros(len(suffixes), bool)
        mask[candidates] = True
        return mask


def iter_sorted_suffix_blocks(
    text: ByteText, positions: np.ndarray, block_size: int = 2**16
) -> Iterator[np.ndarray]:
    """Yield the suffixes at ``positions`` in lexicographic order, about ``block_size`` at a time.

    Only the difference cover sample (6 of every 31 suffixes) is ranked globally. Each block is
    sorted by its first 31 bytes. Any remaining tie is resolved by comparing two sample ranks,
    regardless of the common prefix length. Suffixes that share their first 8 bytes are always in
    the same block.
    """
    if not len(positions):
        return
    ranks = _rank_cover_sample(text)
    sampled_keys = np.sort(
        text.read(positions[:: max(1, block_size // _SAMPLES_PER_BLOCK)])
    )
    splitters = np.unique(sampled_keys[_SAMPLES_PER_BLOCK::_SAMPLES_PER_BLOCK])
    block_ids = np.searchsorted(splitters, text.read(positions)).astype(np.int32)
    for block_id in range(len(splitters) + 1):
        order = _sort_by_first_period(text, positions[block_ids == block_id])
        _break_ties_by_sample(order, ranks)
        yield order.suffixes


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix start positions of a non-negative integer array in lexicographic order."""
    symbol_bits = max(1, int(symbols.max(initial=0)).bit_length())
    symbols_per_key = 63 // symbol_bits
    padded = np.concatenate(
        [symbols.astype(np.uint64), np.zeros(symbols_per_key, np.uint64)]
    )
    keys = np.zeros(len(symbols), np.uint64)
    for offset in range(symbols_per_key):
        keys = keys << symbol_bits | padded[offset : offset + len(symbols)]
    order = _PartialOrder(np.arange(len(symbols)))
    order.refine(keys, symbols_per_key * symbol_bits)
    _rank_by_prefix_doubling(order, len(symbols), symbols_per_key)
    return order.suffixes


class _PartialOrder:
    """Partially sorted suffixes. ``slots`` holds the tied indices, ``groups`` their group ids."""

    def __init__(self, suffixes: np.ndarray):
        self.suffixes = suffixes
        self.slots = np.arange(len(suffixes))
        self.groups = np.zeros(len(suffixes), np.uint64)

    def tied(self) -> np.ndarray:
        return self.suffixes[self.slots]

    def refine(self, keys: np.ndarray, key_bits: int) -> None:
        """Sort each tied group by ``keys``, which must fit in ``key_bits`` bits."""
        keys = self.groups << key_bits | keys.astype(np.uint64, copy=False)
        sort_idx = np.argsort(keys)
        self.suffixes[self.slots] = self.tied()[sort_idx]
        is_run_start = arrays.run_start_mask(keys[sort_idx])
        still_tied = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
        self.slots = self.slots[still_tied]
        self.groups = np.cumsum(is_run_start[still_tied], dtype=np.uint64)


def _sort_by_first_period(text: ByteText, suffixes: np.ndarray) -> _PartialOrder:
    order, depth = _PartialOrder(suffixes), 0
    while depth < PERIOD and len(order.slots):
        width = min((64 - int(order.groups[-1]).bit_length()) // 8, PERIOD - depth)
        order.refine(text.read(order.tied() + depth, width), 8 * width)
        depth += width
    return order


def _rank_cover_sample(text: ByteText) -> np.ndarray:
    sample = (np.arange(0, text.size, PERIOD)[:, None] + DIFFERENCE_COVER).ravel()
    order = _sort_by_first_period(text, sample[sample < text.size])
    return _rank_by_prefix_doubling(order, text.size, PERIOD)


def _rank_by_prefix_doubling(order: _PartialOrder, size: int, depth: int) -> np.ndarray:
    """Finish sorting suffixes already ordered by ``depth`` symbols and return ranks by position."""
    ranks = np.zeros(size, np.uint32)
    changed_slots = np.arange(len(order.suffixes))
    while True:
        ranks[order.suffixes[changed_slots]] = changed_slots
        changed_slots, tied = order.slots, order.tied()
        if not len(tied):
            return ranks
        ranks[tied] = np.maximum.accumulate(
            np.where(arrays.run_start_mask(order.groups), changed_slots, 0)
        )
        order.refine(_rank_at_offset(ranks, tied, depth), (2 * size).bit_length())
        depth *= 2


def _rank_at_offset(
    ranks: np.ndarray, suffixes: np.ndarray, offset: int | np.ndarray
) -> np.ndarray:
    """Return sort keys for suffixes tied on ``offset`` symbols. Those ending by then sort first."""
    size, shifted = len(ranks), suffixes + offset
    shifted_ranks = ranks.take(shifted, mode="clip").astype(np.int64)
    return np.where(shifted < size, size + shifted_ranks, size - 1 - suffixes)


def _break_ties_by_sample(order: _PartialOrder, ranks: np.ndarray) -> None:
    """Quicksort all tied groups at once. The offset varies by pair, so there is no single key."""
    rng = np.random.default_rng(0)
    while len(order.slots):
        tied = order.tied()
        bounds = arrays.run_offsets(order.groups)
        pivots = np.repeat(tied[rng.integers(bounds[:-1], bounds[1:])], np.diff(bounds))
        offset = _COMMON_STEP[tied % PERIOD, pivots % PERIOD]
        comparison = np.sign(
            _rank_at_offset(ranks, tied, offset)
            - _rank_at_offset(ranks, pivots, offset)
        )
        order.refine(comparison + 1, 2)
