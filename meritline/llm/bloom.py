"""A log-frequency Bloom filter (Talbot and Osborne, 2007).

Each count is quantised to a level on a logarithmic scale, and its key is inserted once per level up
to that one. A lookup probes successive levels until the first miss. It never underestimates, and
the probability of an overestimate decays geometrically with the size of the error. All bits of a
probe fall in a single 64-bit word, so each probe costs one memory access.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from meritline.llm import arrays

_BITS_PER_PROBE = 5


@dataclass(frozen=True)
class LogScale:
    """Logarithmic quantiser: level 0 is a count of 0, and level q starts at ``base ** (q - 1)``."""

    base: int = 2

    def quantise(self, counts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._least_counts(), counts, side="right")

    def expected_count(self, levels: np.ndarray) -> np.ndarray:
        """Return the midpoint of each level's count range."""
        lower_bounds = self._least_counts()
        return np.append(0, (lower_bounds * (1 + self.base) - 1) / 2).take(
            levels, mode="clip"
        )

    def _least_counts(self) -> np.ndarray:
        return float(self.base) ** np.arange(64)


@dataclass(frozen=True)
class LogFrequencyFilter:
    """A filter stored as concatenated slices, each sized and built for its own keys."""

    words: np.ndarray
    offsets: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Look up the stored level of each 64-bit key."""
        slice_ids = get_slice_ids(keys, len(self.offsets) - 1)
        starts = self.offsets[slice_ids]
        sizes = np.diff(self.offsets)[slice_ids]
        levels = np.zeros(len(keys), np.int8)
        candidates = np.flatnonzero(sizes)
        for level in range(1, 65):
            word_index, mask = _compute_probes(
                keys[candidates], level, sizes[candidates]
            )
            candidates = candidates[
                self.words[starts[candidates] + word_index] & mask == mask
            ]
            if not len(candidates):
                break
            levels[candidates] = level
        return levels


def get_slice_ids(keys: np.ndarray, num_slices: int) -> np.ndarray:
    """Return the slice id of each key. The mapping preserves key order."""
    return ((keys >> 32) * np.uint64(num_slices) >> 32).astype(np.int64)


def build_slice(
    keys: np.ndarray, levels: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    """Build one slice's words. At 12 bits per entry, the false positive rate is 1% per probe."""
    words = np.zeros(levels.sum() * bits_per_entry // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        has_level = levels >= level
        keys, levels = keys[has_level], levels[has_level]
        np.bitwise_or.at(words, *_compute_probes(keys, level, np.int64(len(words))))
    return words


def _compute_probes(
    keys: np.ndarray, level: int, slice_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hashes = arrays.mix64(keys + np.uint64(level))
    mask = np.zeros(len(keys), np.uint64)
    for bit in range(_BITS_PER_PROBE):
        mask |= np.uint64(1) << (hashes >> 6 * bit & 63)
    return ((hashes >> 32) * slice_sizes.astype(np.uint64) >> 32).astype(np.int64), mask
