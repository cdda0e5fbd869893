"""Longest common extension (LCE) queries on a run-length grammar built by recompression.

See Jeż, "Recompression" (2016), and I, "Longest Common Extensions with Recompression" (2017). Two
steps alternate. Block compression replaces each run of one symbol with a new symbol, and pair
compression replaces each left symbol followed by a right symbol. Both depend only on neighbouring
symbols, so equal substrings are parsed identically, except for one phrase at either end per level.
An LCE query therefore takes two steps per level, regardless of the match length.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa

from meritline.llm import arrays


@dataclass(frozen=True)
class _Level:
    """One grammar level: its symbols and the offsets of the phrases that form the next level."""

    symbols: np.ndarray
    phrases: np.ndarray
    of_blocks: bool

    def mirrored(self) -> _Level:
        return _Level(
            self.symbols[::-1], len(self.symbols) - self.phrases[::-1], self.of_blocks
        )

    def agree(self, cursors: np.ndarray) -> np.ndarray:
        return self.symbols[cursors[0]] == self.symbols[cursors[1]]

    def start_phrases(self, cursors: np.ndarray) -> np.ndarray:
        return (
            self.phrases[arrays.find_segment_ids(self.phrases, cursors)] == cursors
        ).all(axis=0)

    def step(self, cursors: np.ndarray) -> np.ndarray:
        """Advance past one matching symbol or, on a block level, past the shorter remaining run."""
        if not self.of_blocks:
            return cursors + self.agree(cursors)
        remaining = (
            self.phrases[arrays.find_segment_ids(self.phrases, cursors) + 1] - cursors
        )
        return cursors + self.agree(cursors) * remaining.min(axis=0)


class Grammar:
    """A run-length grammar for a sequence of non-negative integers, stored level by level.

    Pair compression shortens the sequence by a quarter on average, so total memory is linear in
    the input length. Compression stops once all symbols are distinct.
    """

    def __init__(self, sequence: np.ndarray):
        self._length = len(sequence)
        self._levels: list[_Level] = []
        # Add a unique sentinel at each end so that every comparison terminates.
        symbols, alphabet_size = _assign_symbols(np.concatenate([[-1], sequence, [-2]]))
        for step in count():
            if alphabet_size == len(symbols):
                break
            is_block_step = step % 2 == 0
            phrase_offsets, rules = (
                _compress_blocks(symbols)
                if is_block_step
                else _compress_pairs(symbols, alphabet_size, step)
            )
            if len(rules) < len(symbols):
                self._levels.append(
                    _Level(symbols, phrase_offsets.astype(np.int32), is_block_step)
                )
                symbols, alphabet_size = _assign_symbols(rules)
        self._mirrored = [level.mirrored() for level in self._levels]

    def match_after(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the length of the common prefix starting at each pair of distinct positions."""
        return _longest_common_extension(self._levels, first + 1, second + 1)

    def match_before(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the length of the common suffix ending just before each pair of distinct positions."""
        return _longest_common_extension(
            self._mirrored, self._length + 1 - first, self._length + 1 - second
        )


def _compress_blocks(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the run offsets and each run's rule, which packs its length and symbol."""
    phrase_offsets = arrays.run_offsets(symbols)
    return phrase_offsets, np.diff(phrase_offsets) << 32 | symbols[phrase_offsets[:-1]]


def _compress_pairs(
    symbols: np.ndarray, alphabet_size: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and rules of the phrases, each a pair or an unpaired symbol."""
    is_left = (arrays.mix64(np.arange(alphabet_size) + (seed << 32)) & 1 == 0)[symbols]
    is_pair_end = np.concatenate([[False], is_left[:-1] & ~is_left[1:], [False]])
    phrase_offsets = np.flatnonzero(~is_pair_end)
    right_symbols = (np.diff(phrase_offsets) - 1) * (
        symbols[phrase_offsets[1:] - 1] + 1
    )
    return phrase_offsets, right_symbols << 32 | symbols[phrase_offsets[:-1]]


def _assign_symbols(rules: np.ndarray) -> tuple[np.ndarray, int]:
    """Dictionary-encode the rules and return the resulting symbols and alphabet size."""
    encoded = pa.array(arrays.mix64(rules)).dictionary_encode()
    return encoded.indices.to_numpy(), len(encoded.dictionary)


def _longest_common_extension(
    levels: list[_Level], first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    return (
        _advance_to_mismatch(levels, np.stack([first, second]).astype(np.int32))[0]
        - first
    )


def _advance_to_mismatch(levels: list[_Level], cursors: np.ndarray) -> np.ndarray:
    """Advance each pair of cursors to its first mismatch.

    Finishes the current phrases, skips matching phrases by recursing one level up, then steps into
    the first phrases that differ.
    """
    if not levels or not cursors.size:
        return cursors
    level, *upper_levels = levels
    cursors = np.where(level.start_phrases(cursors), cursors, level.step(cursors))
    can_ascend = level.start_phrases(cursors) & level.agree(cursors)
    phrase_ids = arrays.find_segment_ids(level.phrases, cursors[:, can_ascend]).astype(
        np.int32
    )
    cursors[:, can_ascend] = level.step(
        level.phrases[_advance_to_mismatch(upper_levels, phrase_ids)]
    )
    return cursors
