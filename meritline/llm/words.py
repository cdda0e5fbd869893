"""Vectorized word splitting and shingle hashing for blocks of texts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from meritline.llm import arrays

ASCII_WHITESPACE = b"\t\n\v\f\r "


def build_translation_table(separators: bytes = b"") -> np.ndarray:
    """Build a byte translation table that lowercases A-Z and maps ``separators`` to spaces."""
    table = np.frombuffer(bytes(range(256)).lower(), np.uint8).copy()
    table[list(separators)] = ord(" ")
    return table


LOWERCASE_TABLE = build_translation_table()


@dataclass(frozen=True)
class TokenizedTexts:
    """The flattened words of a block of texts, dictionary-encoded with a per-block vocabulary."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return arrays.owners(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across blocks."""
        return hash_strings(self.vocabulary)[self.ids]

    def words_left(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.ids))

    def total(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum ``vocab_values``, given per vocabulary entry, over the words of each text."""
        return arrays.segment_reduce(np.add, vocab_values[self.ids], self.offsets)


def split_words(
    texts: pa.Array, translation_table: np.ndarray | None = None
) -> TokenizedTexts:
    """Apply ``translation_table``, then split on ASCII whitespace. Null texts have no words."""
    data, offsets = arrays.to_byte_buffer(texts)
    if translation_table is not None:
        data = np.frombuffer(
            data.tobytes().translate(translation_table.tobytes()), np.uint8
        )
    word_lists = pc.ascii_split_whitespace(
        arrays.to_binary_array(data, offsets).view(pa.large_string())
    )
    words = word_lists.flatten()
    is_empty = pc.binary_length(words).to_numpy() == 0
    word_offsets = word_lists.offsets.to_numpy()
    word_offsets = word_offsets - np.searchsorted(
        np.flatnonzero(is_empty), word_offsets
    )
    encoded = (words.filter(~is_empty) if is_empty.any() else words).dictionary_encode()
    return TokenizedTexts(encoded.indices.to_numpy(), word_offsets, encoded.dictionary)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the XXH3 hash of each string's bytes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def window_hashes(
    hashes: np.ndarray, words_remaining: np.ndarray, width: int
) -> np.ndarray:
    """Hash the ``width``-word window starting at each word, truncated at the end of its text."""
    windows = hashes.copy()
    for step in range(1, min(width, len(hashes))):
        extended = windows[:-step] * arrays.GOLDEN_GAMMA + hashes[step:]
        np.copyto(windows[:-step], extended, where=words_remaining[:-step] > step)
    return arrays.mix64(windows)


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's ``width``-word shingles and the per-text offsets.

    Texts are ASCII-lowercased. A text with fewer than ``width`` words yields one shingle, and a
    text without words yields none.
    """
    words = split_words(texts, LOWERCASE_TABLE)
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    windows = window_hashes(words.hashes(), words.words_left(), width)
    return windows[
        arrays.concat_ranges(words.offsets[:-1], counts)
    ], arrays.lengths_to_offsets(counts)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Like ``shingle_hashes``, but with each text's hashes deduplicated and sorted ascending."""
    shingles, offsets = shingle_hashes(texts, width)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_mask = arrays.run_start_mask(shingles)
    distinct_mask[offsets[offsets < len(shingles)]] = True
    return shingles[distinct_mask], offsets - np.searchsorted(
        np.flatnonzero(~distinct_mask), offsets
    )
