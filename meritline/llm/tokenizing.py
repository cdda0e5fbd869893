"""Batch text encoding with a Hugging Face ``tokenizers`` tokenizer."""

from __future__ import annotations

import os
from functools import cached_property
from itertools import chain, product
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from meritline.llm import arrays
from meritline.llm.words import ASCII_WHITESPACE, split_words

# Each block scans the word cache once, so use larger blocks than usual to amortize the scan.
ENCODE_BLOCK_BYTES = 6 * 2**20
# A text without whitespace is a single word, so an entry limit alone would not bound cache memory.
_MAX_CACHE_BYTES = 16 * 2**20
# Per-entry overhead: one offset into the word buffer and one into the token ID buffer.
_CACHE_ENTRY_BYTES = 12
_ENCODE_BATCH_SIZE = 256
# Call overhead is about the cost of encoding a word, so group words with a sentinel after each.
_WORDS_PER_TEXT = 32
_SENTINEL = "~"
# Punctuation that may be split off the preceding word. Excludes apostrophes and hyphens, which
# are often part of the word.
_PUNCTUATION = '!"#$%&()*/:;=?@[]'
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))


class Encoder:
    """Broadcastable tokenizer wrapper that stores the JSON definition and loads it lazily.

    Many tokenizers discard whitespace and never merge across it, or between a letter and a
    following period or comma. For these, ``by_word`` encodes each distinct word once, and each
    worker caches the token IDs of up to ``cached_words`` words, capped at 16 MB. This produces the
    same IDs several times faster. Tokenizers that fail a spot check for this behavior are rejected
    in ``by_word`` mode.
    """

    def __init__(self, path: str, by_word: bool = False, cached_words: int = 1_000_000):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_word = by_word
        self._cached_words = cached_words
        self._known_words = pa.array([], pa.large_string())

    @cached_property
    def dtype(self) -> np.dtype:
        """The token ID dtype: uint16 if every ID fits, otherwise uint32."""
        return np.dtype(
            "u2" if max(self._tokenizer.get_vocab().values()) < 2**16 else "u4"
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs, without special tokens, and the per-text offsets."""
        if not self._by_word:
            ids = self._encode_each(texts.fill_null(""))
            return ids.flatten().to_numpy(), ids.offsets.to_numpy().astype(np.int64)
        words = split_words(_detach_punctuation(texts, self._stops))
        ids = self._encode_words(words.vocabulary).take(words.ids)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[words.offsets].astype(
            np.int64
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens that ``encode`` produces for each text."""
        if not self._by_word:
            return np.diff(self.encode(texts)[1])
        words = split_words(_detach_punctuation(texts, self._stops))
        return words.total(
            self._encode_words(words.vocabulary).value_lengths().to_numpy()
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        # Build the hash table on the block's words, the smaller side, and probe it with the cache.
        positions = pc.index_in(self._known_words, words)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        is_alpha = pc.match_substring_regex(
            words.take(misses), f"^[{_LETTERS}]+$"
        ).to_numpy(False)
        misses = np.concatenate([misses[is_alpha], misses[~is_alpha]])
        n_alpha = np.count_nonzero(is_alpha)
        new_words = words.take(misses)
        new_ids = pa.concat_arrays(
            [
                self._encode_plain(new_words[:n_alpha]),
                self._encode_in_groups(new_words[n_alpha:]),
            ]
        )
        ids = pa.concat_arrays([self._known_ids.filter(positions.is_valid()), new_ids])
        self._remember(new_words, new_ids)
        return ids.take(np.argsort(np.concatenate([hits, misses])))

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        entry_bytes = pc.binary_length(words).to_numpy() + _CACHE_ENTRY_BYTES
        entry_bytes += ids.value_lengths().to_numpy() * self.dtype.itemsize
        free_bytes = (
            _MAX_CACHE_BYTES - self._known_words.nbytes - self._known_ids.nbytes
        )
        n_within_budget = np.count_nonzero(np.cumsum(entry_bytes) <= free_bytes)
        if n_to_cache := min(
            n_within_budget, self._cached_words - len(self._known_words)
        ):
            self._known_words = pa.concat_arrays(
                [self._known_words, words[:n_to_cache]]
            )
            self._known_ids = pa.concat_arrays([self._known_ids, ids[:n_to_cache]])

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        """Encode alphabetic words, skipping splitting and sentinels if the model marks word ends."""
        if not self._spelling:
            return self._encode_in_groups(words)
        bare_tokenizer = Tokenizer(self._tokenizer.model)
        bare_tokenizer.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        groups = map(bytes.decode, _join_word_groups(words, " ").to_numpy(False))
        translated = pa.array(
            [group.translate(self._spelling) for group in groups], pa.large_string()
        )
        ids = self._encode_each(translated, bare_tokenizer).flatten().to_numpy()
        ends = np.flatnonzero(np.isin(ids, self._word_ends))
        if len(ends) != len(words):
            # Fall back: the model has no token for the last letter of some word.
            return self._encode_in_groups(words)
        return arrays.to_list_array(ids, np.append(0, ends + 1))

    def _encode_in_groups(self, words: pa.Array) -> pa.Array:
        ids = (
            self._encode_each(_join_word_groups(words, f" {_SENTINEL} "))
            .flatten()
            .to_numpy()
        )
        ends = np.flatnonzero(ids == ids[-1:])
        if len(ends) != len(words):
            # Fall back: the encoding of some word contains the sentinel's token ID.
            return self._encode_each(words)
        return arrays.to_list_array(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )

    def _encode_each(
        self, texts: pa.Array, tokenizer: Tokenizer | None = None
    ) -> pa.Array:
        tokenizer = tokenizer or self._tokenizer
        ids, lengths = [np.zeros(0, self.dtype)], []
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = texts[start : start + _ENCODE_BATCH_SIZE].cast(pa.large_binary())
            strings = [text.decode(errors="replace") for text in batch.to_numpy(False)]
            encodings = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
            batch_ids = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), self.dtype))
            lengths += map(len, batch_ids)
        return arrays.to_list_array(
            np.concatenate(ids), arrays.lengths_to_offsets(np.array(lengths, np.int64))
        )

    @cached_property
    def _known_ids(self) -> pa.Array:
        return self._encode_each(self._known_words)

    @cached_property
    def _stops(self) -> bytes:
        return b".," + bytes(
            ord(c)
            for c in _PUNCTUATION
            if _splits_before_punctuation(self._tokenizer, c)
        )

    @cached_property
    def _word_ends(self) -> np.ndarray:
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocab = self._tokenizer.get_vocab() if suffix and not suffix.isalpha() else {}
        return np.array(
            [i for token, i in vocab.items() if token.endswith(suffix)], self.dtype
        )

    @cached_property
    def _spelling(self) -> list[str] | None:
        return (
            _build_translation_table(self._tokenizer) if len(self._word_ends) else None
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer threading because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if self._by_word and not _encodes_words_independently(tokenizer):
            raise ValueError("this tokenizer cannot be applied word by word")
        return tokenizer


def _detach_punctuation(texts: pa.Array, punctuation: bytes) -> pa.Array:
    """Insert a space between a lowercase letter and punctuation to reduce the distinct word count."""
    data, offsets = arrays.to_byte_buffer(texts)
    is_punctuation = bytes(byte in punctuation for byte in range(256))
    positions = np.flatnonzero(
        np.frombuffer(data.tobytes().translate(is_punctuation), bool)
    )
    positions = positions[
        (data[positions - 1] >= ord("a")) & (data[positions - 1] <= ord("z"))
    ]
    spaced = np.insert(data, positions, ord(" "))
    return arrays.to_binary_array(spaced, offsets + np.searchsorted(positions, offsets))


def _join_word_groups(words: pa.Array, terminator: str) -> pa.Array:
    data, offsets = arrays.to_byte_buffer(words)
    suffix = np.frombuffer(terminator.encode(), np.uint8)
    delimited = np.insert(
        data, np.repeat(offsets[1:], len(suffix)), np.tile(suffix, len(words))
    )
    group_offsets = np.append(np.arange(0, len(words), _WORDS_PER_TEXT), len(words))
    return arrays.to_binary_array(
        delimited, offsets[group_offsets] + len(suffix) * group_offsets
    )


def _build_translation_table(tokenizer: Tokenizer) -> list[str] | None:
    """Build a ``str.translate`` table that normalizes and pre-tokenizes alphabetic words.

    Returns None if a spot check shows that the tokenizer does more than map each letter
    independently.
    """
    if any(token.strip().isalpha() for token in _get_added_tokens(tokenizer)):
        return None
    table = [
        "".join(_pre_tokenize(tokenizer, c)) if c in _LETTERS else c
        for c in map(chr, range(256))
    ]
    letter_pairs = "".join(map("".join, product(_LETTERS, repeat=2)))
    return (
        table
        if _pre_tokenize(tokenizer, letter_pairs) == [letter_pairs.translate(table)]
        else None
    )


def _splits_before_punctuation(tokenizer: Tokenizer, mark: str) -> bool:
    """Spot-check that the tokenizer splits between every lowercase letter and ``mark``."""
    added_tokens = " ".join(_get_added_tokens(tokenizer))
    return f" {mark}" not in f" {added_tokens}" and all(
        c + mark not in added_tokens
        and _pre_tokenize(tokenizer, c + suffix)
        == _pre_tokenize(tokenizer, c) + _pre_tokenize(tokenizer, suffix)
        for c in ascii_lowercase
        for suffix in (mark, mark + c, mark + mark, mark + "1")
    )


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    """Normalize and split a text into the pieces that the model encodes independently."""
    text, pre_tokenizer = _normalize(tokenizer, text), tokenizer.pre_tokenizer
    return (
        [text]
        if pre_tokenizer is None
        else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
    )


def _get_added_tokens(tokenizer: Tokenizer) -> list[str]:
    """Return the raw and normalized added tokens, which are matched before the model runs."""
    raw_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return raw_tokens + [_normalize(tokenizer, token) for token in raw_tokens]


def _normalize(tokenizer: Tokenizer, text: str) -> str:
    return (
        text
        if tokenizer.normalizer is None
        else tokenizer.normalizer.normalize_str(text)
    )


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    def encode(*words: str) -> list[int]:
        return [
            i
            for word in words
            for i in tokenizer.encode(word, add_special_tokens=False).ids
        ]

    words = ["It's", "42,", "naïve", "(words).", _SENTINEL]
    sample_texts = [
        sep + sep.join(words) + 2 * sep for sep in ASCII_WHITESPACE.decode()
    ]
    return (
        all(encode(text) == encode(*words) for text in sample_texts)
        and encode("so,etc...") == encode("so", ",etc", "...")
        and len(encode(_SENTINEL)) == 1
    )
