"""Text quality counts and features, computed on batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meritline.llm import arrays
from meritline.llm.words import TokenizedTexts, split_words, window_hashes

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

# Each feature's monotonic effect on quality: increasing (1), decreasing (-1) or unconstrained (0).
MONOTONE_CONSTRAINTS = {
    "log_words": 0,
    "mean_word_length": 0,
    "words_per_line": 0,
    "short_word_share": 0,
    "sentence_end_share": 0,
    "digit_share": 0,
    "distinct_word_share": 0,
    "letter_share": 1,
    "symbol_share": -1,
    "capital_share": -1,
    "exclamation_share": -1,
    "duplicate_line_share": -1,
    "repeated_window_share": -1,
    "stutter_share": -1,
}


def compute_text_statistics(
    texts: pa.Array,
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return per-text counts by name and a feature matrix in ``MONOTONE_CONSTRAINTS`` order.

    Words are split on ASCII whitespace. The counts are ``n_words``; ``word_chars``, the code points
    in words; ``n_symbols``; ``n_dup_lines``, the non-blank lines that duplicate an earlier line;
    and ``n_repeat_words``, the words covered by any 8-gram that occurs more than once in the text.
    """
    words = split_words(texts)
    data, offsets = arrays.to_byte_buffer(words.vocabulary)

    def count_chars(mask: np.ndarray) -> np.ndarray:
        return words.total(arrays.segment_count(mask, offsets))

    def in_range(first: str, last: str) -> np.ndarray:
        return (data >= ord(first)) & (data <= ord(last))

    word_lengths = arrays.segment_count((data & 0xC0) != 0x80, offsets)
    n_lines, n_dup_lines = _count_lines(texts)
    counts = {
        "n_words": words.counts,
        "word_chars": words.total(word_lengths),
        "n_symbols": count_chars(np.isin(data, list(SYMBOLS))),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _count_words_in_repeated_windows(words),
    }
    text_word_keys = words.owners << 32 | words.ids
    n_words = np.maximum(words.counts, 1)
    n_chars = np.maximum(counts["word_chars"], 1)
    n_lines = np.maximum(n_lines, 1)
    features = {
        "log_words": np.log(n_words),
        "mean_word_length": counts["word_chars"] / n_words,
        "words_per_line": words.counts / n_lines,
        "short_word_share": words.total(word_lengths <= 3) / n_words,
        "sentence_end_share": words.total(np.isin(data[offsets[1:] - 1], list(b".?")))
        / n_words,
        "digit_share": count_chars(in_range("0", "9")) / n_chars,
        "distinct_word_share": 1
        - _count_consecutive_repeats(np.sort(text_word_keys), words) / n_words,
        "letter_share": count_chars(
            in_range("a", "z") | in_range("A", "Z") | (data >= 0xC0)
        )
        / n_chars,
        "symbol_share": counts["n_symbols"] / n_chars,
        "capital_share": count_chars(in_range("A", "Z")) / n_chars,
        "exclamation_share": count_chars(data == ord("!")) / n_chars,
        "duplicate_line_share": n_dup_lines / n_lines,
        "repeated_window_share": counts["n_repeat_words"] / n_words,
        "stutter_share": _count_consecutive_repeats(text_word_keys, words) / n_words,
    }
    return counts, np.column_stack([features[name] for name in MONOTONE_CONSTRAINTS])


def _count_consecutive_repeats(values: np.ndarray, words: TokenizedTexts) -> np.ndarray:
    return arrays.segment_count(~arrays.run_start_mask(values), words.offsets)


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
    lines_per_text = pc.split_pattern(texts.fill_null(""), "\n")
    lines = lines_per_text.flatten()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    text_idx = arrays.owners(lines_per_text.offsets.to_numpy())[has_word]
    distinct_keys = np.unique(
        text_idx << 32 | lines.dictionary_encode().indices.to_numpy()[has_word]
    )
    n_lines = np.bincount(text_idx, minlength=len(texts))
    return n_lines, n_lines - np.bincount(distinct_keys >> 32, minlength=len(texts))


def _count_words_in_repeated_windows(words: TokenizedTexts) -> np.ndarray:
    n_remaining = words.words_left()
    starts = np.flatnonzero(n_remaining >= REPEAT_WINDOW)
    hashes = window_hashes(
        arrays.mix64(words.owners << 32 | words.ids), n_remaining, REPEAT_WINDOW
    )[starts]
    sort_idx = np.argsort(hashes)
    is_run_start = arrays.run_start_mask(hashes[sort_idx])
    repeated_starts = starts[sort_idx[~(is_run_start & np.roll(is_run_start, -1))]]
    is_covered = np.zeros(len(n_remaining), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return arrays.segment_count(is_covered, words.offsets)
