"""Tokenization with word shape features, such as ``dddd``, ``Xx`` or ``@``."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meritline.llm.words import ASCII_WHITESPACE

# Words of up to eight letters that often appear next to PII. Each gets its own shape ID.
CUE_WORDS = (
    "account address at bearer born call card com dot dr email fax iban invoice ip isbn key"
    " mobile mr mrs ms name net order org password phone secret ssn tel token version"
).split()

_SMALL, _CAPITAL, _DIGIT, _MARK = 1, 2, 4, 8
_BYTE_CLASSES = np.full(256, _MARK, np.uint8)
_BYTE_CLASSES[list(ASCII_WHITESPACE)] = 0
_BYTE_CLASSES[ord("0") : ord("9") + 1] = _DIGIT
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = _CAPITAL
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[128:] = _SMALL

# The shape of a token containing a digit includes its length bucket. For alphabetic tokens, it
# only records whether the length reaches the last boundary.
_LENGTH_BOUNDARIES = (2, 3, 4, 5, 7, 9, 12, 15, 17, 20, 32)
_LENGTH_BUCKETS = np.searchsorted(
    _LENGTH_BOUNDARIES, np.arange(33), side="right"
).astype(np.int16)

# Shape ID layout: punctuation by byte value, then cue words, then all other words.
_CUE_SHAPE_OFFSET = 128
_WORD_SHAPE_OFFSET = _CUE_SHAPE_OFFSET + len(CUE_WORDS)
_N_SHAPES = _WORD_SHAPE_OFFSET + 8 * (len(_LENGTH_BOUNDARIES) + 1)
# A symbol encodes the shape and whether the token directly follows the previous one. 0 is reserved.
N_SYMBOLS = 1 + 2 * _N_SHAPES

_PACKED_CUE_WORDS = pa.array(
    [int.from_bytes(word.encode(), "little") for word in CUE_WORDS], pa.uint64()
)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)] + [0], np.uint64)


@dataclass(frozen=True)
class Tokens:
    """The tokens of a block of texts. Positions are byte offsets from the start of the block."""

    starts: np.ndarray
    ends: np.ndarray
    symbols: np.ndarray
    line_offsets: np.ndarray


def tokenize_with_shapes(data: np.ndarray, offsets: np.ndarray) -> Tokens:
    """Tokenize a block of texts and assign each token a shape symbol.

    A token is a run of letters, digits and non-ASCII characters, or any other single character
    except whitespace.
    """
    classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES.tobytes()), np.uint8)
    in_word = (classes - 1) < _DIGIT
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[offsets] = False
    in_token = classes > 0
    starts = np.flatnonzero(in_token & ~is_continuation[:-1])
    ends = np.flatnonzero(in_token & ~is_continuation[1:]) + 1

    line_starts = np.concatenate([offsets, np.flatnonzero(data == ord("\n"))])
    line_offsets = np.unique(np.searchsorted(starts, line_starts))
    is_adjacent = starts == np.roll(ends, 1)
    is_adjacent[line_offsets[:-1]] = False
    shapes = _compute_shape_ids(
        data, starts, ends - starts, np.bitwise_or.reduceat(classes, starts)
    )
    return Tokens(starts, ends, 1 + 2 * shapes + is_adjacent, line_offsets)


def _compute_shape_ids(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    include_length = (classes >= _DIGIT) | (lengths >= _LENGTH_BOUNDARIES[-1])
    shapes = (
        _WORD_SHAPE_OFFSET
        + 8 * _LENGTH_BUCKETS.take(lengths, mode="clip") * include_length
        + classes
    )
    punctuation_indices = np.flatnonzero(classes == _MARK)
    shapes[punctuation_indices] = data[starts[punctuation_indices]]

    lowercased = np.concatenate([data | 0x20, np.zeros(8, np.uint8)])
    packed_prefixes = np.ndarray(len(data), "<u8", lowercased, strides=1)[starts]
    cue_indices = pc.index_in(
        packed_prefixes & _LOW_BYTE_MASKS.take(lengths, mode="clip"), _PACKED_CUE_WORDS
    )
    shapes[cue_indices.is_valid().to_numpy(False)] = (
        _CUE_SHAPE_OFFSET + cue_indices.drop_null().to_numpy()
    )
    return shapes
