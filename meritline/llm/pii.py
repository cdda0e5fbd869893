"""PII detection and masking with regex patterns and a conditional random field (CRF) tagger.

The patterns detect PII with a fixed format. The CRF learns from labelled examples to detect more by
word shape and context, such as phone numbers in national formats, secrets, or names after a title.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritline.llm import arrays
from meritline.llm.blocks import Columns, annotate
from meritline.llm.columns import quoted
from meritline.llm.crf import Crf, fit_crf
from meritline.llm.pii_patterns import PATTERNS
from meritline.llm.word_shapes import N_SYMBOLS, tokenize_with_shapes

Span = tuple[str, int, int, bool]

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
)


@dataclass(frozen=True)
class Tagger:
    """A CRF with BIO tags: state 0 is outside, 2k + 1 begins and 2k + 2 continues kind k."""

    kinds: tuple[str, ...]
    crf: Crf

    def tag(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, str, int, int]]:
        """Yield the row, kind, start and end of each span. Each line is decoded independently."""
        tokens = tokenize_with_shapes(data, offsets)
        states = self.crf.decode(tokens.symbols, tokens.line_offsets)
        tagged_indices = np.flatnonzero(states)
        is_begin = states[tagged_indices] % 2 == 1
        first_tokens = tagged_indices[is_begin]
        last_tokens = tagged_indices[np.roll(is_begin, -1)]
        rows = arrays.find_segment_ids(offsets, tokens.starts[first_tokens])
        row_starts, starts, ends = _to_code_point_offsets(
            data,
            np.stack(
                [offsets[rows], tokens.starts[first_tokens], tokens.ends[last_tokens]]
            ),
        )
        kinds = [self.kinds[state // 2] for state in states[first_tokens]]
        return zip(
            rows.tolist(),
            kinds,
            (starts - row_starts).tolist(),
            (ends - row_starts).tolist(),
        )


def fit_tagger(
    examples: DataFrame, max_training_rows: int = 2000, max_example_chars: int = 2000
) -> Tagger:
    """Train a tagger on ``examples (text, spans)``; spans are ``(kind, start, end)`` in code points.

    At most ``max_training_rows`` distinct examples are sampled by hash and collected to the driver.
    Examples should be sentences; those longer than ``max_example_chars`` are skipped. Null spans
    mean no PII. With no examples the tagger detects nothing, and only the patterns apply.
    """
    sample = (
        examples.select("text", "spans")
        .filter(F.length("text") <= max_example_chars)
        .distinct()
        .orderBy(F.xxhash64("text", "spans"), "text")
        .limit(max_training_rows)
        .collect()
    )
    data, offsets = arrays.to_byte_buffer(
        pa.array([row.text for row in sample], pa.string())
    )
    spans = [
        (span.kind, row_start + span.start, row_start + min(span.end, len(row.text)))
        for row, row_start in zip(sample, _to_code_point_offsets(data, offsets))
        for span in row.spans or ()
        if span and None not in (span.kind, span.start, span.end)
    ]
    kinds = tuple(sorted({kind for kind, _, _ in spans}))
    tokens = tokenize_with_shapes(data, offsets)
    token_starts = _to_code_point_offsets(data, tokens.starts)
    states = np.zeros(len(token_starts), np.int64)
    for kind, start, end in spans:
        span_states = states[slice(*np.searchsorted(token_starts, [start, end]))]
        span_states[:] = 2 * kinds.index(kind) + 2
        span_states[:1] -= 1

    state_ids = np.arange(2 * len(kinds) + 1)
    allowed_starts = (state_ids == 0) | (state_ids % 2 == 1)
    same_kind = (state_ids[:, None] + 1) // 2 == (state_ids + 1) // 2
    allowed_transitions = allowed_starts | same_kind
    crf = fit_crf(
        tokens.symbols,
        tokens.line_offsets,
        states,
        N_SYMBOLS,
        allowed_transitions,
        allowed_starts,
    )
    return Tagger(kinds, crf)


def find_pii(
    docs: DataFrame, tagger: Tagger, carry: Sequence[str] | None = None
) -> DataFrame:
    """Add ``spans``: ``(kind, start, end, by_pattern)`` in code points, with exclusive ends.

    The result includes every pattern match, plus the tagger spans that overlap no pattern match.
    Spans are sorted by start, with ties broken by the order of ``PATTERNS``.

    Each row's full text is scanned independently, without a shuffle, so duplicate rows and null ids
    need no special handling. Null or empty text has no spans. ``carry`` lists the columns to pass
    through, by default all except an existing ``spans``. Empty input returns no rows.
    """
    return annotate(
        docs, lambda texts: {"spans": _find_spans(tagger, texts)}, _SPANS_SCHEMA, carry
    )


def mask_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``<email>``.

    Overlapping spans are merged. Null text stays null, and all other columns are unchanged.
    """
    masked_df = annotate(docs, partial(_mask_texts, tagger), "text string")
    return masked_df.select(*map(quoted, docs.columns))


def build_span_report(spans_df: DataFrame) -> DataFrame:
    """Report per ``doc_id`` the pattern match counts, their digest, and all spans as a string."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])
    return spans_df.select(
        "doc_id",
        *[
            count_matches(pattern.kind).alias(f"n_{pattern.kind}")
            for pattern in PATTERNS
        ],
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _to_code_point_offsets(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert UTF-8 byte offsets to code point offsets."""
    return byte_offsets - np.searchsorted(
        np.flatnonzero((data & 0xC0) == 0x80), byte_offsets
    )


def _find_spans(tagger: Tagger, texts: pa.Array) -> list[list[Span]]:
    data, offsets = arrays.to_byte_buffer(texts)
    content = data.tobytes()
    spans_by_row = defaultdict(list)
    for pattern in PATTERNS:
        required_mask = content.translate(
            bytes(byte in pattern.needs for byte in range(256))
        )
        for row in np.flatnonzero(
            arrays.segment_count(np.frombuffer(required_mask, bool), offsets)
        ):
            text = content[offsets[row] : offsets[row + 1]].decode(errors="replace")
            spans_by_row[row] += [
                (pattern.kind, *span, True) for span in pattern.find(text)
            ]

    pattern_intervals = {
        row: arrays.merge_intervals(*np.array([span[1:3] for span in spans]).T)
        for row, spans in spans_by_row.items()
        if spans
    }
    for row, kind, start, end in tagger.tag(data, offsets):
        starts, ends = pattern_intervals.get(row, ((), ()))
        next_interval = bisect_right(ends, start)
        if next_interval == len(starts) or starts[next_interval] >= end:
            spans_by_row[row].append((kind, start, end, False))
    return [
        sorted(spans_by_row.get(row, ()), key=lambda span: span[1])
        for row in range(len(texts))
    ]


def _mask_texts(tagger: Tagger, texts: pa.Array) -> Columns:
    masked_texts = []
    for text, spans in zip(texts.to_pylist(), _find_spans(tagger, texts)):
        parts, cursor = [], 0
        for kind, start, end, _ in spans:
            if start >= cursor:
                parts += [text[cursor:start], f"<{kind}>"]
            cursor = max(cursor, end)
        masked_texts.append(text and "".join(parts) + text[cursor:])
    return {"text": masked_texts}
