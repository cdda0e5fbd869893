"""Detect and collapse periodic runs (tandem repeats) of words in a text.

In a run with period q and length L, L - q consecutive words equal the word q positions later. It is
therefore enough to probe each period with a stride equal to the shortest such span. Across all
periods, this is a harmonic sum of about n log n probes. A run-length grammar then computes exactly
how far each candidate match extends in both directions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from meritline.llm import arrays
from meritline.llm.blocks import Columns, annotate
from meritline.llm.recompression import Grammar
from meritline.llm.words import TokenizedTexts, split_words

_OUTPUT_SCHEMA = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
_PROBE_BATCH_SIZE = 2**18


def find_periodic_runs(
    docs: DataFrame,
    min_repeats: int = 4,
    min_words: int = 6,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``n_words``, the periodic ``runs`` and the ``collapsed`` text to each row.

    Words are split on ASCII whitespace and indexed from 0. A run is a maximal periodic span whose
    length is at least ``min_words`` words and at least ``min_repeats`` times its smallest ``period``.
    Runs may overlap and are sorted by ``start``, then period. ``collapsed`` drops every word after
    the first period of any run and joins the remaining words with single spaces.

    Rows are processed independently with no shuffle, so null ids, duplicate ids and duplicate rows
    pass through, and empty input returns no rows. A null or empty text has no runs and collapses to
    the empty string. A long text is searched in full, using memory proportional to its word count.
    The columns in ``carry`` (all by default) are preserved unless an added column has the same name.
    """
    if min_repeats < 2:
        raise ValueError("a run repeats its period at least twice")
    return annotate(docs, _RunFinder(min_repeats, min_words), _OUTPUT_SCHEMA, carry)


@dataclass(frozen=True)
class _RunFinder:
    min_repeats: int
    min_words: int

    def __call__(self, texts: pa.Array) -> Columns:
        words = split_words(texts)
        is_candidate = np.zeros(len(texts), bool)
        for text_idx, _, _ in self._probes(words.ids, words.offsets):
            is_candidate[text_idx] = True
        word_indices = np.flatnonzero(np.repeat(is_candidate, words.counts))
        start, length, period = self._runs(
            words.ids[word_indices],
            arrays.lengths_to_offsets(words.counts[is_candidate]),
        )
        start = word_indices[start]
        text_start = words.offsets[arrays.find_segment_ids(words.offsets, start)]
        runs = arrays.to_struct_array(
            start=start - text_start, length=length, period=period
        )
        return {
            "n_words": words.counts,
            "runs": arrays.to_list_array(runs, np.searchsorted(start, words.offsets)),
            "collapsed": _remove_word_ranges(words, start + period, start + length),
        }

    def _shortest(self, period: np.ndarray) -> np.ndarray:
        return np.maximum(self.min_words, self.min_repeats * period)

    def _probes(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (text index, position, period) for the probes that may lie in a run."""
        sizes = np.diff(offsets)
        n_periods = sizes // self.min_repeats
        text_indices = np.repeat(np.arange(len(sizes)), n_periods)
        periods = arrays.concat_ranges(np.ones_like(sizes), n_periods)
        strides = self._shortest(periods) - periods
        probe_counts = (sizes[text_indices] - periods) // strides
        for start, end in pairwise(
            arrays.run_offsets(np.cumsum(probe_counts) // _PROBE_BATCH_SIZE)
        ):
            grid_idx = np.repeat(np.arange(start, end), probe_counts[start:end])
            step = arrays.concat_ranges(
                np.ones(end - start, np.int64), probe_counts[start:end]
            )
            pos = offsets[text_indices[grid_idx]] + step * strides[grid_idx] - 1
            is_match = ids[pos] == ids[pos + periods[grid_idx]]
            grid_idx, pos = grid_idx[is_match], pos[is_match]
            is_candidate = self._recurs(ids, pos, periods[grid_idx])
            yield text_indices[grid_idx[is_candidate]], pos[is_candidate], periods[
                grid_idx[is_candidate]
            ]

    def _recurs(
        self, ids: np.ndarray, pos: np.ndarray, period: np.ndarray
    ) -> np.ndarray:
        """Check whether each word occurs ``min_repeats`` times a period apart, as a run requires."""
        repeat_count = np.ones(len(pos), np.int64)
        for stride in period, -period:
            still_matching = np.ones(len(pos), bool)
            for distance in range(1, self.min_repeats):
                still_matching &= (
                    ids.take(pos + distance * stride, mode="clip") == ids[pos]
                )
                repeat_count += still_matching
        return repeat_count >= self.min_repeats

    def _runs(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the starts, lengths and periods of all runs, sorted by start and then period."""
        grammar = Grammar(ids)
        runs = np.zeros((3, 0), np.int64)
        for text_idx, pos, period in self._probes(ids, offsets):
            start = np.maximum(
                pos - grammar.match_before(pos, pos + period), offsets[text_idx]
            )
            end = np.minimum(
                pos + period + grammar.match_after(pos, pos + period),
                offsets[text_idx + 1],
            )
            batch_runs = np.stack([start, end - start, period])[
                :, end - start >= self._shortest(period)
            ]
            runs = _deduplicate_runs(np.hstack([runs, batch_runs]))
        return runs[:, np.lexsort((runs[2], runs[0]))]


def _deduplicate_runs(runs: np.ndarray) -> np.ndarray:
    """Keep the smallest period per (start, length), since its multiples match the same span."""
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, arrays.run_start_mask(runs[0]) | arrays.run_start_mask(runs[1])]


def _remove_word_ranges(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    starts, ends = arrays.merge_intervals(starts, ends)
    drop_indices = arrays.concat_ranges(starts, ends - starts)
    remaining_words = words.vocabulary.cast(pa.string()).take(
        np.delete(words.ids, drop_indices)
    )
    offsets = words.offsets - np.searchsorted(drop_indices, words.offsets)
    return pc.binary_join(arrays.to_list_array(remaining_words, offsets), " ")
