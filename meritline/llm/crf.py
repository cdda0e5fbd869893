"""A linear-chain conditional random field over symbol sequences (Lafferty et al., 2001).

The features of a position are the symbols at each offset within ``CONTEXT_RADIUS`` of it. Sequences
are processed in batches, sorted by length and packed in time-major order, so each step of the
forward, backward and Viterbi passes takes a few vectorized operations and needs no padding.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from meritline.llm import arrays

CONTEXT_RADIUS = 3
# Padding symbol for context positions beyond either end of a sequence.
OUTSIDE_STATE = 0


@dataclass(frozen=True)
class Crf:
    """CRF weights: emission by (offset, symbol, state), transition by (from, to), initial by state."""

    emission: np.ndarray
    transition: np.ndarray
    initial: np.ndarray

    def decode(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the state at each position on the most likely path, using Viterbi decoding."""
        batch = _PackedSequences(symbols, offsets)
        # Use one row per state so that the inner loops run along the batch dimension.
        best_scores = np.ascontiguousarray(batch.scores(self.emission).T)
        best_scores[:, : batch.width] += self.initial[:, None]
        transition_scores = self.transition[:, :, None]
        for prev, curr in batch.steps:
            best_scores[:, curr] += (
                best_scores[:, None, prev] + transition_scores
            ).max(axis=0)

        states = np.zeros(len(symbols), np.int64)
        states[batch.last] = best_scores[:, batch.last].argmax(axis=0)
        for prev, curr in reversed(batch.steps):
            states[prev] = (
                best_scores[:, prev] + self.transition[:, states[curr]]
            ).argmax(axis=0)
        return batch.in_given_order(states)


def fit_crf(
    symbols: np.ndarray,
    offsets: np.ndarray,
    states: np.ndarray,
    n_symbols: int,
    allowed_transitions: np.ndarray,
    allowed_starts: np.ndarray,
    l2: float = 0.05,
    epochs: int = 80,
    step_size: float = 0.25,
) -> Crf:
    """Maximize the L2-regularized conditional log-likelihood of ``states`` with full-batch Adam.

    ``allowed_transitions[a, b]`` and ``allowed_starts[a]`` mark the valid transitions and initial
    states. With no training examples, all weights stay 0 and every position decodes to state 0.
    """
    batch = _PackedSequences(symbols, offsets)
    n_states = len(allowed_starts)
    one_hot_labels = np.eye(n_states)[states[batch.positions]]
    shapes = (
        (2 * CONTEXT_RADIUS + 1, n_symbols, n_states),
        (n_states, n_states),
        (n_states,),
    )
    weights, first_moments, second_moments = (
        [np.zeros(shape) for shape in shapes] for _ in range(3)
    )

    def build_model(dtype) -> Crf:
        emission, transition, initial = (w.astype(dtype) for w in weights)
        neg_inf = dtype(-np.inf)
        return Crf(
            emission,
            np.where(allowed_transitions, transition, neg_inf),
            np.where(allowed_starts, initial, neg_inf),
        )

    for epoch in range(1, epochs + 1):
        gradients = _likelihood_gradient(build_model(np.float64), batch, one_hot_labels)
        for weight, m, v, gradient in zip(
            weights, first_moments, second_moments, gradients
        ):
            gradient = gradient - l2 * weight
            m += 0.1 * (gradient - m)
            v += 0.1 * (gradient**2 - v)
            bias_correction = 1 - 0.9**epoch
            weight += (
                step_size
                * (m / bias_correction)
                / (np.sqrt(v / bias_correction) + 0.01)
            )
    return build_model(np.float32)


def _likelihood_gradient(
    crf: Crf, batch: _PackedSequences, one_hot_labels: np.ndarray
) -> list[np.ndarray]:
    """Compute observed minus expected feature counts with the scaled forward-backward algorithm."""
    scores = batch.scores(crf.emission)
    scores[: batch.width] += crf.initial
    exp_emission = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transition = np.exp(crf.transition)

    forward = exp_emission.copy()
    normalizers = exp_emission.sum(axis=1, keepdims=True)
    forward[: batch.width] /= normalizers[: batch.width]
    for prev, curr in batch.steps:
        forward[curr] *= forward[prev] @ exp_transition
        normalizers[curr] = forward[curr].sum(axis=1, keepdims=True)
        forward[curr] /= normalizers[curr]

    backward = np.ones_like(forward)
    transition_grad = np.zeros_like(exp_transition)
    for prev, curr in reversed(batch.steps):
        weighted_backward = exp_emission[curr] * backward[curr] / normalizers[curr]
        backward[prev] = weighted_backward @ exp_transition.T
        transition_grad += one_hot_labels[prev].T @ one_hot_labels[
            curr
        ] - exp_transition * (forward[prev].T @ weighted_backward)

    residuals = one_hot_labels - forward * backward
    n_symbols = crf.emission.shape[1]
    residuals_by_state = np.ascontiguousarray(residuals.T)
    emission_grad = [
        np.column_stack(
            [
                np.bincount(symbols, state_residuals, n_symbols)
                for state_residuals in residuals_by_state
            ]
        )
        for symbols in batch.features
    ]
    return [
        np.stack(emission_grad),
        transition_grad,
        residuals[: batch.width].sum(axis=0),
    ]


class _PackedSequences:
    """A batch of sequences, sorted by descending length and packed in time-major order.

    ``steps`` holds a (previous, current) pair of slices for each time step after the first.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        lengths = np.diff(offsets)
        sorted_indices = np.argsort(-lengths, kind="stable")[
            : np.count_nonzero(lengths)
        ]
        batch_sizes = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]
        step_offsets = arrays.lengths_to_offsets(batch_sizes)
        sequence_ids = sorted_indices[
            arrays.concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
        ]
        self.width = len(sorted_indices)
        self.positions = offsets[sequence_ids] + arrays.owners(step_offsets)
        self.last = step_offsets[lengths[sorted_indices] - 1] + np.arange(self.width)
        self.steps = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for (prev_start, start), (_, end) in pairwise(
                pairwise(step_offsets.tolist())
            )
        ]
        padded = np.insert(symbols, np.repeat(offsets, CONTEXT_RADIUS), OUTSIDE_STATE)
        window_starts = self.positions + CONTEXT_RADIUS * sequence_ids
        self.features = [
            padded[shift:].take(window_starts)
            for shift in range(2 * CONTEXT_RADIUS + 1)
        ]

    def scores(self, emission: np.ndarray) -> np.ndarray:
        total = emission[0].take(self.features[0], axis=0)
        for weights, symbols in zip(emission[1:], self.features[1:]):
            total += weights.take(symbols, axis=0)
        return total

    def in_given_order(self, values: np.ndarray) -> np.ndarray:
        unpacked = np.empty_like(values)
        unpacked[self.positions] = values
        return unpacked
