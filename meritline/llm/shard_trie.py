"""Build a prefix trie over sequences of positive integers by sorting rather than insertion.

In sorted order, the sequences that share a node are adjacent, and a new node starts wherever a
sequence differs from its predecessor at that depth or earlier. Every node statistic is then a
reduction over a contiguous range of rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from meritline.llm import arrays

_INITIAL_BAND_WIDTH = 8


@dataclass(frozen=True)
class ShardTrie:
    """An array-backed trie whose nodes are numbered by depth, then by sequence sort order."""

    figures: dict[str, np.ndarray]
    # The root is its own parent.
    parent: np.ndarray
    # The terminal node of each sequence.
    end: np.ndarray
    # The node path from the root for the first and last sequences in sorted order.
    flanks: dict[int, np.ndarray]


def build_trie(
    ids: np.ndarray,
    weights: np.ndarray,
    offsets: np.ndarray,
    sequence_names: np.ndarray,
) -> ShardTrie:
    """Build a trie from concatenated sequences, with a weight per element and a name per sequence."""
    order, lcp = sort_sequences(ids, offsets)
    lengths = np.diff(offsets)[order]
    # A cell is a (sequence, depth) pair, with depth ranging from 0 to the sequence length.
    cell_offsets = arrays.lengths_to_offsets(lengths + 1)
    row = arrays.owners(cell_offsets)
    depth = np.arange(cell_offsets[-1]) - cell_offsets[row]
    weight = np.append(0, weights)[offsets[order][row] + depth] * (depth > 0)
    depth_order = np.argsort(depth, kind="stable")
    is_node_start = (depth > lcp[row])[depth_order]
    node_starts = np.flatnonzero(is_node_start)
    first_cell = depth_order[node_starts]
    node_ids = np.empty_like(depth_order)
    node_ids[depth_order] = np.cumsum(is_node_start) - 1

    def reduce_by_node(ufunc: np.ufunc, cell_values: np.ndarray) -> np.ndarray:
        return ufunc.reduceat(cell_values[depth_order].astype(np.int64), node_starts)

    ends_in_leaf = np.append(lcp[1:], -1) < lengths
    # Every sequence in a node except the first shares that node with its predecessor.
    cumulative_savings = arrays.lengths_to_offsets(weight * (depth <= lcp[row]))
    node_stats = {
        "name": reduce_by_node(np.minimum, sequence_names[order][row]),
        "depth": depth[first_cell],
        "weight": weight[first_cell],
        "members": np.diff(node_starts, append=len(row)),
        "children": reduce_by_node(
            np.add, (lcp[row] <= depth) & (depth < lengths[row])
        ),
        "leaves": reduce_by_node(np.add, ends_in_leaf[row]),
        "saved": reduce_by_node(
            np.add, cumulative_savings[cell_offsets[row + 1]] - cumulative_savings[:-1]
        ),
    }
    terminal_nodes = np.empty_like(order)
    terminal_nodes[order] = node_ids[cell_offsets[1:] - 1]
    boundary_paths = {
        order[0]: node_ids[: cell_offsets[1]],
        order[-1]: node_ids[cell_offsets[-2] :],
    }
    return ShardTrie(
        node_stats,
        node_ids[np.maximum(first_cell - 1, 0)],
        terminal_nodes,
        boundary_paths,
    )


def sort_sequences(
    ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lexicographic sort order and the longest common prefix (LCP) array.

    The LCP array gives each sorted sequence's common prefix length with its predecessor, or -1 for
    the first. Sequences are zero-padded into a matrix, one band of depths at a time. Bands double in
    width and include only sequences that reach them, so one long sequence does not pad all others.
    """
    lengths = np.diff(offsets)
    order = np.arange(len(offsets) - 1)
    lcp = np.where(order > 0, 0, -1)
    band_start, band_width = 0, _INITIAL_BAND_WIDTH
    while len(rows := np.flatnonzero(lengths[order] >= band_start)) > 1:
        depths = band_start + np.arange(band_width)
        in_bounds = depths < lengths[order[rows], None]
        # The first column identifies the node reached after the previous bands.
        matrix = np.zeros((len(rows), 1 + band_width), np.int32)
        matrix[:, 0] = np.cumsum(lcp[rows] < band_start)
        matrix[:, 1:][in_bounds] = ids[(offsets[order[rows], None] + depths)[in_bounds]]
        permutation = np.lexsort(matrix.T[::-1])
        order[rows], matrix = order[rows[permutation]], matrix[permutation]
        diverged = np.logical_or.accumulate(matrix[1:] != matrix[:-1], axis=1)
        lcp[rows[1:]] += (~diverged[:, 1:] & in_bounds[permutation[1:]]).sum(axis=1)
        band_start = band_start + band_width
        band_width = 2 * band_width
    return order, lcp
