"""Test suffix sorting against a naive sort of the suffixes."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from meritline.llm.suffix_sort import (
    DIFFERENCE_COVER,
    PERIOD,
    ByteText,
    iter_sorted_suffix_blocks,
    build_suffix_array,
)

# A small alphabet and many repeats produce common prefixes far longer than the cover's period.
REPETITIVE_SEQUENCES = st.lists(
    st.tuples(st.lists(st.sampled_from([0, 1, 255]), max_size=6), st.integers(1, 60)),
    max_size=6,
).map(
    lambda runs: bytes(
        symbol for pattern, repeats in runs for symbol in pattern * repeats
    )
)


def test_difference_cover_generates_every_residue():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None, max_examples=150)
@given(REPETITIVE_SEQUENCES, st.integers(1, 3), st.sampled_from([8, 64, 4096]))
def test_blocks_yield_selected_suffixes_in_sorted_order(text, stride, block_size):
    positions = np.arange(0, len(text), stride)
    blocks = iter_sorted_suffix_blocks(
        ByteText(np.frombuffer(text, np.uint8)), positions, block_size
    )
    assert [p for block in blocks for p in block] == sorted(
        positions, key=lambda p: text[p:]
    )


def test_blocks_stay_below_twice_the_target_size():
    data = np.random.default_rng(1).integers(0, 256, 50_000).astype(np.uint8)
    sizes = [
        len(block)
        for block in iter_sorted_suffix_blocks(ByteText(data), np.arange(50_000), 2048)
    ]
    assert sum(sizes) == 50_000 and max(sizes) < 2 * 2048


@settings(deadline=None, max_examples=150)
@given(REPETITIVE_SEQUENCES, st.sampled_from([1, 2**20]))
def test_suffix_array_handles_small_and_large_symbol_values(text, factor):
    suffix_array = build_suffix_array(
        np.frombuffer(text, np.uint8).astype(np.int64) * factor
    )
    assert list(suffix_array) == sorted(range(len(text)), key=lambda p: text[p:])
