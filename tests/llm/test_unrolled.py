"""Test unrolled loops against Python loops on arrays ending before, within and after the blocks."""

import random
from functools import reduce
from operator import xor

import pytest

from meritline.llm.unrolled import transform_first, xor_all
from tests.support import rows


@pytest.fixture(scope="module")
def records():
    rng = random.Random(5)
    return [
        (n, [rng.getrandbits(64) - 2**63 for _ in range(n)])
        for n in [*range(260), 5000]
    ]


def test_xor_all_includes_every_element(spark, records):
    df = spark.createDataFrame(records, "n int, items array<long>")
    result_df = df.selectExpr(
        "n", f"{xor_all('items', 'shiftright({}, 3)'.format)} AS bits"
    )
    assert rows(result_df) == [
        (n, reduce(xor, (x >> 3 for x in items), 0)) for n, items in records
    ]


@pytest.mark.parametrize("more", [-1, 3])
def test_transform_first_maps_only_the_requested_prefix(spark, records, more):
    df = spark.createDataFrame(records, "n int, items array<long>")
    prefix_expr = transform_first("items", f"greatest(n + {more}, 0)", "~{}".format)
    expected = [(n, [~x for x in items[: n + more]]) for n, items in records]
    assert [
        tuple(row) for row in df.selectExpr("n", f"{prefix_expr} AS first").collect()
    ] == expected
