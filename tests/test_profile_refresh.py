"""Test that an answer in a hot tag, or an account change, refreshes only affected profiles."""

import random
from collections import Counter
from itertools import count
from unittest.mock import patch
from meritline.operators import topics
from meritline.sources import catalog
from tests.support import (
    answer,
    make_df,
    rows,
)

USER_IDS = range(1, 601)


def test_changed_percentile_ranges_match_brute_force(spark):
    rng = random.Random(9)
    before = {
        str(tag): rng.choices(range(1, 9), k=rng.randint(0, 5)) for tag in range(300)
    }
    after = {
        tag: [n for n in [*counts[2:], *rng.choices(range(-3, 9), k=2)] if n > 0]
        for tag, counts in before.items()
    }

    def make_histogram(counts_by_tag, sign=1):
        frequencies = Counter(
            (tag, n) for tag, counts in counts_by_tag.items() for n in counts
        )
        records = [(*key, sign * n) for key, n in frequencies.items()]
        return make_df(spark, catalog.ANSWER_HISTOGRAM.schema, records)

    def percentile_rank(counts, answer_count):
        return sum(n < answer_count for n in counts) / (len(counts) or 1)

    ranges_df = topics.find_changed_percentile_ranges(
        make_histogram(before), make_histogram(after).union(make_histogram(before, -1))
    )
    assert [
        (tag, n)
        for tag, low, high in rows(ranges_df)
        for n in range(low + 1, (high or 10) + 1)
    ] == sorted(
        (tag, n)
        for tag in before
        for n in range(1, 11)
        if percentile_rank(before[tag], n) != percentile_rank(after[tag], n)
    )
