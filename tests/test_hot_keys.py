"""Test operator correctness and parallelism under skew, with a third of the rows on one key."""

import random

import pytest

from meritline.operators import identity, ranking
from meritline.operators.relational import (
    get_latest_records,
    lookup,
    hint_sort_merge_join,
    salted_lookup,
)
from tests.support import get_final_plan, make_df, rows, settings

# Lower the thresholds so that a few megabytes of data trigger skew handling.
SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
}
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def counts():
    rng = random.Random(3)
    tags = ["hot"] * 3 + ["a", "B", "b", "é", "ｚ", "𝔷"]
    user_ids = rng.sample(range(-(2**61), 2**61), 3000)
    return [
        (rng.choice(tags), user_id, rng.choice([1, 1, 1, 2, 9])) for user_id in user_ids
    ]


def reference_ranking(counts):
    ranked = []
    for tag in {tag for tag, _, _ in counts}:
        ordered = sorted(
            (row for row in counts if row[0] == tag), key=lambda r: (-r[2], r[1])
        )
        ranked += [(*row, pos) for pos, row in enumerate(ordered, 1)]
    return sorted(ranked)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_enables_aqe_skew_join_where_plain_join_does_not(spark, how):
    facts_df = spark.range(0, 150_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "xxhash64(id) AS v"
    )
    dim_df = get_latest_records(
        spark.range(100_000).selectExpr("id % 70000 AS k", "id AS version"), ["k"]
    )
    with settings(spark, SKEW_SETTINGS):
        skew_join_df, plain_join_df = (
            joined_df.groupBy("k").max("v").selectExpr("count(*)", "min(`max(v)`)")
            for joined_df in (
                lookup(facts_df, dim_df, ["k"], how).selectExpr(
                    "k", "xxhash64(*) AS v"
                ),
                facts_df.join(dim_df, "k", how).selectExpr("k", "xxhash64(*) AS v"),
            )
        )
        assert "skew=true" in get_final_plan(skew_join_df)
        assert "skew=true" not in get_final_plan(plain_join_df)
        assert skew_join_df.collect() == plain_join_df.collect()


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_salted_lookup_distributes_identical_rows_and_matches_plain_join(
    spark, hot_key
):
    facts_df = spark.range(0, 60_000, 1, 16).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS k"
    )
    dim_df = spark.range(40_000).selectExpr("id AS k", "id * 2 AS v")
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        joined_df = salted_lookup(facts_df, hint_sort_merge_join(dim_df), ["k"], "left")
        assert rows(joined_df) == rows(facts_df.join(dim_df, "k", "left"))
        partition_sizes_df = (
            joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        assert max(rows(partition_sizes_df, "count")) < (60_000 / 8,)


def test_number_rows_is_exact_when_groups_span_partitions(spark, counts):
    counts_df = make_df(
        spark, "tag string, user_id bigint, cnt bigint", counts
    ).repartition(5)
    with settings(spark, NO_COALESCE_SETTINGS):
        numbered_df = ranking.number_rows(counts_df, ["tag"], ["cnt DESC", "user_id"])
        assert rows(numbered_df) == reference_ranking(counts)


@pytest.mark.parametrize("k", [3, 1001])
def test_top_k_avoids_shuffling_entire_group_to_one_partition(spark, counts, k):
    counts_df = make_df(
        spark, "tag string, user_id bigint, cnt bigint", counts
    ).repartition(5)
    top_k_df = ranking.top_k(counts_df, ["tag"], ["cnt DESC", "user_id"], k)
    assert rows(top_k_df) == [row for row in reference_ranking(counts) if row[-1] <= k]
    plan = get_final_plan(top_k_df)
    assert f"row_number(), {k}, Partial" in plan or "Window" not in plan


def test_count_below_matches_brute_force(spark, counts):
    population_df = make_df(
        spark, "tag string, cnt bigint, n int", [(t, c, 1) for t, _, c in counts]
    )
    probes = [
        (tag, value) for tag in ("hot", "é", "unknown") for value in (0, 1, 2, 2, 5, 10)
    ]
    result_df = ranking.count_below(
        make_df(spark, "tag string, cnt bigint", probes), population_df, ["tag"], "cnt"
    )
    counts_by_tag = {
        tag: [cnt for t, _, cnt in counts if t == tag] for tag, _ in probes
    }
    expected = [
        (t, v, sum(cnt < v for cnt in counts_by_tag[t]), len(counts_by_tag[t]))
        for t, v in probes
    ]
    assert rows(result_df) == sorted(expected)


def test_contributor_ranking_handles_ties_and_extreme_scores(spark):
    scores = [0] * 50 + [
        -(2**63),
        -3,
        -1,
        1,
        2**62,
        2**62 + 1,
        2**63 - 1,
        *range(990, 1100, 3),
    ]
    scores_df = make_df(
        spark,
        "account_id string, score bigint",
        [(f"a{i}", s) for i, s in enumerate(scores)],
    )
    expected = [
        (
            s,
            1 + sum(o > s for o in scores),
            sum(o < s for o in scores) / len(scores) * 100,
        )
        for s in sorted(scores)
    ]
    assert (
        rows(identity.rank_contributors(scores_df), "score", "pos", "percentile")
        == expected
    )
