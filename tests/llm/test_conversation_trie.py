"""Test the sharded trie against a brute-force prefix dictionary, using synthetic conversations."""

import random
from collections import Counter, defaultdict
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from meritline.llm import arrays
from meritline.llm.conversation_trie import _split_into_shards, build_prefix_trie
from meritline.llm.queries import prefix_trie_report
from meritline.llm.shard_trie import sort_sequences
from tests.llm.corpus import sort_records, with_conflicting_columns, split_words
from tests.support import make_df, rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def reference_trie_report(conversations):
    """Compute the expected report rows from a dict of conversation ID to (role, text) turns."""
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(node[:-1] for node in members if node)
    leaf_counts = Counter()
    saved_words = Counter()
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not child_counts[node]
            saved_words[node[:depth]] += (
                (len(ids) - 1) * len(split_words(node[-1][1])) if node else 0
            )

    def build_row(node, ids):
        ending_ids = ",".join(str(n) for n in ids if len(conversations[n]) == len(node))
        parent = members[node[:-1]][0] if node else None
        metrics = len(ids), child_counts[node], leaf_counts[node], saved_words[node]
        return (
            ids[0],
            len(node),
            parent,
            *metrics,
            sha256(ending_ids.encode()).hexdigest(),
        )

    return sort_records(build_row(*item) for item in members.items())


def tables(spark, conversations):
    turn_rows = [
        (n, i, *turn)
        for n, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    ids_df = make_df(spark, "conv_id bigint", [(n,) for n in conversations])
    return make_df(spark, TURNS_SCHEMA, turn_rows).repartition(3), ids_df


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(6)
    turns = [
        ("user", "hi there"),
        ("bot", "hi there"),
        ("user", ""),
        ("use", "rhi  there\tyou"),
    ]
    long_prefix = rng.choices(turns, k=30)
    turn_lists = [
        *[rng.choices(turns, k=rng.randint(0, 5)) for _ in range(300)],
        *[
            long_prefix[: rng.randint(5, 30)] + rng.choices(turns, k=2)
            for _ in range(80)
        ],
        *[long_prefix[:length] for length in range(31)],
        *[turns[:2]] * 250,
    ]
    return dict(zip(rng.sample(range(-50, 5000), len(turn_lists)), turn_lists))


@given(
    st.lists(
        st.tuples(st.integers(0, 30), st.lists(st.integers(1, 2), max_size=3)),
        min_size=1,
    )
)
def test_sort_sequences_matches_builtin_sort(sequence_specs):
    sequences = [
        [1] * prefix_length + suffix for prefix_length, suffix in sequence_specs
    ]
    ids = np.array([symbol for sequence in sequences for symbol in sequence], np.int64)
    order, lcp_lengths = sort_sequences(
        ids, arrays.lengths_to_offsets(np.array(list(map(len, sequences))))
    )
    expected = sorted(sequences)
    assert [sequences[row] for row in order] == expected
    assert lcp_lengths.tolist() == [
        -1,
        *[len(commonprefix(pair)) for pair in zip(expected, expected[1:])],
    ]


@pytest.mark.parametrize("turns_per_shard", [70, 900])
def test_nodes_match_brute_force_regardless_of_shard_size(
    spark, conversations, turns_per_shard
):
    trie = build_prefix_trie(*tables(spark, conversations), turns_per_shard)
    expected = reference_trie_report(conversations)
    assert rows(trie.nodes.drop("n_words")) == [node[:-1] for node in expected]
    expected_digests = [
        (*node[:2], node[-1]) for node in expected if node[-1] != sha256().hexdigest()
    ]
    assert rows(trie.ending_digests()) == expected_digests
    # The 250 identical conversations are split across shards.
    assert max(len(members) for (members,) in rows(trie.endings, "members")) < 250


def test_duplicate_long_conversations_do_not_skew_shards(spark):
    long_conversation = [("user", f"turn {n}") for n in range(99)]
    conversations = {
        n: long_conversation if n % 3 == 0 else [("user", f"hi {n % 7}")]
        for n in range(300)
    }
    trie = build_prefix_trie(*tables(spark, conversations), turns_per_shard=1000)
    expected = reference_trie_report(conversations)
    assert rows(trie.nodes.drop("n_words")) == [node[:-1] for node in expected]
    assert rows(trie.ending_digests().filter("depth = 99"), "ends_sha256") == [
        node[-1:] for node in expected if node[1] == 99
    ]
    # Each terminal node has one row per shard, and ten of these conversations fill a shard.
    assert (
        max(len(ids) for (ids,) in rows(trie.endings.filter("depth = 99"), "members"))
        == 10
    )


@given(st.lists(st.lists(st.integers(0, 30), max_size=6), max_size=6))
def test_shards_are_bounded_and_preserve_order_for_any_batching(batches):
    list_type = pa.list_(pa.int32())
    record_batches = (
        pa.record_batch({"n_words": pa.array([[1] * n for n in lengths], list_type)})
        for lengths in batches
    )
    shards = [
        list(map(len, shard["n_words"]))
        for shard in _split_into_shards(record_batches, 20)
    ]
    assert sum(shards, []) == sum(batches, [])
    assert all(shard and sum(n + 1 for n in shard[:-1]) < 20 for shard in shards)


def test_report_matches_brute_force(spark, conversations):
    assert rows(
        prefix_trie_report(*tables(spark, conversations))
    ) == reference_trie_report(conversations)


def test_handles_nulls_ties_duplicate_rows_and_long_texts(spark):
    long_text = "word " * 500_000
    records = [
        *[(1, 5, "b", long_text), (1, None, None, None)],
        *[(2, 0, "", ""), (2, 1, "c", "tie"), (2, 1, "b", long_text)],
        *[(3, 0, "a", "twice"), (3, 0, "a", "twice"), (None, 0, "a", "nobody's")],
    ]
    turns = with_conflicting_columns(
        make_df(spark, TURNS_SCHEMA, records), "depth", "path", "n_words", "step"
    )
    prefix = [("", ""), ("b", long_text)]
    expected = reference_trie_report(
        {1: prefix, 2: [*prefix, ("c", "tie")], 3: [("a", "twice")] * 2}
    )
    assert rows(prefix_trie_report(turns)) == expected


def test_handles_skewed_conversation_lengths(spark):
    turns = spark.range(60_000).selectExpr(
        "if(id < 40000, id % 2, id) AS conv_id",
        "id AS turn",
        "'user' AS role",
        "'a b' AS text",
    )
    nodes = build_prefix_trie(turns, turns_per_shard=30_000).nodes
    assert nodes.count() == 20_001
    assert rows(nodes.filter("depth = 0")) == [(0, 0, None, 20_002, 1, 1, 80_000, 0)]


def test_handles_empty_input_and_conversations_without_turns(spark):
    assert rows(prefix_trie_report(make_df(spark, TURNS_SCHEMA, []))) == []
    empty_conversations = {4: [], 10: []}
    assert rows(
        prefix_trie_report(*tables(spark, empty_conversations))
    ) == reference_trie_report(empty_conversations)
