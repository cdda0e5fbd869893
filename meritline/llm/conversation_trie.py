"""Build a prefix trie of conversations to find branch points and savings from prefix sharing.

Each conversation is encoded as a path of 128-bit turn ids, so texts are read once and never
shuffled. Paths are range-partitioned, which avoids skew even when many are identical. Each task
splits its sorted range into shards by turn count and builds one shard's trie at a time. Only nodes
on a shard's first and last path can span shards. These few are merged; all others are final.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, batched, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritline.llm import arrays
from meritline.llm.blocks import Columns, map_partitions
from meritline.llm.shard_trie import build_trie
from meritline.llm.workspace import working_tables
from meritline.operators.relational import lookup, union_all
from meritline.sources.scratch import materialize, materialize_and_measure

_ID_BYTES = 16
_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", *_SUM_COLUMNS, "n_words")
# ``key`` identifies a boundary node, which may span shards; ``parent_key`` references such a parent.
_PARTIAL_NODE_SCHEMA = (
    f"{', '.join(f'{name} long' for name in _NODE_COLUMNS)},"
    " shard long, key binary, parent_key binary, members array<long>"
)
_DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct turn prefix, keyed by ``depth`` and minimum ``conv_id``.

    ``nodes`` holds each node's ``parent_conv_id``, conversation count ``n_convs``, ``n_children``,
    and the ``n_words`` of its last turn. Over the subtree rooted at the node, ``n_leaves`` counts
    the leaves and ``saved_tokens`` the words saved by storing each node only once.

    ``endings`` holds, per node key, the ``members`` (conversation ids) that end at that node, in
    ascending order. Long lists are split across several rows with consecutive id ranges.
    """

    nodes: DataFrame
    endings: DataFrame

    def ending_digests(self) -> DataFrame:
        """Compute ``ends_sha256``, the SHA-256 of each ending's comma-joined ids, incrementally."""
        sorted_chunks = self.endings.repartition(
            "conv_id", "depth"
        ).sortWithinPartitions("conv_id", "depth", F.col("members")[0])
        id_lists = sorted_chunks.selectExpr(
            "conv_id", "depth", "binary(array_join(members, ',')) AS ids"
        )
        return map_partitions(
            id_lists, _hash_id_lists, "conv_id long, depth long, ends_sha256 string"
        )


def build_prefix_trie(
    turns: DataFrame, conv_ids: DataFrame | None = None, turns_per_shard: int = 2**18
) -> PrefixTrie:
    """Build the trie of the conversations in ``(conv_id, turn, role, text)``, rooted at depth 0.

    Turns are equal if their role and text match, and words are delimited by ASCII whitespace.
    ``conv_ids`` may list additional conversations, which are empty unless they appear in ``turns``.
    A task holds at most ``turns_per_shard`` turns plus one conversation in memory at a time; this
    setting does not affect the result.

    A null role or text is treated as empty, texts may be any length, and rows with a null
    ``conv_id`` are dropped. A null ``turn`` sorts first, ties are broken by role and then by a hash
    of the text, and duplicate rows count as separate turns. Each conversation must fit in memory,
    at tens of bytes per turn. Other columns are ignored. With no conversations, the trie has no
    nodes, not even a root.
    """
    with working_tables(turns.sparkSession) as materialize_temp:
        paths, metrics = materialize_and_measure(
            _build_paths(turns, conv_ids),
            materialize_temp,
            cells="coalesce(sum(size(n_words) + 1), 0)",
        )
        sorted_paths = (
            paths.repartitionByRange(
                metrics["cells"] // turns_per_shard + 1, "path", "conv_id"
            )
            .sortWithinPartitions("path", "conv_id")
            .withColumn("serial", F.monotonically_increasing_id())
        )
        partial_nodes = materialize(
            map_partitions(
                sorted_paths,
                partial(_build_partial_nodes, turns_per_shard),
                _PARTIAL_NODE_SCHEMA,
            )
        )
    complete_nodes = partial_nodes.filter("key IS NULL")
    boundary_nodes = partial_nodes.filter("key IS NOT NULL")
    merged_nodes = materialize(_merge_partial_nodes(boundary_nodes))

    parents = merged_nodes.selectExpr("key AS parent_key", "conv_id AS parent_conv_id")
    nodes = union_all([complete_nodes, merged_nodes])
    boundary_children = lookup(nodes.drop("parent_conv_id"), parents, ["parent_key"])
    remapped_nodes = lookup(
        boundary_nodes.drop("conv_id"), merged_nodes.select("key", "conv_id"), ["key"]
    )
    endings = union_all([complete_nodes, remapped_nodes]).filter("size(members) > 0")
    return PrefixTrie(
        union_all([nodes.filter("parent_key IS NULL"), boundary_children]).select(
            *_NODE_COLUMNS
        ),
        endings.select("conv_id", "depth", "members"),
    )


def _build_paths(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Return each conversation's concatenated turn ids as ``path``, with per-turn ``n_words``."""
    normalized_turns = turns.selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        *[f"coalesce(string({name}), '') AS {name}" for name in ("role", "text")],
    )
    turn_id = (
        f"left(sha2(concat(length(role), ':', role, text), 256), {2 * _ID_BYTES}) AS id"
    )
    n_words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).alias("n_words")
    step = F.struct("turn", "role", F.expr(turn_id), n_words)
    steps = normalized_turns.select("conv_id", step.alias("step"))
    if conv_ids is not None:
        steps = union_all([steps, conv_ids.selectExpr("bigint(conv_id) AS conv_id")])
    return (
        steps.filter("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(F.expr("sort_array(collect_list(step)) AS steps"))
        .selectExpr(
            "conv_id", "unhex(array_join(steps.id, '')) AS path", "steps.n_words"
        )
    )


def _build_partial_nodes(
    turns_per_shard: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    return map(_build_shard_nodes, _split_into_shards(batches, turns_per_shard))


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], turns_per_shard: int
) -> Iterator[pa.RecordBatch]:
    """Split a partition of paths into shards by turn count, counting the root as one turn.

    Spark balances range partitions by row count, so a partition of long paths is far larger.
    """

    def iter_shard_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        turns_seen = 0
        for batch in batches:
            lengths = pc.list_value_length(batch["n_words"]).to_numpy()
            offsets = turns_seen + arrays.lengths_to_offsets(lengths + 1)
            shard_ids = offsets[:-1] // turns_per_shard
            turns_seen = offsets[-1]
            for start, end in pairwise(arrays.run_offsets(shard_ids)):
                yield shard_ids[start], batch.slice(start, end - start)

    for _, slices in groupby(iter_shard_slices(), key=lambda item: item[0]):
        yield pa.concat_batches([paths for _, paths in slices])


def _build_shard_nodes(shard: pa.RecordBatch) -> Columns:
    conv_ids = shard["conv_id"].to_numpy()
    data, offsets = arrays.to_byte_buffer(shard["path"])
    turn_ids = data.reshape(-1, _ID_BYTES)
    offsets = offsets // _ID_BYTES
    # Ranks preserve the bytewise sort order that was used to split the shards.
    _, ranks = np.unique(data.view(f"S{_ID_BYTES}"), return_inverse=True)
    trie = build_trie(
        ranks + 1, shard["n_words"].flatten().to_numpy(), offsets, conv_ids
    )

    node_stats = trie.figures
    keys = np.full(len(trie.parent), None)
    for row, nodes in trie.flanks.items():
        path = turn_ids[offsets[row] : offsets[row + 1]]
        keys[nodes] = np.fromiter(accumulate(path, _child_key, initial=b""), object)
    parent_indices = pa.array(trie.parent, mask=node_stats["depth"] == 0)
    member_order = np.lexsort((conv_ids, trie.end))
    member_offsets = np.searchsorted(trie.end[member_order], np.arange(len(keys) + 1))
    keys = pa.array(keys, pa.binary())
    return {
        "conv_id": node_stats["name"],
        "depth": node_stats["depth"],
        "parent_conv_id": pa.array(node_stats["name"]).take(parent_indices),
        "n_convs": node_stats["members"],
        "n_children": node_stats["children"],
        "n_leaves": node_stats["leaves"],
        "saved_tokens": node_stats["saved"],
        "n_words": node_stats["weight"],
        "shard": np.full(len(keys), shard["serial"][0].as_py()),
        "key": keys,
        "parent_key": keys.take(parent_indices),
        "members": arrays.to_list_array(conv_ids[member_order], member_offsets),
    }


def _child_key(parent_key: bytes, turn_id: np.ndarray) -> bytes:
    return hashlib.sha256(parent_key + turn_id.tobytes()).digest()[:_ID_BYTES]


def _merge_partial_nodes(boundary_nodes: DataFrame) -> DataFrame:
    """Merge each node's partial aggregates, correcting for double counting at shard boundaries.

    The nodes a shard shares with the previous shard form a path from the root. Each of them saves
    its words one more time and must not be counted again as a child of its parent. If the path
    ended in a leaf in the previous shard, that leaf must not be counted separately either.
    """
    prev_children_expr = (
        "lag(n_children) OVER (PARTITION BY key ORDER BY shard) AS children_before"
    )
    bottom_up_window = "OVER (PARTITION BY shard, taken_over ORDER BY depth DESC)"
    corrections = {
        "n_children": f"-int(row_number() {bottom_up_window} > 1)",
        "n_leaves": f"-int(any(children_before = 0) {bottom_up_window})",
        "saved_tokens": f"sum(n_words) {bottom_up_window}",
    }
    corrected_df = (
        boundary_nodes.selectExpr("*", prev_children_expr)
        .selectExpr("*", "children_before IS NOT NULL AS taken_over")
        .withColumns(
            {
                c: F.expr(f"{c} + if(taken_over, {delta}, 0)")
                for c, delta in corrections.items()
            }
        )
    )
    return corrected_df.groupBy("key", "parent_key", "depth", "n_words").agg(
        F.min("conv_id").alias("conv_id"),
        *[F.sum(name).alias(name) for name in _SUM_COLUMNS],
    )


def _hash_id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def iter_digests() -> Iterator[tuple[int, int, str]]:
        chunks = (
            chunk for batch in batches for chunk in zip(*batch.to_pydict().values())
        )
        for node_key, node_chunks in groupby(chunks, key=lambda chunk: chunk[:2]):
            digest = hashlib.sha256(next(node_chunks)[2])
            for *_, ids in node_chunks:
                digest.update(b"," + ids)
            yield *node_key, digest.hexdigest()

    for rows in batched(iter_digests(), _DIGESTS_PER_BATCH):
        yield dict(zip(("conv_id", "depth", "ends_sha256"), map(list, zip(*rows))))
