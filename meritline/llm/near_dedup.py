"""Near-duplicate detection with a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree sorts the documents by a *label* of several MinHash digits, so similar documents share a
long prefix and sort next to each other. A *bucket* is the set of documents with a common prefix.
Buckets start at a depth where a similar pair almost certainly collides in at least one tree. A
*hot* bucket, one larger than ``region_size``, is split on further digits until its parts are small.

- In a bucket that is not hot, all pairs are compared.
- In a hot bucket, each document is compared with its longest-common-prefix neighbour and with the
  bucket's most representative member. An exact prefix-filter join then finds any remaining edges
  between the resulting components, so hot buckets lose no recall. A bucket that those comparisons
  fully connect skips the self-join. If all members are just below the threshold, the join's filters
  take time quadratic in the number of members with few unique shingles. That work is split into
  tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meritline.graph.components import connected_components
from meritline.llm import arrays
from meritline.llm.blocks import Columns, annotate, map_partitions
from meritline.llm.key_filter import bloom_might_contain
from meritline.llm.prefix_filter import JaccardThreshold, Postings
from meritline.llm.words import shingle_sets
from meritline.llm.workspace import working_tables
from meritline.operators.relational import lookup, hint_sort_merge_join
from meritline.session import limit_arrow_batch_bytes
from meritline.sources.scratch import Materialize, materialize

_DIGIT_DTYPE = np.dtype(np.uint16)
# A 512-bit parity bitmap of a set's shingles, which gives a lower bound on how much two sets differ.
_BITMAP_COLUMNS = [f"bitmap_{word_idx}" for word_idx in range(8)]


@dataclass(frozen=True)
class LshForest:
    """LSH forest parameters.

    A pair with similarity s shares no bucket with probability ``(1 - s ** min_depth) ** trees``.
    With the defaults, this false negative rate is 4e-7 at s = 0.85 and 3e-5 at s = 0.8.
    """

    trees: int = 20
    min_depth: int = 4
    max_depth: int = 8
    region_size: int = 8


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in
    its connected component) and ``kept`` (whether the row has that id). Every match is verified on
    the full sets of 64-bit shingle hashes. Identical sets are deduplicated first, in any number.

    A text with fewer than ``shingle_words`` words is a single shingle. A null text or a text without
    words matches nothing. A row with a null id also matches nothing; it is kept and has a null
    component. Rows with the same id are treated as one document that can match on any of its texts.
    Other columns are ignored. Long texts are not truncated, and empty input returns no rows.
    """
    jaccard = JaccardThreshold(threshold)
    docs = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    with limit_arrow_batch_bytes(docs.sparkSession), working_tables(
        docs.sparkSession
    ) as checkpoint:
        signatures = checkpoint(
            annotate(
                docs,
                partial(_compute_signatures, forest, shingle_words),
                "size long, digest long, check long, signature binary",
                ["doc_id"],
            )
        )
        dedup_keys = ["size", "digest", "check"]
        valid_docs = signatures.filter("size > 0 AND doc_id IS NOT NULL")
        nodes = checkpoint(
            valid_docs.groupBy(*dedup_keys, "signature").agg(
                F.min("doc_id").alias("node")
            )
        )
        members = checkpoint(_assign_lsh_buckets(nodes, forest))
        pairs = checkpoint(_generate_forest_pairs(members, forest, jaccard))

        candidate_ids = pairs.selectExpr("explode(array(a, b)) AS doc_id")
        candidate_ids = checkpoint(
            candidate_ids.union(members.filter("in_crowd").select("node")).distinct()
        )
        prefiltered_docs = docs.filter(bloom_might_contain(candidate_ids, "doc_id"))
        sets = checkpoint(
            annotate(
                lookup(
                    prefiltered_docs,
                    hint_sort_merge_join(candidate_ids),
                    ["doc_id"],
                    "left_semi",
                ),
                partial(_compute_shingles, shingle_words),
                ", ".join(
                    [
                        "shingles array<long>",
                        *[f"{name} long" for name in _BITMAP_COLUMNS],
                    ]
                ),
                ["doc_id"],
            ).withColumnRenamed("doc_id", "node")
        )
        verified_edges = checkpoint(_verify_pairs(pairs, sets, jaccard))
        components = connected_components(verified_edges, checkpoint)
        cross_edges = _find_cross_group_edges(
            members, sets, components, jaccard, checkpoint
        )

        exact_duplicates = lookup(
            valid_docs, nodes.drop("signature"), dedup_keys
        ).filter("doc_id != node")
        edges = (
            components.union(cross_edges)
            .union(exact_duplicates.select("doc_id", "node"))
            .toDF("a", "b")
        )
        components = connected_components(edges, checkpoint).withColumnRenamed(
            "node", "doc_id"
        )
        component_id = F.coalesce("component", "doc_id")
        return materialize(
            lookup(signatures, components, ["doc_id"], "left").select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return the input rows, unchanged, whose id ``find_near_duplicates`` marks as ``kept``.

    A Bloom filter limits the anti-join to rows that may be dropped. Other rows are never shuffled.
    """
    components = find_near_duplicates(docs, threshold)
    drop_ids = materialize(components.filter("NOT kept").select("doc_id"))
    maybe_duplicate = bloom_might_contain(drop_ids, "bigint(doc_id)")
    false_positives = docs.filter(maybe_duplicate).join(
        drop_ids, docs["doc_id"] == drop_ids["doc_id"], "left_anti"
    )
    return docs.filter(~maybe_duplicate).union(false_positives)


def _compute_signatures(
    forest: LshForest, shingle_words: int, texts: pa.Array
) -> Columns:
    shingles, offsets = shingle_sets(texts, shingle_words)
    low = shingles.astype(np.uint32)
    high = (shingles >> 32).astype(np.uint32)
    n_digits = forest.trees * forest.max_depth
    multipliers = arrays.mix64(np.arange(n_digits)).astype(np.uint32) | 1
    non_empty = np.flatnonzero(np.diff(offsets))
    min_hashes = np.zeros((len(texts), n_digits), np.uint32)
    permuted = np.empty_like(low)
    for digit, multiplier in enumerate(multipliers):
        np.multiply(low, multiplier, out=permuted)
        permuted += high
        min_hashes[non_empty, digit] = np.minimum.reduceat(permuted, offsets[non_empty])
    digits = arrays.mix64(min_hashes).astype(_DIGIT_DTYPE).view(np.uint8)
    return {
        "size": np.diff(offsets),
        "digest": arrays.segment_reduce(np.add, shingles, offsets).view(np.int64),
        "check": arrays.segment_reduce(np.add, arrays.mix64(shingles), offsets).view(
            np.int64
        ),
        "signature": arrays.to_binary_array(
            digits.ravel(), np.arange(len(texts) + 1) * digits.shape[1]
        ),
    }


def _compute_shingles(shingle_words: int, texts: pa.Array) -> Columns:
    shingles, offsets = shingle_sets(texts, shingle_words)
    bitmap = np.zeros((len(_BITMAP_COLUMNS), len(texts)), np.uint64)
    word_idx = (shingles >> 6) % len(_BITMAP_COLUMNS)
    bit_mask = np.uint64(1) << (shingles & 63)
    np.bitwise_xor.at(bitmap, (word_idx, arrays.owners(offsets)), bit_mask)
    sets = arrays.to_list_array(shingles.view(np.int64), offsets)
    return dict(zip(_BITMAP_COLUMNS, bitmap.view(np.int64)), shingles=sets)


def _assign_lsh_buckets(nodes: DataFrame, forest: LshForest) -> DataFrame:
    """Return a row per node and tree where the node's top-level bucket (``root``) has other members.

    ``in_crowd`` flags nodes in at least one hot bucket. ``typicality`` is the total size of a node's
    root buckets. It is highest for the original text that the rest of a hot bucket derives from,
    because each edit moves a copy out of some of those buckets.
    """
    label_bytes = forest.max_depth * _DIGIT_DTYPE.itemsize
    bucketed = (
        nodes.selectExpr("*", f"explode(sequence(0, {forest.trees - 1})) AS tree")
        .withColumn(
            "label",
            F.expr(f"substr(signature, tree * {label_bytes} + 1, {label_bytes})"),
        )
        .select(
            "node", "size", "tree", "label", _bucket_key(forest.min_depth).alias("root")
        )
    )
    bucket_sizes = bucketed.groupBy("root").agg(F.count("*").alias("population"))
    node_window = Window.partitionBy("node")
    return lookup(
        bucketed, bucket_sizes.filter("population > 1"), ["root"]
    ).withColumns(
        {
            "in_crowd": F.max("population").over(node_window) > forest.region_size,
            "typicality": F.sum("population").over(node_window),
        }
    )


def _bucket_key(depth: int | str):
    return F.expr(
        f"xxhash64(tree, substr(label, 1, {depth} * {_DIGIT_DTYPE.itemsize}))"
    )


def _generate_forest_pairs(
    members: DataFrame, forest: LshForest, jaccard: JaccardThreshold
) -> DataFrame:
    is_hot = F.col("population") > forest.region_size
    neighbour = F.struct("node", "size", "in_crowd")
    bucket_window = Window.partitionBy("root").orderBy("label", "node")
    preceding_window = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    small_bucket_pairs = (
        members.filter(~is_hot)
        .withColumn("others", F.collect_list(neighbour).over(preceding_window))
        .select("node", "size", "in_crowd", F.explode("others").alias("other"))
        .filter("NOT (in_crowd AND other.in_crowd)")
        .filter(jaccard.sizes_allow("size", "other.size"))
        .selectExpr("node", "other.node AS other")
    )
    pairs = small_bucket_pairs.union(
        _generate_hot_bucket_pairs(members.filter(is_hot), forest)
    ).filter("node != other")
    return pairs.selectExpr(
        "least(node, other) AS a", "greatest(node, other) AS b"
    ).distinct()


def _generate_hot_bucket_pairs(members: DataFrame, forest: LshForest) -> DataFrame:
    """Pair each node with the most representative node in its root buckets and its nearest neighbour."""
    depths_expr = f"sequence({forest.min_depth}, {forest.max_depth})"
    exploded = members.selectExpr("*", f"explode({depths_expr}) AS depth")
    exploded = exploded.withColumn("region", _bucket_key("depth"))
    bucket_stats = exploded.groupBy("region").agg(
        F.expr("count(*) AS n"), F.expr("max(struct(typicality, node)) AS typical")
    )
    # Use the shallowest bucket that is small enough, or else the deepest, which is salted to split it.
    leaf_buckets = (
        lookup(exploded, bucket_stats, ["region"])
        .groupBy("node", "tree", "label")
        .agg(
            F.expr(
                f"min(struct(depth, region, n))"
                f" FILTER (WHERE n <= {forest.region_size} OR depth = {forest.max_depth}) AS own"
            ),
            F.max("typical").alias("typical"),
        )
    )
    salt = F.expr(f"pmod(xxhash64(node), ceil(own.n / {forest.region_size}))")
    bucket_window = Window.partitionBy("own.region", salt).orderBy("label", "node")
    digit_bytes = _DIGIT_DTYPE.itemsize
    common_prefix_expr = (
        f"size(filter({depths_expr},"
        f" d -> substr(label, 1, d * {digit_bytes}) = substr(before.label, 1, d * {digit_bytes})))"
    )
    return (
        leaf_buckets.withColumn(
            "before", F.lag(F.struct("node", "label")).over(bucket_window)
        )
        .groupBy("node")
        .agg(
            F.expr("max(typical).node AS typical"),
            F.expr(
                f"max(struct({common_prefix_expr} AS digits, before.node)).node AS closest"
            ),
        )
        .selectExpr("node", "explode(array(typical, closest)) AS other")
    )


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, jaccard: JaccardThreshold
) -> DataFrame:
    for side in "a", "b":
        pairs = lookup(
            pairs, sets.selectExpr(f"node AS {side}", f"shingles AS {side}_set"), [side]
        )
    overlaps = map_partitions(
        pairs, _compute_overlaps, "a long, b long, common long, x long, y long"
    )
    return overlaps.filter(jaccard.reached_by("common", "x", "y")).select("a", "b")


def _compute_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        set_pairs = zip(batch["a_set"].to_numpy(False), batch["b_set"].to_numpy(False))
        yield {
            "a": batch["a"],
            "b": batch["b"],
            "common": [
                len(np.intersect1d(x, y, assume_unique=True)) for x, y in set_pairs
            ],
            "x": batch["a_set"].value_lengths(),
            "y": batch["b_set"].value_lengths(),
        }


def _find_cross_group_edges(
    members: DataFrame,
    sets: DataFrame,
    components: DataFrame,
    jaccard: JaccardThreshold,
    checkpoint: Materialize,
) -> DataFrame:
    """Find all edges between hot-bucket nodes that share a root but are in different components."""
    hot_members = lookup(
        members.filter("in_crowd").select("node", "root"), components, ["node"], "left"
    )
    hot_members = hot_members.withColumn("component", F.coalesce("component", "node"))
    bucket_flags = hot_members.groupBy("root").agg(
        F.expr("min(component) < max(component) AS mixed")
    )
    unresolved_nodes = lookup(
        hot_members, bucket_flags.filter("mixed"), ["root"]
    ).select("node", "component")
    unresolved_nodes = checkpoint(unresolved_nodes.distinct())
    if unresolved_nodes.isEmpty():
        return unresolved_nodes

    # Hash the bitmap to distinguish multiple texts with the same id.
    unresolved_sets = lookup(sets, unresolved_nodes, ["node"]).withColumn(
        "variant", F.hash(*_BITMAP_COLUMNS)
    )
    unresolved_sets = unresolved_sets.withColumnRenamed("node", "set_id")
    tokens = unresolved_sets.selectExpr(
        "set_id",
        "variant",
        "component",
        "size(shingles) AS size",
        "explode(shingles) AS token",
    )
    # For each shingle, the component with the most occurrences is marked ``settled``. It needs no
    # self-join, so it is only probed by the other components.
    shared_tokens = (
        tokens.groupBy("token", "component")
        .count()
        .groupBy("token")
        .agg(
            F.expr("sum(count) AS frequency"),
            F.expr("max_by(component, count) AS main_component"),
        )
        .filter("frequency > 1")
    )
    # Shingles that occur once cannot match and only shift the positions of the others.
    set_window = Window.partitionBy("set_id", "variant")
    frequency_desc_window = set_window.orderBy(F.desc("frequency"), F.desc("token"))
    prefixes = (
        lookup(tokens, shared_tokens, ["token"])
        .withColumn(
            "position", F.col("size") - F.dense_rank().over(frequency_desc_window)
        )
        .withColumn("shareable", F.least("size", F.count("*").over(set_window)))
        .filter(f"position < {jaccard.prefix_length('size')}")
        .withColumn("settled", F.expr("component = main_component"))
    )
    bitmaps = unresolved_sets.select("set_id", "variant", *_BITMAP_COLUMNS).distinct()
    entries = checkpoint(lookup(prefixes, bitmaps, ["set_id", "variant"]))
    bitmap_filter = jaccard.bitmaps_allow(
        *[f"x.{name} ^ y.{name}" for name in _BITMAP_COLUMNS]
    )
    # Frequent shingles in a hot bucket co-occur, so a pair of them is no more selective than one.
    single_token_entries = entries.withColumn(
        "partners", F.lit(None).cast("array<long>")
    )
    postings = Postings.of(single_token_entries, jaccard).tiled(checkpoint)
    candidates = postings.candidate_pairs(
        f"x.component != y.component AND {bitmap_filter}"
    )
    return _verify_pairs(candidates, sets, jaccard)
