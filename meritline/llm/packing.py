"""Best-fit packing of documents into training sequences, keeping related documents separate.

Documents are split only if they exceed the sequence length (Ding et al., "Fewer Truncations Improve
Language Modeling", 2024). The pieces are hash-partitioned into pools of bounded size, so a hot
source or a large duplicate cluster is spread evenly, and each pool is packed independently.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritline.llm import arrays, packets
from meritline.llm.blocks import Columns, annotate
from meritline.llm.near_dedup import find_near_duplicates
from meritline.llm.tokenizing import ENCODE_BLOCK_BYTES, Encoder
from meritline.llm.words import shingle_hashes
from meritline.operators.relational import lookup
from meritline.session import limit_arrow_batch_bytes
from meritline.sources.scratch import materialize_and_measure


def compute_packing_metadata(
    docs: DataFrame, encoder: Encoder, shingle_words: int = 5
) -> DataFrame:
    """Compute the input columns for ``pack_documents`` from documents with ``text`` and ``source``.

    ``n_tokens`` includes an end token, so it is 1 for a null or empty text. ``cluster_id`` is the
    minimum shingle hash, or null for a text without words. Exact duplicates always share it, and
    near-duplicates share it with probability equal to their similarity. This is sufficient once
    near-duplicates have been removed; otherwise use ``compute_near_dedup_packing_metadata``.
    """
    encoder_bc = docs.sparkSession.sparkContext.broadcast(encoder)

    def compute_metadata(texts: pa.Array) -> Columns:
        shingles, offsets = shingle_hashes(texts, shingle_words)
        min_hashes = arrays.segment_reduce(np.minimum, shingles, offsets).view(np.int64)
        return {
            "n_tokens": encoder_bc.value.count(texts) + 1,
            "cluster_id": pa.array(min_hashes, mask=np.diff(offsets) == 0),
        }

    metadata_schema = "n_tokens long, cluster_id long"
    return annotate(
        docs,
        compute_metadata,
        metadata_schema,
        ["doc_id", "source"],
        ENCODE_BLOCK_BYTES,
    )


def compute_near_dedup_packing_metadata(
    docs: DataFrame, encoder: Encoder, threshold: float = 0.8
) -> DataFrame:
    """Like ``compute_packing_metadata``, but use ``find_near_duplicates`` components as clusters.

    A row with a null id uses its text hash as a surrogate key, so it is also packed separately from
    its duplicates. Other columns are ignored, and empty input returns no rows.
    """
    encoder_bc = docs.sparkSession.sparkContext.broadcast(encoder)

    def count_tokens(texts: pa.Array) -> Columns:
        return {"n_tokens": encoder_bc.value.count(texts) + 1}

    # Coalesce the text because xxhash64(NULL) returns the seed, a small value that could be a real id.
    node_expr = "coalesce(bigint(doc_id), xxhash64(coalesce(text, ''))) AS node"
    docs = docs.selectExpr("doc_id", "source", "text", node_expr)
    clusters = (
        find_near_duplicates(docs.selectExpr("node AS doc_id", "text"), threshold)
        .filter("n_shingles > 0")
        .selectExpr("doc_id AS node", "component_id AS cluster_id")
        .distinct()
    )
    token_counts = annotate(
        docs,
        count_tokens,
        "n_tokens long",
        ["doc_id", "source", "node"],
        ENCODE_BLOCK_BYTES,
    )
    return lookup(token_counts, clusters, ["node"], "left").drop("node")


def pack_documents(
    docs: DataFrame, capacity: int = 2048, pool_size: int = 4096
) -> DataFrame:
    """Pack documents ``(doc_id, n_tokens, source, cluster_id)`` into bins of ``capacity`` tokens.

    No bin contains two pieces from the same source or the same duplicate cluster. Returns one row
    per piece with ``doc_id``, ``doc_offset``, ``n_tokens``, ``bin_id``, ``bin_offset``, ``source``
    and ``cluster_id``. Every token is placed exactly once.

    A null source or cluster never conflicts. A document with a null or non-positive length yields
    one empty piece with a null bin. Duplicate rows and null ids are packed normally. Ties are
    broken by row values, so the result does not depend on partitioning. Other columns are ignored,
    and empty input returns no rows.

    A task holds one pool of about ``pool_size`` pieces. Larger pools pack slightly more efficiently.
    There are at least as many bins as pieces in the largest source, so source skew lowers utilization.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    doc_lengths = docs.selectExpr(
        "doc_id", "source", "cluster_id", "greatest(bigint(n_tokens), 0L) AS length"
    )
    # This job evaluates ``docs`` and sends its texts to the tokenizer, so the batch limit applies here.
    with limit_arrow_batch_bytes(docs.sparkSession):
        # Count and number duplicate rows so that they are also spread across pools.
        distinct_docs, metrics = materialize_and_measure(
            doc_lengths.groupBy(*doc_lengths.columns).agg(F.expr("count(*) AS copies")),
            pieces=f"sum(copies * greatest(ceil(length / {capacity}), 1))",
        )
    n_pools = (metrics["pieces"] or 0) // pool_size + 1
    offsets_expr = f"sequence(0L, greatest(length - 1, 0L), {capacity}L)"
    pieces = (
        distinct_docs.selectExpr("*", "explode(sequence(1L, copies)) AS copy")
        .selectExpr("*", f"explode({offsets_expr}) AS doc_offset")
        .selectExpr(
            f"pmod(xxhash64(doc_id, source, cluster_id, length, copy, doc_offset), {n_pools}) AS to",
            "doc_id",
            "doc_offset",
            f"least(length - doc_offset, {capacity}) AS n_tokens",
            "source",
            "cluster_id",
        )
    )
    dtypes = dict(pieces.dtypes)
    schema = (
        f"doc_id {dtypes['doc_id']}, doc_offset long, n_tokens long, bin_id long, bin_offset long,"
        f" source {dtypes['source']}, cluster_id {dtypes['cluster_id']}"
    )
    return packets.receive(pieces, partial(_pack_pool, capacity, n_pools), schema)


def pack_best_fit(
    lengths: Sequence[int],
    sources: Sequence[int],
    clusters: Sequence[int],
    capacity: int,
) -> list[tuple[int, int]]:
    """Assign each item, in order, to the tightest compatible bin and return its bin id and offset.

    Sources and clusters are bitmasks. Open bins are sorted by remaining capacity, and each tracks
    bitmasks of the sources and clusters it contains. The search starts at the first bin with enough
    space and scans forward until neither bitmask overlaps the item's.
    """
    open_bins: list[tuple[int, int, int, int]] = []
    placements, n_bins = [], 0
    for length, source, cluster in zip(lengths, sources, clusters):
        for i in range(bisect_left(open_bins, (length,)), len(open_bins)):
            remaining, bin_id, bin_sources, bin_clusters = open_bins[i]
            if not (bin_sources & source or bin_clusters & cluster):
                del open_bins[i]
                break
        else:
            remaining = capacity
            bin_id = n_bins
            bin_sources = 0
            bin_clusters = 0
            n_bins += 1
        placements.append((bin_id, capacity - remaining))
        if remaining > length:
            updated_bin = (
                remaining - length,
                bin_id,
                bin_sources | source,
                bin_clusters | cluster,
            )
            insort(open_bins, updated_bin)
    return placements


def _pack_pool(capacity: int, pools: int, pieces: pa.Table) -> Columns:
    tie_breakers = [
        (name, "ascending") for name in ("doc_id", "doc_offset", "source", "cluster_id")
    ]
    pieces = pieces.sort_by([("n_tokens", "descending"), *tie_breakers])
    columns = {name: pieces[name].combine_chunks() for name in pieces.column_names}
    lengths = [length for length in columns["n_tokens"].to_pylist() if length]
    placements = pack_best_fit(
        lengths,
        _to_bitmasks(columns["source"]),
        _to_bitmasks(columns["cluster_id"]),
        capacity,
    )
    pool_id = columns["to"][0].as_py()
    null_padding = [None] * (len(pieces) - len(placements))
    return columns | {
        "bin_id": [local_bin_id * pools + pool_id for local_bin_id, _ in placements]
        + null_padding,
        "bin_offset": [offset for _, offset in placements] + null_padding,
    }


def _to_bitmasks(values: pa.Array) -> list[int]:
    """Encode each distinct value in the pool as a one-hot bitmask, and null as 0."""
    codes = values.dictionary_encode().indices.to_pylist()
    return [0 if code is None else 1 << code for code in codes]
