"""Helpers for shuffling billions of small values by batching them into array columns.

With one row per hash, serialization and sort overhead far exceeds the cost of the hash itself. Each
task therefore sends one *packet* per destination: a row with the destination id ``to`` and one array
per field. A *shard* is a fixed subset of the documents that later stages can route responses to.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritline.llm import arrays
from meritline.llm.blocks import ROW_OVERHEAD_BYTES, Columns, arrow_schema, to_batch
from meritline.operators.relational import get_shuffle_partitions
from meritline.sources.shipping import ship_library


def estimate_corpus_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in bytes, including a fixed overhead per row."""
    total_bytes = F.sum(
        F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_OVERHEAD_BYTES
    )
    return docs.agg(total_bytes).first()[0] or 0


def assign_shards(docs: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Add a shard id column ``to`` by hashing each document. Also returns the number of shards."""
    n_shards = max(
        estimate_corpus_bytes(docs) // shard_bytes + 1, get_shuffle_partitions(docs)
    )
    return (
        docs.withColumn("to", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_shards))),
        n_shards,
    )


def pack(to: np.ndarray, sender: int = 0, **fields: np.ndarray | pa.Array) -> Columns:
    """Group the field values into one packet per distinct destination in ``to``."""
    order = np.argsort(to, kind="stable")
    offsets = arrays.run_offsets(to[order])
    packets = {
        name: arrays.to_list_array(values.take(order), offsets)
        for name, values in fields.items()
    }
    return {
        "to": to[order[offsets[:-1]]],
        "sender": np.full(len(offsets) - 1, sender),
        **packets,
    }


def compress(packed: pa.Array) -> list[bytes]:
    """Compress a packed binary field into one blob per packet. Value lengths are not stored."""
    data, offsets = arrays.to_byte_buffer(packed.flatten())
    bounds = offsets[packed.offsets.to_numpy()]
    compressor = zstandard.ZstdCompressor(level=1)
    return [compressor.compress(data[start:end]) for start, end in pairwise(bounds)]


def decompress(packets: pa.Table, field: str, lengths: np.ndarray) -> pa.Array:
    """Decompress a field across all packets and split it into binary values of the given lengths."""
    data = b"".join(
        map(zstandard.ZstdDecompressor().decompress, packets[field].to_pylist())
    )
    return arrays.to_binary_array(
        np.frombuffer(data, np.uint8), arrays.lengths_to_offsets(lengths)
    )


def unpack(packets: pa.Table, field: str) -> np.ndarray:
    """Flatten a numeric field across all packets into a single array."""
    return pc.list_flatten(packets[field]).to_numpy()


def unpack_senders(packets: pa.Table, field: str) -> np.ndarray:
    """Return the sender of each value returned by ``unpack``."""
    return np.repeat(
        packets["sender"].to_numpy(), pc.list_value_length(packets[field]).to_numpy()
    )


def receive(
    rows: DataFrame, compute: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group rows by the destination column ``to`` and call ``compute`` once per group."""
    ship_library(rows.sparkSession)
    output_schema = arrow_schema(schema)
    return _group_by_destination(rows).applyInArrow(
        lambda table: pa.table(to_batch(compute(table), output_schema)), schema
    )


def cogroup_with_packets(
    rows: DataFrame,
    packets: DataFrame,
    compute: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like ``receive``, but also pass ``compute`` any packets with the same destination as the rows."""
    ship_library(rows.sparkSession)
    output_schema = arrow_schema(schema)

    def process_group(left, right):
        return (
            pa.table(to_batch(compute(left, right), output_schema))
            if left
            else output_schema.empty_table()
        )

    cogrouped = _group_by_destination(rows).cogroup(_group_by_destination(packets))
    return cogrouped.applyInArrow(process_group, schema)


def _group_by_destination(rows: DataFrame):
    # Assign destinations round-robin. Hash partitioning would give some tasks several times the mean load.
    keyed = rows.withColumn("to", F.col("to").cast("int"))
    return (
        keyed.repartitionById(get_shuffle_partitions(rows), "to")
        .toDF(*rows.columns)
        .groupBy("to")
    )
