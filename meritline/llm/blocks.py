"""Helpers for applying NumPy functions to a corpus in size-bounded blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meritline.llm.columns import columns_except, quoted
from meritline.sources.shipping import ship_library

Columns = Mapping[str, np.ndarray | pa.Array | list]

BLOCK_BYTES = 2 * 2**20
# Added to each row's text size so that blocks of empty texts are also bounded.
ROW_OVERHEAD_BYTES = 64


def split_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks of at most ``block_bytes`` plus one ``text``."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES
        )
        block_ids = (np.cumsum(row_sizes, dtype=np.int64) - row_sizes) // block_bytes
        _, starts, lengths = np.unique(block_ids, return_index=True, return_counts=True)
        for start, length in zip(starts, lengths):
            yield batch.slice(start, length)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields named columns, casting them to ``schema``."""
    ship_library(df.sparkSession)
    target_schema = arrow_schema(schema)

    def process_partition(batches):
        yield from (to_batch(columns, target_schema) for columns in func(batches))
        # Python workers are reused across tasks, and Arrow's pool would retain its peak memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_text_blocks(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each block of texts, producing any number of output rows per block."""

    def process_blocks(batches):
        return (
            func(block["text"]) for block in split_text_blocks(batches, block_bytes)
        )

    return map_partitions(
        docs.selectExpr("string(text) AS text"), process_blocks, schema
    )


def annotate(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    passthrough_cols: Sequence[str] | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns that ``func`` computes from each block of texts, without a shuffle.

    The result starts with the input columns in ``passthrough_cols`` (all of them by default). A
    new column replaces any input column of the same name.
    """
    added_schema = StructType.fromDDL(schema)
    retained_cols = columns_except(
        docs.columns if passthrough_cols is None else passthrough_cols,
        added_schema.names,
    )
    aliases = [
        "text" if name == "text" else f"_carried_{n}"
        for n, name in enumerate(retained_cols)
    ]
    input_cols = {
        alias: docs[quoted(name)] for alias, name in zip(aliases, retained_cols)
    }
    input_cols["text"] = docs["text"].cast("string")
    input_df = docs.select(
        *[column.alias(alias) for alias, column in input_cols.items()]
    )

    def process_blocks(batches):
        for block in split_text_blocks(batches, block_bytes):
            yield {alias: block[alias] for alias in aliases} | dict(func(block["text"]))

    output_schema = StructType(
        [*(input_df.schema[alias] for alias in aliases), *added_schema]
    )
    return map_partitions(input_df, process_blocks, output_schema).toDF(
        *retained_cols, *added_schema.names
    )


def arrow_schema(schema: str | StructType) -> pa.Schema:
    """Convert a Spark schema or DDL string to an Arrow schema."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from the columns named in ``schema``, cast to its types."""

    def to_arrow_array(values, data_type):
        if isinstance(values, list):
            return pa.array(values, data_type)
        return (values if isinstance(values, pa.Array) else pa.array(values)).cast(
            data_type
        )

    return pa.record_batch(
        [to_arrow_array(columns[f.name], f.type) for f in schema], schema=schema
    )
