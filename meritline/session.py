"""SparkSession setup and utilities. The library also works with any user-provided session."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 partitions Spark reports average block sizes, which would hide skewed keys.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Batch loads and streams reuse more codegen stages than the default 100-entry cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression doubles plan-building time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
_PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resources come from ``spark-submit`` unless given."""
    builder = SparkSession.builder.appName("meritline")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def create_local_dataframe(
    spark: SparkSession, records: list[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that evaluating it needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def limit_partition_bytes(
    spark: SparkSession, most_bytes: int = 16 * 2**20
) -> AbstractContextManager[None]:
    """Cap the input size per task within a ``with`` block. Lower settings are left unchanged.

    Spark sizes tasks by compressed bytes. Rows of IDs and counts are 10-20x larger in memory, so
    tasks of the default size spill in every sort and aggregation.
    """
    return _cap_size_settings(spark, _PARTITION_SIZE_KEYS, most_bytes)


def limit_arrow_batch_bytes(
    spark: SparkSession, most_bytes: int = 4_000_000
) -> AbstractContextManager[None]:
    """Cap the size of Arrow batches sent to Python workers within a ``with`` block.

    A lower setting is left unchanged. Spark's default is 64 MB, and both the JVM and the worker
    hold several off-heap copies of a batch. Their buffers grow by doubling, so the limit should be
    just under a power of two. A batch includes the row that reaches the limit; rows are not split.
    """
    return _cap_size_settings(spark, [_ARROW_BATCH_SIZE_KEY], most_bytes)


@contextmanager
def _cap_size_settings(
    spark: SparkSession, keys: Iterable[str], most_bytes: int
) -> Iterator[None]:
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    original_sizes = {key: spark.conf.get(key) for key in keys}
    oversized = {
        key: size
        for key, size in original_sizes.items()
        if parse_bytes(size) > most_bytes
    }
    for key in oversized:
        spark.conf.set(key, most_bytes)
    try:
        yield
    finally:
        for key, size in oversized.items():
            spark.conf.set(key, size)
