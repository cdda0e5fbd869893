"""Scratch storage for operators that run several large shuffles in sequence."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from meritline.sources.scratch import Materialize, TemporaryTables, temporary_tables

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[TemporaryTables]:
    """Wrap ``temporary_tables`` to delete each step's shuffle files once its table is written.

    By default, Spark retains shuffle files until garbage collection runs, so executor disks would
    need to hold the shuffle data of all steps at once.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        with temporary_tables(spark) as temp_tables:
            yield temp_tables
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)


@contextmanager
def disk_cache() -> Iterator[Materialize]:
    """Yield a function that persists a DataFrame to executor disk until the context exits.

    The cache copies arrays in bulk, whereas Parquet encodes every element. Lineage is preserved, so
    partitions on a lost executor are recomputed.
    """
    with ExitStack() as stack:

        def persist(df: DataFrame) -> DataFrame:
            stack.callback(df.unpersist, blocking=True)
            return df.persist(StorageLevel.DISK_ONLY)

        yield persist
