"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

A written table cuts lineage, survives the loss of any executor and, unlike a cached DataFrame,
has a true size on disk from which Spark decides whether it may be broadcast.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meritline.sources.files import Location, escape_glob, write_parquet

Materialize = Callable[[DataFrame], DataFrame]


class TemporaryTables:
    """Materializes tables in a dedicated directory and deletes them on request."""

    def __init__(self, scratch_dir: Location):
        self._folder = scratch_dir
        self._tables: list[tuple[DataFrame, Location]] = []

    def __call__(self, rows: DataFrame, options: Mapping | None = None) -> DataFrame:
        location = self._folder / uuid.uuid4().hex
        table = _round_trip_parquet(self._folder.spark, rows, location.path, options)
        self._tables.append((table, location))
        return table

    def release_all_but(self, *tables_to_keep: DataFrame) -> None:
        """Delete all tables except ``tables_to_keep``. Deleted tables must not be read again."""
        retained = []
        for table, location in self._tables:
            if any(table is other for other in tables_to_keep):
                retained.append((table, location))
            else:
                location.file_system.delete(location.hadoop_path, True)
        self._tables = retained


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory that is deleted when the application exits."""
    scratch_dir = _create_scratch_dir(spark)
    scratch_dir.file_system.deleteOnExit(scratch_dir.hadoop_path)
    return scratch_dir.path


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to Parquet and read them back. The files are deleted on application exit."""
    spark = rows.sparkSession
    return _round_trip_parquet(spark, rows, f"{create_scratch_dir(spark)}/table")


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[TemporaryTables]:
    """Yield a callable like ``materialize`` whose tables are deleted when the context exits."""
    scratch_dir = _create_scratch_dir(spark)
    try:
        yield TemporaryTables(scratch_dir)
    finally:
        scratch_dir.file_system.delete(scratch_dir.hadoop_path, True)


def materialize_and_measure(
    rows: DataFrame, materialize_fn: Materialize = materialize, **metrics: str
) -> tuple[DataFrame, dict]:
    """Materialize the rows and compute named SQL aggregates over them in the same pass."""
    observation = Observation()
    table = materialize_fn(
        rows.observe(
            observation, *[F.expr(f"{sql} AS {name}") for name, sql in metrics.items()]
        )
    )
    return table, observation.get


def _round_trip_parquet(
    spark: SparkSession, rows: DataFrame, path: str, options: Mapping | None = None
) -> DataFrame:
    write_parquet(rows, path, options=options)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


def _create_scratch_dir(spark: SparkSession) -> Location:
    scratch_dir = Location(spark, f"{_shared_root(spark)}/meritline-{uuid.uuid4().hex}")
    scratch_dir.make_folder()
    return scratch_dir


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()
