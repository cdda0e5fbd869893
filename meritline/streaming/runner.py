"""Apply each micro-batch of a stream to a store exactly once.

A vote can reference a post of any age, so no watermark could evict state without losing counts.
Running totals are therefore kept indefinitely in Spark's RocksDB state store, where each batch
reads and writes only the keys that it affects.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meritline.operators.relational import sum_by_key
from meritline.sources.files import Location, escape_glob, write_parquet
from meritline.sources.store import Store, Transaction
from meritline.sources.tables import SCHEMAS

ApplyBatch = Callable[[Transaction, DataFrame], object]

# By default, Spark ignores files more than a week older than the newest file it has seen.
NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}

_QUERY_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Checkpoint only each batch's changes instead of a full state snapshot.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Spark would permanently reject a checkpoint whose first write was interrupted. The check
    # guards against reusing another query's directory, which cannot happen here.
    "spark.sql.streaming.verifyCheckpointDirectoryEmptyOnStart": "false",
}
_query_start_lock = Lock()


@dataclass(frozen=True)
class ChainedQueries:
    """Two running queries, where the second consumes the output of the first."""

    first: StreamingQuery
    second: StreamingQuery

    def awaitTermination(self, timeout: float | None = None) -> bool:
        """Wait for the first query to end and the second to catch up. Return False on timeout."""
        try:
            terminated = self.first.awaitTermination(timeout) is not False
            if terminated:
                self.second.processAllAvailable()
        except Exception:
            self.stop()
            raise
        if terminated:
            self.stop()
        return terminated

    def stop(self) -> None:
        self.first.stop()
        self.second.stop()


def read_table_stream(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory using the schema of the input table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(**NO_FILE_AGE_LIMIT)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(escape_glob(path))


def follow(
    store: Store,
    name: str,
    stream: DataFrame,
    apply_batch: ApplyBatch,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that runs ``apply_batch`` on each micro-batch inside a transaction.

    The batch ID is committed atomically with the batch's changes, so a batch that Spark replays
    after a crash is detected and skipped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _apply_batch_once(store, name, batch_id, lambda tx: apply_batch(tx, batch_df))

    return start(store, name, stream, process_batch, every)


def start_stateful_stream(
    store: Store,
    name: str,
    totals: DataFrame,
    apply_updates: ApplyBatch,
    every: str | None = None,
) -> StreamingQuery:
    """Like ``follow``, but for a streaming aggregation. Each batch holds only the updated rows."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not _apply_batch_once(
            store, name, batch_id, lambda tx: apply_updates(tx, tx.keep(batch_df))
        ):
            # Spark rolled the state back, so the replayed batch must still run to advance it.
            batch_df.write.format("noop").mode("append").save()

    return start(store, name, totals, process_batch, every, "update")


def start_counter_stream(
    store: Store,
    name: str,
    stream: DataFrame,
    compute_deltas: Callable[[DataFrame], DataFrame],
    schema: str,
    apply_totals: ApplyBatch,
    every: str | None = None,
) -> ChainedQueries:
    """Maintain running totals of per-batch deltas and pass the updated totals to ``apply_totals``.

    Deltas must match ``schema``: key columns followed by a count. ``compute_deltas`` runs as a
    batch job, which unlike a stream can read stored tables by key and aggregate before joining.
    Each batch writes its deltas exactly once to a directory, from which a second query aggregates
    them into its state.
    """
    spark = store.spark
    deltas_dir = get_stream_dir(store, name) / "gains"
    deltas_dir.make_folder()
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **NO_FILE_AGE_LIMIT
    )
    deltas = reader.parquet(escape_glob(deltas_dir.path))
    totals = sum_by_key(deltas, deltas.columns[:-1])
    poll_interval = "5 seconds" if every else "50 milliseconds"
    totals_query = start_stateful_stream(
        store, f"{name}_totals", totals, apply_totals, poll_interval
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not (batch_dir := deltas_dir / f"{batch_id:08d}").exists():
            staging_dir = deltas_dir / f"_draft-{uuid.uuid4().hex}"
            write_parquet(compute_deltas(batch_df), staging_dir.path)
            # Wait until earlier deltas are aggregated and applied before exposing this batch.
            totals_query.processAllAvailable()
            staging_dir.move_to(batch_dir)

    try:
        return ChainedQueries(
            start(store, name, stream, process_batch, every), totals_query
        )
    except Exception:
        totals_query.stop()
        raise


def start(
    store: Store,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that checkpoints inside the store, so the checkpoint stays with the data.

    ``every`` is the trigger interval, such as ``"5 minutes"``. If it is omitted, the query
    processes all available input and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{get_stream_dir(store, name).path}/checkpoint")
        .trigger(**trigger)
    )
    with _override_query_settings(stream.sparkSession):
        return writer.start()


def get_stream_dir(store: Store, name: str) -> Location:
    """Return the directory for the named stream's checkpoint and other non-table files."""
    return Location(store.spark, f"{store.root}/streams/{name}")


def _apply_batch_once(store: Store, name: str, batch_id: int, apply: Callable) -> bool:
    if batch_id <= store.snapshot().manifest.last_batches.get(name, -1):
        return False
    with store.transaction() as tx:
        # A just-stopped run may have committed this batch while we waited for the write lock.
        if is_new := batch_id > tx.manifest.last_batches.get(name, -1):
            apply(tx)
            tx.manifest.last_batches[name] = batch_id
    return is_new


@contextmanager
def _override_query_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply ``_QUERY_SETTINGS`` to the session.

    A query copies the session config when it starts, so the config can be restored right after.
    """
    with _query_start_lock:
        original_settings = {key: spark.conf.get(key, None) for key in _QUERY_SETTINGS}
        for key, value in _QUERY_SETTINGS.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_settings.items():
                spark.conf.unset(key) if value is None else spark.conf.set(key, value)
