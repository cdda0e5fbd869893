"""A directory of Parquet tables with atomic multi-table commits.

Each table is a regular partitioned directory whose top-level partition column is ``revision``. A
write stores only the new rows as a new revision, and readers merge revisions by summing or ranking,
as the table spec declares. Spark handles partition discovery and pruning. This module adds only the
commit protocol: a small manifest that records the latest committed revision of each table.

Transactions from threads that share a ``Store`` are serialized. If two applications write
concurrently, the one that commits second fails.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from meritline.operators.ranking import parse_sort_order
from meritline.operators.relational import estimate_num_partitions
from meritline.operators.skipping import fetch_by_key
from meritline.session import limit_partition_bytes
from meritline.sources.files import Location, escape_glob, write_parquet
from meritline.sources.partitioning import PartitionGranularity, TableSpec
from meritline.sources.scratch import Materialize, temporary_tables


@dataclass
class Manifest:
    """The committed state of a store. Its size is independent of data volume and commit history."""

    commits: int = 0
    revision: int = 0
    # Revisions that were started but never committed. Readers ignore their data.
    abandoned: list[int] = field(default_factory=list)
    # Per table, the revision that created or replaced it, and the latest one that wrote to it.
    first: dict[str, int] = field(default_factory=dict)
    last: dict[str, int] = field(default_factory=dict)
    last_batches: dict[str, int] = field(default_factory=dict)
    settings: dict = field(default_factory=dict)


class Snapshot:
    """A view of a store's tables as of one manifest."""

    def __init__(self, store: Store, manifest: Manifest):
        self.store = store
        self.manifest = manifest
        self.grain = PartitionGranularity(**manifest.settings["grain"])

    def has(self, table: TableSpec) -> bool:
        """Return whether the table has ever been written, even with zero rows."""
        return table.name in self.manifest.first

    def is_layered(self, table: TableSpec) -> bool:
        """Return whether the table has multiple revisions that must be merged on read."""
        return self.manifest.first.get(table.name) != self.manifest.last.get(table.name)

    def folder(self, name: str) -> str:
        """Return the directory of a table's revisions. Replacing the table starts a new one."""
        return f"{self.store.root}/{name}/{self.manifest.first[name]:08d}"

    def read(self, table: TableSpec, keys: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally semi-joined with ``keys`` on all columns of ``keys``.

        ``keys`` is evaluated twice, so it should be cheap to compute. Data skipping works best
        when its first column is the leading column of the table's layout.
        """
        df = self.revisions(table, keys)
        if not self.is_layered(table):
            return df.selectExpr(*table.fields.names)
        if table.series and keys is None:
            df = df.repartition(estimate_num_partitions(df), *table.series)
        return table.current(df)

    def revisions(self, table: TableSpec, keys: DataFrame | None = None) -> DataFrame:
        """Like ``read``, but without merging revisions. Sufficient when only summing counts."""
        if not self.has(table):
            return self._scan(table, None, "revision")
        first = self.manifest.first[table.name]
        last = self.manifest.last[table.name]
        predicates = [f"revision <= {last}"]
        if abandoned := [str(n) for n in self.manifest.abandoned if first < n < last]:
            predicates.append(f"revision NOT IN ({', '.join(abandoned)})")
        df = self._scan(
            table, self.folder(table.name), "revision", *table.partition_columns
        )
        df = df.filter(" AND ".join(predicates))
        if keys is not None:
            partition_keys = table.place(keys, self.grain)
            df = fetch_by_key(
                df, partition_keys, partition_keys.columns[len(keys.columns) :]
            )
        return df.selectExpr(*table.fields.names, "revision")

    def _scan(
        self, table: TableSpec, path: str | None = None, *partitions: str
    ) -> DataFrame:
        reader = self.store.spark.read.schema(
            ", ".join([table.schema, *[f"{name} int" for name in partitions]])
        )
        # limit(0) tells Catalyst that the table is empty, so it can eliminate joins against it.
        return reader.parquet(escape_glob(path)) if path else reader.parquet().limit(0)


class Transaction(Snapshot):
    """Changes visible only to this object until committed. Each table is written at most once."""

    def __init__(
        self, base_snapshot: Snapshot, manifest: Manifest, materialize: Materialize
    ):
        super().__init__(base_snapshot.store, manifest)
        # Snapshot of the store at the start of the transaction.
        self.before = base_snapshot
        # Materializes an intermediate result for the lifetime of the transaction.
        self.keep = materialize
        self.added: dict[TableSpec, DataFrame] = {}

    def add(self, table: TableSpec, df: DataFrame, merged: bool = False) -> DataFrame:
        """Upsert, accumulate or append rows per the table spec, without rewriting existing data.

        Returns the rows as written. Set ``merged`` to skip a shuffle when the table's merge rule
        would leave the input unchanged.
        """
        df = table.conform(df)
        # Each layout range spans few partitions, so the merge and the write can share one shuffle.
        in_ranges = table.series and not merged
        if in_ranges:
            df = df.repartitionByRange(*parse_sort_order(table.layout))
        if table.merge and not merged:
            df = table.merge(df)
        df = table.place(df, self.grain)
        if table.partition_by and not in_ranges:
            df = df.hint("rebalance", *table.partition_columns)
        self.manifest.first.setdefault(table.name, self.manifest.revision)
        written_df = self._scan(table, self._write(table, df))
        self.added[table] = written_df.selectExpr(*table.fields.names)
        return self.added[table]

    def changes(self, table: TableSpec) -> DataFrame:
        """Return the rows added to the table in this transaction, or an empty DataFrame."""
        return self.added[table] if table in self.added else self._scan(table)

    def replace(self, table: TableSpec, df: DataFrame, in_ranges: bool = False) -> None:
        """Overwrite the whole table, writing files with non-overlapping key ranges.

        Set ``in_ranges`` to skip a shuffle when ``df`` is already range-partitioned by the layout.
        """
        df = table.place(table.conform(df), self.grain)
        if not in_ranges:
            sort_order = table.sort_order()
            df = (
                df.repartitionByRange(*sort_order)
                if table.layout
                else df.hint("rebalance")
            )
        self.manifest.first[table.name] = self.manifest.revision
        self._write(table, df)

    def _write(self, table: TableSpec, df: DataFrame) -> str:
        self.manifest.last[table.name] = self.manifest.revision
        path = f"{self.folder(table.name)}/revision={self.manifest.revision}"
        options = {}
        if table.layout:
            df = df.sortWithinPartitions(table.sort_order())
        if table.layout and table.small_pages:
            options["parquet.page.row.count.limit"] = self.grain.rows_per_page
        write_parquet(df, path, table.partition_columns, options)
        self.store.written_here.add(path)
        return path


class Store:
    """A set of tables under one root directory, on any file system that Spark can write to.

    ``grain`` applies only to a new store. An existing store uses the granularity in its manifest.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        grain: PartitionGranularity = PartitionGranularity(),
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        # Revision directories written by this instance.
        self.written_here: set[str] = set()
        # Held for the duration of a transaction.
        self.writing = Lock()
        self._grain = grain
        self._manifests = Location(spark, f"{self.root}/_manifests")
        self._commits = 0

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot. It remains readable after later commits."""
        return Snapshot(self, self._latest_manifest())

    def read(self, table: TableSpec, keys: DataFrame | None = None) -> DataFrame:
        """Read a table from the latest committed snapshot."""
        return self.snapshot().read(table, keys)

    def add(self, table: TableSpec, df: DataFrame, merged: bool = False) -> None:
        """Run ``Transaction.add`` in its own transaction."""
        with self.transaction() as transaction:
            transaction.add(table, df, merged)

    def replace(self, table: TableSpec, df: DataFrame) -> None:
        """Run ``Transaction.replace`` in its own transaction."""
        with self.transaction() as transaction:
            transaction.replace(table, df)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits on exit unless the block raises. Cannot be nested."""
        with self.writing, limit_partition_bytes(self.spark), temporary_tables(
            self.spark
        ) as materialize:
            base_snapshot = self.snapshot()
            manifest = deepcopy(base_snapshot.manifest)
            manifest.commits += 1
            manifest.revision += 1
            # Each attempt claims a unique revision, so files from a failed one are never reused.
            while not (self._manifests / f"{manifest.revision:08d}.begun").claim():
                manifest.abandoned.append(manifest.revision)
                manifest.revision += 1
            yield Transaction(base_snapshot, manifest, materialize)
            self.publish(manifest)

    def publish(self, manifest: Manifest) -> None:
        """Commit a revision. Raises ``FileExistsError`` if another writer committed first."""
        self._manifest_file(manifest.commits).create(
            json.dumps(asdict(manifest)).encode()
        )

    def _manifest_file(self, commit: int) -> Location:
        return self._manifests / f"{commit:08d}.json"

    def _latest_manifest(self) -> Manifest:
        """Load the latest manifest, using exponential search from the last known commit.

        This relies on commit numbers being contiguous.
        """
        commits, step = self._commits, 1
        while step:
            if self._manifest_file(commits + step).exists():
                commits += step
                step *= 2
            else:
                step //= 2
        self._commits = commits
        if not commits:
            return Manifest(settings={"grain": asdict(self._grain)})
        return Manifest(**json.loads(self._manifest_file(commits).read_text()))
