"""A Parquet warehouse with snapshots and atomic multi-table commits.

Overwriting a Parquet folder deletes the old rows before the new ones are committed, and cannot
span two tables. Jobs therefore write only to new folders, then commit a snapshot: a small JSON
manifest that lists the folders currently making up each table::

    <root>/fact_sales/<write id>/period=2025-12-01/part-*.parquet
    <root>/_editions/00000007.json

A job that fails before the commit leaves no visible changes. Files are never deleted; see
:meth:`Warehouse.unused_folders`. A warehouse supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession

from tillstar.functions.dates import Days
from tillstar.sources.concurrency import concurrent_map
from tillstar.sources.files import Folder, escape_glob
from tillstar.sources.periods import UNDATED, Grain, hash_bucket
from tillstar.sources.tables import TablePart, Source, Table

_SNAPSHOTS_DIR = "_editions"
_BATCH_COLUMN = "batch"
_PERIOD_COLUMN = "period"

# Output paths of a single write, keyed by partition value.
PartitionPaths = dict[str, str]


class Snapshot:
    """A committed state of all tables, which remains readable after later commits.

    ``marks`` holds each job's progress metadata, committed atomically with its data.
    """

    def __init__(self, spark: SparkSession, folder: Folder, manifest: dict) -> None:
        self.spark = spark
        self.root = folder.uri
        self.grain = Grain(manifest["grain"])
        self.marks: dict = manifest["marks"]
        # A dropped table leaves a tombstone (None) so its folders can still be reported as unused.
        self._tables: dict[str, dict[str, list[str]] | None] = manifest["tables"]
        self._folder = folder

    def has(self, table: Table) -> bool:
        """Return whether the table exists in this snapshot, even if it is empty."""
        return self._tables.get(table.name) is not None

    def periods(self, table: Table, days: Days | None = None) -> set[str]:
        """Return a table's partition values, optionally only those that overlap ``days``."""
        stored = set(self._listed(table))
        return stored if days is None else self.grain.overlapping(stored, days)

    def versions(self, table: Table) -> dict[str, str]:
        """Map each partition to a version token that changes whenever it is written."""
        return {period: paths[-1] for period, paths in self._listed(table).items()}

    def read(self, table: Table, days: Days | None = None) -> DataFrame:
        """Read a table, pruning partitions and filtering rows to ``days`` if given."""
        return table.within(self.read_periods(table, self.periods(table, days)), days)

    def read_periods(self, table: Table, periods: set[str]) -> DataFrame:
        """Read the given partitions, ignoring any that do not exist."""
        existing = sorted(periods & self.periods(table))
        paths = [
            path for period in existing for path in self._tables[table.name][period]
        ]
        return self._scan(table, paths)

    def parts(self, table: Table) -> list[TablePart]:
        """List the table's date partition folders, which are immutable once in the manifest."""
        return [
            TablePart(path, "", self.grain.days_of(period))
            for period in sorted(self.periods(table) - {UNDATED})
            for path in self._tables[table.name][period]
        ]

    def read_parts(self, table: Table, parts: Sequence[TablePart]) -> DataFrame:
        """Read the given partition folders."""
        return self._scan(table, [part.path for part in parts])

    def _listed(self, table: Table) -> dict[str, list[str]]:
        return self._tables.get(table.name) or {}

    def _scan(self, table: Table, paths: list[str]) -> DataFrame:
        if not paths:
            return table.row(self.spark, *[None] * len(table.columns)).limit(0)
        reader = self.spark.read.schema(table.schema)
        return reader.parquet(*(escape_glob(f"{self.root}/{path}") for path in paths))


class InputSnapshot(Snapshot):
    """A snapshot used as job input. A missing table raises an error instead of reading as empty."""

    def periods(self, table: Table, days: Days | None = None) -> set[str]:
        if not self.has(table):
            raise LookupError(f"the warehouse {self.root} has no table {table.name}")
        return super().periods(table, days)


class Transaction(Snapshot):
    """An uncommitted snapshot. Reads see the transaction's own writes."""

    def attach(self, table: Table, partition_paths: PartitionPaths) -> None:
        """Register already written partition folders with the table."""
        partitions = self._tables[table.name] = self._listed(table)
        for period, path in partition_paths.items():
            partitions.setdefault(period, []).append(path)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table's schema, append it and return the written rows."""
        path = _write_partitions(self._folder, self.grain, table, table.conform(df))
        partition_paths = _list_partition_paths(self._folder, table, path)
        self.attach(table, partition_paths)
        return self._scan(table, list(partition_paths.values()))

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the whole table with ``df`` and return the written rows."""
        self._tables[table.name] = {}
        return self.append(table, df)

    def swap_periods(self, table: Table, periods: set[str], df: DataFrame) -> None:
        """Drop the given partitions, then append all rows of ``df``."""
        for period in periods & self.periods(table):
            del self._tables[table.name][period]
        self.append(table, df)

    def replace_periods(self, table: Table, periods: set[str], df: DataFrame) -> None:
        """Overwrite the given partitions with the rows of ``df`` that belong to them."""
        in_periods = self.grain.period(table.dated_by).isin(sorted(periods))
        self.swap_periods(table, periods, df.filter(in_periods))

    def drop(self, table: Table) -> None:
        """Drop a table from the snapshot without deleting its files."""
        if self.has(table):
            self._tables[table.name] = None

    def replace_all(self, contents: Mapping[Table, DataFrame]) -> list[DataFrame]:
        """Overwrite several tables concurrently."""
        return concurrent_map(
            self.spark, self.replace, contents.keys(), contents.values()
        )


class Warehouse:
    """A collection of tables under one root folder.

    Date partitions use ``grain``, which is fixed by the first commit. A restatement rewrites
    whole partitions, so choose ``day`` if a single day of sales spans many files.
    """

    def __init__(
        self, spark: SparkSession, root: str, grain: Grain | str = Grain.MONTH
    ) -> None:
        self.spark = spark
        self._folder = Folder(spark, root)
        self._grain = Grain(grain)
        self.root = self._folder.uri
        manifests = (
            name
            for name in self._folder.names(_SNAPSHOTS_DIR)
            if name.endswith(".json")
        )
        self._latest = max(
            (int(name.removesuffix(".json")) for name in manifests), default=0
        )

    def current(self) -> Snapshot:
        """Return the latest snapshot. Use it for consistent reads across tables."""
        return Snapshot(self.spark, self._folder, self._load(self.edition_number()))

    def as_source(self) -> InputSnapshot:
        """Return the latest snapshot as a source that raises on missing tables."""
        return InputSnapshot(
            self.spark, self._folder, self._load(self.edition_number())
        )

    def read(self, table: Table, days: Days | None = None) -> DataFrame:
        """Read a table from the latest snapshot. A missing table reads as empty."""
        return self.current().read(table, days)

    @contextmanager
    def edit(self) -> Iterator[Transaction]:
        """Open a transaction that commits as one snapshot, or is discarded if the block raises."""
        version = self.edition_number()
        manifest = self._load(version)
        yield Transaction(self.spark, self._folder, manifest)
        try:
            self._folder.create_text(_snapshot_file(version + 1), json.dumps(manifest))
        except FileExistsError as error:
            raise RuntimeError(
                f"another job has published to {self.root}; run again"
            ) from error

    def prepare(
        self, table: Table, df: DataFrame, batch_id: Column
    ) -> dict[str, PartitionPaths]:
        """Stage multiple batches in one write, for later transactions to attach individually.

        ``batch_id`` identifies each row's batch. Data is not visible until attached and committed.
        """
        labelled = table.conform(df).withColumn(_BATCH_COLUMN, batch_id)
        path = _write_partitions(
            self._folder, self.current().grain, table, labelled, _BATCH_COLUMN
        )
        return {
            unquote(name): _list_partition_paths(self._folder, table, folder)
            for name, folder in self._folder.partitions(path, _BATCH_COLUMN).items()
        }

    def is_same_place(self, source: Source) -> bool:
        """Return whether the source's root resolves to this warehouse's root folder."""
        return hasattr(source, "root") and self._folder.is_same(
            Folder(self.spark, source.root)
        )

    def edition_number(self) -> int:
        """Return the latest snapshot version, or 0 if nothing has been committed."""
        while self._folder.exists(_snapshot_file(self._latest + 1)):
            self._latest += 1
        return self._latest

    def unused_folders(self) -> list[str]:
        """List data folders not referenced by the latest snapshot, for retention cleanup.

        They are safe to delete as long as no job is writing and no reader uses an older snapshot.
        """
        unused = set()
        for name, partitions in self._load(self.edition_number())["tables"].items():
            used = {path for paths in (partitions or {}).values() for path in paths}
            for write_dir in (f"{name}/{entry}" for entry in self._folder.names(name)):
                for path in self._folder.partitions(
                    write_dir, _BATCH_COLUMN
                ).values() or [write_dir]:
                    unused |= (
                        set(
                            self._folder.partitions(path, _PERIOD_COLUMN).values()
                            or [path]
                        )
                        - used
                    )
        return sorted(f"{self.root}/{path}" for path in unused)

    def _load(self, version: int) -> dict:
        if version == 0:
            return {"grain": self._grain.value, "tables": {}, "marks": {}}
        return json.loads(self._folder.read_text(_snapshot_file(version)))


def _snapshot_file(version: int) -> str:
    return f"{_SNAPSHOTS_DIR}/{version:08d}.json"


def _write_partitions(
    folder: Folder, grain: Grain, table: Table, df: DataFrame, *cols: str
) -> str:
    """Write to a new folder, partitioned by ``cols`` and the table's period or bucket, if any."""
    path = f"{table.name}/{uuid.uuid4().hex}"
    if _is_partitioned(table):
        cols = (*cols, _PERIOD_COLUMN)
        period = (
            grain.period(table.dated_by)
            if table.dated_by
            else hash_bucket(table.bucketed_by)
        )
        # Rebalance to avoid small files and to split skewed partitions across tasks.
        df = df.withColumn(_PERIOD_COLUMN, period).hint("rebalance", *cols)
    df.write.partitionBy(*cols).parquet(f"{folder.uri}/{path}")
    return path


def _list_partition_paths(folder: Folder, table: Table, path: str) -> PartitionPaths:
    return (
        folder.partitions(path, _PERIOD_COLUMN)
        if _is_partitioned(table)
        else {UNDATED: path}
    )


def _is_partitioned(table: Table) -> bool:
    return bool(table.dated_by or table.bucketed_by)
