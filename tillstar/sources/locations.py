"""Helpers that resolve input and output locations to sources and warehouses."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.dates import Days
from tillstar.sources.concurrency import concurrent_map
from tillstar.sources.folder import ParquetFolder
from tillstar.sources.scratch import new_scratch_path
from tillstar.sources.tables import Source, Table
from tillstar.sources.warehouse import Warehouse

Location = str | os.PathLike | Source
Target = str | os.PathLike | Warehouse | None


def open_source(spark: SparkSession, location: Location) -> Source:
    """Open the latest warehouse snapshot at a path, falling back to a folder of Parquet tables."""
    if not isinstance(location, str | os.PathLike):
        return location
    warehouse = Warehouse(spark, os.fspath(location))
    if warehouse.edition_number():
        return warehouse.as_source()
    return ParquetFolder(spark, os.fspath(location))


def open_warehouse(spark: SparkSession, target: Target) -> Warehouse:
    """Open the target warehouse, or a new one in the shared scratch folder if none is given."""
    if isinstance(target, Warehouse):
        return target
    return Warehouse(spark, os.fspath(target or new_scratch_path(spark, "warehouse")))


def read_tables(
    spark: SparkSession, location: Location, *tables: Table, days: Days | None = None
) -> list[DataFrame]:
    """Read tables from one source concurrently, filtering those with ``dated_by`` to ``days``."""
    date_filters = [days if table.dated_by else None for table in tables]
    return concurrent_map(
        spark, open_source(spark, location).read, tables, date_filters
    )
