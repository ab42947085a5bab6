"""Jobs that store small sales extracts for downstream analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstar.operators import audits, estimates
from tillstar.sources.tables import (
    DIMENSIONS,
    LOADED_SALES,
    INCOMING_SALES,
    SALES,
    STORES,
    Source,
    Table,
)
from tillstar.sources.warehouse import Warehouse

FAILING_SALES = Table(
    "failing_sales", f"{LOADED_SALES.ddl}, failed_checks array<string>"
)
BUYER_SKETCHES = Table("buyer_sketches", "region string, month date, sketch binary")
SALES_SAMPLE = Table("sales_sample", LOADED_SALES.ddl)


def store_failing_sales(source: Source, warehouse: Warehouse) -> DataFrame:
    """Store and return the sales that fail an integrity check."""
    invalid_sales = audits.failing_sales(*map(source.read, (LOADED_SALES, *DIMENSIONS)))
    with warehouse.edit() as txn:
        return txn.replace(FAILING_SALES, invalid_sales)


def store_buyer_sketches(source: Source, warehouse: Warehouse) -> DataFrame:
    """Store and return a sketch of distinct buyers per region and month."""
    sketches = estimates.build_reach_sketches(source.read(SALES), source.read(STORES))
    with warehouse.edit() as txn:
        return txn.replace(BUYER_SKETCHES, sketches)


def store_sales_sample(
    source: Source, warehouse: Warehouse, one_in_n: int, seed: int
) -> DataFrame:
    """Store and return a deterministic sample of the sales."""
    sample = estimates.sample_rows(source.read(INCOMING_SALES), one_in_n, seed)
    with warehouse.edit() as txn:
        return txn.replace(SALES_SAMPLE, sample)
