"""Helpers that update date-partitioned warehouse tables, rewriting only affected partitions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import Days
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import Table
from tillstar.sources.warehouse import Transaction


def overwrite_days(txn: Transaction, table: Table, days: Days, df: DataFrame) -> None:
    """Overwrite the table's rows for ``days`` with ``df``, clearing any of those days it lacks."""
    periods = txn.periods(table, days)
    retained = txn.read_periods(table, periods).filter(~days.holds(table.dated_by))
    txn.swap_periods(table, periods, retained.unionByName(table.within(df, days)))


def replace_groups(
    txn: Transaction, table: Table, keys: Sequence[str], df: DataFrame
) -> DataFrame:
    """Delete all stored rows whose keys appear in ``df``, then insert ``df``.

    ``keys`` must include the table's date column. Returns the stored rows that were replaced.
    """
    distinct_keys = materialize(df.select(*keys).distinct())
    periods = txn.grain.periods_of(distinct_keys, table.dated_by)
    existing = txn.read_periods(table, periods)
    retained = existing.join(distinct_keys, list(keys), "left_anti")
    txn.swap_periods(table, periods, retained.unionByName(df))
    return existing.join(distinct_keys, list(keys), "left_semi")


def merge_totals(
    txn: Transaction,
    table: Table,
    keys: Sequence[str],
    totals: DataFrame,
    agg_funcs: Mapping[str, Callable[[str], Column]] | None = None,
) -> set[str]:
    """Merge ``totals`` (one row per key) into the stored totals and return the changed partitions.

    Non-key columns are summed unless ``agg_funcs`` specifies a different aggregate function.
    """
    if not txn.periods(table):
        txn.append(table, totals)
        return txn.periods(table)
    totals = materialize(table.conform(totals))
    periods = txn.grain.periods_of(totals, table.dated_by)
    agg_exprs = (
        (agg_funcs or {})
        .get(field.name, F.sum)(field.name)
        .cast(field.dataType)
        .alias(field.name)
        for field in table.schema
        if field.name not in keys
    )
    combined = txn.read_periods(table, periods).unionByName(totals)
    txn.swap_periods(table, periods, combined.groupBy(*keys).agg(*agg_exprs))
    return periods
