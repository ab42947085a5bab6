"""Tests for jobs run sequentially on a shared warehouse, including which files each one reads."""

import re
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.building import (
    assert_rows_equal,
    to_multiset,
    make_feed_df,
    make_df,
    append_parquet_file,
    write_parquet_tables,
)
from tests.running import opened_files
from tillstar.jobs import feeds, ledgers
from tillstar.jobs.daily_totals import merge_daily_totals
from tillstar.plans import alerts, planning
from tillstar.sources import tables
from tillstar.sources.folder import ParquetFolder
from tillstar.sources.tables import LOADED_SALES, SALES, STORED_SALES
from tillstar.sources.warehouse import Warehouse

SMALL_DIMENSIONS = {
    tables.STORES: [(1, "Quay", None, None)],
    tables.PRODUCTS: [(1, "Phone", "Mobiles", 10)],
    tables.CUSTOMERS: [(1, None)],
}
SATURDAYS = ["2025-11-08", "2025-11-15", "2025-11-22", "2025-11-29", "2025-12-06"]


@pytest.fixture(scope="module")
def source(spark, awkward_folder):
    return ParquetFolder(spark, awkward_folder)


def assert_each_line_is_stored_once(warehouse):
    ledger_df = warehouse.read(ledgers.FEED_LINES)
    is_accepted = F.col("status") == "accepted"
    sales_line_ids = to_multiset(
        warehouse.read(STORED_SALES).select("line_id").dropna()
    )
    quarantined_line_ids = to_multiset(
        warehouse.read(feeds.QUARANTINE).select("line_id")
    )
    assert sales_line_ids == to_multiset(
        ledger_df.filter(is_accepted).select("line_id")
    )
    assert quarantined_line_ids == to_multiset(
        ledger_df.filter(~is_accepted).select("line_id")
    )
    assert set(sales_line_ids.values()) == set(quarantined_line_ids.values()) == {1}


def test_feed_deduplication_prunes_ledger_partitions(spark, source, warehouse):
    lines = ["2026-01-02,1,1,1,1,5", "2026-02-02,1,1,1,1,5"]
    feeds.ingest_feed(make_feed_df(spark, lines, 1), source, warehouse)
    with opened_files() as files:
        assert feeds.ingest_feed(
            make_feed_df(spark, lines[1:], 2), source, warehouse
        ).isEmpty()
    assert re.findall("feed_lines/.*period=(.*)/", "\n".join(files)) == ["2026-02-01"]


def test_merge_reads_only_new_files_regardless_of_load_timestamps(
    spark, warehouse, tmp_path
):
    def append_and_merge(*rows):
        sales_rows = [
            (day, 1, 1, 1, None, amount, loaded_at) for day, amount, loaded_at in rows
        ]
        append_parquet_file(tmp_path / "in [1]", LOADED_SALES, sales_rows)
        return merge_daily_totals(
            ParquetFolder(spark, str(tmp_path / "in [1]")), warehouse
        )

    append_and_merge(
        ("2025-01-01", None, "2025-01-02"), ("2025-02-01", 3, "2025-02-02")
    )
    with opened_files() as files:
        merged_df = append_and_merge(
            ("2025-01-01", 10, "2025-02-02"),
            ("2025-01-01", 20, "2025-01-03"),
            ("2025-01-09", 5, None),
        )
    assert {Path(path).name for path in files if "fact_sales" in path} == {
        "part-1.parquet"
    }
    expected = [
        (1, "2025-01-01", 30, None, 3, "updated"),
        (1, "2025-01-09", 5, None, 1, "inserted"),
        (1, "2025-02-01", 3, None, 1, "unchanged"),
    ]
    assert_rows_equal(merged_df, expected)


def test_merge_defers_rows_after_cutoff_and_recomputes_on_file_change(
    spark, warehouse, tmp_path
):
    def merge_and_get_revenue(loaded_before=None):
        return merge_daily_totals(folder, warehouse, loaded_before).first().revenue

    rows = [("2025-01-01", 1, 1, 1, 1, 10**n, f"2025-01-0{n + 1}") for n in range(3)]
    folder = ParquetFolder(
        spark, write_parquet_tables(tmp_path / "in", {LOADED_SALES: rows})
    )
    cutoffs = [
        datetime(2025, 1, 2),
        datetime(2025, 1, 1),
        datetime(2025, 1, 2, 0, 0, 0, 1),
        None,
    ]
    assert list(map(merge_and_get_revenue, cutoffs)) == [1, 1, 11, 111]
    write_parquet_tables(tmp_path / "in", {SALES: [("2025-01-01", 1, 1, 1, 1, 7)]})
    assert merge_and_get_revenue() == 7


@pytest.fixture(scope="module")
def by_day(spark, tmp_path_factory):
    """Return the root of a day-partitioned warehouse with check runs dated 2019, 2025 and 2031."""
    days = [
        *SATURDAYS,
        "2025-11-01",
        "2025-12-05",
        "2025-12-07",
        "2025-12-25",
        "2026-01-01",
        None,
    ]
    check_runs = enumerate(["2019-04-08", "2025-12-07", "2031-08-09", "0001-01-01"])
    rows_by_table = {
        **SMALL_DIMENSIONS,
        SALES: [(day, 1, 1, 1, 1, 1) for day in days],
        tables.CHECK_RUNS: [
            (run_id, "2026-01-01", run_date) for run_id, run_date in check_runs
        ],
        tables.DEMAND_RULES: [],
        tables.PRODUCT_MIX: [],
    }
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("by_day")), "day")
    with warehouse.edit() as txn:
        txn.replace_all(
            {
                table: make_df(spark, table, rows)
                for table, rows in rows_by_table.items()
            }
        )
    return warehouse.root


@pytest.mark.parametrize(
    ("query", "days"),
    [
        (alerts.store_day_revenue, SATURDAYS[4:]),
        (alerts.week_over_week_drops, SATURDAYS[3:]),
        (alerts.weekday_baseline, SATURDAYS),
        (alerts.weekday_average_drops, SATURDAYS),
        (alerts.anomaly_check, SATURDAYS),
        (alerts.append_anomaly_log, SATURDAYS),
        (planning.store_revenue_plan, ["2025-12-25"]),
    ],
)
def test_query_reads_only_required_date_partitions(spark, by_day, query, days):
    with opened_files() as files:
        query(spark, by_day)
    assert sorted(re.findall("fact_sales/.*period=(.*)/", "\n".join(files))) == days
