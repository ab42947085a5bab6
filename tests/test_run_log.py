"""Tests for looking up check runs without a full scan of the alert log."""

import re
from collections import Counter

import pytest

from tests.building import assert_rows_equal, make_df, write_parquet_tables
from tillstar.functions.dates import DateRange
from tillstar.jobs.checks import run_daily_check, log_check_runs
from tillstar.jobs.run_log import (
    ALERT_LOG,
    REJECTED_RUNS,
    RUN_LEDGER,
    read_logged_report,
)
from tillstar.operators.coverage import check_coverage
from tillstar.sources.folder import ParquetFolder
from tillstar.sources.tables import CHECK_RUNS, SALES, STORES, Table


@pytest.fixture
def source(spark, tmp_path):
    return ParquetFolder(
        spark, write_parquet_tables(tmp_path / "in", {SALES: [], STORES: []})
    )


def make_log_rows(run_ids, month):
    return [
        (run_id, "2025-12-31", f"2025-{month:02}-01", 1, f"run {run_id}")
        for run_id in run_ids
    ]


def count_folders_per_table(files):
    folders = {
        re.search("warehouse/(.*)/", path)[1] for path in files if "/warehouse/" in path
    }
    return Counter(folder.partition("/")[0] for folder in folders)


def test_backfills_missing_ledger_and_allows_retry_of_rejected_run(
    spark, source, warehouse
):
    unpartitioned_log = Table(ALERT_LOG.name, ALERT_LOG.ddl)
    rejected_runs = [(2, "2025-12-31", "soon"), (3, "2025-12-31", "later")]
    with warehouse.edit() as txn:
        txn.append(unpartitioned_log, make_df(spark, ALERT_LOG, make_log_rows([1], 1)))
        txn.append(REJECTED_RUNS, make_df(spark, CHECK_RUNS, rejected_runs))
    assert_rows_equal(read_logged_report(warehouse.current(), 1), make_log_rows([1], 1))

    retried_runs = [(1, "2026-01-02", None), (2, "2026-01-02", None), rejected_runs[1]]
    assert log_check_runs(
        source, warehouse, make_df(spark, CHECK_RUNS, retried_runs)
    ).isEmpty()
    assert_rows_equal(read_logged_report(warehouse.current(), 1), make_log_rows([1], 1))
    assert_rows_equal(
        warehouse.read(ALERT_LOG).groupBy("run_id").count(), [(1, 1), (2, 9)]
    )
    expected_entries = [(1, "2025-01-01"), (2, None), (2, "2026-01-01"), (3, None)]
    assert_rows_equal(warehouse.read(RUN_LEDGER).drop("run_at"), expected_entries)


def test_late_arriving_rows_for_day_or_baseline_mark_check_stale(spark):
    runs = [
        (1, "2025-03-02 06:00", "2025-03-01"),
        (2, "2025-03-09 06:00", "2025-03-01"),
    ]
    runs += [(3, "2025-03-03 06:00", "2025-03-02"), (4, "2025-03-04 06:00", None)]
    sales_rows = [
        ("2025-03-01", "2025-03-09 06:00"),
        ("2025-03-01", None),
        ("2025-03-02", "2025-03-03 06:01"),
        *[("2025-02-02", "2025-04-01")] * 2,
        ("2025-01-26", "2025-04-01"),
        ("2025-03-03", "2025-04-01"),
    ]
    sales_df = make_df(spark, "sale_date date, loaded_at timestamp_ntz", sales_rows)
    date_range = DateRange.parse("2025-03-01..2025-03-03")
    expected = [
        ("2025-03-01", 2, "2025-03-09 06:00", 0, 0, "current"),
        ("2025-03-02", 1, "2025-03-03 06:00", 1, 2, "stale"),
        ("2025-03-03", 0, None, 0, 0, "unchecked"),
    ]
    assert_rows_equal(
        check_coverage(make_df(spark, RUN_LEDGER, runs), sales_df, date_range, weeks=4),
        expected,
    )
