"""What the batch jobs store, and that a stop or a second run loses and doubles nothing."""

import re
from datetime import date, datetime, timedelta

import pytest

from tests.building import (
    assert_rows_equal,
    to_multiset,
    make_feed_df,
    write_parquet_tables,
)
from tests.running import Stopped, FaultInjectingWarehouse, run_cases_concurrently
from tillstar.functions.dates import DateRange
from tillstar.jobs import checks, dashboard, dimensions, extracts, feeds
from tillstar.operators.drops import DropRule
from tillstar.plans import alerts, reports
from tillstar.sources import tables
from tillstar.sources.folder import ParquetFolder
from tillstar.sources.tables import DIMENSIONS, LOADED_SALES, STORED_SALES
from tillstar.sources.warehouse import Warehouse

STAR_SCHEMA_TABLES = (*DIMENSIONS, STORED_SALES)


@pytest.fixture(scope="module")
def source(spark, awkward_folder):
    return ParquetFolder(spark, awkward_folder)


@pytest.fixture(scope="module")
def restarted(request, spark, source, tmp_path_factory):
    """For each job, its tables after one run, and after each of two runs that follow a stop."""
    root = tmp_path_factory.mktemp("restarts")

    def restart(case):
        job, stored, editions = case
        calm, disturbed = (str(root / f"{job.__name__}-{editions}-{n}") for n in (1, 2))

        def run(target):
            job(spark, source, warehouse=target)
            return [to_multiset(target.read(table)) for table in stored]

        with pytest.raises(Stopped):
            run(FaultInjectingWarehouse(spark, disturbed, before_edition=editions + 1))
        return [
            run(Warehouse(spark, folder)) for folder in (calm, disturbed, disturbed)
        ]

    return run_cases_concurrently(request, restart)


def test_every_check_is_logged_even_without_alerts(source, warehouse):
    run_at = datetime(2025, 12, 7, 6)
    for _ in range(2):
        assert checks.run_daily_check(
            source, warehouse, "2019-1-1", run_at=run_at
        ).alerts.isEmpty()
    lines_per_run = (
        warehouse.read(checks.ALERT_LOG).groupBy("run_id").count().select("count")
    )
    assert_rows_equal(lines_per_run, [(9,), (9,)])


def test_a_retried_check_with_an_id_is_logged_once_for_yesterday(source, warehouse):
    for _ in range(2):
        checks.run_daily_check(source, warehouse, run_id=5)
    headers = (
        warehouse.read(checks.ALERT_LOG)
        .filter("line_no = 1")
        .select("run_id", "check_date")
    )
    assert_rows_equal(headers, [(5, date.today() - timedelta(days=1))])


def test_a_malformed_run_date_writes_nothing(source, warehouse, tmp_path):
    with pytest.raises(ValueError, match="not a date"):
        checks.run_daily_check(source, warehouse, "2025-02-30")
    assert list(tmp_path.iterdir()) == []


def test_the_text_report_is_utf8_in_line_order(spark, source, tmp_path, like_a_cluster):
    output = tmp_path / "report"
    lines = alerts.anomaly_report(
        spark, source, run_at=datetime(2026, 1, 12), output=str(output)
    )
    text = b"".join(part.read_bytes() for part in sorted(output.glob("part-*"))).decode(
        "utf-8"
    )
    assert "Ünï" in text
    assert text == "".join(f"{row.line}\n" for row in lines.collect())


def test_later_calls_leave_earlier_runs_alone_and_bad_dates_are_reported(
    source, warehouse
):
    calls = source.read(tables.CHECK_RUNS)
    checks.log_check_runs(source, warehouse, calls.filter("run_id <= 1"))
    earlier = to_multiset(warehouse.read(checks.ALERT_LOG))
    refused = checks.log_check_runs(
        source, warehouse, calls, DropRule(threshold=0.01, weeks=5)
    )
    assert (
        to_multiset(warehouse.read(checks.ALERT_LOG).filter("run_id <= 1")) == earlier
    )
    assert_rows_equal(
        warehouse.read(checks.ALERT_LOG).select("run_id").distinct(), [(0,), (1,), (2,)]
    )
    assert_rows_equal(refused.select("run_id"), [(3,), (4,), (5,), (6,)])


def test_a_backfill_replaces_only_its_own_days(source, warehouse):
    quarter = DateRange.starting(date(2025, 10, 1), 92)
    week = DateRange.starting(date(2025, 11, 28), 7)
    before = checks.backfill_alerts(source, warehouse, quarter)
    assert not before.filter(week.holds("check_date")).isEmpty()
    checks.backfill_alerts(source, warehouse, week, DropRule(threshold=1e9))
    assert to_multiset(warehouse.read(checks.ALERTS)) == to_multiset(
        before.filter(~week.holds("check_date"))
    )


def test_a_stopped_dashboard_refresh_leaves_the_last_edition(
    spark, source, tiny_folder, warehouse
):
    previous = to_multiset(
        reports.dashboard_refresh(spark, tiny_folder, warehouse=warehouse)
    )
    stopping = FaultInjectingWarehouse(spark, warehouse.root, before_edition=2)
    with pytest.raises(Stopped):
        dashboard.refresh_dashboard(source, stopping)
    assert to_multiset(dashboard.read_dashboard(warehouse)) == previous
    dashboard.refresh_dashboard(source, warehouse)
    assert to_multiset(dashboard.read_dashboard(warehouse)) == to_multiset(
        reports.dashboard_refresh(spark, source)
    )


def test_ingest_loads_new_lines_only_and_quarantines_raw_text(spark, source, warehouse):
    # The second line is broken on purpose.
    lines = ["2026-01-02,1,1,1,1,5", "not a sale", "2026-01-02,1,1,1,1,5"]
    feeds.ingest_feed(make_feed_df(spark, lines[:2], 1), source, warehouse)
    assert (
        feeds.ingest_feed(make_feed_df(spark, lines, 1), source, warehouse).count() == 1
    )
    assert feeds.ingest_feed(make_feed_df(spark, [], 1), source, warehouse).count() == 0
    assert_rows_equal(
        warehouse.read(STORED_SALES).select("line_id", "total_amount"), [(1, 5), (3, 5)]
    )
    quarantined = (2, "night.csv", "2026-02-01", "not a sale", "bad_shape")
    assert_rows_equal(warehouse.read(feeds.QUARANTINE), [quarantined])


def test_failing_sales_are_stored_with_all_their_failed_checks(
    spark, warehouse, tmp_path
):
    inputs = {
        LOADED_SALES: [
            ("2025-01-02", 1, 1, 1, 1, 0, "2025-01-02"),
            ("2025-01-02", 9, 1, None, 0, -1, "2025-01-01 23:59"),
        ],
        tables.STORES: [(1, None, None, None)],
        tables.PRODUCTS: [(1, None, None, None)],
        tables.CUSTOMERS: [(1, None)],
    }
    source = ParquetFolder(spark, write_parquet_tables(tmp_path / "in", inputs))
    extracts.store_failing_sales(source, warehouse)
    (row,) = warehouse.read(extracts.FAILING_SALES).collect()
    assert row.failed_checks == [
        "null_customer_id",
        "unknown_store",
        "units_below_one",
        "negative_amount",
        "loaded_before_sale",
    ]
