"""Streaming results match batch results regardless of batching, input order, crashes or replays."""

import os
import random
from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_tables
from tests.building import assert_rows_equal, append_parquet_file, write_parquet_tables
from tests.comparing import assert_matches_sql
from tests.running import FaultInjectingWarehouse, run_cases_concurrently
from tillstar.functions.dates import DateRange
from tillstar.plans import sql, streams
from tillstar.plans.catalogue import get_all_queries
from tillstar.sources.folder import ParquetFolder
from tillstar.sources.tables import (
    LOADED_SALES,
    SALES,
    SALES_FEED,
    STORE_DAY_CAPS,
    STORES,
    SchemaError,
)
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming import silences, watches

STREAMING_QUERIES = [name for name in get_all_queries() if name.startswith("stream_")]


def append_sales_file(folder, *rows):
    append_parquet_file(
        folder,
        LOADED_SALES,
        [(day, 1, 1, 1, 1, amount, loaded_at) for day, amount, loaded_at in rows],
    )


@pytest.fixture
def inbox(spark, tmp_path):
    dimensions = {
        STORES: [(1, "Quay", None, None)],
        STORE_DAY_CAPS: [(1, "2025-03-01", 100)],
    }
    write_parquet_tables(tmp_path / "inbox", dimensions)
    return tmp_path / "inbox"


@pytest.fixture(scope="module")
def shuffled_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("shuffled")
    inputs = generate_edge_case_tables()
    for table in (LOADED_SALES, SALES_FEED):
        rows = inputs.pop(table)
        random.Random(1).shuffle(rows)
        # The last file is small, so that it leaves most partitions untouched.
        for file_rows in (rows[3::2], rows[4::2], rows[:3]):
            append_parquet_file(folder, table, file_rows)
    return write_parquet_tables(folder, inputs)


@pytest.fixture(scope="module")
def crashed_twice(request, spark, shuffled_folder, tmp_path_factory):
    """Run each stream to completion, crashing it just before and just after its second commit."""
    root = tmp_path_factory.mktemp("streams")

    def run_with_crashes(name):
        run_stream = partial(
            get_all_queries()[name], spark, shuffled_folder, files_per_batch=1
        )
        for crash_point in ({"before_edition": 2}, {"after_edition": 2}):
            with pytest.raises(StreamingQueryException, match="Stopped"):
                run_stream(
                    warehouse=FaultInjectingWarehouse(
                        spark, str(root / name), **crash_point
                    )
                )
        return run_stream(warehouse=root / name)

    return run_cases_concurrently(request, run_with_crashes)


@pytest.mark.parametrize("case", STREAMING_QUERIES)
def test_stream_matches_batch_with_shuffled_input_and_two_crashes(
    case, crashed_twice, shuffled_folder
):
    assert_matches_sql(
        crashed_twice[case].result(), shuffled_folder, sql.load_statement(case)
    )


@pytest.mark.parametrize("grain", ["day", "week", "month"])
def test_late_rows_raise_update_and_withdraw_an_alert(spark, inbox, tmp_path, grain):
    source = ParquetFolder(spark, str(inbox))
    warehouse = Warehouse(spark, str(tmp_path), grain)
    append_sales_file(inbox, ("2025-02-22", 100, "2025-02-23"))
    date_range = DateRange.starting(date(2025, 3, 1), 1)
    query = watches.start_drop_alerts(
        source.stream(SALES),
        source.read(STORES),
        warehouse,
        date_range,
        every="100 milliseconds",
    )

    def process_and_get_pct_changes():
        query.processAllAvailable()
        return [row.pct_change for row in warehouse.read(watches.LIVE_ALERTS).collect()]

    try:
        assert process_and_get_pct_changes() == [-1.0]
        append_sales_file(inbox, ("2025-03-01", 50, "2025-03-02"))
        assert process_and_get_pct_changes() == [-0.5]
        append_sales_file(inbox, ("2025-02-22", -40, "2025-06-01"))
        assert process_and_get_pct_changes() == []
    finally:
        query.stop()


def test_only_refund_with_earlier_load_time_changes_cap_crossing(
    spark, inbox, warehouse
):
    def ingest_and_get_crossings(amount, loaded_at):
        append_sales_file(inbox, ("2025-03-01", amount, loaded_at))
        crossings_df = streams.stream_cap_crossings(
            spark, str(inbox), warehouse=warehouse
        )
        return crossings_df.select("crossed_at", "revenue_at_crossing")

    assert_rows_equal(
        ingest_and_get_crossings(120, "2025-03-01 12:00"), [("2025-03-01 12:00", 120)]
    )
    assert_rows_equal(
        ingest_and_get_crossings(-120, "2025-03-01 13:00"), [("2025-03-01 12:00", 120)]
    )
    assert_rows_equal(ingest_and_get_crossings(-20, "2025-03-01 11:00"), [])


def test_late_upload_splits_upload_gap(spark, inbox, warehouse):
    def ingest_and_get_gaps(*load_times):
        append_sales_file(inbox, *((None, None, loaded_at) for loaded_at in load_times))
        return streams.stream_upload_silences(spark, str(inbox), warehouse=warehouse)

    assert_rows_equal(
        ingest_and_get_gaps("2025-03-01", "2025-03-05"),
        [(1, "2025-03-01", "2025-03-05", 96)],
    )
    assert_rows_equal(
        ingest_and_get_gaps("2025-03-02 12:00"),
        [(1, "2025-03-02 12:00", "2025-03-05", 60)],
    )
    assert_rows_equal(ingest_and_get_gaps("2025-03-04"), [])


def test_micro_batch_rewrites_only_affected_gap_partitions(spark, inbox, warehouse):
    def ingest_and_get_rewritten_months(*load_times):
        before = warehouse.current().versions(silences.CLOSED_SILENCES)
        append_sales_file(inbox, *((None, None, loaded_at) for loaded_at in load_times))
        streams.stream_upload_silences(spark, str(inbox), warehouse=warehouse)
        after = warehouse.current().versions(silences.CLOSED_SILENCES)
        return sorted({period[:7] for period, _ in before.items() ^ after.items()})

    months = ["2025-01", "2025-02", "2025-03"]
    assert (
        ingest_and_get_rewritten_months(
            "2025-01-01", "2025-01-20", "2025-02-20", "2025-03-20"
        )
        == months
    )
    assert ingest_and_get_rewritten_months("2025-03-21") == []
    assert ingest_and_get_rewritten_months("2025-04-02") == ["2025-04"]
    assert ingest_and_get_rewritten_months("2025-01-10") == ["2025-01"]


def test_stream_starts_empty_and_ingests_files_with_old_mtime(spark, inbox, warehouse):
    def process_and_get_revenue():
        totals_df = streams.stream_store_day_totals(
            spark, str(inbox), warehouse=warehouse
        )
        return [row.revenue for row in totals_df.collect()]

    (inbox / "fact_sales.parquet").mkdir()
    assert process_and_get_revenue() == []
    append_sales_file(inbox, ("2025-03-01", 1, "2025-03-02"))
    assert process_and_get_revenue() == [1]
    append_sales_file(inbox, ("2025-03-01", 2, "2025-03-02"))
    os.utime(inbox / "fact_sales.parquet" / "part-1.parquet", (10**9, 10**9))
    assert process_and_get_revenue() == [3]


def test_stream_rejects_file_with_missing_column(spark, inbox):
    append_parquet_file(inbox, SALES, [])
    with pytest.raises(SchemaError, match="loaded_at is missing"):
        ParquetFolder(spark, str(inbox)).stream(LOADED_SALES)


def test_stream_fails_to_resume_when_checkpoint_is_missing(spark, inbox, warehouse):
    append_sales_file(inbox, ("2025-03-01", 1, "2025-03-02"))
    with warehouse.edit() as txn:
        txn.marks["store_day_totals_last_batch"] = 7
    with pytest.raises(
        StreamingQueryException, match="does not match published batch 7"
    ):
        streams.stream_store_day_totals(spark, str(inbox), warehouse=warehouse)
