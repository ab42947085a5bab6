from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.building import (
    assert_rows_equal,
    make_feed_df,
    make_df,
    write_parquet_tables,
)
from tests.running import Stopped, FaultInjectingWarehouse, opened_files, recorded_plans
from tillstar.jobs.feeds import ingest_feed
from tillstar.jobs.ledgers import FEED_LINES
from tillstar.jobs.snapshots import SALES_CHANGES, sync_snapshot
from tillstar.operators.differences import expand_changes_to_rows, diff_sales
from tillstar.sources.folder import ParquetFolder
from tillstar.sources.tables import (
    CUSTOMERS,
    LOADED_SALES,
    PRODUCTS,
    SALES,
    STORED_SALES,
    STORES,
)

UNCHANGED_ROW = ("2025-01-05", 1, 1, 1, 1, 10)
DUPLICATED_ROW = ("2025-02-05", 1, 1, 1, 1, 10)
MISTYPED_ROW = ("2025-02-06", 2, None, 7, 1, 10)
CORRECTED_ROW = ("2025-02-06", 2, 7, None, 1, 10)
NULL_ROW = (None,) * 6
FIRST_SNAPSHOT = [
    UNCHANGED_ROW,
    UNCHANGED_ROW,
    DUPLICATED_ROW,
    DUPLICATED_ROW,
    DUPLICATED_ROW,
    MISTYPED_ROW,
    NULL_ROW,
]
SECOND_SNAPSHOT = [
    NULL_ROW,
    NULL_ROW,
    NULL_ROW,
    CORRECTED_ROW,
    DUPLICATED_ROW,
    UNCHANGED_ROW,
    UNCHANGED_ROW,
]
EXPECTED_CHANGES = [
    (2, *DUPLICATED_ROW, 3, 1, "removed"),
    (2, *MISTYPED_ROW, 1, 0, "removed"),
    (2, *CORRECTED_ROW, 0, 1, "added"),
    (2, *NULL_ROW, 1, 3, "added"),
]


def test_changes_are_applied_and_logged_once(spark, warehouse, like_a_cluster):
    assert_rows_equal(
        sync_snapshot(make_df(spark, SALES, FIRST_SNAPSHOT), warehouse), []
    )
    files = set(warehouse.read(SALES).inputFiles())
    second_df = make_df(spark, SALES, SECOND_SNAPSHOT)
    with pytest.raises(Stopped):
        sync_snapshot(
            second_df, FaultInjectingWarehouse(spark, warehouse.root, before_edition=2)
        )
    assert_rows_equal(warehouse.read(SALES), FIRST_SNAPSHOT)

    assert_rows_equal(sync_snapshot(second_df, warehouse), EXPECTED_CHANGES)
    assert_rows_equal(
        sync_snapshot(make_df(spark, SALES, SECOND_SNAPSHOT[::-1]), warehouse), []
    )
    assert_rows_equal(warehouse.read(SALES), SECOND_SNAPSHOT)
    assert_rows_equal(warehouse.read(SALES_CHANGES), EXPECTED_CHANGES)
    unchanged_files = files & set(warehouse.read(SALES).inputFiles())
    assert {Path(path).parent.name for path in unchanged_files} == {"period=2025-01-01"}


def test_sync_handles_empty_snapshots(spark, warehouse):
    for rows in ([], [UNCHANGED_ROW], []):
        sync_snapshot(make_df(spark, SALES, rows), warehouse)
        assert_rows_equal(warehouse.read(SALES), rows)
    expected_changes = [
        (2, *UNCHANGED_ROW, 0, 1, "added"),
        (3, *UNCHANGED_ROW, 1, 0, "removed"),
    ]
    assert_rows_equal(warehouse.read(SALES_CHANGES), expected_changes)


def test_unchanged_days_are_scanned_once(spark):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def count_unchanged_reads(day, units):
        read_count.add(str(day) == UNCHANGED_ROW[0])
        return units

    after_df = make_df(spark, SALES, SECOND_SNAPSHOT)
    after_df = after_df.withColumn(
        "units_sold", count_unchanged_reads("sale_date", "units_sold")
    )
    assert_rows_equal(
        diff_sales(make_df(spark, SALES, FIRST_SNAPSHOT), after_df),
        [row[1:] for row in EXPECTED_CHANGES],
    )
    assert read_count.value == SECOND_SNAPSHOT.count(UNCHANGED_ROW)


def test_fully_added_or_removed_sales_are_not_materialized_repeatedly(spark, warehouse):
    old_rows, new_rows = (
        [("2025-01-05", 1, 1, n, 1, amount) for n in range(100)] for amount in (10, 20)
    )
    sync_snapshot(make_df(spark, SALES, old_rows), warehouse)
    with opened_files() as files:
        sync_snapshot(make_df(spark, SALES, new_rows), warehouse)
    assert_rows_equal(warehouse.read(SALES), new_rows)
    scratch_files = [
        path for path in files if spark.conf.get("spark.checkpoint.dir") in path
    ]
    assert spark.read.parquet(*scratch_files).count() < 2 * len(old_rows + new_rows)


def test_sync_compares_in_one_shuffle_and_materializes_only_changed_keys(
    spark, warehouse
):
    old_rows, new_rows = (
        [("2025-01-05", 1, 1, n, 1, amount) for n in range(100)] for amount in (10, 20)
    )
    sync_snapshot(make_df(spark, SALES, old_rows), warehouse)
    with opened_files() as files, recorded_plans() as plans:
        sync_snapshot(make_df(spark, SALES, new_rows), warehouse)
    (checksum_plan,) = (plan for plan in plans if "xxhash64" in plan)
    assert checksum_plan.count("Exchange") == 1
    scratch_files = [
        path for path in files if spark.conf.get("spark.checkpoint.dir") in path
    ]
    materialized_df = spark.read.schema("store_id bigint, sale_date date").parquet(
        *scratch_files
    )
    assert_rows_equal(materialized_df, [(1, "2025-01-05")])


def test_sync_removes_individual_duplicates_with_null_or_far_future_dates(
    spark, warehouse
):
    def make_snapshot(copies):
        far_future_df = make_df(spark, SALES, [UNCHANGED_ROW] * copies)
        far_future_df = far_future_df.withColumn(
            "sale_date", F.lit("+12025-01-05").cast("date")
        )
        return far_future_df.union(make_df(spark, SALES, [NULL_ROW] * copies))

    for copies in (3, 2, 0):
        sync_snapshot(make_snapshot(copies), warehouse)
        assert_rows_equal(
            warehouse.read(SALES).select(F.year("sale_date")),
            [(12025,), (None,)] * copies,
        )


def test_sync_rewrites_only_partitions_changed_by_current_snapshot(spark, warehouse):
    for rows in ([], [UNCHANGED_ROW, DUPLICATED_ROW]):
        sync_snapshot(make_df(spark, SALES, rows), warehouse)
    files = set(warehouse.read(SALES).inputFiles())
    sync_snapshot(make_df(spark, SALES, [UNCHANGED_ROW, CORRECTED_ROW]), warehouse)
    assert_rows_equal(warehouse.read(SALES), [UNCHANGED_ROW, CORRECTED_ROW])
    unchanged_files = files & set(warehouse.read(SALES).inputFiles())
    assert {Path(path).parent.name for path in unchanged_files} == {"period=2025-01-01"}


def test_expand_changes_adds_duplicates_across_chunks_and_removes_latest(
    spark, like_a_cluster
):
    load_times = ["2025-02-08", None, "2025-02-07", "2025-02-07"]
    stored_df = make_df(
        spark,
        LOADED_SALES,
        [
            (*NULL_ROW, None),
            *((*DUPLICATED_ROW, loaded_at) for loaded_at in load_times),
        ],
    )
    changes_df = diff_sales(
        stored_df, make_df(spark, SALES, [NULL_ROW] * 8 + [DUPLICATED_ROW] * 2)
    )
    outcomes = zip(load_times, ["removed", "kept", "kept", "removed"])
    expected = [(*NULL_ROW, None, "added")] * 7 + [
        (*DUPLICATED_ROW, *outcome) for outcome in outcomes
    ]
    assert_rows_equal(
        expand_changes_to_rows(stored_df, changes_df, chunk_size=3), expected
    )


def test_feed_lines_removed_by_snapshot_can_be_reingested(spark, warehouse, tmp_path):
    dimension_rows = {
        STORES: [(1, None, None, None)],
        PRODUCTS: [(1, None, None, 1)],
        CUSTOMERS: [(1, "")],
    }
    dimensions = ParquetFolder(
        spark, write_parquet_tables(tmp_path / "in", dimension_rows)
    )
    feed_df = make_feed_df(
        spark,
        [
            ",".join(map(str, row))
            for row in (UNCHANGED_ROW, UNCHANGED_ROW, DUPLICATED_ROW)
        ],
        1,
    )
    sync_snapshot(make_df(spark, SALES, [UNCHANGED_ROW]), warehouse)
    ingest_feed(feed_df, dimensions, warehouse)

    sync_snapshot(make_df(spark, SALES, [UNCHANGED_ROW, UNCHANGED_ROW]), warehouse)
    assert_rows_equal(warehouse.read(STORED_SALES).select("line_id"), [(None,), (1,)])
    assert_rows_equal(warehouse.read(FEED_LINES).select("line_id"), [(1,)])

    assert_rows_equal(
        ingest_feed(feed_df, dimensions, warehouse).select("line_id"), [(2,), (3,)]
    )
    assert_rows_equal(
        warehouse.read(STORED_SALES).select("line_id"), [(None,), (1,), (2,), (3,)]
    )
    assert_rows_equal(warehouse.read(FEED_LINES).select("line_id"), [(1,), (2,), (3,)])
