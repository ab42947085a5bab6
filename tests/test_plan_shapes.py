"""Tests for the physical plan properties that let queries scale to large tables."""

import re

import pytest
from pyspark.sql import functions as F
from tests.running import get_physical_plan, recorded_plans
from tillstar.jobs.merging import replace_groups
from tillstar.operators import demand, drops
from tillstar.operators.series import STORE_DAY_KEYS
from tillstar.plans.catalogue import get_all_queries
from tillstar.sources.folder import ParquetFolder
from tillstar.sources.locations import read_tables
from tillstar.sources.tables import DEMAND_LINES, LOADED_SALES, PRODUCTS, SALES, STORES

QUERIES = get_all_queries()

# Queries that join row-level sales to another table, and the number of such joins in the final plan.
ROW_LEVEL_JOINS = {
    "cap_daily_revenue": 1,
    "cap_impact": 2,
    "sales_cube": 1,
    "price_realisation": 1,
    "price_elasticity": 1,
    "demand_band_compliance": 3,
    "unusual_sales_rows": 2,
    "demand_band": 2,
    "apply_product_mix": 2,
    "price_lines": 1,
}
SKEWED_ROWS = {
    SALES.name: (
        LOADED_SALES,
        "units_sold",
        ("2025-12-06", 1, 7, 1, 1, 500, "2025-12-06 12:00"),
    ),
    DEMAND_LINES.name: (DEMAND_LINES, "demand_id", (0, "2025-12-06", 1, 7, 1, 5, 1)),
}


class SkewedSource(ParquetFolder):
    """Source with over a third of sales and demand rows on one store, day, product and customer."""

    def read(self, table, days=None):
        df = super().read(table, days)
        if table.name not in SKEWED_ROWS:
            return df
        template_table, varying_col, values = SKEWED_ROWS[table.name]
        counter = F.explode(F.sequence(F.lit(1), F.lit(60_000)))
        hot_key_df = template_table.row(self.spark, *values).withColumn(
            varying_col, counter
        )
        # Spark detects skew by compressed size, so the rows must differ in the columns a query reads.
        hot_key_df = hot_key_df.withColumn(
            "total_amount", F.pmod(F.hash(varying_col), 50_000)
        )
        return df.union(table.conform(hot_key_df)).repartition(8)


@pytest.fixture
def skewed(spark, chain_folder, configure):
    """Return a source with a hot key and disable automatic broadcast joins."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    return SkewedSource(spark, chain_folder)


def count_skew_joins(df):
    df.toArrow()
    return get_physical_plan(df).count("skew=true")


@pytest.mark.parametrize(("name", "joins"), ROW_LEVEL_JOINS.items())
def test_row_level_joins_use_skew_join_when_broadcast_is_disabled(
    spark, name, joins, skewed
):
    assert count_skew_joins(QUERIES[name](spark, skewed)) == joins


def test_replace_groups_uses_skew_join_for_hot_store_day(skewed, warehouse):
    sales_df = skewed.read(SALES)
    with warehouse.edit() as txn:
        for bucket in range(4):
            txn.append(SALES, sales_df.filter(F.pmod("units_sold", F.lit(4)) == bucket))
        replaced_df = replace_groups(
            txn, SALES, STORE_DAY_KEYS, sales_df.filter("units_sold = 60000")
        )
    assert count_skew_joins(replaced_df) == 1


def test_category_breakdown_uses_skew_join_for_hot_product(spark, skewed):
    assert count_skew_joins(QUERIES["alert_category_breakdown"](spark, skewed)) >= 1


def test_repeated_sales_audit_shuffles_all_sales_only_once(spark, chain_folder):
    with recorded_plans() as plans:
        result_df = QUERIES["repeated_sales_audit"](spark, chain_folder)
    assert "".join(plans).count("Exchange") == 1
    # On the second sales scan, a semi join filters out already resolved rows before any shuffle.
    plan_above_scan = get_physical_plan(result_df).rpartition("fact_sales")[0]
    assert "LeftSemi" in plan_above_scan.rpartition("Exchange")[2]


def test_calendar_uplift_scans_sales_once(spark, tiny_folder):
    with recorded_plans() as plans:
        plans.append(get_physical_plan(QUERIES["calendar_uplift"](spark, tiny_folder)))
    assert len(re.findall("FileScan.*total_amount", "\n".join(plans))) == 1


def test_planning_grid_partitions_are_balanced_across_cores(spark, chain_folder):
    grid_df = QUERIES["planning_grid"](spark, chain_folder)
    partition_sizes = [
        row["count"]
        for row in grid_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        max(partition_sizes)
        <= 4 * sum(partition_sizes) / spark.sparkContext.defaultParallelism
    )


def test_daily_check_scans_once_with_filter_pushdown_and_column_pruning(
    spark, tiny_folder, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    alerts_df = drops.anomaly_check(
        *read_tables(spark, tiny_folder, SALES, STORES), "2025-12-07"
    )
    (scan,) = re.findall("FileScan.*fact_sales.*", get_physical_plan(alerts_df))
    assert (
        "In(sale_date, [2025-11-08,2025-11-15,2025-11-22,2025-11-29,2025-12-06])"
        in scan
    )
    assert "struct<sale_date:date,store_id:bigint,total_amount:decimal(18,2)>" in scan


def test_dashboard_reports_share_one_scan(spark, tiny_folder):
    with recorded_plans() as plans:
        QUERIES["dashboard_refresh"](spark, tiny_folder)
    assert len(re.findall("FileScan.*total_amount", "\n".join(plans))) == 1
