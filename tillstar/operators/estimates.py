"""Approximate aggregates from mergeable sketches and samples, for exploring large tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.checksums import row_hash
from tillstar.functions.dates import month_start
from tillstar.functions.money import TOTAL_TYPE, sum_amounts, sum_or_zero
from tillstar.operators.enrichment import with_retail_calendar
from tillstar.operators.partitioning import repartition_by_keys
from tillstar.operators.series import store_day_totals

PERCENTILES = (5, 25, 50, 75, 95, 99)


def build_reach_sketches(
    sales: DataFrame, stores: DataFrame, precision: int = 14
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the buyers in each region and month.

    At the default precision a sketch takes at most 16 KB and has a standard error of 0.8%.
    """
    return (
        sales.dropna(subset=["customer_id", "sale_date"])
        .join(stores, "store_id")
        .groupBy("region", month_start("sale_date"))
        .agg(F.hll_sketch_agg("customer_id", precision).alias("sketch"))
    )


def customer_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ``buyers`` per region and month, per region, per month and overall."""
    by_region = F.grouping("region") == 0
    by_month = F.grouping("month") == 0
    grain = (
        F.when(by_region & by_month, "region_month")
        .when(by_region, "region")
        .when(by_month, "month")
        .otherwise("all")
    )
    # Union the sketch with itself, since an unmerged sketch's estimate depends on row order.
    merged = F.hll_union_agg("sketch")
    buyers = F.hll_sketch_estimate(F.hll_union(merged, merged))
    return (
        sketches.cube("region", "month")
        .agg(grain.alias("grain"), buyers.alias("buyers"))
        .select("grain", "region", "month", "buyers")
    )


def store_day_quantiles(
    sales: DataFrame,
    stores: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate store-day revenue percentiles by day type and festival flag.

    The relative rank error is at most ``1 / accuracy``.
    """
    estimates = F.percentile_approx(
        "revenue", [pct / 100 for pct in percentiles], accuracy
    )
    return (
        with_retail_calendar(store_day_totals(sales, stores))
        .groupBy("day_type", "is_festival")
        .agg(F.count("*").alias("store_days"), estimates.alias("estimates"))
        .select("*", F.posexplode("estimates").alias("position", "revenue"))
        .withColumn("pct", F.get(F.lit(list(percentiles)), "position"))
        .select("day_type", "is_festival", "pct", "store_days", "revenue")
    )


def frequent_customers(sales: DataFrame, one_in: int = 500) -> DataFrame:
    """Return customers with at least ``1 / one_in`` of the transactions that have a customer id.

    A fixed-size frequent-items sketch, which has no false negatives, selects the candidates. Only
    those are counted exactly, so the long tail of infrequent customers is never shuffled.
    """
    buyers = sales.select("customer_id").dropna()
    freq_items = buyers.freqItems(["customer_id"], support=1 / (2 * one_in))
    # There are at most 2 * one_in candidates, which bounds both the broadcast and collect_list.
    candidates = F.broadcast(
        freq_items.select(F.explode(freq_items[0]).alias("candidate"))
    )
    return (
        buyers.join(candidates, F.col("customer_id") == F.col("candidate"), "left")
        .groupBy("candidate")
        .count()
        .agg(
            F.collect_list(F.struct("candidate", "count")).alias("counts"),
            F.sum("count").alias("total_transactions"),
        )
        .select(
            F.inline("counts").alias("customer_id", "num_transactions"),
            "total_transactions",
        )
        .filter(F.col("customer_id").isNotNull())
        .filter(F.col("num_transactions") * one_in >= F.col("total_transactions"))
    )


def sample_rows(
    df: DataFrame, one_in: int, seed: int, chunk_size: int = 100_000
) -> DataFrame:
    """Take a deterministic sample, keeping each row with probability ``1 / one_in``.

    Selection hashes the seed, the row's values and its index among duplicates, so duplicates are
    sampled independently and the result does not depend on partitioning or row order. Heavily
    duplicated rows are split across tasks in chunks of ``chunk_size``.
    """

    def is_sampled(copy_number: Column) -> Column:
        hash_value = row_hash([F.lit(seed), copy_number, *df.columns])
        return F.shiftrightunsigned(hash_value, 1) <= (2**63 - 1) // one_in

    chunk_start = F.col("_first")
    num_copies = F.col("_copies")
    chunks = (
        df.groupBy(df.columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn(
            "_first", F.explode(F.sequence(F.lit(1), num_copies, F.lit(chunk_size)))
        )
        .filter((chunk_start < num_copies) | is_sampled(chunk_start))
    )
    return (
        repartition_by_keys(chunks, *df.columns, "_first")
        .withColumn(
            "_copy",
            F.explode(
                F.sequence(
                    chunk_start, F.least(chunk_start + chunk_size - 1, num_copies)
                )
            ),
        )
        .filter(is_sampled(F.col("_copy")))
        .select(df.columns)
    )


def estimate_category_revenue(
    sample: DataFrame, sales: DataFrame, products: DataFrame, one_in: int
) -> DataFrame:
    """Extrapolate revenue per category from a sample, including sold categories absent from it."""
    sample_totals = sample.groupBy("product_id").agg(
        F.count("*").alias("sample_rows"), sum_amounts("total_amount").alias("revenue")
    )
    return (
        sample_totals.unionByName(
            sales.select("product_id").distinct(), allowMissingColumns=True
        )
        .join(products, "product_id")
        .groupBy("category")
        .agg(
            F.coalesce(F.sum("sample_rows"), F.lit(0)).alias("sample_rows"),
            (sum_or_zero("revenue") * one_in)
            .cast(TOTAL_TYPE)
            .alias("estimated_revenue"),
        )
    )
