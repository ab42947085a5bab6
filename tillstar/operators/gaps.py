"""Sales gap detection for stores and individual products."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import DateRange, date_literal
from tillstar.operators.partitioning import join_totals, get_parallelism
from tillstar.operators.series import STORE_DAY_KEYS, daily_revenue, trading_days

_STORE_PRODUCT_KEYS = ["store_id", "product_id"]
_NUM_BUCKETS = 1024
# Up to this many lines per selling day, shuffling all lines once moves less data than shuffling
# the deduplicated days twice.
_MAX_LINES_PER_DAY = 2


def silent_store_gaps(
    sales: DataFrame, stores: DataFrame, days: DateRange
) -> DataFrame:
    """Find each period of consecutive days in which a store has no sales rows.

    ``kind`` is ``never_sold`` if the gap covers the whole range, ``leading`` if the store had not
    opened yet, ``ongoing`` if sales have not resumed, and ``outage`` otherwise.
    """
    is_leading = F.col("first_day") == date_literal(days.first)
    is_ongoing = F.col("last_day") == date_literal(days.last)
    return (
        trading_days(daily_revenue(sales), stores, days)
        .select(
            "store_id",
            F.date_add("sale_date", 1).alias("first_day"),
            F.col("quiet_until").alias("last_day"),
            F.datediff("quiet_until", "sale_date").alias("silent_days"),
        )
        .filter(F.col("silent_days") > 0)
        .withColumn(
            "kind",
            F.when(is_leading & is_ongoing, "never_sold")
            .when(is_leading, "leading")
            .when(is_ongoing, "ongoing")
            .otherwise("outage"),
        )
    )


def stockout_suspects(
    sales: DataFrame,
    window_days: int = 28,
    min_selling_days: int = 10,
    min_missed_days: int = 10,
) -> DataFrame:
    """Find products that sold regularly in a store and then stopped while the store kept trading.

    ``selling_days`` counts the days the product sold in the ``window_days`` up to ``last_sold``.
    ``missed_days`` counts the store's trading days from then until ``next_sold``, or the end of the
    data. Gap lengths are computed from positions in a sorted array of each store's trading days.
    """
    valid_sales = sales.dropna(subset=list(STORE_DAY_KEYS))
    calendars = (
        valid_sales.select(*STORE_DAY_KEYS)
        .distinct()
        .groupBy("store_id")
        .agg(F.sort_array(F.collect_list("sale_date")).alias("traded_on"))
    )
    product_sales = valid_sales.filter(
        F.col("product_id").isNotNull() & (F.col("units_sold") > 0)
    )
    window = Window.partitionBy(_STORE_PRODUCT_KEYS).orderBy("day")
    day, next_day = F.col("day"), F.col("next_day")
    candidates = (
        _partition_by_store_and_product(
            product_sales.select(
                *_STORE_PRODUCT_KEYS, F.unix_date("sale_date").alias("day")
            )
        )
        .withColumn("next_day", F.lead(day).over(window))
        # Deduplicate by keeping the last line of each day.
        .filter(~day.eqNullSafe(next_day))
        .withColumn(
            "selling_days", F.count("*").over(window.rangeBetween(1 - window_days, 0))
        )
        .filter(F.col("selling_days") >= min_selling_days)
        .filter(next_day.isNull() | (next_day - day - 1 >= min_missed_days))
        .select(
            *_STORE_PRODUCT_KEYS,
            F.date_from_unix_date(day).alias("last_sold"),
            F.date_from_unix_date(next_day).alias("next_sold"),
            F.col("selling_days").cast("int"),
        )
    )
    last_sold_pos = F.array_position("traded_on", F.col("last_sold"))
    next_sold_pos = F.coalesce(
        F.array_position("traded_on", F.col("next_sold")), F.size("traded_on") + 1
    )
    return (
        join_totals(candidates, calendars, ["store_id"])
        .select(
            *candidates.columns,
            (next_sold_pos - last_sold_pos - 1).cast("int").alias("missed_days"),
        )
        .filter(F.col("missed_days") >= min_missed_days)
    )


def _partition_by_store_and_product(
    lines: DataFrame, lines_per_task: int = 500_000
) -> DataFrame:
    """Repartition lines by store and product, sized by row count. Duplicates may remain.

    Deduplicating first costs an extra shuffle, which only pays off for heavily duplicated keys such
    as best sellers. Counting lines per hash bucket detects those keys in bounded memory.
    """
    bucket = F.pmod(F.xxhash64(*_STORE_PRODUCT_KEYS), F.lit(_NUM_BUCKETS))
    distinct_count = F.approx_count_distinct(F.xxhash64(*lines.columns), rsd=0.1)
    bucket_counts = lines.groupBy(bucket).agg(F.count("*"), distinct_count).collect()
    if dedup_buckets := [
        bucket_id
        for bucket_id, num_lines, num_days in bucket_counts
        if num_lines > _MAX_LINES_PER_DAY * num_days
    ]:
        needs_dedup = bucket.isin(dedup_buckets)
        deduplicated = lines.filter(needs_dedup).distinct()
        all_deduplicated = len(dedup_buckets) == len(bucket_counts)
        lines = (
            deduplicated
            if all_deduplicated
            else deduplicated.union(lines.filter(~needs_dedup))
        )
    num_tasks = math.ceil(
        sum(num_lines for _, num_lines, _ in bucket_counts) / lines_per_task
    )
    return lines.repartition(
        max(get_parallelism(lines.sparkSession), num_tasks), *_STORE_PRODUCT_KEYS
    )
