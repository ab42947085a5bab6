import random
import re
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.building import assert_rows_equal, make_df
from tests.running import get_physical_plan
from tillstar.operators.gaps import _partition_by_store_and_product, stockout_suspects
from tillstar.sources.tables import SALES


def generate_sales_with_gaps():
    """Generate sales with closed days, gaps, returns, duplicates and nulls in every column used."""
    rng = random.Random(5)
    days = [date(2025, 1, 1) + timedelta(n) for n in range(120) if n % 7] + [None]
    rows = [
        (day, store, product, 1, rng.choice([1, 1, 1, 1, 1, 1, 2, 0, -1, None]), 1)
        for n, day in enumerate(days)
        for store in (1, 2, None)
        for offset, product in enumerate([1, 2, 3, 4, None])
        if (n + 9 * offset) % 45 < 32 + offset
    ]
    return rows + rng.choices(rows, k=300)


def reference_suspected_gaps(rows, window_days, min_selling_days, min_missed_days):
    trading_dates = defaultdict(set)
    sale_dates = defaultdict(set)
    for day, store, product, _, units, _ in rows:
        if day and store:
            trading_dates[store].add(day)
            if product and (units or 0) > 0:
                sale_dates[store, product].add(day)
    for (store, product), days in sale_dates.items():
        for last_sale in days:
            next_sale = min((day for day in days if day > last_sale), default=None)
            selling_days = sum(
                0 <= (last_sale - day).days < window_days for day in days
            )
            missed_days = sum(
                last_sale < day < (next_sale or date.max)
                for day in trading_dates[store]
            )
            if selling_days >= min_selling_days and missed_days >= min_missed_days:
                yield store, product, last_sale, next_sale, selling_days, missed_days


@pytest.mark.parametrize("rule", [(28, 10, 10), (5, 4, 2), (1, 1, 1), (3, 0, 0)])
def test_suspected_stockouts_match_reference_implementation(
    spark, like_a_cluster, rule
):
    rows = generate_sales_with_gaps()
    expected = list(reference_suspected_gaps(rows, *rule))
    assert expected
    assert_rows_equal(stockout_suspects(make_df(spark, SALES, rows), *rule), expected)


@pytest.mark.parametrize("best_sellers", [{1}, {1, 2, 3, 4}])
def test_multiple_lines_per_day_count_as_one_selling_day(spark, best_sellers):
    rows = generate_sales_with_gaps()
    duplicates = [row for row in rows if row[2] in best_sellers] * 5
    actual = stockout_suspects(make_df(spark, SALES, rows + duplicates))
    assert_rows_equal(actual, reference_suspected_gaps(rows, 28, 10, 10))


def test_partition_size_is_bounded_with_skewed_product(spark):
    lines = spark.range(25_000).selectExpr(
        "1 AS store_id", "least(id, 20000) AS product_id", "id % 30 AS day"
    )
    partitioned_df = _partition_by_store_and_product(lines, lines_per_task=1000)
    assert (
        max(
            size
            for _, size in partitioned_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        <= 1000
    )


def test_empty_sales_return_no_stockouts(spark):
    assert_rows_equal(stockout_suspects(make_df(spark, SALES, [])), [])


def test_selling_days_are_shuffled_once_and_joined_to_calendar_once(
    spark, like_a_cluster
):
    plan = get_physical_plan(
        stockout_suspects(make_df(spark, SALES, generate_sales_with_gaps()))
    )
    assert len(re.findall("Exchange hashpartitioning.*product_id", plan)) == 1
    assert plan.count("Join") == 1
    assert "Broadcast" not in plan
