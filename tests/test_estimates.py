"""Check that each estimate matches the exact result within its stated error bound."""

import math
import shutil

import pytest

from tests.building import to_multiset, make_df, make_stores_df, write_parquet_tables
from tests.comparing import connect_duckdb
from tillstar.operators import estimates as operators
from tillstar.plans import estimates, sql
from tillstar.sources.locations import read_tables
from tillstar.sources.tables import SALES


def test_reach_is_within_tolerance_at_every_grain(spark, folder):
    query = """
        SELECT ['region_month', 'region', 'month', 'all'][grouping(region, month) + 1],
               region, month, count(DISTINCT customer_id)
        FROM (SELECT *, date_trunc('month', sale_date)::DATE AS month FROM fact_sales)
        JOIN stores USING (store_id)
        WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
        GROUP BY CUBE (region, month)"""
    exact = connect_duckdb(folder).sql(query).fetchall()
    actual = estimates.approx_customer_reach(spark, folder).collect()
    assert len(actual) == len(exact)
    assert {row[:3]: row[3] for row in actual} == {
        row[:3]: pytest.approx(row[3], rel=0.03, abs=1) for row in exact
    }


def test_reach_ignores_duplicates_and_row_order(spark):
    sales = make_df(
        spark,
        SALES,
        [("2025-01-01", 1, 1, customer, 1, 1) for customer in range(30_000)],
    )
    original_reach, reach_with_duplicates = (
        to_multiset(
            operators.customer_reach(
                operators.build_reach_sketches(df, make_stores_df(spark, [1]))
            )
        )
        for df in (sales.coalesce(1), sales.union(sales).repartition(5))
    )
    assert original_reach == reach_with_duplicates


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    query = f"""
        SELECT day_type, is_festival, list(total ORDER BY total)
        FROM ({sql.load_statement("known_store_days")})
        JOIN ({sql.load_statement("calendar_days")}) USING (sale_date)
        WHERE total IS NOT NULL GROUP BY ALL"""
    totals_by_group = {
        row[:2]: row[2] for row in connect_duckdb(folder).sql(query).fetchall()
    }
    actual = estimates.approx_store_day_quantiles(spark, folder).collect()
    assert len(actual) == len({row[:3] for row in actual}) == 6 * len(totals_by_group)
    for row in actual:
        totals = totals_by_group[row[:2]]
        min_rank = max(math.floor(len(totals) * (row.pct - 0.5) / 100), 1)
        max_rank = math.ceil(len(totals) * (row.pct + 0.5) / 100)
        assert row.store_days == len(totals)
        assert totals[min_rank - 1] <= row.revenue <= totals[max_rank - 1]


def test_frequent_customers_are_exactly_those_meeting_share_threshold(spark, folder):
    query = """
        SELECT customer_id, count(*) AS own, sum(count(*)) OVER () AS everyone
        FROM fact_sales WHERE customer_id IS NOT NULL
        GROUP BY customer_id QUALIFY own * 500 >= everyone"""
    actual = estimates.approx_frequent_customers(spark, folder).collect()
    assert sorted(actual) == sorted(connect_duckdb(folder).sql(query).fetchall())


def test_customer_at_share_threshold_is_retained_despite_long_tail(spark):
    customers = [0] * 40 + [1] * 39 + list(range(2, 19_923)) + [None] * 5
    sales = make_df(
        spark, SALES, [(None, 1, 1, customer, 1, 1) for customer in customers]
    )
    assert operators.frequent_customers(sales.repartition(7)).collect() == [
        (0, 40, 20_000)
    ]


def test_sampled_revenue_is_within_sampling_error(spark, folder):
    query = """
        SELECT category, count(*), coalesce(sum(total_amount), 0),
               coalesce(sum(total_amount::DOUBLE ^ 2), 0)
        FROM fact_sales JOIN products USING (product_id) GROUP BY category"""
    exact = {row[0]: row[1:] for row in connect_duckdb(folder).sql(query).fetchall()}
    actual = estimates.sampled_category_revenue(spark, folder).collect()
    assert len(actual) == len(exact)
    for row in actual:
        row_count, revenue, sum_of_squares = exact[row.category]
        assert abs(row.sample_rows - row_count / 10) <= 2 + 2 * math.sqrt(row_count)
        assert abs(row.estimated_revenue - revenue) <= 20 * math.sqrt(sum_of_squares)


def test_duplicate_rows_are_sampled_independently(spark, tmp_path):
    folder = write_parquet_tables(
        tmp_path, {SALES: [("2025-01-01", 1, 1, 1, 1, 1)] * 10_000}
    )
    assert (
        850
        < operators.sample_rows(*read_tables(spark, folder, SALES), 10, 1).count()
        < 1150
    )


def test_sample_depends_on_seed_but_not_input_partitioning(
    spark, tiny_folder, configure
):
    def sample(seed):
        return to_multiset(
            operators.sample_rows(*read_tables(spark, tiny_folder, SALES), 10, seed)
        )

    first_sample = sample(1)
    configure({"spark.sql.files.maxPartitionBytes": "20k"})
    assert sample(1) == first_sample != sample(2)


def test_chunked_sampling_of_duplicates_matches_unchunked(spark):
    sales = make_df(
        spark, SALES, [(None, 1, 1, 1, 1, 1)] * 1001 + [(None, 2, 1, 1, 1, 1)] * 8
    )
    chunked_sample = operators.sample_rows(sales, 2, 1, chunk_size=100)
    assert to_multiset(chunked_sample) == to_multiset(
        operators.sample_rows(sales, 2, 1)
    )
