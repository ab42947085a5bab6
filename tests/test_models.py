"""Test each model against a reference implementation, an invariant or holdout data."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import (
    assert_rows_equal,
    to_multiset,
    make_df,
    make_stores_df,
    make_revenue_df,
)
from tests.comparing import connect_duckdb, compute_daily_totals
from tillstar.models import (
    clusters,
    drop_risk,
    effects,
    forecast,
    level_shifts,
    unusual_sales,
)
from tillstar.plans import audits, models, sql
from tillstar.plans.defaults import LAST_FOUR_WEEKS, LAST_QUARTER
from tillstar.sources.locations import read_tables
from tillstar.sources.tables import PRODUCTS, SALES, STORES

MONDAY = date(2024, 1, 1)


def triple_sales_from(sales_df, start_date):
    is_on_or_after = F.col("sale_date") >= F.lit(start_date)
    amount = F.when(is_on_or_after, F.col("total_amount") * 3).otherwise(
        F.col("total_amount")
    )
    return sales_df.where(~is_on_or_after | (F.col("product_id") > 300)).withColumn(
        "total_amount", amount
    )


def test_forecast_outperforms_weekday_mean_on_holdout(spark, chain_folder):
    backtest_pdf = (
        models.store_revenue_forecast(spark, chain_folder)
        .toPandas()
        .astype({"actual": float})
    )
    assert (backtest_pdf.forecast - backtest_pdf.actual).abs().sum() < 0.8 * (
        backtest_pdf.naive - backtest_pdf.actual
    ).abs().sum()


def test_backtest_covers_every_store_and_day(spark, folder):
    rows = models.store_revenue_forecast(spark, folder).collect()
    totals = compute_daily_totals(folder)
    num_stores = len(connect_duckdb(folder).sql("FROM stores").fetchall())
    assert len(rows) == len({row[:2] for row in rows}) == 28 * num_stores
    lookback_days = [LAST_FOUR_WEEKS.first - timedelta(n) for n in range(1, 29)]
    for row in rows:
        series = totals.get(row.store_id, {})
        same_weekday = [
            day for day in lookback_days if day.weekday() == row.sale_date.weekday()
        ]
        assert row.actual == series.get(row.sale_date, 0)
        assert row.naive == float(sum(series.get(day, 0) for day in same_weekday) / 4)
        assert 0 <= row.forecast < math.inf
        assert series or row.forecast == 0


def test_forecast_has_no_leakage_from_holdout(spark, chain_folder):
    sales_df, stores_df = read_tables(spark, chain_folder, SALES, STORES)
    forecasts = [
        to_multiset(
            forecast.backtest_forecast(df, stores_df, LAST_FOUR_WEEKS).drop("actual")
        )
        for df in (sales_df, triple_sales_from(sales_df, LAST_FOUR_WEEKS.first))
    ]
    assert forecasts[0] == forecasts[1]


def test_risk_scores_meet_minimum_auc_on_holdout(spark, chain_folder):
    scores_pdf = models.drop_risk_scores(spark, chain_folder).toPandas()
    num_positive = scores_pdf.alerted.sum()
    num_negative = (~scores_pdf.alerted).sum()
    u_statistic = (
        scores_pdf.risk.rank()[scores_pdf.alerted].sum()
        - num_positive * (num_positive + 1) / 2
    )
    assert u_statistic / (num_positive * num_negative) >= 0.7


def test_risk_labels_match_weekday_average_alerts(spark, folder):
    rows = models.drop_risk_scores(spark, folder).collect()
    conn = connect_duckdb(folder)
    alerts = conn.sql(sql.load_statement("anomaly_backfill")).fetchall()
    assert len(rows) == LAST_QUARTER.num_days * len(conn.sql("FROM stores").fetchall())
    assert all(0 <= row.risk <= 1 for row in rows)
    assert {(row.check_date, 1, row.store_id) for row in rows if row.alerted} == {
        alert[:3]
        for alert in alerts
        if alert[1] == 1 and alert[0] >= LAST_QUARTER.first
    }


@pytest.mark.parametrize("day", [LAST_QUARTER.first, date(2025, 11, 15)])
def test_risk_scores_have_no_same_day_or_future_leakage(spark, chain_folder, day):
    sales_df, stores_df = read_tables(spark, chain_folder, SALES, STORES)
    score_dfs = [
        drop_risk.drop_risk_scores(df, stores_df, LAST_QUARTER).drop("alerted")
        for df in (sales_df, triple_sales_from(sales_df, day))
    ]
    is_on_or_before = F.col("check_date") <= F.lit(day)
    assert to_multiset(score_dfs[0].where(is_on_or_before)) == to_multiset(
        score_dfs[1].where(is_on_or_before)
    )


def test_smoothing_matches_reference_implementation(spark, folder):
    def fit_exponential_smoothing(totals, alpha_pct):
        levels, counts, loss = {}, defaultdict(int), 0.0
        for day, total in sorted(totals.items()):
            error = float(total) - levels.setdefault(day.isoweekday(), float(total))
            levels[day.isoweekday()] += alpha_pct / 100 * error
            counts[day.isoweekday()] += 1
            loss += error**2
        return loss, levels, counts

    expected = {}
    for store, totals in compute_daily_totals(folder).items():
        fits = {
            alpha: fit_exponential_smoothing(totals, alpha)
            for alpha in range(10, 100, 10)
        }
        min_loss = min(loss for loss, *_ in fits.values())
        alpha = min(
            alpha for alpha, (loss, *_) in fits.items() if loss <= min_loss * (1 + 1e-9)
        )
        _, levels, counts = fits[alpha]
        for weekday, level in levels.items():
            expected[store, weekday] = (
                alpha,
                counts[weekday],
                pytest.approx(level, rel=1e-12),
            )
    actual = models.smoothed_weekday_baseline(spark, folder).collect()
    assert len(actual) == len(expected)
    assert {row[:2]: row[2:] for row in actual} == expected


def assert_is_proportional_fit(fitted_df):
    fitted_pdf = fitted_df.toPandas().astype({"revenue": float})
    for group_col in ("store_id", "sale_date"):
        sums = fitted_pdf.groupby(group_col)[["revenue", "expected"]].sum()
        np.testing.assert_allclose(sums.expected, sums.revenue, rtol=1e-10)
    np.testing.assert_allclose(
        fitted_pdf.performance, fitted_pdf.revenue / fitted_pdf.expected
    )
    # The ratio of expected revenue between any two stores is constant across their shared dates.
    log_expected = np.log(
        fitted_pdf.pivot(index="sale_date", columns="store_id", values="expected")
    )
    for store in log_expected:
        log_ratios = log_expected.sub(log_expected[store], axis="index")
        assert (log_ratios.max() - log_ratios.min()).max() < 1e-10


def test_effects_match_store_and_day_marginal_totals(spark, folder):
    fitted_df = models.store_and_day_effects(spark, folder)
    series = compute_daily_totals(folder).items()
    expected = [
        (store, *day_total)
        for store, totals in series
        for day_total in totals.items()
        if day_total[1] > 0
    ]
    assert_rows_equal(fitted_df.select("store_id", "sale_date", "revenue"), expected)
    assert_is_proportional_fit(fitted_df)


def test_effects_converge_with_minimal_date_overlap_between_stores(spark):
    rng = random.Random(5)
    overlapping_keys = [(store, 3 * store + n) for store in range(15) for n in range(4)]
    disconnected_keys = [(20, 200), (21, 201), (21, 202)]
    rows = [
        (store, MONDAY + timedelta(n), rng.randrange(1, 1000))
        for store, n in overlapping_keys + disconnected_keys
    ]
    stores_df = make_stores_df(spark, range(22))
    assert_is_proportional_fit(
        effects.store_and_day_effects(make_revenue_df(spark, rows), stores_df)
    )


def test_level_shifts_detect_step_change_and_ignore_constant_share(spark):
    weeks = [MONDAY + timedelta(weeks=n) for n in range(20)]
    rows = [(1, day, 30 if day < weeks[9] else 10) for day in weeks]
    rows += [(2, day, 20) for day in weeks[9:]] + [(3, day, 70) for day in weeks]
    stores_df = make_stores_df(spark, [1, 2, 3, 4])
    shifts_df = level_shifts.revenue_level_shifts(
        make_revenue_df(spark, rows), stores_df, MONDAY, len(weeks)
    )
    assert {row[:2]: row[2:] for row in shifts_df.collect()} == {
        (1, weeks[9]): pytest.approx((0.3, 0.1)),
        (2, weeks[9]): pytest.approx((0.0, 0.2)),
    }


def test_uplifts_match_row_level_ridge_regression(spark, folder):
    query = f"""SELECT category, ln(units_sold), 1, day_type = 'weekend', is_festival,
                       season = 'summer', season = 'winter'
                FROM (FROM fact_sales WHERE units_sold > 0) JOIN products USING (product_id)
                JOIN ({sql.load_statement("calendar_days")}) USING (sale_date)"""
    observations = defaultdict(list)
    for category, *values in connect_duckdb(folder).sql(query).fetchall():
        observations[category].append(values)
    expected = {}
    for category, values in observations.items():
        y, x = np.hsplit(np.array(values, dtype=float), [1])
        coefficients = np.linalg.solve(
            x.T @ x + np.diag([0, 1, 1, 1, 1]), x.T @ y
        ).ravel()
        expected[category] = pytest.approx(
            (len(values), *np.exp(coefficients)), rel=1e-9
        )
    actual = models.fit_demand_uplifts(spark, folder).collect()
    assert {row[0]: row[1:] for row in actual} == expected


def test_clusters_are_compact_and_consistent_with_centroids(spark, folder):
    clusters_pdf = (
        models.store_mix_clusters(spark, folder)
        .toPandas()
        .set_index("store_id")
        .sort_index()
    )
    query = """SELECT store_id, coalesce(category, '?') AS category, sum(total_amount) AS revenue
               FROM fact_sales JOIN stores USING (store_id) JOIN products USING (product_id)
               WHERE total_amount > 0 GROUP BY ALL"""
    revenue = (
        connect_duckdb(folder)
        .sql(query)
        .df()
        .pivot(index="store_id", columns="category")
        .fillna(0)
    )
    profiles = revenue.div(revenue.sum(axis="columns"), axis="index")
    centroids = profiles.groupby(clusters_pdf.cluster_id).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[
        np.arange(len(clusters_pdf)), clusters_pdf.cluster_id
    ]

    assert list(clusters_pdf.index) == list(profiles.index)
    assert list(centroids.index) == [0, 1, 2, 3]
    np.testing.assert_allclose(
        clusters_pdf.revenue.astype(float), revenue.sum(axis="columns")
    )
    np.testing.assert_allclose(clusters_pdf.distance, assigned_distances, atol=1e-9)
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).all()
    assert (assigned_distances**2).sum() <= 0.75 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("profiles", [1, 3, 4])
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, profiles):
    products_df = make_df(
        spark, PRODUCTS, [(n, None, str(n) if n else None, 1) for n in range(4)]
    )
    product_by_store = {store: store if store < profiles else 0 for store in range(200)}
    sales_df = make_df(
        spark,
        SALES,
        [
            (None, store, product, 1, 1, store + 1)
            for store, product in product_by_store.items()
        ],
    )
    clusters_df = clusters.cluster_stores_by_category_mix(
        sales_df, make_stores_df(spark, product_by_store), products_df
    )
    assert_rows_equal(
        clusters_df,
        [
            (store, store + 1, product, 0.0)
            for store, product in product_by_store.items()
        ],
    )


def test_clustering_handles_high_cardinality_categories(spark):
    products_df = make_df(
        spark, PRODUCTS, [(n, None, str(n), 1) for n in range(25_000)]
    )
    # Stores 1 and 2 each sell 12,000 categories evenly and differ in one; 3 and 4 sell only category 0.
    products_by_store = {1: range(12_000), 2: range(1, 12_001), 3: [0], 4: [0]}
    rows = [
        (None, store, product, 1, 1, 1)
        for store, products in products_by_store.items()
        for product in products
    ]
    sales_df = make_df(spark, SALES, rows)
    stores_df = make_stores_df(spark, products_by_store)
    clusters_df = clusters.cluster_stores_by_category_mix(
        sales_df, stores_df, products_df, k=2
    )
    distance = pytest.approx(math.sqrt(2) / 24_000, rel=1e-6)
    expected = [
        (1, 12_000, 0, distance),
        (2, 12_000, 0, distance),
        (3, 1, 1, 0),
        (4, 1, 1, 0),
    ]
    assert sorted(clusters_df.collect()) == expected


def test_detects_1000x_unit_outliers_regardless_of_peer_group_size(spark):
    saturday = MONDAY + timedelta(5)
    group_sizes = [1, 2, 9, 10]
    rows = [(MONDAY, 1, size, 0, 2, 20) for size in group_sizes] * 200
    rows += [
        (saturday, 1, size, 0, 2, 20) for size in group_sizes for _ in range(size - 1)
    ]
    # Product 11 has no other sales, so it falls back to the category baseline.
    outliers = [
        (saturday, 1, product, 0, 2000, 20_000) for product in [*group_sizes, 11]
    ]
    outliers.append((None, 1, 1, 0, 2000, 20_000))
    products_df = make_df(spark, PRODUCTS, [(n, None, "Cables", 10) for n in range(12)])
    unusual_df = unusual_sales.unusual_sales_rows(
        make_df(spark, SALES, rows + outliers), products_df
    )
    expected = [(*row, "too_many_units") for row in outliers]
    assert_rows_equal(unusual_df.select(*SALES.columns, "reason"), expected)


def test_detects_injected_data_entry_errors_with_reasons(spark):
    rng = random.Random(2)
    normal_rows = [
        (MONDAY, 1, 1, 0, units, units * rng.choice([100] * 6 + [98, 95, 70]))
        for units in rng.choices([20, 30, 30, 30, 30, 40, -1], k=300)
    ]
    injected_errors = [
        ((MONDAY, 1, 1, 1, 30, 30_000), "price_too_high", 3000),
        ((MONDAY, 1, 1, 2, 30, 300), "price_too_low", 3000),
        ((MONDAY, 1, 1, 3, 3000, 300_000), "too_many_units", 3000),
        ((MONDAY, 1, 1, 4, 30, -3000), "amount_contradicts_units", 3000),
        ((MONDAY, 1, 1, 9, 1, 100), "too_few_units", 3000),
        ((None, 1, 2, 5, 1, 500), "price_too_high", 50),
    ]
    unscorable_rows = [
        (MONDAY, 1, 99, 6, 1, 10**6),
        (MONDAY, 1, 1, 7, None, 1),
        (MONDAY, 1, 1, 8, 0, 0),
    ]
    sales_df = make_df(
        spark,
        SALES,
        normal_rows + [row for row, *_ in injected_errors] + unscorable_rows,
    )
    products_df = make_df(spark, PRODUCTS, [(1, "a", "a", 100), (2, "b", "b", 50)])
    actual = unusual_sales.unusual_sales_rows(sales_df, products_df).collect()
    assert {
        row.customer_id: (row.reason, float(row.expected_amount)) for row in actual
    } == {
        row[3]: (reason, pytest.approx(expected_amount, rel=0.01))
        for row, reason, expected_amount in injected_errors
    }
    assert all(
        row.distortion == row.total_amount - row.expected_amount for row in actual
    )


def test_detects_10x_amounts_in_chain_data_with_low_flag_rate(spark, chain_folder):
    sales_df, products_df = read_tables(spark, chain_folder, SALES, PRODUCTS)
    price_ratio = F.try_divide(
        "total_amount", F.col("units_sold") * F.col("unit_price")
    )
    inflated_df = (
        sales_df.join(products_df, "product_id")
        .where(price_ratio > Decimal(5))
        .select(sales_df.columns)
    )
    unusual_rows = to_multiset(
        audits.unusual_sales_rows(spark, chain_folder).select(sales_df.columns)
    )
    assert to_multiset(inflated_df) and to_multiset(inflated_df) <= unusual_rows
    assert unusual_rows.total() < 0.01 * sales_df.count()
