"""Forecasts, risk scores and other fitted models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.dates import DAYS_PER_WEEK, DateRange
from tillstar.models import (
    clusters,
    demand_response,
    drop_risk,
    effects,
    forecast,
    level_shifts,
    smoothing,
)
from tillstar.plans.defaults import HISTORY, LAST_FOUR_WEEKS, LAST_QUARTER
from tillstar.sources.locations import Location, read_tables
from tillstar.sources.tables import PRODUCTS, SALES, STORES


def store_revenue_forecast(
    spark: SparkSession, data: Location, *, days: DateRange = LAST_FOUR_WEEKS
) -> DataFrame:
    """Backtest daily store revenue forecasts against actuals, training on data before ``days``."""
    return forecast.backtest_forecast(*read_tables(spark, data, SALES, STORES), days)


def drop_risk_scores(
    spark: SparkSession, data: Location, *, days: DateRange = LAST_QUARTER
) -> DataFrame:
    """Predict each store's probability of a weekday-average alert, as of the previous evening."""
    return drop_risk.drop_risk_scores(*read_tables(spark, data, SALES, STORES), days)


def smoothed_weekday_baseline(spark: SparkSession, data: Location) -> DataFrame:
    """Compute an exponentially smoothed baseline per store and weekday."""
    return smoothing.smoothed_weekday_baseline(*read_tables(spark, data, SALES, STORES))


def store_and_day_effects(spark: SparkSession, data: Location) -> DataFrame:
    """Compare store-day revenue to the value expected from store and chain-wide day effects."""
    return effects.store_and_day_effects(*read_tables(spark, data, SALES, STORES))


def revenue_level_shifts(
    spark: SparkSession, data: Location, *, days: DateRange = HISTORY
) -> DataFrame:
    """Detect the week of a sustained level shift in each store's share of chain revenue."""
    sales, stores = read_tables(spark, data, SALES, STORES)
    num_full_weeks = days.num_days // DAYS_PER_WEEK
    return level_shifts.revenue_level_shifts(sales, stores, days.first, num_full_weeks)


def fit_demand_uplifts(spark: SparkSession, data: Location) -> DataFrame:
    """Fit each category's base units and its weekend, festival and season factors."""
    return demand_response.fit_demand_uplifts(
        *read_tables(spark, data, SALES, PRODUCTS)
    )


def price_elasticity(spark: SparkSession, data: Location) -> DataFrame:
    """Estimate each product's price elasticity of demand from realised prices."""
    return demand_response.price_elasticity(*read_tables(spark, data, SALES, PRODUCTS))


def store_mix_clusters(spark: SparkSession, data: Location, *, k: int = 4) -> DataFrame:
    """Cluster stores into peer groups by category mix."""
    return clusters.cluster_stores_by_category_mix(
        *read_tables(spark, data, SALES, STORES, PRODUCTS), k
    )
