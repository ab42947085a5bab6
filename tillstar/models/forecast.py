"""Daily revenue forecasts: each store's recent level times a chain-wide seasonal factor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import DAYS_PER_WEEK, DateRange, date_literal
from tillstar.functions.money import nearest_mean, sum_or_zero
from tillstar.models.seasonality import fit_day_factors, with_day_factor
from tillstar.operators.series import STORE_DAY_KEYS, store_day_totals
from tillstar.sources.scratch import materialize

NAIVE_WEEKS = 4

# Weights are scaled up because Spark's percentile requires integer frequencies.
_FULL_WEIGHT = 1_000_000


def forecast_revenue(
    daily: DataFrame,
    stores: DataFrame,
    horizon: DateRange,
    half_life_days: float = 28.0,
    closed_after_days: int = 14,
) -> DataFrame:
    """Compute a ``forecast`` for each store and day in the horizon from earlier daily totals.

    The level is a weighted median of the store's seasonally adjusted revenue, making it robust to
    recent festivals and data entry errors. Weights halve every ``half_life_days``. A store with no
    revenue in the last ``closed_after_days`` is treated as closed and gets a forecast of 0.
    """
    start = date_literal(horizon.first)
    history = daily.filter((F.col("sale_date") < start) & (F.col("revenue") > 0))
    factors = fit_day_factors(history)
    age_days = F.datediff(start, "sale_date")
    weight = F.ceil(F.pow(0.5, age_days / half_life_days) * _FULL_WEIGHT)
    level = F.percentile(F.col("revenue") / F.col("factor"), 0.5, weight)
    levels = (
        with_day_factor(history, factors)
        .groupBy("store_id")
        .agg(F.when(F.min(age_days) <= closed_after_days, level).alias("level"))
    )
    forecast = F.round(F.coalesce("level", F.lit(0.0)) * F.col("factor"), 2)
    return (
        with_day_factor(
            stores.select("store_id", horizon.each_day().alias("sale_date")), factors
        )
        .join(levels, "store_id", "left")
        .select(*STORE_DAY_KEYS, forecast.alias("forecast"))
    )


def backtest_forecast(
    sales: DataFrame, stores: DataFrame, horizon: DateRange
) -> DataFrame:
    """Return the forecast with ``actual`` revenue and a ``naive`` four-week weekday mean."""
    daily = materialize(store_day_totals(sales, stores))
    weekday = F.weekday("sale_date").alias("weekday")
    lookback = NAIVE_WEEKS * DAYS_PER_WEEK
    naive_forecast = (
        daily.filter(
            DateRange.starting(horizon.first, lookback)
            .shifted(-lookback)
            .holds("sale_date")
        )
        .groupBy("store_id", weekday)
        .agg(nearest_mean(sum_or_zero("revenue"), F.lit(NAIVE_WEEKS)).alias("naive"))
    )
    return (
        forecast_revenue(daily, stores, horizon)
        .select("*", weekday)
        .join(naive_forecast, ["store_id", "weekday"], "left")
        .join(daily.filter(horizon.holds("sale_date")), list(STORE_DAY_KEYS), "left")
        .select(
            *STORE_DAY_KEYS,
            F.coalesce("revenue", F.lit(0)).alias("actual"),
            F.coalesce("naive", F.lit(0.0)).alias("naive"),
            "forecast",
        )
    )
