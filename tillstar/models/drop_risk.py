"""Logistic regression for the next-day probability of a weekday-average alert.

Each day's baseline is available by the end of the previous day. An alert is likely if the baseline
is high relative to the store's current expected revenue for that type of day, if recent revenue was
low, or if the store's revenue is volatile.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import DateRange, date_literal
from tillstar.models.seasonality import fit_day_factors, with_day_factor
from tillstar.operators.drops import (
    DEFAULT_RULE,
    WEEKDAY_AVERAGE,
    DropRule,
    weekday_history,
)
from tillstar.operators.series import (
    daily_revenue,
    densify_daily_revenue,
    of_known_stores,
)
from tillstar.sources.scratch import materialize

LEVEL_DAYS = 56

_KEY_COLUMNS = ["store_id", "check_date"]


def drop_risk_scores(
    sales: DataFrame,
    stores: DataFrame,
    days: DateRange,
    rule: DropRule = DEFAULT_RULE,
    training_days: int = 365,
) -> DataFrame:
    """Return the predicted ``risk`` and actual ``alerted`` outcome for each store and day.

    The model is trained on the ``training_days`` before the range, and each day's features use only
    earlier days. A day without a qualifying baseline cannot alert and has a risk of 0.
    """
    check_range = days.widened(before=training_days)
    input_range = check_range.widened(before=max(LEVEL_DAYS, rule.reach))
    start = date_literal(days.first)
    recent_sales = sales.filter(input_range.holds("sale_date"))
    daily = materialize(of_known_stores(daily_revenue(recent_sales), stores))
    factors = fit_day_factors(daily.filter(F.col("sale_date") < start))
    checks = weekday_history(daily, check_range, rule.weeks).select(
        *_KEY_COLUMNS,
        rule.baseline(WEEKDAY_AVERAGE).alias("baseline"),
        rule.flags(WEEKDAY_AVERAGE).alias("alerted"),
    )
    features = _build_features()
    examples = materialize(
        _compute_trailing_stats(
            with_day_factor(densify_daily_revenue(daily, stores, input_range), factors)
        )
        .filter(check_range.holds("check_date"))
        .join(checks, _KEY_COLUMNS, "left")
        .select(
            *_KEY_COLUMNS,
            F.coalesce("alerted", F.lit(False)).alias("alerted"),
            F.col("baseline").isNotNull().alias("checkable"),
            *(value.alias(name) for name, value in features.items()),
        )
    )
    training = examples.filter(F.col("checkable") & (F.col("check_date") < start))
    risk = F.when(
        F.col("checkable"), _fit_risk_model(training, list(features))
    ).otherwise(0.0)
    return examples.filter(days.holds("check_date")).select(
        *_KEY_COLUMNS, "alerted", risk.alias("risk")
    )


def _compute_trailing_stats(series: DataFrame) -> DataFrame:
    """Compute per-store rolling stats of seasonally adjusted revenue, excluding the current day."""
    window = Window.partitionBy("store_id").orderBy("sale_date")
    adjusted = F.col("adjusted")
    positive = F.when(adjusted > 0, adjusted)
    return series.withColumn("adjusted", F.col("revenue") / F.col("factor")).select(
        "store_id",
        F.col("sale_date").alias("check_date"),
        "factor",
        F.avg(positive).over(window.rowsBetween(-LEVEL_DAYS, -1)).alias("level"),
        F.stddev_pop(F.log(positive))
        .over(window.rowsBetween(-LEVEL_DAYS, -1))
        .alias("spread"),
        *(
            F.avg(adjusted)
            .over(window.rowsBetween(-num_days, -1))
            .alias(f"mean_{num_days}d")
            for num_days in (1, 3, 7)
        ),
    )


def _build_features() -> dict[str, Column]:
    def clip(value: Column, low: float, high: float) -> Column:
        return F.least(F.greatest(value, F.lit(low)), F.lit(high))

    def ratio_to_level(mean_col: str) -> Column:
        return clip(F.col(mean_col) / F.col("level"), 0.0, 1.0)

    expected = F.col("level") * F.col("factor")
    return {
        "stretch": F.log(clip(F.col("baseline") / expected, 0.25, 4.0)),
        "volatility": F.log(clip(F.col("spread"), 0.05, 2.0)),
        "form_1d": ratio_to_level("mean_1d"),
        "form_3d": ratio_to_level("mean_3d"),
        "form_7d": ratio_to_level("mean_7d"),
        "silent": (ratio_to_level("mean_1d") == 0).cast("double"),
    }


def _fit_risk_model(training: DataFrame, feature_cols: list[str]) -> Column:
    """Fit the model and return the alert probability as an expression on the feature columns."""
    label = F.col("alerted").cast("double")
    (alert_rate,) = training.agg(F.coalesce(F.avg(label), F.lit(0.0))).first()
    if alert_rate in (0.0, 1.0):
        return F.lit(alert_rate)
    vectors = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        training
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-5).fit(
        vectors.withColumn("label", label)
    )
    # Four decimals are precise enough and mask noise from nondeterministic summation order.
    log_odds = F.lit(round(model.intercept, 4))
    for name, weight in zip(feature_cols, model.coefficients):
        log_odds += F.col(name) * round(float(weight), 4)
    return 1 / (1 + F.exp(-log_odds))
