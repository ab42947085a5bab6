"""Analyses of the alert history, used to explain alerts and tune the check."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import DAYS_PER_WEEK, DateRange
from tillstar.functions.money import TOTAL_TYPE, sum_amounts, sum_or_zero
from tillstar.operators import drops
from tillstar.operators.drops import (
    DEFAULT_RULE,
    WEEK_OVER_WEEK,
    WEEKDAY_AVERAGE,
    DropRule,
)
from tillstar.operators.partitioning import repartition_by_keys
from tillstar.operators.series import STORE_DAY_KEYS, daily_revenue, of_known_stores
from tillstar.sources.scratch import materialize

MORNING_CHECK_HOUR = 6
THRESHOLDS_PCT = tuple(range(10, 101, 10))


def alert_episodes(alerts: DataFrame) -> DataFrame:
    """Group each store's alerts on consecutive days into episodes.

    ``lost_revenue`` counts each day once, using the weekday average when both methods alert.
    """
    shortfall = F.col("baseline") - F.col("revenue")
    alert_days = alerts.groupBy("store_id", "check_date").agg(
        F.count("*").alias("num_alerts"),
        F.min("pct_change").alias("worst_change"),
        F.min_by(shortfall, "method").alias("lost_revenue"),
    )
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    row_number = F.row_number().over(
        Window.partitionBy("store_id").orderBy("check_date")
    )
    return (
        alert_days.withColumn("episode", F.date_sub("check_date", row_number))
        .groupBy("store_id", "episode")
        .agg(
            F.min("check_date").alias("first_day"),
            F.max("check_date").alias("last_day"),
            F.sum("num_alerts").alias("num_alerts"),
            F.min("worst_change").alias("worst_change"),
            F.sum("lost_revenue").alias("lost_revenue"),
        )
        .drop("episode")
    )


def alert_category_breakdown(
    sales: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    days: DateRange,
    rule: DropRule = DEFAULT_RULE,
) -> DataFrame:
    """Break down each week-over-week alert into revenue gains and losses by category.

    Unknown products fall into the null category, so the differences sum to the alert's total.
    Only sales on the alert dates and their baseline dates are aggregated by category.
    """
    weekly_rule = replace(rule, methods=(WEEK_OVER_WEEK,), weeks=1, min_days=1)
    comparison_dates = F.array("check_date", F.date_sub("check_date", DAYS_PER_WEEK))
    alert_store_days = materialize(
        drops.anomaly_backfill(sales, stores, days, weekly_rule).select(
            "check_date", "store_id", F.explode(comparison_dates).alias("sale_date")
        )
    )
    is_check_date = F.col("sale_date") == F.col("check_date")
    amount = F.col("total_amount")
    loss_window = Window.partitionBy("check_date", "store_id").orderBy("difference")
    return (
        sales.filter(drops.build_required_days_filter(days, weeks=1))
        .join(alert_store_days, list(STORE_DAY_KEYS))
        .join(products, "product_id", "left")
        .groupBy("check_date", "store_id", "category")
        .agg(
            sum_or_zero(F.when(is_check_date, amount)).alias("revenue"),
            sum_or_zero(F.when(~is_check_date, amount)).alias("last_week"),
        )
        .withColumn(
            "difference", (F.col("revenue") - F.col("last_week")).cast(TOTAL_TYPE)
        )
        .withColumn("loss_rank", F.rank().over(loss_window))
    )


def threshold_sweep(
    sales: DataFrame,
    stores: DataFrame,
    days: DateRange,
    rule: DropRule = DEFAULT_RULE,
    thresholds_pct: Sequence[int] = THRESHOLDS_PCT,
) -> DataFrame:
    """Count the store-days that each threshold would flag, split by the methods that flag them."""
    history = drops.weekday_history(daily_revenue(sales), days, rule.weeks)
    threshold = F.explode(F.lit(sorted(set(thresholds_pct)))).alias("threshold_pct")
    method_1_flagged, method_2_flagged = (
        F.coalesce(F.col(change_col) <= -F.col("threshold_pct") / 100, F.lit(False))
        for change_col in ("change_1", "change_2")
    )
    conditions = {
        "only_method_1": method_1_flagged & ~method_2_flagged,
        "only_method_2": method_2_flagged & ~method_1_flagged,
        "both_methods": method_1_flagged & method_2_flagged,
    }
    daily_counts = (
        of_known_stores(history, stores)
        .select(
            "check_date",
            rule.change(WEEKDAY_AVERAGE).alias("change_1"),
            rule.change(WEEK_OVER_WEEK).alias("change_2"),
        )
        .select("*", threshold)
        .filter(method_1_flagged | method_2_flagged)
        .groupBy("threshold_pct", "check_date")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    all_thresholds = sales.sparkSession.range(1).select(threshold)
    return (
        daily_counts.unionByName(all_thresholds, allowMissingColumns=True)
        .groupBy("threshold_pct")
        .agg(
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in conditions),
            F.count("check_date").alias("days_alerted"),
        )
    )


def regional_drop_days(
    sales: DataFrame,
    stores: DataFrame,
    days: DateRange,
    rule: DropRule = DEFAULT_RULE,
    min_stores: int = 2,
) -> DataFrame:
    """Return days when the weekday average flags at least half of a region's checkable stores."""
    baseline = rule.baseline(WEEKDAY_AVERAGE)
    is_alerted = rule.flags(WEEKDAY_AVERAGE)
    num_alerted = F.col("stores_alerted")
    return (
        drops.weekday_history(daily_revenue(sales), days, rule.weeks)
        .join(stores.filter(F.col("region").isNotNull()), "store_id")
        .groupBy("region", "check_date")
        .agg(
            F.count(baseline).alias("stores_checked"),
            F.count_if(is_alerted).alias("stores_alerted"),
            F.sum(F.when(is_alerted, baseline - F.col("revenue"))).alias(
                "lost_revenue"
            ),
        )
        .filter(
            (num_alerted >= min_stores) & (num_alerted * 2 >= F.col("stores_checked"))
        )
    )


def late_data_alert_revisions(
    sales: DataFrame,
    stores: DataFrame,
    days: DateRange,
    rule: DropRule = DEFAULT_RULE,
    check_hour: int = MORNING_CHECK_HOUR,
) -> DataFrame:
    """Compare alerts as of each morning's check with alerts that include late-arriving data.

    ``sales`` requires ``loaded_at``. An alert's ``verdict`` is ``confirmed`` if both raise it,
    ``withdrawn`` if only the morning check does, or ``missed`` if only the complete data does.
    """
    daily = _totals_as_of_check(sales, stores, days, rule.weeks, check_hour)
    is_final = F.col("is_final")
    snapshots = (
        drops.explode_to_checks(daily, rule.weeks)
        .filter(days.holds("check_date"))
        .withColumn("is_final", F.explode(F.lit([False, True])))
        .filter(is_final | (F.col("missed") <= F.col("weeks_back")))
        .withColumn(
            "revenue",
            F.when(is_final, F.col("final")).otherwise(F.get("seen", "weeks_back")),
        )
    )
    keys = ("store_id", "is_final")
    verdict = (
        F.when(F.col("early_change").isNull(), "missed")
        .when(F.col("final_change").isNull(), "withdrawn")
        .otherwise("confirmed")
    )
    alert_keys = ("check_date", "method", "store_id")
    return (
        drops.flag_drops(drops.aggregate_checks(snapshots, keys), rule, keys)
        .groupBy(*alert_keys)
        .agg(
            F.max(F.when(~is_final, F.col("pct_change"))).alias("early_change"),
            F.max(F.when(is_final, F.col("pct_change"))).alias("final_change"),
        )
        .select(*alert_keys, verdict.alias("verdict"), "early_change", "final_change")
    )


def _totals_as_of_check(
    sales: DataFrame, stores: DataFrame, days: DateRange, weeks: int, check_hour: int
) -> DataFrame:
    """Compute each store-day's ``final`` total and the total ``seen`` by each check that uses it.

    ``missed`` is the number of those checks that ran before any of the day's rows were loaded.
    """
    # A row is read by its own day's check, then by one per week. Count those that ran before it loaded.
    mornings_late = F.datediff(
        (F.col("loaded_at") - F.make_dt_interval(hours=F.lit(check_hour))).cast("date"),
        "sale_date",
    )
    missed_checks = F.greatest(F.ceil(mornings_late / DAYS_PER_WEEK), F.lit(0))
    partial_totals = daily_revenue(
        sales.filter(drops.build_required_days_filter(days, weeks)).withColumn(
            "missed", missed_checks
        ),
        ["store_id", "missed"],
    )
    as_of_totals = (
        sum_amounts(F.when(F.col("missed") <= weeks_back, F.col("revenue")))
        for weeks_back in range(weeks + 1)
    )
    return (
        repartition_by_keys(of_known_stores(partial_totals, stores), "store_id")
        .groupBy(*STORE_DAY_KEYS)
        .agg(
            sum_amounts("revenue").alias("final"),
            F.array(*as_of_totals).alias("seen"),
            F.min("missed").alias("missed"),
        )
    )
