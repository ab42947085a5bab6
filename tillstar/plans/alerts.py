"""Queries for the daily revenue-drop check, alert history and additional anomaly detectors."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.dates import DateRange
from tillstar.jobs import checks
from tillstar.jobs.run_log import ALERT_LOG, RUN_LEDGER
from tillstar.operators import (
    alert_analysis,
    coverage,
    detectors,
    drops,
    gaps,
    incidents,
)
from tillstar.operators.drops import DEFAULT_RULE, WEEKDAY_AVERAGE, DropRule
from tillstar.plans.defaults import CHECK_DATE, HISTORY, LAST_QUARTER, RUN_AT, RUN_DATE
from tillstar.sources.locations import (
    Location,
    Target,
    open_source,
    open_warehouse,
    read_tables,
)
from tillstar.sources.scratch import new_scratch_path
from tillstar.sources.tables import CHECK_RUNS, LOADED_SALES, PRODUCTS, SALES, STORES


def store_day_revenue(
    spark: SparkSession, data: Location, *, day: date = CHECK_DATE
) -> DataFrame:
    """Return each store's revenue on ``day``, including stores with no sales."""
    return drops.store_day_revenue(*_read_check_inputs(spark, data, day, weeks=0), day)


def weekday_baseline(
    spark: SparkSession, data: Location, *, day: date = CHECK_DATE
) -> DataFrame:
    """Return each store's mean revenue on the same weekday over the four weeks before ``day``."""
    return drops.weekday_baseline(*_read_check_inputs(spark, data, day), day)


def weekday_average_drops(
    spark: SparkSession,
    data: Location,
    *,
    day: date = CHECK_DATE,
    rule: DropRule = DEFAULT_RULE,
) -> DataFrame:
    """Find stores whose revenue on ``day`` fell 30% or more below their four-week weekday mean."""
    return drops.weekday_average_drops(
        *_read_check_inputs(spark, data, day, rule.weeks), day, rule
    )


def week_over_week_drops(
    spark: SparkSession,
    data: Location,
    *,
    day: date = CHECK_DATE,
    rule: DropRule = DEFAULT_RULE,
) -> DataFrame:
    """Find stores whose revenue on ``day`` fell 30% or more week over week."""
    return drops.week_over_week_drops(
        *_read_check_inputs(spark, data, day, weeks=1), day, rule
    )


def anomaly_check(
    spark: SparkSession,
    data: Location,
    *,
    run_date: date = RUN_DATE,
    rule: DropRule = DEFAULT_RULE,
    warehouse: Target = None,
) -> DataFrame:
    """Check the day before the run date with both methods, log the report and return the alerts."""
    source = open_source(spark, data)
    target = open_warehouse(spark, warehouse)
    return checks.run_daily_check(source, target, run_date, rule).alerts


def anomaly_report(
    spark: SparkSession,
    data: Location,
    *,
    run_at: datetime = RUN_AT,
    rule: DropRule = DEFAULT_RULE,
    output: str | None = None,
) -> DataFrame:
    """Run the check, write its text report to a new directory and return the report lines."""
    run = checks.run_check(open_source(spark, data), run_at.date(), rule, run_at)
    checks.write_report(run.report, output or new_scratch_path(spark, "report"))
    return run.report.select("line_no", "line").orderBy("line_no")


def append_anomaly_log(
    spark: SparkSession,
    data: Location,
    *,
    rule: DropRule = DEFAULT_RULE,
    warehouse: Target = None,
) -> DataFrame:
    """Log a report for every nightly run and manual replay, and return the full log."""
    source = open_source(spark, data)
    target = open_warehouse(spark, warehouse)
    checks.log_check_runs(source, target, source.read(CHECK_RUNS), rule)
    return target.read(ALERT_LOG)


def check_coverage(
    spark: SparkSession,
    data: Location,
    *,
    days: DateRange = LAST_QUARTER,
    rule: DropRule = DEFAULT_RULE,
    warehouse: Target = None,
) -> DataFrame:
    """Log new check runs and report days that are unchecked or received late rows after a check."""
    source = open_source(spark, data)
    target = open_warehouse(spark, warehouse)
    checks.log_check_runs(source, target, source.read(CHECK_RUNS), rule)
    sales = source.read(LOADED_SALES, drops.get_required_days(days, rule.weeks))
    return coverage.check_coverage(target.read(RUN_LEDGER), sales, days, rule.weeks)


def anomaly_backfill(
    spark: SparkSession,
    data: Location,
    *,
    days: DateRange = HISTORY,
    rule: DropRule = DEFAULT_RULE,
    warehouse: Target = None,
) -> DataFrame:
    """Backfill the check for every day in a range and write the alerts to the warehouse."""
    source = open_source(spark, data)
    target = open_warehouse(spark, warehouse)
    return checks.backfill_alerts(source, target, days, rule)


def alert_episodes(
    spark: SparkSession,
    data: Location,
    *,
    days: DateRange = HISTORY,
    rule: DropRule = DEFAULT_RULE,
) -> DataFrame:
    """Group each store's consecutive alert days into episodes, with the revenue lost in each."""
    alerts = drops.anomaly_backfill(
        *_read_check_inputs(spark, data, days, rule.weeks), days, rule
    )
    return alert_analysis.alert_episodes(alerts)


def alert_incidents(
    spark: SparkSession, data: Location, *, days: DateRange = HISTORY
) -> DataFrame:
    """Group weekday-average alerts that are linked by location and time into incidents."""
    sales, stores = _read_check_inputs(spark, data, days)
    alerts = drops.anomaly_backfill(
        sales, stores, days, DropRule(methods=(WEEKDAY_AVERAGE,))
    )
    return incidents.alert_incidents(alerts, stores)


def alert_category_breakdown(
    spark: SparkSession, data: Location, *, days: DateRange = HISTORY
) -> DataFrame:
    """Break down the revenue change of each week-over-week alert by category."""
    inputs = read_tables(
        spark, data, SALES, STORES, PRODUCTS, days=drops.get_required_days(days, 1)
    )
    return alert_analysis.alert_category_breakdown(*inputs, days)


def threshold_sweep(
    spark: SparkSession, data: Location, *, days: DateRange = HISTORY
) -> DataFrame:
    """Return the alert count at each threshold and how often the two methods agree."""
    return alert_analysis.threshold_sweep(*_read_check_inputs(spark, data, days), days)


def regional_drop_days(
    spark: SparkSession, data: Location, *, days: DateRange = HISTORY
) -> DataFrame:
    """Find days on which at least half of a region's stores had a revenue drop."""
    return alert_analysis.regional_drop_days(
        *_read_check_inputs(spark, data, days), days
    )


def late_data_alert_revisions(
    spark: SparkSession,
    data: Location,
    *,
    days: DateRange = HISTORY,
    rule: DropRule = DEFAULT_RULE,
) -> DataFrame:
    """Use late-arriving data to label morning-run alerts as confirmed, withdrawn or missed."""
    required_days = drops.get_required_days(days, rule.weeks)
    inputs = read_tables(spark, data, LOADED_SALES, STORES, days=required_days)
    return alert_analysis.late_data_alert_revisions(*inputs, days, rule)


def region_category_drops(
    spark: SparkSession,
    data: Location,
    *,
    days: DateRange = HISTORY,
    rule: DropRule = DEFAULT_RULE,
) -> DataFrame:
    """Detect revenue drops per region and category."""
    required_days = drops.get_required_days(days, rule.weeks)
    inputs = read_tables(spark, data, SALES, STORES, PRODUCTS, days=required_days)
    return detectors.region_category_drops(*inputs, days, rule)


def chain_adjusted_drops(
    spark: SparkSession, data: Location, *, days: DateRange = HISTORY
) -> DataFrame:
    """Detect week-over-week drops relative to the rest of the chain."""
    return detectors.chain_adjusted_drops(
        *read_tables(spark, data, SALES, STORES), days
    )


def clean_baseline_drops(
    spark: SparkSession, data: Location, *, days: DateRange = HISTORY
) -> DataFrame:
    """Detect drops against a baseline that excludes previously flagged days."""
    return detectors.clean_baseline_drops(
        *read_tables(spark, data, SALES, STORES), days
    )


def robust_revenue_outliers(spark: SparkSession, data: Location) -> DataFrame:
    """Detect revenue drops and spikes relative to each store's typical dispersion."""
    return detectors.robust_revenue_outliers(*read_tables(spark, data, SALES, STORES))


def silent_store_gaps(
    spark: SparkSession, data: Location, *, days: DateRange = HISTORY
) -> DataFrame:
    """Find date ranges in which a store reported no sales."""
    return gaps.silent_store_gaps(*_read_check_inputs(spark, data, days, weeks=0), days)


def stockout_suspects(spark: SparkSession, data: Location) -> DataFrame:
    """Find products that sold regularly in a store, then stopped while the store kept trading."""
    return gaps.stockout_suspects(*read_tables(spark, data, SALES))


def _read_check_inputs(
    spark: SparkSession,
    data: Location,
    checked: date | DateRange,
    weeks: int = DEFAULT_RULE.weeks,
) -> list[DataFrame]:
    """Read sales for the checked days and the same weekdays in the prior ``weeks``, plus stores."""
    days = DateRange(checked, checked) if isinstance(checked, date) else checked
    return read_tables(
        spark, data, SALES, STORES, days=drops.get_required_days(days, weeks)
    )
