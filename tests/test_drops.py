from datetime import date, timedelta

import pytest

from tests.building import (
    assert_rows_equal,
    to_multiset,
    make_stores_df,
    make_revenue_df,
)
from tillstar.functions.dates import DateRange
from tillstar.operators import drops
from tillstar.operators.drops import DropRule

DAY = date(2024, 6, 14)

# Each case is (daily totals, baseline day count, baseline average, methods expected to alert).
# Totals are for the same weekday, from five weeks before DAY through DAY: "-" means no row,
# "null" a row with a null amount and "a+b" two rows.
CASES = {
    "steady": ("- 100 100 100 100 100", 4, 100, []),
    "exactly 30%": ("- 100 100 100 100 70", 4, 100, [1, 2]),
    "just under 30%": ("- 100 100 100 100 70.01", 4, 100, []),
    "30% that doubles just miss": ("- 7 7 7 7 4.90", 4, 7, []),
    "silent store": ("- 100 100 100 100 -", 4, 100, [1, 2]),
    "a gap is not zero": ("- 100 100 100 - 60", 3, 100, [1]),
    "the fifth week is ignored": ("100 - - 100 100 10", 2, 100, [2]),
    "a zero day counts": ("- - 150 150 0 60", 3, 100, [1]),
    "a day without amounts": ("- - null 100 100 60", 3, 100, [1, 2]),
    "only days without amounts": ("- - null null null 60", 3, 0, []),
    "mean of days, not of rows": ("- 50+50 50+50 50+50 50+50 60", 4, 100, [1, 2]),
    "last week was a spike": ("- 100 100 100 200 100", 4, 125, [2]),
    "rise": ("- 100 100 100 100 500", 4, 100, []),
    "negative baseline": ("- -10 -10 -10 -10 10", 4, -10, []),
    "no history": ("- - - - - -", 0, 0, []),
}
EXPECTED_ALERTS = sorted(
    (method, store)
    for store, (*_, methods) in enumerate(CASES.values())
    for method in methods
)


@pytest.fixture
def stores(spark):
    return make_stores_df(spark, range(len(CASES)))


@pytest.fixture
def sales(spark):
    unknown_store_rows = [(99, DAY - timedelta(weeks=1), 100)]
    rows = [
        (store, DAY - timedelta(weeks=5 - week), None if amount == "null" else amount)
        for store, (totals, *_) in enumerate(CASES.values())
        for week, total in enumerate(totals.split())
        for amount in total.split("+")
        if total != "-"
    ]
    return make_revenue_df(spark, rows + unknown_store_rows)


def test_check_returns_sorted_alerts_for_day_before_run_date(sales, stores):
    alerts = drops.anomaly_check(sales, stores, "2024-6-15")
    assert_rows_equal(
        alerts.select("method", "store_id"), EXPECTED_ALERTS, ordered=True
    )
    assert tuple(alerts.first()) == (DAY, 1, 1, "Store 1", 70.0, 100.0, -0.3)


def test_each_method_runs_independently(sales, stores):
    for method, detect in (
        (1, drops.weekday_average_drops),
        (2, drops.week_over_week_drops),
    ):
        expected = [alert for alert in EXPECTED_ALERTS if alert[0] == method]
        assert_rows_equal(
            detect(sales, stores, DAY).select("method", "store_id"), expected
        )


def test_weekday_baseline_returns_day_count_and_average(sales, stores):
    expected = [(store, *case[1:3]) for store, case in enumerate(CASES.values())]
    assert_rows_equal(drops.weekday_baseline(sales, stores, DAY), expected)


def test_store_without_sales_has_zero_revenue(spark):
    sales = make_revenue_df(spark, [(1, DAY, "-2.50"), (2, DAY, None), (99, DAY, 1)])
    revenue = drops.store_day_revenue(sales, make_stores_df(spark, [1, 2, 3]), DAY)
    assert_rows_equal(revenue.drop("store_name"), [(1, "-2.50"), (2, 0), (3, 0)])


def test_threshold_weeks_and_min_days_are_configurable(sales, stores):
    rule = DropRule(threshold=0.9, weeks=5, min_days=3, methods=(1,))
    alerts = drops.anomaly_check(sales, stores, DAY + timedelta(days=1), rule)
    flagged_cases = [list(CASES)[row.store_id] for row in alerts.collect()]
    assert flagged_cases == ["silent store", "the fifth week is ignored"]


@pytest.mark.parametrize("length", [2, 9])
def test_backfill_matches_daily_checks(spark, length):
    rows = [
        (s, DAY + timedelta(days=n), (s * n) % 11)
        for s in (1, 2, 3)
        for n in range(-30, 5)
    ]
    sales = make_revenue_df(spark, rows)
    stores = make_stores_df(spark, [1, 2, 3])
    backfill = to_multiset(
        drops.anomaly_backfill(sales, stores, DateRange.starting(DAY, length))
    )
    checks = [
        drops.anomaly_check(sales, stores, DAY + timedelta(n + 1))
        for n in range(length)
    ]
    assert backfill
    assert sorted(backfill.elements()) == sorted(
        row for check in checks for row in to_multiset(check)
    )


def test_run_date_defaults_to_today():
    assert drops.get_check_date() == date.today() - timedelta(days=1)


@pytest.mark.parametrize(
    "settings",
    [
        {"threshold": 0},
        {"weeks": 2},
        {"min_days": 0},
        {"methods": ()},
        {"methods": (3,)},
    ],
)
def test_rejects_invalid_rule_settings(settings):
    with pytest.raises(ValueError):
        DropRule(**settings)
