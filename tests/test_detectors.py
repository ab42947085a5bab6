"""Test detectors with interdependent results against pure-Python reference implementations."""

from collections import defaultdict
from datetime import date, timedelta
from fractions import Fraction

import pytest

from tests.building import assert_rows_equal, make_df, make_stores_df, make_revenue_df
from tests.comparing import connect_duckdb, compute_daily_totals
from tillstar.functions.dates import DateRange
from tillstar.operators import detectors, incidents
from tillstar.plans import alerts, sql
from tillstar.plans.defaults import HISTORY

MONDAY = date(2024, 1, 1)


def test_clean_baseline_drops_match_reference_implementation(spark, folder):
    expected = {}
    for store, totals in compute_daily_totals(folder).items():
        clean_totals = dict(totals)
        for day in (HISTORY.first + timedelta(n) for n in range(HISTORY.num_days)):
            lookback_days = (day - timedelta(weeks=week) for week in range(1, 9))
            window = [
                clean_totals[prior_day]
                for prior_day in lookback_days
                if prior_day in clean_totals
            ][:4]
            revenue = totals.get(day, 0)
            if (
                len(window) >= 3
                and sum(window) > 0
                and 10 * revenue * len(window) <= 7 * sum(window)
            ):
                baseline = Fraction(sum(window)) / len(window)
                change = pytest.approx(
                    float(Fraction(revenue) / baseline - 1), rel=1e-12
                )
                expected[day, store] = (revenue, len(window), float(baseline), change)
                clean_totals.pop(day, None)
    actual = alerts.clean_baseline_drops(spark, folder).collect()
    assert len(actual) == len(expected) > 0
    assert {row[:2]: row[2:] for row in actual} == expected


def test_sustained_drop_is_flagged_until_baseline_days_leave_lookback_window(spark):
    revenues = [100] * 4 + [70] * 10
    sales = make_revenue_df(
        spark, [(1, MONDAY + timedelta(weeks=n), x) for n, x in enumerate(revenues)]
    )
    date_range = DateRange.starting(MONDAY, 7 * len(revenues))
    flagged = detectors.clean_baseline_drops(
        sales, make_stores_df(spark, [1]), date_range
    )
    expected = [(MONDAY + timedelta(weeks=n), 4 if n < 9 else 3) for n in range(4, 10)]
    assert_rows_equal(flagged.select("check_date", "days_used"), expected)


def test_chain_wide_drop_flags_only_stores_with_larger_drops(spark):
    day = MONDAY + timedelta(weeks=1)
    revenues = {1: 50, 2: 50, 3: 35}
    sales = make_revenue_df(
        spark,
        [(s, MONDAY, 100) for s in revenues]
        + [(s, day, revenues[s]) for s in revenues],
    )
    flagged = detectors.chain_adjusted_drops(
        sales, make_stores_df(spark, revenues), DateRange(day, day)
    )
    assert_rows_equal(flagged, [(day, 3, 35, 100, 50.0, -0.3)])


def test_incidents_match_bfs_connected_components(spark, folder):
    backfill_sql = sql.load_statement("anomaly_backfill")
    query = f"""SELECT check_date, store_id, region, city
                FROM ({backfill_sql}) JOIN stores USING (store_id) WHERE method = 1"""
    locations = {
        row[:2]: row[2:] for row in connect_duckdb(folder).sql(query).fetchall()
    }
    colocated_alerts = defaultdict(list)
    for (day, store), location in locations.items():
        if all(location):
            colocated_alerts[day, location].append((day, store))

    expected, unvisited = [], set(locations)
    while unvisited:
        component = [unvisited.pop()]
        for day, store in component:
            temporal_neighbors = [
                (day + timedelta(offset), store) for offset in (-7, -1, 1, 7)
            ]
            neighbors = unvisited.intersection(
                temporal_neighbors + colocated_alerts[day, locations[day, store]]
            )
            component += neighbors
            unvisited -= neighbors
        summary = (
            *min(component),
            len(component),
            len({store for _, store in component}),
        )
        expected += [(*node, *summary) for node in component]
    assert_rows_equal(alerts.alert_incidents(spark, folder), expected)


def test_later_alert_merges_incidents_and_long_chains_stay_connected(spark):
    offsets = [0, 6, 7, *range(20, 700)]
    days = [MONDAY + timedelta(offset) for offset in offsets]
    alerts_df = make_df(
        spark, "check_date date, store_id bigint", [(day, 1) for day in days]
    )
    incidents_df = incidents.alert_incidents(alerts_df, make_stores_df(spark, [1]))
    sizes = incidents_df.select("incident_date", "incident_alerts").distinct()
    assert_rows_equal(sizes, [(days[0], 3), (days[3], 680)])
