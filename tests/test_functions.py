import math
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.building import assert_rows_equal, make_df
from tillstar.functions import money
from tillstar.functions.dates import DateRange, format_timestamp_ntz, interval_to_hours
from tillstar.functions.parsing import parse_date_argument, parse_date
from tillstar.operators.enrichment import with_retail_calendar

MAX_CENTS = 10**18 - 1
cents_strategy = st.integers(-MAX_CENTS, MAX_CENTS) | st.integers(-1000, 1000)


def amount(in_cents: int) -> Decimal:
    return Decimal(in_cents).scaleb(-2)


def round_half_away_from_zero(value: Fraction) -> int:
    magnitude = math.floor(abs(value) + Fraction(1, 2))
    return -magnitude if value < 0 else magnitude


@given(
    st.lists(
        st.tuples(cents_strategy, cents_strategy.map(abs), cents_strategy.map(abs)),
        min_size=50,
        max_size=100,
    )
)
def test_prorate_amount_is_exact_over_full_range(spark, cases):
    cases = [(value, part, part + remainder + 1) for value, part, remainder in cases]
    df = make_df(
        spark,
        "value decimal(18,2), part decimal(18,2), whole decimal(28,2)",
        [tuple(map(amount, case)) for case in cases],
    )
    expected = [
        (amount(round_half_away_from_zero(Fraction(v * p, w))),) for v, p, w in cases
    ]
    assert_rows_equal(
        df.select(money.prorate_amount(*map(F.col, df.columns))), expected, ordered=True
    )


@given(
    st.lists(st.tuples(cents_strategy, st.integers(1, 12)), min_size=50, max_size=100)
)
def test_means_round_to_nearest_double_and_nearest_cent(spark, cases):
    df = make_df(
        spark, "total decimal(28,2), n bigint", [(amount(c), n) for c, n in cases]
    )
    means = df.select(
        money.nearest_mean(df.total, df.n), money.per_head(df.total, df.n)
    )
    expected = [
        (c / (100 * n), amount(round_half_away_from_zero(Fraction(c, n))))
        for c, n in cases
    ]
    assert_rows_equal(means, expected, ordered=True)


def test_division_by_zero_returns_null(spark):
    df = make_df(spark, "total decimal(28,2), n bigint", [("5.00", 0)])
    result_cols = (
        f(df.total, df.n) for f in (money.nearest_mean, money.per_head, money.ratio)
    )
    assert_rows_equal(df.select(*result_cols), [(None, None, None)])


def test_retail_calendar_attributes_on_boundary_dates(spark):
    expected = [
        ("2024-01-05", "friday", True, "winter"),
        ("2024-01-06", "weekend", False, "winter"),
        ("2024-02-01", "weekday", False, "normal"),
        ("2024-03-31", "weekend", False, "normal"),
        ("2024-04-01", "weekday", False, "summer"),
        ("2024-06-30", "weekend", False, "summer"),
        ("2024-07-01", "weekday", False, "normal"),
        ("2024-09-30", "weekday", False, "normal"),
        ("2024-10-01", "weekday", True, "normal"),
        ("2024-11-01", "friday", True, "winter"),
        ("2024-11-30", "weekend", True, "winter"),
        ("2024-12-01", "weekend", False, "winter"),
        ("2024-12-19", "weekday", False, "winter"),
        ("2024-12-20", "friday", True, "winter"),
        (None, None, None, None),
    ]
    dates_df = make_df(spark, "day date", [row[:1] for row in expected])
    assert_rows_equal(with_retail_calendar(dates_df, "day"), expected)


def test_column_and_argument_parsers_accept_same_dates(spark):
    valid = {"2024-06-05": date(2024, 6, 5), "2024-2-29": date(2024, 2, 29)}
    invalid = [
        "",
        "2025-2-29",
        "0000-1-1",
        "24-06-05",
        " 2024-6-5",
        "2024-6-5\n",
        "2024-6",
        "２024-6-5",
    ]
    df = make_df(spark, "text string", [(text,) for text in [*valid, *invalid]])
    assert dict(
        df.select("text", parse_date(df.text)).collect()
    ) == valid | dict.fromkeys(invalid)
    assert {text: parse_date_argument(text) for text in valid} == valid
    for text in invalid:
        with pytest.raises(ValueError):
            parse_date_argument(text)


def test_timestamp_ntz_helpers_ignore_daylight_saving(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 900_000)
    df = make_df(
        spark, "a timestamp_ntz, b timestamp_ntz", [(dst_gap_time, "2024-03-11 02:31")]
    )
    actual = df.select(format_timestamp_ntz(df.a), interval_to_hours(df.b - df.a))
    assert_rows_equal(actual, [("2024-03-10 02:30:00", 24)])


def test_date_ranges():
    week = DateRange.starting(date(2024, 2, 26), 7)
    assert (week.last, week.num_days) == (date(2024, 3, 3), 7)
    assert week.shifted(-7) == DateRange(date(2024, 2, 19), date(2024, 2, 25))
    assert DateRange(date.min, date.max).widened(1, 1) == DateRange(date.min, date.max)
    with pytest.raises(ValueError):
        DateRange(week.last, week.first)
