"""Minimal boundary-case inputs for each query, with hand-calculated expected results."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, timedelta

from tillstar.functions.dates import DateRange
from tillstar.sources import tables

DEFAULT_TABLES = {
    tables.STORES: [
        (1, "Quay", "North", None),
        (2, "Mill", "North", None),
        (3, "Web", None, None),
    ],
    tables.PRODUCTS: [
        (1, "Phone", "A", 100),
        (2, "Lamp", "B", 10),
        (3, "Phone", "A", 50),
    ],
    tables.CUSTOMERS: [(1, "Trade"), (2, "Trade"), (3, None), (4, "")],
    tables.STORE_DAY_CAPS: [(1, "2025-03-03", 100)],
    tables.DEMAND_RULES: [("A", "weekday", "normal", False, 3, 7, "1.5", "1.5")],
    tables.PRODUCT_MIX: [("Phone", "0.55")],
}
JANUARY = "2025-01-01"
FEBRUARY = "2025-02-01"
MARCH = "2025-03-01"
MONDAY = "2025-03-03"
TUESDAY = "2025-03-04"
WEDNESDAY = "2025-03-05"
THURSDAY = "2025-03-06"
LAST_MONDAY = "2025-02-24"


@dataclass
class Example:
    sales: list[tuple]
    expected: list[tuple]
    days: str | None = None
    tables: dict = field(default_factory=dict)

    @property
    def options(self) -> dict:
        return {"days": DateRange.parse(self.days)} if self.days else {}


def make_sale(
    day, amount, store=1, product=1, customer=1, units=1, loaded="2025-01-01"
):
    return day, store, product, customer, units, amount, loaded


def make_sales_series(first, amounts, every=1, **sale_kwargs):
    days = (
        date.fromisoformat(first) + timedelta(every * n) for n in range(len(amounts))
    )
    return [make_sale(day, amount, **sale_kwargs) for day, amount in zip(days, amounts)]


def make_monday_sales(*amounts, **sale_kwargs):
    """Build one sale per week, with the last amount dated MONDAY."""
    return make_sales_series(MONDAY, amounts[::-1], every=-7, **sale_kwargs)


TREND_EXAMPLES = {
    # Store 9 is unknown, so it has no region but counts as a selling store. 0.05 / 2 rounds to 0.03.
    "sales_cube": Example(
        [make_sale(MONDAY, "0.02"), make_sale(MONDAY, "0.03", store=9, units=None)],
        [
            (
                by_region,
                category is not None,
                month is not None,
                region,
                category,
                month,
                *totals,
            )
            for category in (None, "A")
            for month in (None, MARCH)
            for by_region, region, *totals in [
                (False, None, "0.05", 1, 2, 2, "0.03"),
                (True, "North", "0.02", 1, 1, 1, "0.02"),
                (True, None, "0.03", None, 1, 1, "0.03"),
            ]
        ],
    ),
    "monthly_growth": Example(
        [make_sale("2023-12-31", 9), make_sale("2024-01-31", 100)]
        + [make_sale("2024-12-01", 200), make_sale(JANUARY, 150)],
        [
            ("A", "2024-01-01", 100, None, None, 100),
            ("A", "2024-02-01", 0, -1.0, None, 100),
            *(
                ("A", f"2024-{month:02}-01", 0, None, None, 100)
                for month in range(3, 12)
            ),
            ("A", "2024-12-01", 200, None, None, 300),
            ("A", JANUARY, 150, -0.25, 0.5, 150),
        ],
        days="2024-01-01..2025-01-31",
        tables={tables.PRODUCTS: [(1, "Phone", "A", 100)]},
    ),
    # Store 1 has sales on exactly 15 days in both years. Store 2 has 15 rows on only 14 days.
    "same_store_growth": Example(
        make_sales_series("2024-03-01", [10] * 15)
        + make_sales_series(MARCH, [12] * 14 + [None])
        + make_sales_series("2024-03-01", [10] * 14, store=2)
        + make_sales_series("2024-03-01", [10], store=2)
        + make_sales_series(MARCH, [10] * 20, store=2),
        [("North", MARCH, 1, 168, 150, 0.12)],
    ),
    # Both phone IDs aggregate into one product and tie with the lamp, whose name sorts first.
    "top_products_per_store": Example(
        [
            make_sale(None, 6),
            make_sale(None, 4, product=3),
            make_sale(None, 10, product=2),
            make_sale(None, None, 2),
        ],
        [(1, 1, "Lamp", "B", 10, 1), (1, 2, "Phone", "A", 10, 2)],
    ),
    "store_league_table": Example(
        [
            make_sale(JANUARY, 10),
            make_sale(JANUARY, 30, 2),
            make_sale(FEBRUARY, 5),
            make_sale(FEBRUARY, 5, 2),
        ]
        + [make_sale(JANUARY, None, 3), make_sale(MARCH, 7, 3)],
        [
            (1, JANUARY, "North", 10, 2, 0.25, None),
            (2, JANUARY, "North", 30, 1, 0.75, None),
            (1, FEBRUARY, "North", 5, 1, 0.5, 1),
            (2, FEBRUARY, "North", 5, 1, 0.5, 0),
            (3, JANUARY, None, 0, 1, None, None),
            (3, MARCH, None, 7, 1, 1.0, None),
        ],
    ),
    # 4 and 25 February are the first days of Monday's two windows and fall outside Tuesday's.
    "rolling_store_revenue": Example(
        [
            make_sale("2025-02-04", 100),
            make_sale("2025-02-25", 10),
            make_sale(MARCH, None),
            make_sale(MONDAY, 1),
        ],
        [(1, MONDAY, 1, 11, 111, 4), (1, TUESDAY, 0, 1, 11, 3)]
        + [(store, day, 0, 0, 0, 0) for store in (2, 3) for day in (MONDAY, TUESDAY)],
        days=f"{MONDAY}..{TUESDAY}",
    ),
}

ALERT_EXAMPLES = {
    # Monday is 150 below the mean of 200 and Tuesday is 100 below last week. Wednesday has no alert.
    "alert_episodes": Example(
        make_monday_sales(300, 200, 100, 50)
        + make_sales_series("2025-02-25", [100] * 3)
        + make_sales_series(WEDNESDAY, [71, 70]),
        [(1, MONDAY, TUESDAY, 3, -1.0, 250.0), (1, THURSDAY, THURSDAY, 1, -0.3, 30.0)],
        days=f"{MONDAY}..{THURSDAY}",
    ),
    "alert_category_breakdown": Example(
        make_monday_sales(60, 20)
        + [make_sale(LAST_MONDAY, 40, product=2), make_sale(MONDAY, 5, product=99)],
        [
            (MONDAY, 1, "A", 20, 60, -40, 1),
            (MONDAY, 1, "B", 0, 40, -40, 1),
            (MONDAY, 1, None, 5, 0, 5, 3),
        ],
        days=f"{MONDAY}..{MONDAY}",
    ),
    # Store 1 drops 75% from its mean and exactly 50% from last week. Store 2 drops exactly 30%.
    "threshold_sweep": Example(
        make_monday_sales(300, 200, 100, 50) + make_monday_sales(100, 70, store=2),
        [
            (10, 0, 1, 1, 1),
            (20, 0, 1, 1, 1),
            (30, 0, 1, 1, 1),
            (40, 0, 0, 1, 1),
            (50, 0, 0, 1, 1),
        ]
        + [(60, 1, 0, 0, 1), (70, 1, 0, 0, 1)]
        + [(80, 0, 0, 0, 0), (90, 0, 0, 0, 0), (100, 0, 0, 0, 0)],
        days=f"{MONDAY}..{MONDAY}",
    ),
    # Exactly half of the four eligible stores alert. Store 5 has only two days of history.
    "regional_drop_days": Example(
        [
            row
            for store, current_revenue in {
                1: 70,
                2: 10,
                3: 71,
                4: 100,
                6: 0,
                7: 0,
                8: 0,
            }.items()
            for row in make_monday_sales(100, 100, 100, current_revenue, store=store)
        ]
        + make_monday_sales(100, 100, 100, store=5),
        [("North", MONDAY, 4, 2, 120.0)],
        days=f"{MONDAY}..{MONDAY}",
        tables={
            tables.STORES: [
                (store, None, region, None)
                for store, region in enumerate(["North"] * 5 + ["South", None, None], 1)
            ]
        },
    ),
    # A row loaded at exactly 06:00 misses the cutoff for the morning check.
    "late_data_alert_revisions": Example(
        [make_sale(LAST_MONDAY, 100), make_sale(MONDAY, 100, loaded=f"{TUESDAY} 06:00")]
        + [
            make_sale(LAST_MONDAY, 100, 2),
            make_sale(MONDAY, 50, 2, loaded=f"{TUESDAY} 05:59:59.999999"),
        ]
        + [make_sale(LAST_MONDAY, 100, 3, loaded=WEDNESDAY), make_sale(MONDAY, 25, 3)],
        [
            (MONDAY, 2, 1, "withdrawn", -1.0, None),
            (MONDAY, 2, 2, "confirmed", -0.5, -0.5),
            (MONDAY, 2, 3, "missed", None, -0.75),
        ],
        days=f"{MONDAY}..{MONDAY}",
    ),
    # In North, store 2 offsets store 1's drop in phone revenue, but nothing offsets the lamp drop.
    "region_category_drops": Example(
        make_monday_sales(100, 10)
        + make_monday_sales(100, 190, store=2)
        + [make_sale(LAST_MONDAY, 8, product=2)]
        + make_monday_sales(40, 40, 10, 15, store=3),
        [
            (MONDAY, 2, "North", "B", 0.0, 8.0, -1.0),
            (MONDAY, 1, None, "A", 15.0, 30.0, -0.5),
        ],
        days=f"{MONDAY}..{MONDAY}",
    ),
    # The median is 100 and the median absolute deviation (MAD) is 2, so 110 is exactly 5 MADs away.
    "robust_revenue_outliers": Example(
        make_monday_sales(97, 98, 99, 101, 102, 103, 110)
        + make_monday_sales(97, 98, 99, 101, 102, 103, "89.99", store=2)
        + make_monday_sales(98, 99, 100, 101, 102, 999, store=3),
        [(2, MONDAY, "89.99", 100.0, 2.0, -5.005)],
    ),
    "silent_store_gaps": Example(
        [
            make_sale(TUESDAY, None),
            make_sale(MONDAY, 0, 2),
            make_sale(THURSDAY, -1, 2),
            make_sale(MARCH, 1, 3),
        ],
        [
            (1, MONDAY, MONDAY, 1, "leading"),
            (1, WEDNESDAY, THURSDAY, 2, "ongoing"),
            (2, TUESDAY, WEDNESDAY, 2, "outage"),
            (3, MONDAY, THURSDAY, 4, "never_sold"),
        ],
        days=f"{MONDAY}..{THURSDAY}",
    ),
    # The store has 21 trading days. Product 1 has a gap of exactly 10 days after selling on 10,
    # product 2 has a gap of only 9 days, and product 3 has sold on only 9 days.
    "stockout_suspects": Example(
        make_sales_series(MARCH, [1] * 21, product=None)
        + make_sales_series(MARCH, [1] * 10)
        + [make_sale("2025-03-15", -1, units=-1), make_sale("2025-03-21", 1)]
        + make_sales_series(MARCH, [1] * 12, product=2)
        + make_sales_series(MARCH, [1] * 9, product=3),
        [(1, 1, "2025-03-10", "2025-03-21", 10, 10)],
    ),
}

PLANNING_EXAMPLES = {
    # Store 1's revenue of 300 is scaled to its cap of 100. Store 2 has no cap.
    "cap_impact": Example(
        [
            make_sale(MONDAY, 200, units=7),
            make_sale(MONDAY, 100, product=2, units=2),
            make_sale(MONDAY, 900, 2),
        ],
        [("North", "A", 1, 200, "66.67", 7, 2), ("North", "B", 1, 100, "33.33", 2, 1)],
    ),
    # Phones: 3 to 7 units, times 1.5 is 4 to 10, times 0.55 is 2 to 5. Lamps have no rule: 1 to 2.
    "store_revenue_plan": Example(
        [
            make_sale(LAST_MONDAY, 1),
            make_sale(LAST_MONDAY, 1),
            make_sale(LAST_MONDAY, None, product=2),
        ]
        + [make_sale("2025-02-25", 1, 2)],
        [
            (1, MONDAY, 2, 3, 7, "199.50", 520),
            (2, MONDAY, 0, 0, 0, 0, 0),
            (3, MONDAY, 0, 0, 0, 0, 0),
        ],
        days=f"{MONDAY}..{MONDAY}",
    ),
    # The product mix reduces four phones to two, worth 200, and the cap halves that.
    "plan_vs_actual": Example(
        [
            make_sale(MONDAY, 90, units=3),
            make_sale(MONDAY, 5, 3),
            make_sale(TUESDAY, 5),
        ],
        [
            (1, MONDAY, 100, 90, 1, 3, -10, "both"),
            (2, MONDAY, 19, 0, 2, 0, -19, "plan_only"),
            (3, MONDAY, 0, 5, 0, 1, 5, "actual_only"),
        ],
        tables={
            tables.DEMAND_LINES: [
                (1, MONDAY, 1, 1, 1, 4, 1),
                (2, MONDAY, 2, 2, 1, 2, "0.95"),
            ]
        },
    ),
    "demand_band_compliance": Example(
        [make_sale(MONDAY, 1, units=units) for units in (0, 1, 2, 5, 5, 6)],
        [("A", MARCH, 1, 3, 1)],
    ),
    "calendar_uplift": Example(
        [
            make_sale(MONDAY, 40),
            make_sale(MONDAY, 20),
            make_sale(MONDAY, 0, 2, product=2),
        ]
        + [make_sale(MARCH, 90), make_sale(MARCH, 5, product=2)],
        [
            ("A", "weekday", "normal", False, 2, 60, 1.0),
            ("A", "weekend", "normal", False, 1, 90, 3.0),
            ("B", "weekday", "normal", False, 2, 0, None),
            ("B", "weekend", "normal", False, 1, 5, None),
        ],
    ),
    "price_realisation": Example(
        make_sales_series(MARCH, ["94.99", 95, 100, "100.01", None])
        + [make_sale(MARCH, -100, units=-1)],
        [(1, MARCH, 400, 390, 0.975, 1, 1)],
    ),
    # Halving the price quadruples units sold. The lamp is one row short of the 30-row minimum.
    "price_elasticity": Example(
        [make_sale(MONDAY, 100), make_sale(MONDAY, 200, units=4)] * 15
        + [make_sale(MONDAY, "100.01")]
        + (
            [
                make_sale(MONDAY, 10, product=2),
                make_sale(MONDAY, 20, product=2, units=4),
            ]
            * 15
        )[1:],
        [(1, 30, -2.0), (2, 29, None)],
    ),
}

AUDIT_AND_CUSTOMER_EXAMPLES = {
    "repeated_sales_audit": Example(
        [make_sale(None, 5, loaded=day) for day in (MONDAY, TUESDAY, TUESDAY, THURSDAY)]
        + [make_sale(None, 6, loaded=day) for day in (MONDAY, TUESDAY)]
        + [make_sale(None, None, loaded=MONDAY)] * 3
        + [make_sale(None, 7)],
        [
            (None, 1, 1, 1, 1, 5, 4, 3, MONDAY, THURSDAY, 15),
            (None, 1, 1, 1, 1, 6, 2, 2, MONDAY, TUESDAY, 6),
            (None, 1, 1, 1, 1, None, 3, 1, MONDAY, MONDAY, None),
        ],
    ),
    # Store 1 has delays of -2, 1, 1 and 3 days. Store 2 has 99 delays of 0 days and one of 2.
    "load_delay_profile": Example(
        [
            make_sale(MONDAY, 1, loaded=MARCH),
            make_sale(MONDAY, 2, loaded=f"{TUESDAY} 05:59:59"),
        ]
        + [
            make_sale(MONDAY, 4, loaded=f"{TUESDAY} 06:00"),
            make_sale(MONDAY, None, loaded=THURSDAY),
        ]
        + [make_sale(MONDAY, 1, 2, loaded=MONDAY)] * 99
        + [make_sale(MONDAY, 1, 2, loaded=WEDNESDAY)],
        [(1, 4, 2, 4, 1, 3, 3), (2, 100, 1, 1, 0, 0, 2)],
    ),
    "segment_performance": Example(
        [
            make_sale(None, "0.01"),
            make_sale(None, "0.01", product=3),
            make_sale(None, "-0.07", customer=2),
        ]
        + [make_sale(None, None, customer=3, units=None)]
        + [make_sale(None, 1, customer=4), make_sale(None, 1, customer=9)],
        [
            ("Trade", "A", "-0.05", 3, 3, 2, "-0.03"),
            (None, "A", None, None, 1, 1, None),
            ("", "A", 1, 1, 1, 1, 1),
        ],
    ),
    # The cumulative revenue share is exactly 80% before rank 2 and exactly 95% before rank 3.
    "customer_revenue_classes": Example(
        [
            make_sale(None, amount, customer=n)
            for n, amount in enumerate(["2.5", 15, 80, "2.5"], 1)
        ],
        [
            (3, 80, 1, 0.8, "A"),
            (2, 15, 2, 0.95, "B"),
            (1, "2.5", 3, 0.975, "C"),
            (4, "2.5", 4, 1.0, "C"),
        ],
    ),
    "customer_cohort_retention": Example(
        [
            make_sale("2025-01-31", 1),
            make_sale(JANUARY, 2, customer=2),
            make_sale(MARCH, 4),
            make_sale(MONDAY, 4),
        ]
        + [make_sale(JANUARY, -1, customer=3), make_sale(FEBRUARY, 3, customer=3)],
        [
            (JANUARY, 0, 2, 2, 3, 1.0),
            (JANUARY, 2, 2, 1, 8, 0.5),
            (FEBRUARY, 0, 1, 1, 3, 1.0),
        ],
    ),
}

STREAMING_EXAMPLES = {
    # Line 1 is delivered twice, line 2 has the same text, and line 4 is intentionally malformed.
    "stream_feed_ingest": Example(
        [],
        [("a.csv", 3, 2, 1, 5), ("A.csv", 1, 0, 1, 0)],
        tables={
            tables.SALES_FEED: [
                (n, "a.csv", MONDAY, "2025-3-1,1,1,,1,2.5") for n in (1, 1, 2)
            ]
            + [
                (3, "a.csv", MONDAY, "2025-3-1,9,1,,1,2.5"),
                (4, "A.csv", MONDAY, "2025-3-1;1"),
            ]
        },
    ),
    "stream_regional_performance": Example(
        [
            make_sale(MARCH, "0.02"),
            make_sale(MONDAY, None),
            make_sale(MONDAY, "0.03", 2),
            make_sale(None, 9),
        ]
        + [make_sale(FEBRUARY, None, 3, units=None)],
        [
            ("North", MARCH, "0.05", 3, 3, 2, "0.03"),
            (None, FEBRUARY, None, None, 1, 1, None),
        ],
    ),
    # The phone leaves the window after 7 March, the only day on which it ties with the lamp.
    "stream_top_products": Example(
        [make_sale(MARCH, 5), make_sale("2025-03-07", 5, product=2)],
        [(f"2025-03-{day:02}", 1, "Phone", "A", 5) for day in range(1, 7)]
        + [("2025-03-07", 2, "Phone", "A", 5)]
        + [(f"2025-03-{day:02}", 1, "Lamp", "B", 5) for day in range(7, 14)],
    ),
}
