"""Synthetic edge-case test data for a small retail chain.

Amounts come from a short list, so ties, zero totals and drops of exactly 30% are common.
"""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta
from itertools import product

from tillstar.functions.retail_calendar import DAY_TYPES, SEASONS
from tillstar.sources import tables

LARGE_ID = 2**40

STORE_ROWS = [
    (1, "Web shop", "North", "Ashby"),
    (2, "Twin", "North", "Ashby"),
    (3, "Twin", "North", ""),
    (4, None, None, "Ashby"),
    (5, "100% Ünï\ncode 🛒", "north", None),
    (6, "", "North ", "Ashby"),
    (7, "Never sells", "South", "Brill"),
    (-8, "Below zero", "North", "Ashby"),
    (LARGE_ID, "x" * 40_000, None, None),
]
PRODUCT_ROWS = [
    (1, "Phone", "Mobiles", "100.00"),
    (2, "Phone", "Mobiles", "99.99"),
    (3, "Phone", None, "0.05"),
    (4, "Café grinder", "Kitchen", "70.00"),
    (5, "Cafe\u0301 grinder", "kitchen", None),
    (6, None, None, "0.00"),
    (7, "～", "", "-5.00"),
    (8, "\U0001f4fa", "", "35.00"),
    (9, "Never sold", "Unsold", "1.00"),
    (10, "Never paid for", "Gifts", "12.34"),
    *((number, f"Cable {number}", "Cables", "7.00") for number in range(11, 19)),
    (LARGE_ID, "Yacht", "Boats", "99999999.99"),
]
CUSTOMER_ROWS = [
    (1, "Trade"),
    (2, "Trade"),
    (3, ""),
    (4, None),
    (5, "trade "),
    (LARGE_ID, "Web"),
]
SEGMENT_SIZES = [(9, "b", 3), (-1, None, 2), (4, "a", 0), (5, "a", None), (6, "b", -2)]

# Intentionally malformed or unusual sales feed lines.
EDGE_CASE_LINES = [
    None,
    "",
    ",,,,,",
    "2026-01-02,1,1,1,1",
    "2026-01-02,1,1,1,1,1,",
    "2026-1-2 , 001 , 1 ,  , -0 , -0.5",
    "2026-01-02,\t1,1,1,1,1",
    "2026-01-02,1,1,1,1,1\n",
    "2026-01-02,+1,1,1,1,1",
    "2026-02-29,1,1,1,1,1",
    "0000-01-01,1,1,1,1,1",
    "2026-01-02,1,1,1,2147483648,1",
    "2026-01-02,1,1,1,-2147483648,1",
    "2026-01-02,1,1,9223372036854775808,1,1",
    "2026-01-02,1,1,-9223372036854775808,1,1",
    f"2026-01-02,{'0' * 60}2,1,1,1,{'0' * 60}7.10",
    "2026-01-02,1,99,1,1,9999999999999999.99",
    "2026-01-02,1,1,1,1,10000000000000000",
    "2026-01-02,1,1,1,1,1.005",
    "2026-01-02,1,1,1,1,1.",
    "2026-01-02,1,1,1,1,.5",
    "2026-01-02,1,1,1,３,1",
    "2026-01-02,99,99,99,1,1",
]
DATE_ARGUMENTS = [
    None,
    "2025-12-7",
    "2025-12-07",
    "2025-12-07\n",
    " 2025-12-07",
    "",
    "2025-2-29",
]

_AMOUNTS = (
    ["100.00"] * 6 + ["70.00"] * 3 + ["7.00", "4.90", "0.01", "0.00", "-100.00", None]
)
_LOAD_DELAYS = [
    timedelta(hours=hours) for hours in (20, 26.5, 26.5, 26.5, 30, 38.5, 96, 900, -30)
]
_DATE_SPANS = [
    (date(2000, 1, 1), 1),
    (date(2023, 11, 1), 140),
    (date(2024, 10, 25), 80),
    (date(2025, 10, 1), 100),
]


def generate_edge_case_tables(seed: int = 7) -> dict[tables.Table, list[tuple]]:
    """Generate edge-case rows for every input table."""
    rng = random.Random(seed)
    choice = rng.choice
    store_ids = [row[0] for row in STORE_ROWS if row[0] != 7] + [99, None]
    product_ids = (
        [1] * 12 + [row[0] for row in PRODUCT_ROWS if row[0] != 9] + [99, None]
    )
    customer_ids = [1] * 3 + [row[0] for row in CUSTOMER_ROWS] + [99, None]
    days = [
        start + timedelta(days=n)
        for start, num_days in _DATE_SPANS
        for n in range(num_days)
    ]
    december = [date(2025, 12, day) for day in range(1, 32)]

    sales = []
    for day, store_id in product([*days, None], store_ids):
        for _ in range(choice([0, 1, 1, 2, 3]) + 4 * (store_id == 1)):
            product_id = choice(product_ids)
            units = choice([1, 1, 1, 2, 3, 0, -1, None])
            amount = None if product_id == 10 else choice(_AMOUNTS)
            loaded_at = datetime.combine(day or days[-1], time()) + choice(_LOAD_DELAYS)
            loaded_at += timedelta(microseconds=choice([0, 0, 0, 1, -1]))
            sales.append(
                (
                    day,
                    store_id,
                    product_id,
                    choice(customer_ids),
                    units,
                    amount,
                    loaded_at,
                )
            )
    sales += rng.sample(sales, 200)
    sales.append(
        (
            december[2],
            2,
            LARGE_ID,
            1,
            2**31 - 1,
            "999999999999.99",
            datetime(2025, 12, 4),
        )
    )
    rng.shuffle(sales)

    def generate_feed_line() -> str:
        day = december[20] + timedelta(days=rng.randrange(25))
        ids = (choice(store_ids), choice(product_ids), choice(customer_ids))
        return ",".join(str(value or "") for value in (day, *ids, 1, choice(_AMOUNTS)))

    sales_feed = [
        (line_id, choice(["a.csv", "A.csv", ""]), datetime(2026, 1, 20), line)
        for line_id, line in enumerate(
            EDGE_CASE_LINES + [generate_feed_line() for _ in range(150)]
        )
    ]
    product_labels = [row[1:3] for row in PRODUCT_ROWS[:8]] + [
        ("New", None),
        ("New", ""),
        ("new", None),
    ]
    product_feed = [
        (
            3 * n - 9,
            datetime(2025, 1, choice([1, 2])),
            *choice(product_labels),
            choice([*_AMOUNTS, "-0.01"]),
        )
        for n in range(60)
    ]
    demand_lines = [
        (
            n,
            choice([*december[15:25], None]),
            choice(store_ids),
            choice(product_ids),
            choice(customer_ids),
        )
        + (
            choice([1, 2, 3, 100, 0, -3, None]),
            choice(["1", "0.9500", "0.6667", "0.1", "0", None]),
        )
        for n in range(900)
    ]
    daily_caps = [
        "100.00",
        "100.00",
        "170.00",
        "33.33",
        "0.00",
        "-1.00",
        "50000000.00",
        None,
    ]
    rule_keys = product(["Mobiles", "Kitchen", ""], DAY_TYPES, SEASONS, (False, True))
    return {
        tables.STORES: STORE_ROWS,
        tables.PRODUCTS: PRODUCT_ROWS,
        tables.CUSTOMERS: CUSTOMER_ROWS,
        tables.LOADED_SALES: sales,
        tables.DEMAND_LINES: demand_lines,
        tables.STORE_DAY_CAPS: [
            (store_id, day, choice(daily_caps))
            for store_id, day in product(store_ids[:-1], december[1:])
        ],
        tables.DEMAND_RULES: [
            (
                *key,
                choice([-3, 0, 2, 100]),
                choice([0, 2, 9000]),
                choice(["0.29", "1"]),
                "1.15",
            )
            for key in rule_keys
        ],
        tables.PRODUCT_MIX: [
            ("Phone", "0.29"),
            ("Café grinder", "1.25"),
            ("Cable 11", "0"),
        ],
        tables.SEGMENT_SIZES: SEGMENT_SIZES,
        tables.SALES_FEED: sales_feed + sales_feed[::9],
        tables.PRODUCT_FEED: product_feed + product_feed[::7],
        tables.CHECK_RUNS: [
            (run_id, datetime(2024, 3, 10, 2, 30, 0, 999_999), date_arg)
            for run_id, date_arg in enumerate(DATE_ARGUMENTS)
        ],
    }
