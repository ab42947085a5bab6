"""The chain's default planning rules, used when the caller does not supply any."""

from __future__ import annotations

from decimal import Decimal
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.arrays import array_literal
from tillstar.functions.retail_calendar import DAY_TYPES, SEASONS
from tillstar.sources.tables import DEMAND_RULES

Range = tuple[int, int]

# Minimum and maximum daily revenue cap per store, and the festival multiplier for each bound.
CEILINGS = {
    "weekday": (400_000, 1_200_000),
    "friday": (400_000, 900_000),
    "weekend": (800_000, 2_000_000),
}
FESTIVAL_CEILING_FACTORS = (Decimal("1.5"), Decimal("2.5"))

# Minimum realised price of a normal sale, as a fraction of the list price.
LOWEST_PRICE_SHARE = Decimal("0.95")

# Expected units per line item for categories without a rule.
DEFAULT_UNITS_RANGE = (1, 2)


class Demand(NamedTuple):
    """A category's expected units per line item. ``uplift`` applies once if any ``peak`` matches."""

    workday: Range
    weekend: Range
    uplift: tuple[str, str] = ("1", "1")
    peak: tuple[str, ...] = ()


# Demand per category, followed by overrides keyed by category and season.
DEMAND = {
    "Accessories": Demand((15, 22), (20, 30)),
    "Appliances_AC": Demand((0, 0), (1, 3)),
    "TVs": Demand((3, 5), (5, 9), ("1.5", "1.5"), ("festival",)),
    "Appliances_Washing": Demand((2, 4), (2, 4), ("1.6", "1.6"), ("winter",)),
    "Appliances_Fridge": Demand((1, 3), (1, 3), ("1.6", "1.6"), ("summer", "festival")),
    "Mobiles": Demand((3, 6), (5, 9), ("2", "3"), ("festival",)),
    "Laptops": Demand((1, 2), (2, 3), ("1.5", "1.5"), ("festival",)),
}
SEASONAL_DEMAND = {("Appliances_AC", "summer"): Demand((4, 6), (18, 28))}


def standard_demand_rules(spark: SparkSession) -> DataFrame:
    """Build the default ``demand_rules``: one row per category and calendar tag combination."""
    rows = []
    for category, day_type, season, is_festival in product(
        DEMAND, DAY_TYPES, SEASONS, (False, True)
    ):
        demand = SEASONAL_DEMAND.get((category, season), DEMAND[category])
        units = demand.weekend if day_type == "weekend" else demand.workday
        is_peak = season in demand.peak or (is_festival and "festival" in demand.peak)
        uplift = demand.uplift if is_peak else ("1", "1")
        values = (category, day_type, season, is_festival, *units, *uplift)
        rows.append(dict(zip(DEMAND_RULES.columns, values)))
    # Build the table from a literal so the optimiser knows it is small enough to broadcast.
    return spark.range(1).select(
        F.inline(array_literal(rows, DEMAND_RULES.schema.simpleString()))
    )
