"""Calendar, demand, pricing and revenue cap rules, applied to planned and actual sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.dates import DAYS_PER_WEEK, DateRange
from tillstar.operators import capping, demand, enrichment, planning
from tillstar.plans.defaults import PLANNING_WEEK
from tillstar.sources.locations import Location, read_tables
from tillstar.sources.tables import (
    DEMAND_LINES,
    DEMAND_RULES,
    PRODUCT_MIX,
    PRODUCTS,
    SALES,
    STORE_DAY_CAPS,
    STORES,
)


def retail_calendar(spark: SparkSession, data: Location) -> DataFrame:
    """Enrich each sale with its day type, festival flag and season."""
    (sales,) = read_tables(spark, data, SALES)
    return enrichment.with_retail_calendar(sales.drop("customer_id", "units_sold"))


def planning_grid(
    spark: SparkSession, data: Location, *, days: DateRange = PLANNING_WEEK
) -> DataFrame:
    """Return every combination of day, store and product in a planning period."""
    return planning.planning_grid(*read_tables(spark, data, STORES, PRODUCTS), days)


def demand_band(spark: SparkSession, data: Location) -> DataFrame:
    """Return the minimum and maximum expected units for each demand line."""
    lines, products, rules = read_tables(
        spark, data, DEMAND_LINES, PRODUCTS, DEMAND_RULES
    )
    banded = enrichment.demand_band(
        enrichment.with_product(lines, products, "category"), rules
    )
    return banded.select("demand_id", "category", "min_units", "max_units")


def apply_product_mix(spark: SparkSession, data: Location) -> DataFrame:
    """Apply product mix multipliers and drop demand lines left with no units."""
    lines, products, mix = read_tables(spark, data, DEMAND_LINES, PRODUCTS, PRODUCT_MIX)
    enriched = enrichment.with_product(lines, products, "product_name")
    adjusted = enrichment.apply_product_mix(enriched, mix)
    return adjusted.select("demand_id", "product_id", "multiplier", "units_sold")


def price_lines(spark: SparkSession, data: Location) -> DataFrame:
    """Compute each demand line's amount from its base units, list price and price factor."""
    lines, products = read_tables(spark, data, DEMAND_LINES, PRODUCTS)
    priced = enrichment.price_lines(lines, products, units_col="base_units")
    return priced.select("demand_id", "unit_price", "total_amount")


def revenue_cap_band(spark: SparkSession, data: Location) -> DataFrame:
    """Classify each store-day's revenue against its revenue cap band."""
    return capping.classify_revenue_by_cap_band(*read_tables(spark, data, SALES))


def cap_daily_revenue(spark: SparkSession, data: Location) -> DataFrame:
    """Return all sales, scaled down proportionally where a store-day exceeds its revenue cap."""
    return capping.cap_daily_revenue(*read_tables(spark, data, SALES, STORE_DAY_CAPS))


def cap_impact(spark: SparkSession, data: Location) -> DataFrame:
    """Compute the revenue and units that capping would remove, by region and category."""
    return capping.cap_impact(
        *read_tables(spark, data, SALES, STORE_DAY_CAPS, STORES, PRODUCTS)
    )


def store_revenue_plan(
    spark: SparkSession, data: Location, *, days: DateRange = PLANNING_WEEK
) -> DataFrame:
    """Estimate low and high revenue for each store and day in a planning period."""
    tables = SALES, STORES, PRODUCTS, DEMAND_RULES, PRODUCT_MIX
    inputs = read_tables(spark, data, *tables, days=days.shifted(-DAYS_PER_WEEK))
    return planning.store_revenue_plan(*inputs, days)


def plan_vs_actual(spark: SparkSession, data: Location) -> DataFrame:
    """Compare sales derived from demand with actual sales, by store and day."""
    sales, lines, stores, products, mix, caps = read_tables(
        spark, data, SALES, DEMAND_LINES, STORES, PRODUCTS, PRODUCT_MIX, STORE_DAY_CAPS
    )
    planned = demand.derive_sales(
        demand.validate_demand(lines, stores, products), mix, caps
    )
    return demand.plan_vs_actual(planned, sales, stores)


def demand_band_compliance(spark: SparkSession, data: Location) -> DataFrame:
    """Count the sales whose units fall below, within and above their demand band."""
    inputs = read_tables(spark, data, SALES, PRODUCTS, DEMAND_RULES, PRODUCT_MIX)
    return planning.demand_band_compliance(*inputs)


def calendar_uplift(spark: SparkSession, data: Location) -> DataFrame:
    """Compute each category's revenue uplift from weekends, seasons and festivals."""
    return planning.calendar_uplift(*read_tables(spark, data, SALES, PRODUCTS))


def price_realisation(spark: SparkSession, data: Location) -> DataFrame:
    """Compare actual revenue with revenue at list price, by product and month."""
    return planning.price_realisation(*read_tables(spark, data, SALES, PRODUCTS))
