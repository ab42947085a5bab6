"""Row-level transforms from demand to priced line items. They compose into a single Spark stage."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.money import AMOUNT_TYPE, multiply_units
from tillstar.functions.retail_calendar import (
    CALENDAR_TAG_COLUMNS,
    calendar_tags,
    day_type,
    is_festival,
)
from tillstar.operators.rules import (
    CEILINGS,
    DEFAULT_UNITS_RANGE,
    FESTIVAL_CEILING_FACTORS,
    Range,
)


def with_retail_calendar(df: DataFrame, date_col: str = "sale_date") -> DataFrame:
    """Add ``day_type``, ``is_festival`` and ``season``."""
    return df.withColumns(calendar_tags(date_col))


def with_product(df: DataFrame, products: DataFrame, *attributes: str) -> DataFrame:
    """Add the given attributes from the product dimension; they are null for unknown products."""
    base_columns = [name for name in df.columns if name not in attributes]
    return (
        df.select(base_columns)
        .join(products.select("product_id", *attributes), "product_id", "left")
        .select(*base_columns, *attributes)
    )


def demand_band(
    df: DataFrame, rules: DataFrame, date_col: str = "sale_date"
) -> DataFrame:
    """Add ``min_units`` and ``max_units`` from the rule for the row's ``category`` and date."""
    bands = rules.select(
        *(
            F.col(name).alias(f"rule_{name}")
            for name in ("category", *CALENDAR_TAG_COLUMNS)
        ),
        multiply_units(F.col("base_min"), F.col("uplift_min")).alias("rule_min"),
        multiply_units(F.col("base_max"), F.col("uplift_max")).alias("rule_max"),
    )
    join_keys = {"category": F.col("category"), **calendar_tags(date_col)}
    default_min, default_max = map(F.lit, DEFAULT_UNITS_RANGE)
    return (
        df.join(
            bands,
            [value == F.col(f"rule_{name}") for name, value in join_keys.items()],
            "left",
        )
        .withColumns(
            {
                "min_units": F.coalesce("rule_min", default_min),
                "max_units": F.coalesce("rule_max", default_max),
            }
        )
        .drop(*bands.columns)
    )


def with_multiplier(df: DataFrame, mix: DataFrame) -> DataFrame:
    """Look up ``multiplier`` by ``product_name``, defaulting to 1 for unlisted products."""
    return df.join(
        mix.select("product_name", "multiplier"), "product_name", "left"
    ).select(
        *df.columns, F.coalesce("multiplier", F.lit(Decimal(1))).alias("multiplier")
    )


def apply_product_mix(
    df: DataFrame, mix: DataFrame, units_col: str = "base_units"
) -> DataFrame:
    """Set ``units_sold`` to the units times the multiplier, keeping rows with at least one unit."""
    return (
        with_multiplier(df, mix)
        .withColumn("units_sold", multiply_units(F.col(units_col), F.col("multiplier")))
        .filter(F.col("units_sold") >= 1)
    )


def line_amount(units_col: str, factor_col: str = "price_factor") -> Column:
    """Return the exact, unrounded amount: units times ``unit_price`` times the price factor."""
    return F.col(units_col) * F.col("unit_price") * F.col(factor_col)


def price_lines(
    df: DataFrame,
    products: DataFrame,
    units_col: str = "units_sold",
    factor_col: str = "price_factor",
) -> DataFrame:
    """Add ``unit_price`` and ``total_amount``, rounded to the cent (half away from zero)."""
    amount = F.round(line_amount(units_col, factor_col), 2).cast(AMOUNT_TYPE)
    return with_product(df, products, "unit_price").withColumn("total_amount", amount)


def with_revenue_cap_band(
    df: DataFrame,
    date_col: str = "sale_date",
    ceilings: Mapping[str, Range] = CEILINGS,
    festival_factors: tuple[Decimal, Decimal] = FESTIVAL_CEILING_FACTORS,
) -> DataFrame:
    """Add ``min_cap`` and ``max_cap``, the bounds of a store's revenue cap on the row's date."""
    row_day_type = day_type(date_col)
    festival_flag = is_festival(date_col)

    def get_bound(index: int) -> Column:
        base_cap = F.coalesce(
            *(
                F.when(row_day_type == name, band[index])
                for name, band in ceilings.items()
            )
        )
        return (
            F.when(festival_flag, base_cap * festival_factors[index])
            .otherwise(base_cap)
            .cast(AMOUNT_TYPE)
        )

    return df.withColumns({"min_cap": get_bound(0), "max_cap": get_bound(1)})
