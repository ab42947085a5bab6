"""Exact monetary arithmetic. Amounts stay decimal until a ratio or score is computed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

_MAX_EXACT_DOUBLE = 2**53


def sum_or_zero(amount: Column | str) -> Column:
    """Sum a group's non-null amounts, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)


def sum_amounts(amount: Column | str) -> Column:
    """Sum a group's non-null amounts, returning null if there are none.

    The result type is fixed, so precision does not grow when totals are re-aggregated.
    """
    return F.sum(amount).cast(TOTAL_TYPE)


def to_cents(amount: Column) -> Column:
    """Convert an amount to a whole number of cents."""
    return (amount * 100).cast("decimal(30,0)")


def per_head(total: Column, heads: Column) -> Column:
    """Return ``total / heads`` rounded to cents, half away from zero; null if ``heads`` is 0."""
    return F.round(F.try_divide(total.cast(TOTAL_TYPE), heads), 2).cast(TOTAL_TYPE)


def ratio(part: Column, whole: Column) -> Column:
    """Return ``part / whole`` as a double; null unless ``whole`` is positive.

    Whole cents convert to doubles losslessly, so equal ratios produce identical doubles.
    """
    return F.when(
        whole > 0, to_cents(part).cast("double") / to_cents(whole).cast("double")
    )


def growth_rate(current: Column, previous: Column) -> Column:
    """Return the relative change in an amount; null unless ``previous`` is positive."""
    return ratio(current - previous, previous)


def nearest_mean(total: Column, count: Column) -> Column:
    """Return the double nearest to the exact ``total / count``; null if ``count`` is 0.

    Casting the total to double before dividing would round twice, which is enough to move a drop
    of exactly 30% across its threshold.
    """
    cents = to_cents(total).cast("double")
    return F.when(
        F.abs(cents) < _MAX_EXACT_DOUBLE, F.try_divide(cents, count * 100)
    ).otherwise(F.try_divide(total, count).cast("double"))


def prorate_amount(amount: Column, part: Column, whole: Column) -> Column:
    """Return ``amount * part / whole`` rounded to cents, half away from zero.

    Uses integer division because decimal division limits the precision of the quotient. ``whole``
    must be positive. ``part`` may have up to two decimal places; ``amount`` and ``whole`` up to six.
    """
    doubled_numerator = amount * to_cents(part) * 2
    adjusted_numerator = F.when(
        doubled_numerator < 0, doubled_numerator - whole
    ).otherwise(doubled_numerator + whole)
    cents = F.call_function("div", adjusted_numerator, whole * 2)
    return (cents.cast("decimal(19,0)") * F.lit("0.01").cast("decimal(2,2)")).cast(
        AMOUNT_TYPE
    )


def prorate_units(units: Column, part: Column, whole: Column) -> Column:
    """Return ``units * part / whole``, computed exactly and truncated toward zero."""
    return F.call_function("div", units * part, whole)


def multiply_units(units: Column, factor: Column) -> Column:
    """Multiply units by a decimal factor and truncate toward zero, e.g. 100 * 0.29 gives 29."""
    return (units * factor).cast("int")
