"""Strict parsers for user input and feed text. Invalid column values become null, never an error.

Spark's casts accept more than the feed format allows (exponents, time suffixes, extra decimals), so
each parser first validates the entire string against a regex.
"""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.money import AMOUNT_TYPE

DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
INTEGER_PATTERN = r"-?[0-9]+"
AMOUNT_PATTERN = r"-?[0-9]+(\.[0-9]{1,2})?"


def _parse(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date such as ``2024-06-05`` or ``2024-6-5``."""
    return _parse(text, DATE_PATTERN, "date")


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional minus sign; null if the value overflows ``data_type``."""
    return _parse(text, INTEGER_PATTERN, data_type)


def parse_amount(text: Column) -> Column:
    """Parse a monetary amount with at most two decimal places."""
    return _parse(text, AMOUNT_PATTERN, AMOUNT_TYPE)


def parse_date_argument(value: date | str) -> date:
    """Parse a job's date argument in the :func:`parse_date` format; raise ValueError if invalid."""
    if isinstance(value, date):
        return date(value.year, value.month, value.day)
    if not re.fullmatch(DATE_PATTERN, value):
        raise ValueError(f"{value!r} is not a date of the form 2024-06-15")
    try:
        return date(*map(int, value.split("-")))
    except ValueError as error:
        raise ValueError(f"{value!r} is not a date of the calendar") from error
