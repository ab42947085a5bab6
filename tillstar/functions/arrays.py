"""Helpers for small arrays that each hold one time series, bounded in length by its date range."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal from one JSON string to avoid a JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    Inside an ``aggregate`` lambda, Spark would otherwise re-evaluate it for every reference.
    """
    return F.transform(F.array(value), body)[0]


def twice_median(ascending: Column) -> Column:
    """Return twice the median of a sorted array, which avoids needing an extra decimal place."""
    size = F.size(ascending)
    return ascending[F.shiftright(size - 1, 1)] + ascending[F.shiftright(size, 1)]
