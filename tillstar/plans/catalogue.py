"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillstar.plans import (
    alerts,
    audits,
    customers,
    estimates,
    loading,
    models,
    planning,
    reports,
    streams,
)

QUERY_MODULES = (
    reports,
    alerts,
    planning,
    loading,
    audits,
    customers,
    estimates,
    models,
    streams,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules by name, in definition order."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
