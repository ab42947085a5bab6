"""Helpers for comparing a DataFrame with the result of a DuckDB query."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstar.plans.sql import load_statement


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with one view per Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def compute_daily_totals(data_dir: str | Path) -> dict[int, dict[date, Decimal]]:
    """Return daily revenue for each known store, skipping days with a null total."""
    totals: dict[int, dict[date, Decimal]] = {}
    for store_id, day, total in (
        connect_duckdb(data_dir).sql(load_statement("known_store_days")).fetchall()
    ):
        if total is not None:
            totals.setdefault(store_id, {})[day] = total
    return totals


def assert_matches_sql(
    result: DataFrame | pa.Table, data_dir: str | Path, sql: str, ordered: bool = False
) -> None:
    """Assert that column names, types and values match the query, with a tolerance for floats."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    if not ordered:
        fields_floats_last = sorted(
            actual.schema, key=lambda field: pa.types.is_floating(field.type)
        )
        sort_keys = [(field.name, "ascending") for field in fields_floats_last]
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for row_index, values in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert _values_match(*values), [
                table.slice(row_index, 1).to_pylist() for table in (actual, expected)
            ]


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-12)
    return a == b
