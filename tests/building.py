"""Helpers for building small test tables. Dates, timestamps and decimals may be given as strings."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DecimalType,
    StructField,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tillstar.sources.tables import SALES, SALES_FEED, STORES, Table

_TYPE_PARSERS = {
    DateType: date.fromisoformat,
    TimestampNTZType: datetime.fromisoformat,
    DecimalType: Decimal,
}


def coerce_rows(schema: StructType, rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows with each value coerced to its column's Python type."""

    def coerce_value(field: StructField, value):
        parser = _TYPE_PARSERS.get(type(field.dataType))
        return value if parser is None or value is None else parser(str(value))

    return [
        tuple(coerce_value(*cell) for cell in zip(schema, row, strict=True))
        for row in rows
    ]


def make_arrow_table(table: Table, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(table.columns, row)) for row in coerce_rows(table.schema, rows)]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def make_df(
    spark: SparkSession, table: Table | str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame whose schema comes from a table definition or a DDL string."""
    table = Table("rows", table) if isinstance(table, str) else table
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def make_revenue_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a sales DataFrame from (store_id, day, amount) rows, with other columns set to 1."""
    return make_df(
        spark,
        SALES,
        [(day, store_id, 1, 1, 1, amount) for store_id, day, amount in rows],
    )


def make_stores_df(spark: SparkSession, store_ids: Iterable[int]) -> DataFrame:
    return make_df(
        spark,
        STORES,
        [(store_id, f"Store {store_id}", "North", "Ashby") for store_id in store_ids],
    )


def make_feed_df(spark: SparkSession, lines: Iterable[str], first_id: int) -> DataFrame:
    rows = [
        (line_id, "night.csv", "2026-02-01", line)
        for line_id, line in enumerate(lines, first_id)
    ]
    return make_df(spark, SALES_FEED, rows)


def write_parquet_tables(path: Path, tables: Mapping[Table, Iterable[tuple]]) -> str:
    """Write each table as one Parquet file."""
    path.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(make_arrow_table(table, rows), path / f"{table.name}.parquet")
    return str(path)


def append_parquet_file(path: Path, table: Table, rows: Iterable[tuple]) -> None:
    """Append a Parquet part file to the table's directory."""
    table_dir = path / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    # Write to an underscore-prefixed name, which Spark ignores, then rename atomically so a
    # running stream never reads a partial file.
    pq.write_table(make_arrow_table(table, rows), table_dir / "_landing")
    (table_dir / "_landing").rename(table_dir / f"part-{part_number}.parquet")


def to_multiset(df: DataFrame) -> Counter:
    """Collect the rows into a multiset for order-insensitive comparison."""
    return Counter(map(tuple, df.collect()))


def assert_rows_equal(
    actual_df: DataFrame, expected: Iterable[tuple], ordered: bool = False
) -> None:
    actual_rows = [tuple(row) for row in actual_df.collect()]
    expected_rows = coerce_rows(actual_df.schema, expected)
    if ordered:
        assert actual_rows == expected_rows
    else:
        assert Counter(actual_rows) == Counter(expected_rows)
