"""Table definitions for the sales star schema and its load inputs."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    NullType,
    ShortType,
    StructType,
)

from tillstar.functions.dates import DateRange, Days

# Maximum number of decimal digits for each integer type.
_INTEGER_DIGITS = {ByteType: 3, ShortType: 5, IntegerType: 10, LongType: 19}


class SchemaError(ValueError):
    """Raised when a required column is missing or a column cannot be safely cast."""


@dataclass(frozen=True)
class Table:
    """A table's name and schema.

    The warehouse partitions it by the period of the ``dated_by`` column or, for key lookups,
    by a hash of the ``bucketed_by`` column. Any ``optional`` columns missing from the input are
    filled with nulls.
    """

    name: str
    ddl: str
    dated_by: str | None = None
    optional: tuple[str, ...] = ()
    bucketed_by: str | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def extended(self, ddl: str, optional: tuple[str, ...] = ()) -> Table:
        """Return a copy of this table definition with additional columns."""
        return replace(
            self, ddl=f"{self.ddl}, {ddl}", optional=self.optional + optional
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns in their declared types, allowing only lossless casts."""
        input_types = {field.name.lower(): field.dataType for field in df.schema}
        errors, columns = [], []
        for field in self.schema:
            actual = input_types.get(field.name)
            expected = field.dataType
            if actual is None and field.name in self.optional:
                columns.append(F.lit(None).cast(expected).alias(field.name))
            elif actual is None:
                errors.append(f"{field.name} is missing")
            elif actual.simpleString() == expected.simpleString():
                columns.append(field.name)
            elif _can_upcast(actual, expected):
                columns.append(F.col(field.name).cast(expected).alias(field.name))
            else:
                errors.append(
                    f"{field.name} is {actual.simpleString()}, "
                    f"which does not fit {expected.simpleString()}"
                )
        if errors:
            raise SchemaError(f"table {self.name}: {'; '.join(errors)}")
        return df.select(*columns)

    def row(self, spark: SparkSession, *values: object) -> DataFrame:
        """Build a single-row DataFrame in the JVM. Pass dates and timestamps as strings."""
        fields = F.struct(*map(F.lit, values)).cast(self.schema)
        # Plain literals would be constant-folded into a join on this row, leaving no join key.
        return spark.range(1, numPartitions=1).select(F.inline(F.array(fields)))

    def rows(self, spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
        """Build a DataFrame of metadata rows in the JVM by casting their values from strings."""
        parsed = F.from_json(
            F.lit(json.dumps(list(rows), default=str)), "array<array<string>>"
        )
        raw_df = spark.range(1, numPartitions=1).select(F.explode(parsed))
        fields = enumerate(self.schema)
        return raw_df.select(
            [raw_df[0][i].cast(f.dataType).alias(f.name) for i, f in fields]
        )

    def within(self, df: DataFrame, days: Days | None) -> DataFrame:
        """Filter on the ``dated_by`` column, or return all rows if ``days`` is None."""
        return df if days is None else df.filter(days.holds(self.dated_by))


class TablePart(NamedTuple):
    """A subset of a table whose rows are immutable for a given path and version.

    ``days`` bounds the dates it can contain, if known.
    """

    path: str
    version: str
    days: DateRange | None


class Source(Protocol):
    """Interface for reading tables from a Parquet folder, the warehouse or a database."""

    def read(self, table: Table, days: Days | None = None) -> DataFrame:
        """Read a table conformed to its declared schema, optionally filtered to ``days``."""

    def parts(self, table: Table) -> list[TablePart]:
        """List the parts that contain the table's dated rows, for incremental reads."""

    def read_parts(self, table: Table, parts: Sequence[TablePart]) -> DataFrame:
        """Read the given parts of a table."""


def _can_upcast(source: DataType, target: DataType) -> bool:
    """Return whether ``source`` can be cast to ``target`` without loss."""
    source_digits, target_digits = (
        _INTEGER_DIGITS.get(type(dtype)) for dtype in (source, target)
    )
    if source_digits and target_digits:
        return source_digits <= target_digits
    if source_digits:
        source = DecimalType(source_digits, 0)
    if target_digits:
        target = DecimalType(target_digits - 1, 0)
    if isinstance(source, DecimalType) and isinstance(target, DecimalType):
        return (
            source.scale <= target.scale
            and source.precision - source.scale <= target.precision - target.scale
        )
    return isinstance(source, NullType)


STORES = Table(
    "stores", "store_id bigint, store_name string, region string, city string"
)
PRODUCTS = Table(
    "products",
    "product_id bigint, product_name string, category string, unit_price decimal(18,2)",
)
CUSTOMERS = Table("customers", "customer_id bigint, customer_segment string")
DIMENSIONS = (STORES, PRODUCTS, CUSTOMERS)
# Foreign keys of the sales fact table, mapped to the dimensions they reference.
FOREIGN_KEYS = {"store_id": STORES, "product_id": PRODUCTS, "customer_id": CUSTOMERS}

# One row per line item. There is no primary key, and identical rows are separate sales.
SALES = Table(
    "fact_sales",
    "sale_date date, store_id bigint, product_id bigint, customer_id bigint, "
    "units_sold int, total_amount decimal(18,2)",
    dated_by="sale_date",
)
# Sales with their load timestamp, which only some jobs need.
LOADED_SALES = SALES.extended("loaded_at timestamp_ntz")
# Input schema for sales loads, where the load timestamp is optional.
INCOMING_SALES = replace(LOADED_SALES, optional=("loaded_at",))
# Warehouse schema for sales, with lineage columns for the source demand line, feed line or batch.
STORED_SALES = INCOMING_SALES.extended(
    "demand_id bigint, line_id bigint, batch_id string",
    ("demand_id", "line_id", "batch_id"),
)

DEMAND_LINES = Table(
    "demand_lines",
    "demand_id bigint, sale_date date, store_id bigint, product_id bigint, customer_id bigint, "
    "base_units int, price_factor decimal(5,4)",
)
DEMAND_RULES = Table(
    "demand_rules",
    "category string, day_type string, season string, is_festival boolean, "
    "base_min int, base_max int, uplift_min decimal(4,2), uplift_max decimal(4,2)",
)
PRODUCT_MIX = Table("product_mix", "product_name string, multiplier decimal(4,2)")
STORE_DAY_CAPS = Table(
    "store_day_caps", "store_id bigint, sale_date date, revenue_cap decimal(18,2)"
)
SEGMENT_SIZES = Table(
    "segment_sizes", "batch_id bigint, customer_segment string, members int"
)
SALES_FEED = Table(
    "sales_feed",
    "line_id bigint, file_name string, received_at timestamp_ntz, line string",
)
PRODUCT_FEED = Table(
    "product_feed",
    "change_id bigint, changed_at timestamp_ntz, product_name string, category string, "
    "unit_price decimal(18,2)",
)
CHECK_RUNS = Table("check_runs", "run_id bigint, run_at timestamp_ntz, date_arg string")
