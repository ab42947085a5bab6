"""Jobs that build or update dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstar.operators import dimensions, prices
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import CUSTOMERS, PRODUCT_FEED, PRODUCTS, Table
from tillstar.sources.warehouse import Warehouse

PRODUCT_KEYS = Table(
    "product_keys",
    "product_key bigint, product_name string, category string, first_change_id bigint",
)
ENROLLED_CUSTOMERS = Table(
    CUSTOMERS.name, "customer_id bigint, batch_id bigint, customer_segment string"
)
REJECTED_ENTRIES = Table(
    "rejected_catalogue_entries", f"{PRODUCT_FEED.ddl}, reason string"
)
PRICE_PERIODS = Table(
    "price_periods",
    "product_name string, category string, valid_from date, valid_to date, "
    "unit_price decimal(18,2)",
)


def store_product_keys(feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Assign surrogate keys from a full catalogue feed and overwrite ``product_keys``."""
    with warehouse.edit() as txn:
        return txn.replace(PRODUCT_KEYS, dimensions.assign_product_keys(feed))


def enrol_customers(batches: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the customer dimension with the customers in the enrolment batches."""
    with warehouse.edit() as txn:
        return txn.replace(ENROLLED_CUSTOMERS, dimensions.expand_segments(batches))


def upsert_products(feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert a catalogue feed into the products and return each product with its ``action``.

    Entries that cannot be applied are appended to ``rejected_catalogue_entries`` if not yet there.
    """
    with warehouse.edit() as txn:
        merged = materialize(dimensions.apply_catalogue(txn.read(PRODUCTS), feed))
        txn.replace(PRODUCTS, merged)
        rejected = dimensions.rejected_entries(feed)
        txn.append(
            REJECTED_ENTRIES,
            rejected.join(txn.read(REJECTED_ENTRIES), "change_id", "left_anti"),
        )
    return merged


def store_price_periods(feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Rebuild and return ``price_periods`` from a full catalogue feed."""
    with warehouse.edit() as txn:
        return txn.replace(PRICE_PERIODS, prices.price_periods(feed))
