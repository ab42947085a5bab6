"""Building and maintaining the product and customer dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.ordering import assign_keys, running_totals
from tillstar.operators.partitioning import repartition_by_keys
from tillstar.operators.reports import PRODUCT_LABEL_COLUMNS
from tillstar.sources.tables import PRODUCTS


def assign_product_keys(feed: DataFrame) -> DataFrame:
    """Assign a surrogate ``product_key`` to each (name, category) pair, in first-seen order.

    Entries with a null name are ignored.
    """
    distinct_products = (
        feed.dropna(subset="product_name")
        .groupBy(*PRODUCT_LABEL_COLUMNS)
        .agg(F.min("change_id").alias("first_change_id"))
    )
    return assign_keys(distinct_products, "product_key", ["first_change_id"])


def expand_segments(
    batches: DataFrame, start: int = 1, chunk_size: int = 100_000
) -> DataFrame:
    """Generate one customer per batch member, with consecutive ids in ``batch_id`` order.

    Batches are split into chunks and repartitioned before being exploded, so a very large batch
    is not processed by a single task.
    """
    members = F.col("members").cast("bigint")
    with_offsets = running_totals(
        batches.filter(members > 0), ["batch_id"], {"members": members}
    )
    first_id = F.col("members_before") + start
    last_id = first_id + members - 1
    chunks = with_offsets.select(
        "batch_id",
        "customer_segment",
        last_id.alias("last_id"),
        F.explode(F.sequence(first_id, last_id, F.lit(chunk_size))).alias(
            "chunk_start"
        ),
    )
    ids = F.sequence(
        "chunk_start", F.least(F.col("chunk_start") + chunk_size - 1, "last_id")
    )
    return repartition_by_keys(chunks, "chunk_start").select(
        F.explode(ids).alias("customer_id"), "batch_id", "customer_segment"
    )


def valid_entries(feed: DataFrame) -> DataFrame:
    """Return the catalogue entries that have a name and a non-negative price."""
    return feed.filter(_rejection_reason().isNull())


def rejected_entries(feed: DataFrame) -> DataFrame:
    """Return the invalid catalogue entries, deduplicated, with a rejection ``reason``."""
    return (
        feed.withColumn("reason", _rejection_reason())
        .dropna(subset="reason")
        .distinct()
    )


def apply_catalogue(products: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert a catalogue feed into the product dimension, recording each product's ``action``.

    The latest valid entry per (name, category) updates the price of all matching products, or
    inserts a product with the next available id. Products are never deleted, renamed or rekeyed.
    """
    # Joining on a struct makes the category comparison null-safe.
    natural_key = F.struct(*PRODUCT_LABEL_COLUMNS).alias("label")
    latest_entry = F.max(F.struct("changed_at", "change_id", "unit_price")).alias(
        "entry"
    )
    updates = valid_entries(feed).groupBy(natural_key).agg(latest_entry)
    keyed_products = products.select("*", natural_key)

    price = F.coalesce("entry.unit_price", "unit_price")
    existing = keyed_products.join(updates, "label", "left").select(
        "product_id",
        *PRODUCT_LABEL_COLUMNS,
        price.alias("unit_price"),
        F.when(price.eqNullSafe(F.col("unit_price")), "unchanged")
        .otherwise("updated")
        .alias("action"),
    )
    new_products = updates.join(keyed_products, "label", "left_anti").select(
        "label.*", "entry.*"
    )
    max_id = products.agg(F.coalesce(F.max("product_id"), F.lit(0))).scalar()
    inserted = (
        assign_keys(new_products, "position", ["change_id"])
        .withColumn("product_id", max_id + F.col("position"))
        .select(*PRODUCTS.columns, F.lit("inserted").alias("action"))
    )
    return existing.unionByName(inserted)


def _rejection_reason() -> Column:
    return (
        F.when(F.col("product_name").isNull(), "null_product_name")
        .when(F.col("unit_price").isNull(), "null_unit_price")
        .when(F.col("unit_price") < 0, "negative_unit_price")
    )
