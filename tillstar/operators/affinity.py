"""Market basket analysis. A visit is one customer in one store on one day.

Regular visits are small, so enumerating their product pairs has a bounded cost per sales line, and
identical baskets are expanded only once. A house account can put the whole catalogue into a single
visit. These oversized visits are counted exactly on a separate path, which distributes their pairs
across the cluster and skips pairs that occur in only one of them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.partitioning import (
    repartition_by_keys,
    get_parallelism,
    splittable_join,
)
from tillstar.sources.scratch import materialize

_VISIT_KEYS = ["customer_id", "store_id", "sale_date"]
_PAIR_KEYS = ["product_a", "product_b"]
_VISIT_BUCKETS = 4096


def product_pair_affinity(
    sales: DataFrame,
    products: DataFrame,
    min_shared_visits: int = 2,
    basket_size: int = 64,
    lines_per_task: int = 500_000,
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_shared_visits`` visits, with ``lift``.

    A lift of 1 means the products are independent. Visits with more than ``basket_size`` products
    are treated as oversized, and each task sorts at most about ``lines_per_task`` lines. Both
    settings affect only performance, never the result.
    """
    if min_shared_visits < 2:
        raise ValueError(
            "min_shared must be at least 2: one common visit is no affinity"
        )
    lines = _partition_lines_by_visit(sales, products, lines_per_task)
    all_baskets = materialize(_build_baskets(lines, basket_size))
    regular_baskets = all_baskets.filter(F.col("crowded_visit").isNull())
    oversized_items = all_baskets.dropna(subset="crowded_visit").select(
        "crowded_visit.*", F.col("basket")[0].alias("product_id")
    )
    pairs = _count_basket_pairs(regular_baskets)
    if num_oversized := oversized_items.select(_VISIT_KEYS).distinct().count():
        pairs = _add_oversized_visits(pairs, oversized_items, basket_size)

    basket_items = all_baskets.select(F.explode("basket").alias("product_id"), "visits")
    product_visits = basket_items.groupBy("product_id").agg(
        F.sum("visits").cast("double")
    )
    total_visits = regular_baskets.agg(
        F.coalesce(F.sum("visits"), F.lit(0)) + num_oversized
    ).scalar()
    expected_visits = F.col("visits_a") * F.col("visits_b") / total_visits
    return (
        pairs.filter(F.col("shared_visits") >= min_shared_visits)
        .join(product_visits.toDF("product_a", "visits_a"), "product_a")
        .join(product_visits.toDF("product_b", "visits_b"), "product_b")
        .select(
            *_PAIR_KEYS,
            "shared_visits",
            (F.col("shared_visits") / expected_visits).alias("lift"),
        )
    )


def _partition_lines_by_visit(
    sales: DataFrame, products: DataFrame, lines_per_task: int
) -> DataFrame:
    """Repartition eligible sales lines by visit. A visit may still contain duplicate products.

    Deduplicating up front would hold every line in two hash tables and add a shuffle, which is
    only worthwhile for visits large enough to overload a task. Counting lines per hash bucket
    detects that skew in bounded memory and determines the number of tasks.
    """
    lines = (
        sales.dropna(subset=_VISIT_KEYS)
        .filter(F.col("units_sold") > 0)
        .select(*_VISIT_KEYS, "product_id")
    )
    bucket = F.pmod(F.xxhash64(*_VISIT_KEYS), F.lit(_VISIT_BUCKETS))
    bucket_sizes = dict(lines.groupBy(bucket).count().collect())
    num_lines = sum(bucket_sizes.values())
    num_tasks = max(
        get_parallelism(sales.sparkSession), math.ceil(num_lines / lines_per_task)
    )
    # A bucket is skewed if it exceeds the mean size by more than a quarter of a task's lines.
    skew_threshold = num_lines / _VISIT_BUCKETS + num_lines / num_tasks / 4
    if skewed_buckets := [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold
    ]:
        is_skewed = bucket.isin(skewed_buckets)
        lines = lines.filter(~is_skewed).union(lines.filter(is_skewed).distinct())
    return lines.join(products, "product_id", "left_semi").repartition(
        num_tasks, *_VISIT_KEYS
    )


def _build_baskets(lines: DataFrame, basket_size: int) -> DataFrame:
    """Return each distinct ``basket`` with its number of ``visits``.

    An oversized visit stays as one row per product, with its keys in ``crowded_visit``.
    The windows share one sort, whereas grouping by visit would need two additional sorts.
    """
    product = F.col("product_id")
    rank = F.col("place")
    is_oversized = F.col("crowded")
    ordered_window = Window.partitionBy(_VISIT_KEYS).orderBy(product)
    visit_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    distinct_items = lines.select(
        "*",
        F.dense_rank().over(ordered_window).alias("place"),
        F.lag(product).over(ordered_window).alias("previous"),
    ).filter(~product.eqNullSafe(F.col("previous")))
    with_products = distinct_items.select(
        "*",
        (F.count("*").over(visit_window) > basket_size).alias("crowded"),
        F.collect_list(F.when(rank <= basket_size, product))
        .over(visit_window)
        .alias("products"),
    )
    basket = F.when(is_oversized, F.array(product)).otherwise(F.sort_array("products"))
    return (
        with_products.filter(is_oversized | (rank == 1))
        .groupBy(
            basket.alias("basket"),
            F.when(is_oversized, F.struct(*_VISIT_KEYS)).alias("crowded_visit"),
        )
        .agg(F.count("*").alias("visits"))
    )


def _count_basket_pairs(baskets: DataFrame) -> DataFrame:
    remaining_products = F.slice("basket", F.col("position") + 2, F.size("basket"))
    return (
        baskets.select("*", F.posexplode("basket").alias("position", "product_a"))
        .select("product_a", F.explode(remaining_products).alias("product_b"), "visits")
        .groupBy(_PAIR_KEYS)
        .agg(F.sum("visits").alias("shared_visits"))
    )


def _add_oversized_visits(
    pairs: DataFrame, items: DataFrame, tile_size: int
) -> DataFrame:
    """Add oversized visits, given as distinct ``items``, to the pair counts of regular visits.

    A product found in only one oversized visit can reach two shared visits only if the pair also
    occurs in a regular basket, so those existing pairs are looked up in that visit. New pairs can
    arise only among products that appear in multiple oversized visits.
    """
    product_visits = materialize(
        items.groupBy("product_id").agg(
            F.count("*").alias("visits"), F.min(F.struct(*_VISIT_KEYS)).alias("visit")
        )
    )
    single_visit_products = product_visits.filter(F.col("visits") == 1).drop("visits")
    other_product = F.when(F.col("visit_a").isNull(), F.col("product_a")).otherwise(
        F.col("product_b")
    )
    matched_pairs = (
        pairs.join(
            single_visit_products.toDF("product_a", "visit_a"), "product_a", "left"
        )
        .join(single_visit_products.toDF("product_b", "visit_b"), "product_b", "left")
        .withColumn("visit", F.coalesce("visit_a", "visit_b"))
        .select(*_PAIR_KEYS, "visit.*", other_product.alias("product_id"))
        .join(items, [*_VISIT_KEYS, "product_id"], "left_semi")
        .select(_PAIR_KEYS)
    )
    recurring_items = items.join(
        product_visits.filter(F.col("visits") > 1), "product_id", "left_semi"
    )
    oversized_pairs = matched_pairs.unionByName(
        _count_tiled_pairs(recurring_items, tile_size)
    )
    return (
        pairs.unionByName(oversized_pairs.withColumn("shared_visits", F.lit(1)))
        .groupBy(_PAIR_KEYS)
        .agg(F.sum("shared_visits").alias("shared_visits"))
    )


def _count_tiled_pairs(items: DataFrame, tile_size: int) -> DataFrame:
    """Return one row per product pair per visit.

    Each visit is split into tiles of about ``tile_size`` products, and the work is partitioned by
    tile pair.
    """
    num_tiles = F.ceil(F.count("*") / tile_size).alias("num_tiles")
    tiles = (
        splittable_join(
            items, materialize(items.groupBy(_VISIT_KEYS).agg(num_tiles)), _VISIT_KEYS
        )
        .groupBy(
            *_VISIT_KEYS,
            "num_tiles",
            F.pmod(F.xxhash64("product_id"), "num_tiles").alias("tile"),
        )
        .agg(F.collect_list("product_id").alias("products"))
    )
    tile, products = F.col("tile"), F.col("products")
    lower_tiles = tiles.select(
        *_VISIT_KEYS,
        tile.alias("lower"),
        F.explode(F.sequence(tile, F.col("num_tiles") - 1)).alias("upper"),
        products.alias("these"),
    )
    upper_tiles = tiles.select(
        *_VISIT_KEYS,
        F.explode(F.sequence(F.lit(0), tile)).alias("lower"),
        tile.alias("upper"),
        products.alias("those"),
    )
    join_keys = [*_VISIT_KEYS, "lower", "upper"]
    return (
        repartition_by_keys(lower_tiles, *join_keys)
        .join(upper_tiles.hint("merge"), join_keys)
        .withColumn("this", F.explode("these"))
        .withColumn("that", F.explode("those"))
        .filter((F.col("lower") < F.col("upper")) | (F.col("this") < F.col("that")))
        .select(F.least("this", "that"), F.greatest("this", "that"))
        .toDF(*_PAIR_KEYS)
    )
