"""K-means clustering of stores by category mix."""

from __future__ import annotations

from itertools import islice

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.functions.arrays import array_literal
from tillstar.functions.money import ratio, sum_amounts
from tillstar.operators.ordering import assign_keys
from tillstar.operators.series import of_known_stores
from tillstar.sources.scratch import materialize

_MAX_EXTRA_RUNS = 10


def cluster_stores_by_category_mix(
    sales: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    k: int = 4,
    seed: int = 1,
    restarts: int = 3,
) -> DataFrame:
    """Group stores with sales into ``k`` clusters by their revenue share in each category.

    ``k`` is capped at the number of distinct profiles. Clusters are numbered from 0 in order of
    their lowest store ID. ``distance`` is the Euclidean distance from a store's profile to its
    cluster centroid.
    """
    profiles, dimensions = _build_store_profiles(sales, stores, products)
    clustered = materialize(
        _assign_clusters(profiles, dimensions, k, seed, restarts).drop("features")
    )
    cluster_stats = clustered.groupBy("label").agg(
        F.min("store_id").alias("lowest"), F.count("*").alias("members")
    )
    clusters = cluster_stats.orderBy("lowest").take(k)
    position = F.array_position(
        array_literal([c.label for c in clusters], "int"), F.col("label")
    )
    assignments = clustered.withColumn("cluster_id", position.cast("int") - 1)
    cluster_size = F.get(
        array_literal([c.members for c in clusters], "bigint"), "cluster_id"
    )
    return _with_centroid_distances(assignments, cluster_size)


def _build_store_profiles(
    sales: DataFrame, stores: DataFrame, products: DataFrame
) -> tuple[DataFrame, int]:
    """Return per-store ``revenue`` and sparse ``profile``, and the number of categories sold."""
    by_category = materialize(
        sales.filter(F.col("total_amount") > 0)
        .join(products, "product_id")
        # Wrap the category in a struct to make it a null-safe join key.
        .groupBy("store_id", F.struct("category").alias("category"))
        .agg(sum_amounts("total_amount").alias("amount"))
        .transform(of_known_stores, stores)
    )
    categories = assign_keys(
        by_category.select("category").distinct(), "axis", ["category"], start=0
    )

    def to_share_entry(entry: Column) -> Column:
        share = ratio(entry.amount, F.col("revenue"))
        return F.struct(entry.axis.alias("axis"), share.alias("share"))

    category_amounts = F.sort_array(F.collect_list(F.struct("axis", "amount")))
    profiles = (
        by_category.join(categories, "category")
        .groupBy("store_id")
        .agg(sum_amounts("amount").alias("revenue"), category_amounts.alias("takings"))
        .select(
            "store_id",
            "revenue",
            F.transform("takings", to_share_entry).alias("profile"),
        )
    )
    return materialize(profiles), categories.count()


def _with_centroid_distances(stores: DataFrame, cluster_size: Column) -> DataFrame:
    """Compute each store's Euclidean ``distance`` to its cluster centroid.

    A category missing from a store's sparse profile contributes the square of the cluster's mean
    share to the squared distance.
    """
    shares = stores.select("store_id", "revenue", "cluster_id", F.inline("profile"))
    centroids = shares.groupBy("cluster_id", "axis").agg(
        (F.sum("share") / cluster_size).alias("mean")
    )
    norm_stats = F.struct(
        F.count("*").alias("axes"), F.sum(F.col("mean") ** 2).alias("square")
    )
    store, cluster = F.col("own"), F.col("whole")
    missing_sq = F.when(
        store.axes < cluster.axes, F.abs(cluster.square - store.square)
    ).otherwise(0.0)
    distance = F.sqrt(F.col("deviation") + missing_sq).alias("distance")
    return (
        shares.join(centroids, ["cluster_id", "axis"])
        .groupBy("store_id", "revenue", "cluster_id")
        .agg(
            F.sum((F.col("share") - F.col("mean")) ** 2).alias("deviation"),
            norm_stats.alias("own"),
        )
        .join(
            centroids.groupBy("cluster_id").agg(norm_stats.alias("whole")), "cluster_id"
        )
        .select("store_id", "revenue", "cluster_id", distance)
    )


def _to_sparse_vector(profile: Column, dimensions: int) -> Column:
    """Convert a profile to a sparse vector via JSON, since Spark SQL has no constructor for one."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(dimensions),
        "indices": profile.axis,
        "values": profile.share,
    }
    vector = F.struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    return F.from_json(
        F.to_json(F.struct(vector)), StructType().add("vector", VectorUDT())
    ).vector


def _assign_clusters(
    profiles: DataFrame, dimensions: int, k: int, seed: int, restarts: int
) -> DataFrame:
    """Add a cluster ``label`` to each profile using the lowest-cost of several k-means runs."""
    features = _to_sparse_vector(F.col("profile"), dimensions).alias("features")
    stores = profiles.select("*", features)
    profile_counts = materialize(
        profiles.groupBy("profile").count().sortWithinPartitions("profile")
    )
    k = min(k, profile_counts.count())
    if k <= 1:
        return stores.withColumn("label", F.lit(0))
    kmeans = KMeans(
        k=k, maxIter=100, tol=1e-9, weightCol="count", predictionCol="label"
    )
    training = profile_counts.select(features, "count")
    models = (
        kmeans.setSeed(seed + run).fit(training)
        for run in range(restarts + _MAX_EXTRA_RUNS)
    )
    # Random initialization can leave a cluster empty, so discard those runs.
    valid_models = (m for m in models if sum(map(bool, m.summary.clusterSizes)) == k)
    best = min(
        islice(valid_models, restarts),
        key=lambda m: m.summary.trainingCost,
        default=None,
    )
    if best is None:
        raise RuntimeError(f"found no split into {k} clusters; try another seed")
    return best.transform(stores)
