"""Detect individual sales that look like data entry errors.

Each sale is compared with a peer group on two log-scaled measures: unit price against the same
product, and units against the same product and day class. Peer statistics use medians and
quartiles, so the outliers being detected do not distort the baseline.

Small groups give noisy estimates, so each is shrunk toward a prior, more strongly for smaller
groups: units toward the product and then its category, and price toward the list price.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.money import TOTAL_TYPE
from tillstar.functions.retail_calendar import CALENDAR_TAG_COLUMNS
from tillstar.operators.enrichment import with_retail_calendar
from tillstar.operators.partitioning import splittable_join
from tillstar.sources.scratch import materialize

# Minimum spreads, on the natural log scale. They prevent a promotion, or two units instead of the
# usual one, from being flagged in a low-variance peer group.
MIN_PRICE_SPREAD = 0.12
MIN_UNITS_SPREAD = 0.35

_IQR_TO_STDDEV_RATIO = 1.349
_BINS_PER_LOG_UNIT = 200
_CONTRADICTION_SCORE = 100.0


def score_sales(
    sales: DataFrame, products: DataFrame, prior_weight: float = 10
) -> DataFrame:
    """Compute an outlier score for every sale with a non-null product, units and amount.

    ``score`` is the distance from the peer group in robust standard deviations and ``reason`` is
    its main cause. ``expected_amount`` is the estimated amount without that error, and
    ``distortion`` is what the error adds to the day's revenue. Small refunds are not outliers,
    since customers make partial returns. Each group's statistics are shrunk toward a prior that
    carries the weight of ``prior_weight`` peers.
    """
    units = F.col("units_sold").cast("double")
    amount = F.col("total_amount").cast("double")
    measures = {
        "units": F.log(F.abs(units)),
        "price": F.log(F.try_divide(amount, units)),
    }
    scorable = with_retail_calendar(
        sales.dropna(subset=["product_id", "units_sold", "total_amount"])
    )
    # Wrap the tags in a struct so that undated sales, whose tags are null, still match in joins.
    features = scorable.withColumns(
        {**measures, "day_class": F.struct(*CALENDAR_TAG_COLUMNS)}
    )
    price_stats, units_stats = _compute_peer_stats(features, products, prior_weight)
    with_stats = splittable_join(features, price_stats, ["product_id"], "left").join(
        units_stats, ["product_id", "day_class"], "left"
    )

    price_z = _robust_z_score("price", MIN_PRICE_SPREAD)
    raw_units_z = _robust_z_score("units", MIN_UNITS_SPREAD)
    units_z = F.when(units < 0, F.greatest(raw_units_z, F.lit(0.0))).otherwise(
        raw_units_z
    )
    sign_mismatch = F.signum(units) != F.signum(amount)
    is_units_error = ~sign_mismatch & (F.abs(units_z) > F.abs(price_z))
    reason = (
        F.when(sign_mismatch, "amount_contradicts_units")
        .when(
            is_units_error,
            F.when(units_z > 0, "too_many_units").otherwise("too_few_units"),
        )
        .when(price_z > 0, "price_too_high")
        .when(price_z < 0, "price_too_low")
    )
    score = F.when(sign_mismatch, _CONTRADICTION_SCORE).otherwise(
        F.hypot(price_z, units_z)
    )
    expected = F.when(
        is_units_error, amount * F.exp(F.col("usual_units") - F.col("units"))
    ).otherwise(units * F.exp("usual_price"))
    return with_stats.select(
        *sales.columns,
        F.round(score, 3).alias("score"),
        reason.alias("reason"),
        expected.cast(TOTAL_TYPE).alias("expected_amount"),
    ).withColumn(
        "distortion",
        (F.col("total_amount") - F.col("expected_amount")).cast(TOTAL_TYPE),
    )


def unusual_sales_rows(
    sales: DataFrame, products: DataFrame, min_score: float = 5.0
) -> DataFrame:
    """Return the sales that score at least ``min_score`` in :func:`score_sales`."""
    return score_sales(sales, products).filter(F.col("score") >= min_score)


def _compute_peer_stats(
    features: DataFrame, products: DataFrame, prior_weight: float
) -> tuple[DataFrame, DataFrame]:
    """Compute price statistics per product, and units statistics per product and day class.

    Both come from one fine-grained histogram. Log-scaled values need few bins, so memory is
    bounded, and the result is deterministic.
    """

    def histogram_entry(measure: str, day_class: Column) -> Column:
        bin_center = F.rint(F.col(measure) * _BINS_PER_LOG_UNIT) / _BINS_PER_LOG_UNIT
        fields = {"measure": F.lit(measure), "day_class": day_class, "bin": bin_center}
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    entries = F.inline(
        F.array(
            histogram_entry("units", F.col("day_class")),
            histogram_entry("price", F.lit(None)),
        )
    )
    histogram = materialize(
        features.select("product_id", entries)
        .dropna(subset="bin")
        .groupBy("product_id", "measure", "day_class", "bin")
        .count()
        .join(products.select("product_id", "category"), "product_id", "left")
        .withColumn("category", F.struct("category"))
    )
    units_hist, price_hist = (
        histogram.filter(F.col("measure") == name) for name in ("units", "price")
    )

    price_prior = F.struct(
        F.log("unit_price").alias("usual"), F.lit(0.0).alias("spread")
    )
    price = _shrink_toward_prior(F.col("of_product"), price_prior, prior_weight)
    price_stats = _summarize_histogram(price_hist, "of_product", "product_id").join(
        products, "product_id", "full"
    )

    units_prior = _shrink_toward_prior(
        F.col("of_product"), F.col("of_category"), prior_weight
    )
    units = _shrink_toward_prior(F.col("of_class"), units_prior, prior_weight)
    units_stats = (
        _summarize_histogram(
            units_hist, "of_class", "category", "product_id", "day_class"
        )
        .join(
            _summarize_histogram(units_hist, "of_product", "product_id"), "product_id"
        )
        .join(_summarize_histogram(units_hist, "of_category", "category"), "category")
    )
    return (
        materialize(
            price_stats.select("product_id", *_alias_peer_stats(price, "price"))
        ),
        materialize(
            units_stats.select(
                "product_id", "day_class", *_alias_peer_stats(units, "units")
            )
        ),
    )


def _summarize_histogram(
    histogram: DataFrame, output_col: str, *group_cols: str
) -> DataFrame:
    """Compute each group's median, spread and peer count (the group size minus one)."""
    quartiles = F.percentile("bin", [0.25, 0.5, 0.75], F.col("count"))
    spread = (quartiles[2] - quartiles[0]) / _IQR_TO_STDDEV_RATIO
    num_peers = F.sum("count") - 1
    summary = F.struct(
        quartiles[1].alias("usual"), spread.alias("spread"), num_peers.alias("peers")
    )
    return histogram.groupBy(*group_cols).agg(summary.alias(output_col))


def _shrink_toward_prior(stats: Column, prior: Column, prior_weight: float) -> Column:
    """Shrink a group's statistics toward a prior. If either is null, use the other."""
    weight = stats.peers / (stats.peers + prior_weight)

    def shrink_field(name: str) -> Column:
        weighted_mean = weight * stats[name] + (1 - weight) * prior[name]
        return F.coalesce(weighted_mean, stats[name], prior[name]).alias(name)

    return F.struct(shrink_field("usual"), shrink_field("spread"))


def _alias_peer_stats(stats: Column, measure: str) -> tuple[Column, Column]:
    return stats.usual.alias(f"usual_{measure}"), stats.spread.alias(
        f"{measure}_spread"
    )


def _robust_z_score(measure: str, min_spread: float) -> Column:
    spread = F.greatest(f"{measure}_spread", F.lit(min_spread))
    return F.coalesce((F.col(measure) - F.col(f"usual_{measure}")) / spread, F.lit(0.0))
