"""Grouping alerts linked by location or time into incidents, so each root cause gets one ticket.

Alerts are linked if they affect the same store one or seven days apart, or stores in the same
region and city on the same day. A site is a city, or a single store if it has no city. Links never
cross sites, and all alerts for a site and day are connected, so the graph reduces to one node per
site and day. Its size per site is bounded by the number of days, regardless of store count, and
one pass in date order finds the connected components without an iterative distributed algorithm.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.arrays import let
from tillstar.sources.scratch import materialize

LINK_GAPS = (1, 7)


def alert_incidents(
    alerts: DataFrame, stores: DataFrame, gaps: Sequence[int] = LINK_GAPS
) -> DataFrame:
    """Assign each alert to an incident and add the incident's alert and store counts.

    An incident is identified by its earliest alert. ``alerts`` has one row per ``check_date`` and
    ``store_id``. ``gaps`` are the intervals in days at which two alerts for a store are linked.
    """
    site_alerts = materialize(_with_sites_and_links(alerts, stores, gaps))
    site_days = site_alerts.groupBy("site", "check_date").agg(
        F.min("store_id").alias("first_store"),
        F.array(*(F.max(f"linked_{gap}") for gap in gaps)).alias("linked_days"),
    )
    labelled = site_alerts.join(
        materialize(_label_incidents(site_days)), ["site", "check_date"]
    )
    incident_keys = ["incident_date", "incident_store_id"]
    incident_counts = labelled.groupBy(*incident_keys).agg(
        F.count("*").alias("incident_alerts"),
        F.count_distinct("store_id").alias("incident_stores"),
    )
    # Materialized join inputs let Spark split the skewed partition if one incident has most alerts.
    return labelled.join(materialize(incident_counts), incident_keys).select(
        "check_date", "store_id", *incident_keys, "incident_alerts", "incident_stores"
    )


def _with_sites_and_links(
    alerts: DataFrame, stores: DataFrame, gaps: Sequence[int]
) -> DataFrame:
    """Add each alert's site and, for each gap, the date of the store's linked earlier alert."""
    has_city = F.coalesce((F.col("region") != "") & (F.col("city") != ""), F.lit(False))
    site = F.struct(
        "region", "city", F.when(~has_city, F.col("store_id")).alias("lone_store")
    )
    window = Window.partitionBy("store_id").orderBy(F.unix_date("check_date"))
    link_columns = {
        f"linked_{gap}": F.max("check_date").over(window.rangeBetween(-gap, -gap))
        for gap in gaps
    }
    return (
        alerts.select("check_date", "store_id")
        .withColumns(link_columns)
        .join(stores.select("store_id", site.alias("site")), "store_id")
    )


def _label_incidents(site_days: DataFrame) -> DataFrame:
    """Label each site-day with its component's earliest date and that date's lowest store id."""
    nodes = F.col("nodes")
    sites = site_days.groupBy("site").agg(
        F.sort_array(
            F.collect_list(F.struct("check_date", "first_store", "linked_days"))
        ).alias("nodes")
    )
    with_roots = sites.select(
        "site",
        nodes["check_date"].alias("dates"),
        nodes["first_store"].alias("first_stores"),
        let(
            nodes["check_date"],
            lambda dates: _find_component_roots(nodes["linked_days"], dates),
        ).alias("roots"),
    )
    labels = F.zip_with(
        "dates",
        "roots",
        lambda day, root: F.struct(
            day.alias("check_date"),
            F.get("dates", root).alias("incident_date"),
            F.get("first_stores", root).alias("incident_store_id"),
        ),
    )
    return with_roots.select("site", F.inline_outer(labels))


def _find_component_roots(links: Column, dates: Column) -> Column:
    """For each date in order, return the index of the earliest date in its connected component."""

    def add_day(roots: Column, linked_days: Column) -> Column:
        def merge_components(linked_roots: Column) -> Column:
            root = F.coalesce(F.array_min(linked_roots), F.size(roots))
            merged = F.transform(
                roots,
                lambda old_root: F.when(
                    F.array_contains(linked_roots, old_root), root
                ).otherwise(old_root),
            )
            return F.concat(
                F.when(F.size(linked_roots) > 1, merged).otherwise(roots), F.array(root)
            )

        indices = F.transform(
            F.array_compact(linked_days),
            lambda day: F.array_position(dates, day).cast("int") - 1,
        )
        return let(
            F.array_distinct(F.transform(indices, lambda i: F.get(roots, i))),
            merge_components,
        )

    return F.aggregate(links, F.array().cast("array<int>"), add_day)
