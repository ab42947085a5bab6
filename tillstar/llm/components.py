"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillstar.llm.columns import make_struct
from tillstar.llm.storage import materialize
from tillstar.operators.partitioning import join_totals


def find_component_roots(pairs_df: DataFrame) -> DataFrame:
    """Return ``node, root`` for every non-root node in a ``left, right`` edge list.

    A component's root is its smallest node. Neither step increases the edge count, and a chain of
    n nodes converges in about log n iterations. A node's neighbours are only ever aggregated to
    their minimum, so skew is not a problem even if one node has a third of all edges.
    """
    edges_df = materialize(
        pairs_df.filter(F.col("left") != F.col("right"))
        .select(
            F.greatest("left", "right").alias("node"),
            F.least("left", "right").alias("root"),
        )
        .distinct()
    )
    while True:
        observation = Observation()
        updated_df = _small_star(_large_star(edges_df)).observe(
            observation, F.count_if("moved").alias("n")
        )
        edges_df = materialize(updated_df).drop("moved")
        if not observation.get.get("n"):
            return edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours_df = (
        edges_df.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    )
    return join_totals(edges_df, min_neighbours_df, ["root"], "left").select(
        "node",
        F.coalesce("lowest", "root").alias("root"),
        F.isnotnull("lowest").alias("moved"),
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    min_neighbours_df = edges_df.groupBy("node").agg(F.min("root").alias("lowest"))
    is_not_min = F.col("root") != F.col("lowest")
    new_edge = make_struct(
        node=F.when(is_not_min, F.col("root")).otherwise(F.col("node")),
        root=F.col("lowest"),
        moved=F.col("moved") | is_not_min,
    )
    return (
        join_totals(edges_df, min_neighbours_df, ["node"])
        .select(new_edge.alias("link"))
        .groupBy("link.node", "link.root")
        .agg(F.max("link.moved").alias("moved"))
    )
