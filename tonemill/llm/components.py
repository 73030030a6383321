"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    posexplode,
    struct,
    when,
)

from tonemill.llm.rows import materialise
from tonemill.operators.joins import salted_left_join

# Each edge is two longs, so this many edges take 16 MB.
MAX_BROADCAST_LINKS = 1_000_000


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Find the connected components of a graph given as edges with ``high`` > ``low``.

    The result maps every node, except the minimum of its component, to that minimum. No step
    increases the edge count, a chain of n nodes takes about log2(n) iterations, and each iteration
    is materialised. The edges of a high-degree node are only aggregated or joined, never collected
    in a single task.
    """
    while True:
        edges_df = materialise(edges_df.distinct(), "links")
        num_edges, num_unconverged = _get_convergence_stats(edges_df)
        if not num_unconverged:
            return edges_df
        use_broadcast = num_edges <= MAX_BROADCAST_LINKS
        edges_df = _small_star(
            materialise(_large_star(edges_df, use_broadcast), "links"), use_broadcast
        )


def _get_convergence_stats(edges_df: DataFrame) -> tuple[int, int]:
    """Return the edge count and the number of non-leaf nodes that have a smaller neighbour."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.sum("is_high").alias("down"), count("*").alias("all")
    )
    return degrees_df.agg(
        F.sum("down"), count_if((col("down") > 0) & (col("all") > 1))
    ).first()


def _large_star(edges_df: DataFrame, few: bool) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(edges_df, "low", few).select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges_df: DataFrame, few: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return _with_min_neighbour(edges_df, "high", few).select(
        new_high.alias("high"), col("least").alias("low")
    )


def _with_min_neighbour(edges_df: DataFrame, join_key: str, few: bool) -> DataFrame:
    min_neighbour_df = (
        edges_df.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", join_key)
    )
    if few:
        return edges_df.join(broadcast(min_neighbour_df), join_key, "left")
    return salted_left_join(edges_df, min_neighbour_df, join_key, struct("high", "low"))
