"""Resolution of reply chains to the root tweet of each thread."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, min_by, struct, when

from tonemill.functions.sentiment import NEGATIVE, POSITIVE, count_sentiment
from tonemill.operators.joins import salted_left_join
from tonemill.workspace import make_unique_path, materialize_as_parquet

# A pointer is four integers, so this many of them take about 20 MB.
MAX_BROADCAST_POINTERS = 500_000
HOPS_PER_BROADCAST = 3


def summarise_threads(posts_df: DataFrame) -> DataFrame:
    """Return one summary row per thread that has replies.

    Expects a unique ``tweet_id``, plus ``reply_to`` and ``sentiment``. A post is a reply only if
    its ``reply_to`` is in the input and has a smaller id, which rules out cycles; any other post
    is a root. Replies are pre-aggregated by parent, so a post with millions of replies becomes one
    row and only posts with replies need to be traversed.
    """
    base_path = make_unique_path(posts_df.sparkSession, "threads")
    parent = when(col("reply_to") < col("tweet_id"), col("reply_to"))
    posts_df = materialize_as_parquet(
        posts_df.select(
            col("tweet_id").alias("node"), parent.alias("parent"), "sentiment"
        ),
        f"{base_path}/posts",
    )
    reply_counts_df = (
        posts_df.where(col("parent").isNotNull())
        .groupBy(col("parent").alias("node"))
        .agg(
            F.count("*").alias("answers"),
            count_sentiment(NEGATIVE).alias("negative"),
            count_sentiment(POSITIVE).alias("positive"),
        )
    )
    parents_df = materialize_as_parquet(
        posts_df.join(reply_counts_df, "node"), f"{base_path}/answered"
    )
    return (
        parents_df.join(find_roots(parents_df), "node")
        .groupBy(col("root").alias("root_id"))
        .agg(
            min_by("sentiment", "depth").alias("root_sentiment"),
            F.sum("answers").alias("replies"),
            (F.max("depth") + 1).cast("int").alias("max_depth"),
            F.sum("negative").alias("negative_replies"),
            F.sum("positive").alias("positive_replies"),
        )
    )


def find_roots(nodes_df: DataFrame) -> DataFrame:
    """Find the ``root`` and ``depth`` of each ``node`` by pointer jumping.

    A node whose ``parent`` is not in the input is a root. Each node tracks its highest known
    ancestor and takes the pointer of that ancestor's parent, doubling the distance covered, so
    chains of length n take up to log2(n) iterations. Resolved nodes leave the active set, and each
    iteration is materialized, so losing an executor costs at most one iteration.
    """
    base_path = make_unique_path(nodes_df.sparkSession, "roots")
    pointers_df = nodes_df.select(
        "node",
        col("node").alias("root"),
        lit(0).cast("bigint").alias("depth"),
        col("parent").alias("above"),
    )
    resolved_dfs: list[DataFrame] = []
    node_count = 0
    for iteration in count():
        pointers_df = materialize_as_parquet(
            pointers_df, f"{base_path}/pass-{iteration}"
        )
        # An Observation would avoid this job, but in Spark 4.1 it makes the session unserializable,
        # which breaks any binary MLlib classifier used afterwards.
        row_count, active_count = pointers_df.agg(
            F.count("*"), F.count("above")
        ).first()
        node_count = max(node_count, row_count)
        all_pointers_df = reduce(DataFrame.unionByName, resolved_dfs, pointers_df)
        if not active_count:
            return all_pointers_df.drop("above")
        if 1 << iteration > node_count:
            raise ValueError("the parents form a cycle")
        resolved_dfs.append(pointers_df.where(col("above").isNull()))
        active_df = pointers_df.where(col("above").isNotNull())
        pointers_df = _advance_pointers(
            active_df, all_pointers_df, few=active_count <= MAX_BROADCAST_POINTERS
        )


def _advance_pointers(
    active_df: DataFrame, all_pointers_df: DataFrame, few: bool
) -> DataFrame:
    targets_df = all_pointers_df.select(
        col("node").alias("above"), struct("root", "depth", "above").alias("target")
    )
    if not few:
        return _apply_pointer_jump(
            salted_left_join(active_df, targets_df, "above", col("node"))
        )
    # Each active node has at most one target, so the targets are small enough to broadcast too.
    # Subsequent hops stay within the same set of targets.
    reachable_df = targets_df.join(
        broadcast(active_df.select("above")), "above", "left_semi"
    )
    for _ in range(HOPS_PER_BROADCAST):
        active_df = _apply_pointer_jump(
            active_df.join(broadcast(reachable_df), "above", "left")
        )
    return active_df


def _apply_pointer_jump(pointers_df: DataFrame) -> DataFrame:
    return pointers_df.select(
        "node",
        coalesce("target.root", "root").alias("root"),
        (col("depth") + coalesce(col("target.depth") + 1, lit(0))).alias("depth"),
        col("target.above").alias("above"),
    )
