"""Validation, search and delivery audits for messages read from the sentiment topics.

A message is identified by its topic, partition and offset; rows that share them are duplicates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lag,
    lit,
    max_by,
    min_by,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from tonemill.functions.sentiment import SENTIMENTS
from tonemill.operators.groups import top_per_group
from tonemill.operators.joins import (
    fits_broadcast,
    join_dimension,
    bloom_filter_by_keys,
)
from tonemill.operators.phrases import match_phrases
from tonemill.workspace import (
    checkpoint_dataframe,
    make_unique_path,
    materialize_as_parquet,
)

PARTITION_COLUMNS = ["topic", "partition_no"]
MESSAGE_ID_COLUMNS = [*PARTITION_COLUMNS, "offset_no"]

# Offsets are merged into progressively larger ranges, with at most 2**22 rows per window per step.
_OFFSET_RANGE_BITS = (20, 42)

_BUCKETS_PER_HOT_KEY = 40


def is_valid_message() -> Column:
    """Return whether a message has a non-null (possibly empty) key and a valid sentiment label."""
    return col("msg_key").isNotNull() & col("msg_value").isin(*SENTIMENTS)


def deduplicate_valid_messages(df: DataFrame) -> DataFrame:
    """Return the id, key and value of each distinct valid message."""
    return (
        df.where(is_valid_message())
        .select(*MESSAGE_ID_COLUMNS, "msg_key", "msg_value")
        .distinct()
    )


def search_latest_messages(
    df: DataFrame, phrases_df: DataFrame, limit: int
) -> DataFrame:
    """Return the latest ``limit`` matches per phrase, with ``hit_rank`` and ``total_hits``.

    Hits are counted and ranked using message ids; payloads are then fetched only for the top hits.
    """
    top_hits_df = materialize_as_parquet(
        rank_search_hits(df, phrases_df, limit),
        make_unique_path(df.sparkSession, "hits"),
    )
    keyed_df = df.select(
        struct(*MESSAGE_ID_COLUMNS).alias("id"), "msg_key", "msg_value"
    )
    payloads_df = bloom_filter_by_keys(keyed_df, top_hits_df, "id").distinct()
    return top_hits_df.join(payloads_df, "id").select(
        "phrase_id", "hit_rank", "sent_at", "msg_key", "msg_value", "total_hits"
    )


def rank_search_hits(df: DataFrame, phrases_df: DataFrame, limit: int) -> DataFrame:
    """Like ``search_latest_messages``, but return each message's ``id`` instead of its payload."""
    message_id = struct(*MESSAGE_ID_COLUMNS).alias("id")
    matches_df = match_phrases(df, phrases_df, "msg_key").select(
        "phrase_id", "sent_at", message_id
    )
    hits_df = materialize_as_parquet(
        matches_df.distinct(), make_unique_path(df.sparkSession, "hits")
    )
    totals_df = hits_df.groupBy("phrase_id").agg(count("*").alias("total_hits"))
    latest_df = top_per_group(
        hits_df, ["phrase_id"], [desc("sent_at"), "id"], limit, "hit_rank"
    )
    return latest_df.join(totals_df, "phrase_id")


def audit_delivery(df: DataFrame) -> DataFrame:
    """Count duplicate reads and missing, resent and out-of-order messages per topic partition."""
    ranges_df = (
        df.groupBy(*MESSAGE_ID_COLUMNS, "sent_at")
        .count()
        .select(
            *PARTITION_COLUMNS,
            col("offset_no").alias("first_offset"),
            col("offset_no").alias("last_offset"),
            col("sent_at").alias("first_sent"),
            col("sent_at").alias("last_sent"),
            col("count").alias("rows"),
            lit(1).alias("messages"),
            lit(0).alias("gaps"),
            lit(0).alias("out_of_order"),
        )
    )
    for bits in _OFFSET_RANGE_BITS:
        ranges_df = _merge_offset_ranges(ranges_df, shiftright("first_offset", bits))
    partitions_df = _merge_offset_ranges(ranges_df, lit(0))

    # Producer retries repeat the timestamp and payload, so all but one such message are resends.
    payload_counts_df = (
        df.select(*PARTITION_COLUMNS, "sent_at", "msg_key", "msg_value")
        .distinct()
        .groupBy(*PARTITION_COLUMNS)
        .agg(count("*").alias("contents"))
    )
    message_count = col("messages")
    return partitions_df.join(payload_counts_df, PARTITION_COLUMNS).select(
        *PARTITION_COLUMNS,
        message_count,
        (col("rows") - message_count).alias("reread_rows"),
        "first_offset",
        "last_offset",
        (col("last_offset") - col("first_offset") - message_count + 1).alias(
            "missing_offsets"
        ),
        "gaps",
        (message_count - col("contents")).alias("resent"),
        "out_of_order",
    )


def _merge_offset_ranges(ranges_df: DataFrame, parent_range_id: Column) -> DataFrame:
    """Merge offset range summaries, adding gaps and out-of-order timestamps at range boundaries."""
    group_cols = [*PARTITION_COLUMNS, "stretch"]
    offset_window = Window.partitionBy(*group_cols).orderBy("first_offset")
    return (
        ranges_df.withColumn("stretch", parent_range_id)
        .withColumns(
            {
                "after_gap": lag("last_offset").over(offset_window) + 1
                < col("first_offset"),
                "steps_back": col("first_sent") < lag("last_sent").over(offset_window),
            }
        )
        .groupBy(*group_cols)
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            min_by("first_sent", "first_offset").alias("first_sent"),
            max_by("last_sent", "last_offset").alias("last_sent"),
            F.sum("rows").alias("rows"),
            F.sum("messages").alias("messages"),
            (F.sum("gaps") + count_if("after_gap")).alias("gaps"),
            (F.sum("out_of_order") + count_if("steps_back")).alias("out_of_order"),
        )
    )


def find_hot_keys(df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find keys that account for at least ``min_share`` of their topic's rows with non-null keys.

    Returns exact ``topic_rows`` and ``key_rows`` counts. The first pass counts rows in a few
    thousand hash buckets per topic. Only buckets that reach ``min_share`` can contain a hot key, so
    the second pass counts just the keys in those buckets, and most texts are never shuffled.
    """
    num_buckets = math.ceil(_BUCKETS_PER_HOT_KEY / min_share)
    bucket = struct("topic", pmod(xxhash64("msg_key"), num_buckets).alias("number"))
    bucketed_df = df.where(col("msg_key").isNotNull()).select(
        bucket.alias("cell"), "msg_key"
    )
    is_hot = col("count") / col("topic_rows") >= min_share

    hot_buckets_df = checkpoint_dataframe(
        bucketed_df.groupBy("cell")
        .count()
        .withColumn("topic_rows", F.sum("count").over(Window.partitionBy("cell.topic")))
        .where(is_hot)
        .drop("count")
    )
    return (
        join_dimension(
            bucketed_df, hot_buckets_df, "cell", fits_broadcast(hot_buckets_df)
        )
        .groupBy("cell.topic", "msg_key", "topic_rows")
        .count()
        .where(is_hot)
        .withColumnRenamed("count", "key_rows")
    )
