"""Feed ingestion jobs, with metrics on feed health and keyword and language filter yield."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    unix_micros,
    when,
)

from tonemill.functions.text import matches_any_phrase
from tonemill.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR, period_start
from tonemill.operators.filters import DEFAULT_KEYWORDS, has_language
from tonemill.operators.groups import grand_total
from tonemill.operators.phrases import match_phrases
from tonemill.plans import inputs
from tonemill.sources import feed
from tonemill.sources.tables import read_table, stream_table
from tonemill.streaming.feed import ScoredStore, TypedFeed
from tonemill.workspace import checkpoint_dataframe, make_unique_path

# Candidate lateness thresholds, in seconds.
LATE_LIMITS = (
    10,
    60,
    600,
    SECONDS_PER_HOUR,
    6 * SECONDS_PER_HOUR,
    SECONDS_PER_DAY,
    3 * SECONDS_PER_DAY,
)


def stream_read_feed(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Stream the raw feed into a typed tweet table, quarantining malformed lines."""
    job = TypedFeed(spark, folder or make_unique_path(spark, "typed-feed"))
    return job.catch_up(stream_table(spark, tables, "feed_lines", spread=True))


def stream_scored_store_upsert(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Score the feed's English tweets and upsert them by tweet ID, applying deletes."""
    folder = folder or make_unique_path(spark, "scored-store")
    job = ScoredStore(spark, folder, inputs.lexicon(spark, tables))
    return job.catch_up(stream_table(spark, tables, "feed_lines", spread=True))


def feed_health_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Count feed lines per hour and message kind to detect a throttled or broken source."""
    kind_by_column = {
        "statuses": feed.STATUS,
        "deletes": feed.DELETE,
        "limit_notices": feed.LIMIT,
        "keep_alives": feed.KEEP_ALIVE,
        "unusable": feed.UNUSABLE,
    }
    lines = feed.parse_feed(read_table(spark, tables, "feed_lines", spread=True))
    return lines.groupBy(
        period_start(col("received_at"), SECONDS_PER_HOUR).alias("hour_start")
    ).agg(
        count("*").alias("line_count"),
        *(
            count_if(col("kind") == kind).alias(name)
            for name, kind in kind_by_column.items()
        ),
    )


def late_limit_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Count the late deliveries at risk if streaming state expires at each lateness threshold."""
    delay_micros = unix_micros("received_at") - unix_micros("created_at")
    late_counts = [
        struct(
            lit(seconds).alias("limit_seconds"),
            count_if(delay_micros > seconds * 1_000_000).alias("late_rows"),
        )
        for seconds in LATE_LIMITS
    ]
    return (
        read_table(spark, tables, "tweets")
        .agg(count("*").alias("rows"), array(*late_counts).alias("outcomes"))
        .select("rows", inline("outcomes"))
        .withColumn("late_share", try_divide("late_rows", "rows"))
        .drop("rows")
    )


def track_phrase_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Count the deliveries, distinct tweets and English deliveries matching each tracked phrase."""
    phrases = read_table(spark, tables, "track_phrases")
    counts = (
        match_phrases(read_table(spark, tables, "tweets", spread=True), phrases)
        .groupBy("phrase_id")
        .agg(
            count("*").alias("matched_rows"),
            count_distinct("tweet_id").alias("matched_tweets"),
            count_if(has_language()).alias("english_rows"),
        )
    )
    return (
        phrases.select("phrase_id", "topic").join(counts, "phrase_id", "left").fillna(0)
    )


def filter_yield_by_language(spark: SparkSession, tables: str) -> DataFrame:
    """Count keyword-matching deliveries per language, and how many pass the language filter."""
    language_counts = checkpoint_dataframe(
        read_table(spark, tables, "tweets")
        .groupBy("lang")
        .agg(
            count("*").alias("row_count"),
            count_if(col("text").isNull()).alias("null_texts"),
            count_if(matches_any_phrase(col("text"), DEFAULT_KEYWORDS)).alias(
                "tracked_rows"
            ),
        )
        .withColumn("kept_rows", when(has_language(), col("tracked_rows")).otherwise(0))
    )
    share = try_divide("tracked_rows", grand_total(language_counts, "tracked_rows"))
    return language_counts.withColumn("tracked_share", share)
