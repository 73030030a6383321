"""Dashboard views and message delivery audits for the published topics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, explode

from tonemill.functions.text import distinct_words
from tonemill.operators.groups import top_per_group
from tonemill.operators.topics import (
    audit_delivery,
    find_hot_keys,
    search_latest_messages,
    deduplicate_valid_messages,
)
from tonemill.plans import inputs
from tonemill.sources.tables import read_table, stream_table
from tonemill.streaming.topics import (
    LatestLabels,
    NegativeAlerts,
    SearchIndex,
    SentimentCounts,
)
from tonemill.streaming.trends import TrendingWordsJob
from tonemill.workspace import make_unique_path

HITS_PER_SEARCH = 10
WORDS_PER_CLOUD = 25
FIRST_RETAINED_DAY = date(2025, 2, 28)


def topic_to_search_index(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Build a search index of deduplicated valid messages, organized by send date."""
    job = SearchIndex(spark, folder or make_unique_path(spark, "search-index"))
    return job.catch_up(stream_table(spark, tables, "topic_messages"))


def search_index_retention(
    spark: SparkSession,
    tables: str,
    folder: str | None = None,
    cut_off: date = FIRST_RETAINED_DAY,
) -> DataFrame:
    """Build the search index and roll up documents older than ``cut_off`` into hourly counts."""
    job = SearchIndex(spark, folder or make_unique_path(spark, "search-index"))
    job.catch_up(stream_table(spark, tables, "topic_messages"))
    job.expire(cut_off)
    return job.read_with_expired()


def stream_trending_words(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Find trending words and their sentiment per topic and hour, against a 24-hour baseline."""
    folder = folder or make_unique_path(spark, "trends")
    job = TrendingWordsJob(spark, folder, inputs.stop_words(spark, tables))
    return job.catch_up(stream_table(spark, tables, "topic_messages"))


def topic_sentiment_counts(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Count deduplicated messages by topic and sentiment for the main dashboard chart."""
    job = SentimentCounts(spark, folder or make_unique_path(spark, "sentiment-counts"))
    return job.catch_up(stream_table(spark, tables, "topic_messages"))


def stream_negative_alerts(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Find one-hour sliding windows where a topic has at least five messages, mostly negative."""
    job = NegativeAlerts(spark, folder or make_unique_path(spark, "alerts"))
    return job.catch_up(stream_table(spark, tables, "topic_messages"))


def topic_latest_label_per_key(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Return the latest label per topic and key, excluding keys deleted by a tombstone (null)."""
    job = LatestLabels(spark, folder or make_unique_path(spark, "latest-labels"))
    return job.catch_up(stream_table(spark, tables, "topic_messages"))


def topic_delivery_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count duplicate reads, offset gaps, retries and out-of-order messages per topic partition."""
    return audit_delivery(read_table(spark, tables, "topic_messages"))


def topic_keyword_search(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten latest matching messages and the total hit count for each tracked phrase."""
    messages = read_table(spark, tables, "topic_messages", spread=True)
    return search_latest_messages(
        messages, read_table(spark, tables, "track_phrases"), HITS_PER_SEARCH
    )


def topic_term_cloud(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 25 words by message count per topic and sentiment for the word cloud."""
    messages = deduplicate_valid_messages(read_table(spark, tables, "topic_messages"))
    word_counts = (
        messages.withColumn("word", explode(distinct_words(col("msg_key"))))
        .groupBy("topic", col("msg_value").alias("sentiment"), "word")
        .agg(count("*").alias("messages"))
        .join(read_table(spark, tables, "stop_words"), "word", "left_anti")
        .select("topic", "sentiment", "word", "messages")
    )
    sort_order = [desc("messages"), "word"]
    return top_per_group(
        word_counts, ["topic", "sentiment"], sort_order, WORDS_PER_CLOUD, "word_rank"
    )


def approx_heavy_message_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Find hot keys: texts that make up at least 1% of a topic and cause partition skew."""
    hot_keys = find_hot_keys(read_table(spark, tables, "topic_messages"))
    return hot_keys.withColumnRenamed("key_rows", "estimated_rows")
