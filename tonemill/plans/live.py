"""Streaming sentiment scoring and aggregation jobs, run over all available input."""

from __future__ import annotations

import math
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from tonemill import files
from tonemill.plans import inputs
from tonemill.sinks.brokers import FolderBroker, as_topic_messages
from tonemill.sources.feed import statuses
from tonemill.sources.tables import read_table, stream_table, table_path
from tonemill.streaming.job import AVAILABLE_NOW
from tonemill.streaming.publishing import publish_sentiment, publish_to_matching_topics
from tonemill.streaming.topics import HourlyMessages
from tonemill.streaming.tweets import (
    AuthorSentiment,
    DailyTweetCounts,
    HourlySentiment,
    ScoredTweets,
)
from tonemill.workspace import make_unique_path

_BATCH_FILES_PER_CORE = 8


def stream_sentiment_to_topic(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Publish the text and label of English tweets matching the keyword; return the messages."""
    folder = folder or make_unique_path(spark, "producer")
    broker = _publish(spark, tables, inputs.read_tweet_stream(spark, tables), folder)
    return broker.read(spark).select("key", "value")


def feed_to_dashboard(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Run end to end: a producer scores the raw feed and a consumer counts messages per hour."""
    lines = stream_table(spark, tables, "feed_lines", spread=True)
    folder = folder or make_unique_path(spark, "dashboard")
    broker = _publish(spark, tables, statuses(lines), f"{folder}/producer")
    consumer = HourlyMessages(spark, f"{folder}/consumer", rereads=False)
    return consumer.catch_up(as_topic_messages(broker.subscribe(spark, inputs.TOPIC)))


def stream_multi_topic_routing(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Route tweets to topics by tracked phrase in one pass and return the published messages."""
    folder = folder or make_unique_path(spark, "routing")
    broker = FolderBroker(f"{folder}/messages")
    publish_to_matching_topics(
        inputs.read_tweet_stream(spark, tables),
        inputs.lexicon(spark, tables),
        read_table(spark, tables, "track_phrases"),
        broker,
        f"{folder}/checkpoint",
        interval=AVAILABLE_NOW,
    ).awaitTermination()
    return broker.read(spark).select("topic", "tweet_id", "key", "value")


def stream_sentiment_restart(spark: SparkSession, tables: str) -> DataFrame:
    """Simulate a failure and checkpoint recovery; the result must match an uninterrupted run.

    The job stops after writing its first micro-batch (up to half the input files) but before
    committing it to the checkpoint. A second run replays that batch and processes the remaining
    files, and a third run is a no-op.
    """
    folder = make_unique_path(spark, "restart")
    scorer = inputs.lexicon(spark, tables)
    tweets = _stream_tweets_in_batches(spark, tables)
    ScoredTweets(spark, folder, scorer).step(tweets)
    ScoredTweets(spark, folder, scorer).catch_up(tweets)
    result = ScoredTweets(spark, folder, scorer).catch_up(tweets)
    return result.select("tweet_id", "received_at", "sentiment")


def stream_hourly_sentiment(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Aggregate keyword sentiment by event-time hour, including late-arriving tweets."""
    folder = folder or make_unique_path(spark, "hourly")
    job = HourlySentiment(spark, folder, inputs.lexicon(spark, tables))
    return job.catch_up(inputs.read_tweet_stream(spark, tables))


def stream_counts_once_per_tweet(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Count tweets matching the keyword by day and sentiment, deduplicating redeliveries."""
    folder = folder or make_unique_path(spark, "daily")
    job = DailyTweetCounts(spark, folder, inputs.lexicon(spark, tables))
    return job.catch_up(inputs.read_tweet_stream(spark, tables))


def stream_author_sentiment(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Return each author's running sentiment and the label of their latest English tweet."""
    folder = folder or make_unique_path(spark, "authors")
    job = AuthorSentiment(spark, folder, inputs.lexicon(spark, tables))
    return job.catch_up(inputs.read_tweet_stream(spark, tables))


def _publish(
    spark: SparkSession, tables: str, tweets: DataFrame, folder: str
) -> FolderBroker:
    broker = FolderBroker(f"{folder}/messages")
    scorer = inputs.lexicon(spark, tables)
    publish_sentiment(
        tweets,
        scorer,
        inputs.TOPIC,
        broker,
        f"{folder}/checkpoint",
        interval=AVAILABLE_NOW,
    ).awaitTermination()
    return broker


def _stream_tweets_in_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the tweets table in multiple micro-batches.

    Micro-batches read whole files, so a single-file table is first rewritten as several files.
    """
    num_cores = spark.sparkContext.defaultParallelism

    def count_files(tables_dir: str) -> int:
        data_files = files.iter_data_files(spark, table_path(tables_dir, "tweets"))
        return len(list(islice(data_files, 2 * num_cores * _BATCH_FILES_PER_CORE)))

    if count_files(tables) < 2:
        tweets = read_table(spark, tables, "tweets")
        tables = make_unique_path(spark, "divided")
        projected = tweets.select("tweet_id", "received_at", "lang", "text")
        projected.repartition(2 * num_cores).write.parquet(table_path(tables, "tweets"))
    return stream_table(
        spark, tables, "tweets", files_per_batch=math.ceil(count_files(tables) / 2)
    )
