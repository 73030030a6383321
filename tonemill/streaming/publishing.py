"""Producers that label a stream of tweets and publish one message per tweet.

The message key is the tweet text and the value is the label. Producers are stateless and need no
shuffle when the lexicon is inline and the phrase table is small.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, lit, upper
from pyspark.sql.streaming import StreamingQuery

from tonemill.learning.classifier import TextClassifier
from tonemill.operators.filters import (
    DEFAULT_KEYWORDS,
    filter_tracked_tweets,
    filter_by_language,
    drop_null_text,
)
from tonemill.operators.phrases import route_to_topics
from tonemill.operators.scoring import SentenceScorer, score_texts
from tonemill.sinks.brokers import Broker
from tonemill.streaming.job import BATCH_INTERVAL, start_query


def publish_sentiment(
    tweets: DataFrame,
    scorer: SentenceScorer,
    topic: str,
    sink: Broker,
    checkpoint: str,
    keywords: Iterable[str] = DEFAULT_KEYWORDS,
    interval: str | None = BATCH_INTERVAL,
    echo: bool = False,
) -> StreamingQuery:
    """Publish the sentiment of the English tweets that mention a keyword.

    If ``echo`` is true, the executors also print each text with its label.
    """
    messages = to_messages(
        score_texts(filter_tracked_tweets(tweets, keywords), scorer),
        _topic_literal(topic),
    )
    return start_query(
        sink.writer(_echo_messages(messages) if echo else messages, checkpoint),
        interval,
    )


def publish_to_matching_topics(
    tweets: DataFrame,
    scorer: SentenceScorer,
    phrases: DataFrame,
    sink: Broker,
    checkpoint: str,
    interval: str | None = BATCH_INTERVAL,
) -> StreamingQuery:
    """Score each English tweet once and publish it to every topic whose phrases it matches."""
    scored = score_texts(filter_by_language(tweets), scorer).select(
        *tweets.columns, "sentiment"
    )
    messages = to_messages(route_to_topics(scored, phrases), col("topic"))
    return start_query(sink.writer(messages, checkpoint), interval)


def publish_predictions(
    tweets: DataFrame,
    classifier: TextClassifier,
    topic: str,
    sink: Broker,
    checkpoint: str,
    keywords: Iterable[str] = DEFAULT_KEYWORDS,
    interval: str | None = BATCH_INTERVAL,
    echo: bool = False,
) -> StreamingQuery:
    """Like ``publish_sentiment``, but the value is a trained classifier's label in upper case."""
    predictions = classifier.predict(
        drop_null_text(filter_tracked_tweets(tweets, keywords))
    )
    messages = to_messages(
        predictions.withColumn("sentiment", upper("predicted")), _topic_literal(topic)
    )
    return start_query(
        sink.writer(_echo_messages(messages) if echo else messages, checkpoint),
        interval,
    )


def to_messages(labelled_tweets: DataFrame, topic: Column) -> DataFrame:
    """Convert rows with ``text`` and ``sentiment`` columns to broker messages.

    The optional ``tweet_id`` and ``received_at`` columns supply the tweet ID and message timestamp.
    """
    timestamp = (
        col("received_at")
        if "received_at" in labelled_tweets.columns
        else current_timestamp()
    )
    tweet_id = col("tweet_id") if "tweet_id" in labelled_tweets.columns else lit(None)
    return labelled_tweets.select(
        topic.alias("topic"),
        col("text").alias("key"),
        col("sentiment").alias("value"),
        timestamp.alias("timestamp"),
        tweet_id.cast("bigint").alias("tweet_id"),
    )


def _topic_literal(name: str | None) -> Column:
    if not name or not name.strip():
        raise ValueError("a topic is required")
    return lit(name)


def _echo_messages(messages: DataFrame) -> DataFrame:
    def print_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for message in batch.select(["key", "value"]).to_pylist():
                print(f"{message['value']}\t{message['key']!r}", flush=True)
            yield batch

    return messages.mapInArrow(print_batches, messages.schema)
