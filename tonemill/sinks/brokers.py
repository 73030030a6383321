"""Message brokers for publishing and subscribing to topics.

A message has a ``topic``, a string ``key`` and ``value``, a ``timestamp`` and a ``tweet_id``.
Subscribers also get the ``partition`` and ``offset`` that identify it within the topic.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from tonemill import files
from tonemill.sources.tables import stream_files

MESSAGE_SCHEMA = (
    "key string, value string, timestamp timestamp, tweet_id bigint, topic string"
)

# Maximum messages per core in a micro-batch, which bounds batch size for a lagging consumer.
BATCH_MESSAGES_PER_CORE = 2_000_000


class Broker(Protocol):
    """Interface for a streaming message sink."""

    def writer(self, messages: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Return a stream writer for the messages, checkpointed at ``checkpoint``."""


@dataclass(frozen=True)
class FolderBroker:
    """Parquet-backed broker, partitioned by topic, with exactly-once writes from one producer.

    Each file acts as a broker partition, and a message's offset is its row index in that file.
    """

    path: str

    def writer(self, messages: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Return a stream writer for the messages, checkpointed at ``checkpoint``."""
        spark = messages.sparkSession
        has_batches = files.list_child_names(spark, f"{self.path}/_spark_metadata")
        if has_batches and not files.list_child_names(spark, f"{checkpoint}/offsets"):
            # The file sink would treat the new producer's batches as replays and skip them.
            raise ValueError(
                f"{self.path} was written by a producer with another checkpoint"
            )
        return (
            messages.writeStream.format("parquet")
            .partitionBy("topic")
            .options(path=self.path, checkpointLocation=checkpoint)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        return self._messages(spark.read.schema(MESSAGE_SCHEMA).parquet(self.path))

    def subscribe(self, spark: SparkSession, *topics: str) -> DataFrame:
        """Stream the given topics, starting from the earliest message."""
        messages = self._messages(stream_files(spark, self.path, MESSAGE_SCHEMA))
        return messages.where(col("topic").isin(*topics))

    @staticmethod
    def _messages(df: DataFrame) -> DataFrame:
        # Spark reads an empty partition value back as null.
        topic = coalesce("topic", lit("")).alias("topic")
        partition = xxhash64("_metadata.file_name").alias("partition")
        offset = col("_metadata.row_index").alias("offset")
        return df.select(
            topic, "key", "value", "timestamp", "tweet_id", partition, offset
        )


@dataclass(frozen=True)
class KafkaBroker:
    """Kafka broker with at-least-once writes. Requires Spark's Kafka connector on the classpath."""

    bootstrap_servers: str = "localhost:9092"
    options: Mapping[str, str] = field(default_factory=dict)

    def writer(self, messages: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Return a stream writer for the messages, checkpointed at ``checkpoint``."""
        writer = to_kafka_records(messages).writeStream.format("kafka")
        return writer.options(**self._settings(checkpointLocation=checkpoint))

    def subscribe(self, spark: SparkSession, *topics: str) -> DataFrame:
        """Stream the given topics, starting from the earliest message."""
        batch_size = spark.sparkContext.defaultParallelism * BATCH_MESSAGES_PER_CORE
        options = self._settings(
            subscribe=",".join(topics),
            startingOffsets="earliest",
            maxOffsetsPerTrigger=str(batch_size),
        )
        reader = (
            spark.readStream.format("kafka")
            .options(**options)
            .option("includeHeaders", True)
        )
        return from_kafka_records(reader.load())

    def _settings(self, **defaults: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            **defaults,
            **self.options,
        }


@dataclass(frozen=True)
class ConsoleBroker:
    """Broker that prints each message's topic, value and key instead of publishing it."""

    def writer(self, messages: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Return a stream writer for the messages, checkpointed at ``checkpoint``."""

        def print_batch(batch_df: DataFrame, _: int) -> None:
            # Fetch one partition at a time to limit driver memory use on large batches.
            for topic, value, key in batch_df.select(
                "topic", "value", "key"
            ).toLocalIterator():
                print(f"{topic}\t{value}\t{key!r}")

        return messages.writeStream.foreachBatch(print_batch).option(
            "checkpointLocation", checkpoint
        )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, with the timestamp and tweet ID as headers."""

    def build_header(name: str, value: Column) -> Column:
        encoded = value.cast("string").cast("binary")
        return struct(lit(name).alias("key"), encoded.alias("value"))

    headers = array(
        build_header("timestamp_micros", unix_micros("timestamp")),
        build_header("tweet_id", col("tweet_id")),
    )
    return messages.select("topic", "key", "value", headers.alias("headers"))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages.

    Records from other producers, which lack the timestamp header, keep their Kafka timestamp.
    """

    def get_header(name: str) -> Column:
        header = get(F.filter("headers", lambda entry: entry["key"] == name), 0)
        return header["value"].cast("string").try_cast("bigint")

    return records.select(
        "topic",
        col("key").cast("string"),
        col("value").cast("string"),
        coalesce(timestamp_micros(get_header("timestamp_micros")), "timestamp").alias(
            "timestamp"
        ),
        get_header("tweet_id").alias("tweet_id"),
        "partition",
        "offset",
    )


def as_topic_messages(messages: DataFrame) -> DataFrame:
    """Map subscribed messages to the ``topic_messages`` schema used by dashboard consumers."""
    return messages.select(
        col("offset").alias("offset_no"),
        "topic",
        col("partition").cast("bigint").alias("partition_no"),
        col("timestamp").alias("sent_at"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )
