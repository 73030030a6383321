"""Consumers that maintain the dashboard tables from the sentiment topics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, window

from tonemill.functions.sentiment import NEGATIVE, NEUTRAL, POSITIVE, SENTIMENTS
from tonemill.functions.times import SECONDS_PER_HOUR, period_start, utc_day
from tonemill.operators.groups import share_of_small_group
from tonemill.operators.topics import MESSAGE_ID_COLUMNS
from tonemill.sinks.tables import KeyedTable
from tonemill.sources.tables import SCHEMAS
from tonemill.streaming.job import StreamJob, compute_updated_totals
from tonemill.streaming.ledger import PERIOD_SECONDS, OffsetLedger
from tonemill.workspace import cached

INVALID = "INVALID"


class SearchIndex(StreamJob):
    """Indexes each valid message, partitioned by day, and quarantines the rest with a reason."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark,
            f"{folder}/documents",
            """topic string, partition_no bigint, offset_no bigint, sent_at timestamp,
               index_day date, text string, sentiment string""",
            # Including the day in the key enables partition pruning for date-range searches.
            key=["index_day", *MESSAGE_ID_COLUMNS],
            partition_by=["index_day"],
        )
        self.quarantine = KeyedTable(
            spark,
            f"{folder}/quarantine",
            f"{SCHEMAS['topic_messages']}, reason string",
            MESSAGE_ID_COLUMNS,
        )
        self.expired = OffsetLedger(spark, f"{folder}/expired")
        self.expired_counts = KeyedTable(
            spark,
            f"{folder}/expired-counts",
            "topic string, hour_start timestamp, sentiment string, messages bigint",
            key=["topic", "hour_start", "sentiment"],
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        reason = (
            when(col("msg_key").isNull(), "no_key")
            .when(col("msg_value").isNull(), "no_value")
            .when(~col("msg_value").isin(*SENTIMENTS), "unknown_value")
        )
        return source.withColumn("reason", reason)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch.distinct()) as messages:
            is_valid = col("reason").isNull()
            documents = (
                messages.where(is_valid)
                .withColumn("index_day", utc_day(col("sent_at")))
                .withColumnsRenamed({"msg_key": "text", "msg_value": "sentiment"})
            )
            self.quarantine.write(messages.where(~is_valid), batch_id)
            self.table.write(documents, batch_id)

    def expire(self, cutoff_date: date) -> None:
        """Replace documents before ``cutoff_date`` with hourly counts. The stream must be stopped.

        Counts are derived from a ledger of expired messages, and documents are deleted last. A run
        is therefore safe to interrupt or repeat, and a reindexed message is still counted once.
        """
        is_expired = col("index_day") < lit(cutoff_date)
        self.expired_counts.write(
            _aggregate_by_hour(self.expired.enter(self.table.read().where(is_expired)))
        )
        self.table.keep_only(~is_expired)

    def read_with_expired(self) -> DataFrame:
        """Return retained documents and hourly counts of expired ones, for charts to aggregate."""
        documents = self.table.read().select(
            "topic",
            period_start(col("sent_at"), SECONDS_PER_HOUR).alias("hour_start"),
            "sentiment",
            "partition_no",
            "offset_no",
            "text",
            lit(False).alias("expired"),
            lit(1).cast("bigint").alias("messages"),
        )
        counts = self._counts_of_removed().withColumn("expired", lit(True))
        return documents.unionByName(counts, allowMissingColumns=True)

    def _counts_of_removed(self) -> DataFrame:
        """Return hourly counts of expired messages, excluding any that are still in the index.

        An interrupted expiry or later reindexing can leave such documents. Their days are recounted
        from the ledger, which is always updated before documents are deleted.
        """
        counts = self.expired_counts.read()
        expired_days = self.expired.table.read().select(col("day").alias("index_day"))
        remaining_documents = self.table.read_near(expired_days, "index_day")
        if remaining_documents.isEmpty():
            return counts
        affected_days = remaining_documents.select("index_day").distinct()
        unaffected_counts = counts.join(
            affected_days, utc_day(col("hour_start")) == col("index_day"), "left_anti"
        )
        recomputed_counts = _aggregate_by_hour(
            self.expired.count_others(remaining_documents)
        )
        return unaffected_counts.unionByName(
            recomputed_counts.where(col("messages") > 0)
        )


class SentimentCounts(StreamJob):
    """Maintains message counts and shares by topic and sentiment; unknown values are INVALID."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ledger = OffsetLedger(spark, f"{folder}/ledger")
        self.table = KeyedTable(
            spark,
            f"{folder}/totals",
            "topic string, sentiment string, messages bigint, share double",
            key=["topic", "sentiment"],
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return _with_sentiment(source)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with self.ledger.count_new(batch, batch_id) as new_counts:
            totals = (
                new_counts.unionByName(self.table.read(), allowMissingColumns=True)
                .groupBy("topic", "sentiment")
                .agg(F.sum("messages").alias("messages"))
                .withColumn("share", share_of_small_group("messages", "topic"))
            )
            self.table.write(totals, batch_id)


class NegativeAlerts(StreamJob):
    """Alerts on negative sentiment per topic, over one-hour windows that slide every 15 minutes.

    A window is flagged while it has at least ``min_messages`` negative, neutral or positive
    messages and the negative share exceeds ``tolerated_share``. Late data can raise or clear alerts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_messages: int = 5,
        tolerated_share: float = 0.5,
    ):
        super().__init__(spark, folder)
        self.min_messages = min_messages
        self.tolerated_share = tolerated_share
        self.ledger = OffsetLedger(spark, f"{folder}/ledger")
        self.table = KeyedTable(
            spark,
            f"{folder}/windows",
            """topic string, window_start timestamp, messages bigint, negatives bigint,
               negative_share double, alert boolean, day date""",
            key=["day", "window_start", "topic"],
            partition_by=["day"],
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        classified = source.where(col("msg_value").isin(NEGATIVE, NEUTRAL, POSITIVE))
        return classified.select(
            *MESSAGE_ID_COLUMNS, "sent_at", col("msg_value").alias("sentiment")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        sliding_window = window("period", "1 hour", f"{PERIOD_SECONDS} seconds")
        negative_count = when(col("sentiment") == NEGATIVE, col("messages")).otherwise(
            0
        )
        negative_share = col("negatives") / col("messages")
        should_alert = (col("messages") >= self.min_messages) & (
            negative_share > self.tolerated_share
        )
        with self.ledger.count_new(batch, batch_id) as new_counts:
            increments = new_counts.groupBy(
                "topic", sliding_window["start"].alias("window_start")
            ).agg(
                F.sum("messages").alias("messages"),
                F.sum(negative_count).alias("negatives"),
            )
            increments_with_day = increments.withColumn(
                "day", utc_day(col("window_start"))
            )
            totals = compute_updated_totals(self.table, increments_with_day)
            windows = totals.withColumns(
                {"negative_share": negative_share, "alert": should_alert}
            )
            self.table.write(windows, batch_id)

    def read(self) -> DataFrame:
        return self.table.read().where("alert").drop("alert", "day")


class LatestLabels(StreamJob):
    """Maintains the latest value per key, like a compacted topic. A null value is a tombstone."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark,
            f"{folder}/labels",
            SCHEMAS["topic_messages"],
            key=["topic", "msg_key"],
            newest_by=["sent_at", "partition_no", "offset_no"],
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return source.where(col("msg_key").isNotNull())

    def read(self) -> DataFrame:
        active_records = self.table.read().where(col("msg_value").isNotNull())
        return active_records.select("topic", "msg_key", "msg_value", "sent_at")


class HourlyMessages(StreamJob):
    """Maintains deduplicated message counts by hour and sentiment.

    Set ``rereads=False`` to skip the offset ledger if the source never redelivers messages.
    """

    def __init__(self, spark: SparkSession, folder: str, rereads: bool = True):
        super().__init__(spark, folder)
        self.ledger = OffsetLedger(spark, f"{folder}/ledger") if rereads else None
        self.table = KeyedTable(
            spark,
            f"{folder}/hours",
            "hour_start timestamp, sentiment string, messages bigint, day date",
            key=["day", "hour_start", "sentiment"],
            partition_by=["day"],
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return _with_sentiment(source)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        day = utc_day(col("period"))
        hour = period_start(col("period"), SECONDS_PER_HOUR)
        if self.ledger:
            counts_context = self.ledger.count_new(batch, batch_id)
        else:
            period = period_start(col("sent_at"), SECONDS_PER_HOUR).alias("period")
            groups = batch.groupBy(period, "sentiment")
            counts_context = cached(groups.agg(count("*").alias("messages")))
        with counts_context as new_counts:
            hourly_groups = new_counts.groupBy(
                day.alias("day"), hour.alias("hour_start"), "sentiment"
            )
            increments = hourly_groups.agg(F.sum("messages").alias("messages"))
            self.table.write(compute_updated_totals(self.table, increments), batch_id)

    def read(self) -> DataFrame:
        return self.table.read().drop("day")


def _aggregate_by_hour(period_counts: DataFrame) -> DataFrame:
    hour = period_start(col("period"), SECONDS_PER_HOUR).alias("hour_start")
    return period_counts.groupBy("topic", hour, "sentiment").agg(
        F.sum("messages").alias("messages")
    )


def _with_sentiment(messages: DataFrame) -> DataFrame:
    value = col("msg_value")
    sentiment = when(value.isin(*SENTIMENTS), value).otherwise(INVALID)
    return messages.select(*MESSAGE_ID_COLUMNS, "sent_at", sentiment.alias("sentiment"))
