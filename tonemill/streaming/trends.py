"""Streaming detection of trending words per topic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    date_add,
    explode,
    lit,
    sequence,
    unix_seconds,
    when,
)

from tonemill.functions.sentiment import NEGATIVE, NEUTRAL, POSITIVE, count_sentiment
from tonemill.functions.text import distinct_words
from tonemill.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    period_start,
    utc_day,
)
from tonemill.operators.topics import MESSAGE_ID_COLUMNS
from tonemill.sinks.tables import KeyedTable
from tonemill.streaming.job import StreamJob, compute_updated_totals
from tonemill.streaming.ledger import OffsetLedger
from tonemill.workspace import cached

_HOUR_KEY = ["day", "topic", "hour_start"]
_WORD_KEY = [*_HOUR_KEY, "word"]
# Appended to every message's words to count total messages. No real word is empty.
_ALL_WORDS_SENTINEL = ""


class TrendingWordsJob(StreamJob):
    """Tracks words whose hourly share of a topic's messages spikes above a 24-hour baseline.

    A word trends when it appears in at least ``min_messages`` messages and its share is at least
    ``min_lift`` times its smoothed share over the previous 24 hours. Late messages can add or
    retract trends up to a day after their event time, so a batch recomputes only the days it
    contains and the day after each.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stop_words: Sequence[str] = (),
        min_messages: int = 3,
        min_lift: int = 3,
    ):
        super().__init__(spark, folder)
        self.stop_words = [word for word in stop_words if word != _ALL_WORDS_SENTINEL]
        self.min_messages = min_messages
        self.min_lift = min_lift
        self.ledger = OffsetLedger(spark, f"{folder}/ledger")
        self.counts = KeyedTable(
            spark,
            f"{folder}/counts",
            """day date, topic string, hour_start timestamp, word string, messages bigint,
               negatives bigint, positives bigint""",
            key=_WORD_KEY,
            partition_by=["day"],
        )
        self.table = KeyedTable(
            spark,
            f"{folder}/trends",
            """day date, topic string, hour_start timestamp, word string, messages bigint,
               hour_total bigint, earlier_messages bigint, earlier_total bigint, lift double,
               negatives bigint, positives bigint""",
            key=_WORD_KEY,
            partition_by=["day"],
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        value = col("msg_value")
        sentiment = when(value.isin(NEGATIVE, POSITIVE), value).otherwise(NEUTRAL)
        keyed_messages = source.where(col("msg_key").isNotNull())
        return keyed_messages.select(
            *MESSAGE_ID_COLUMNS, "sent_at", "msg_key", sentiment.alias("sentiment")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with self.ledger.take_new(batch, batch_id) as new_messages, cached(
            self._count(new_messages)
        ) as increments:
            self.counts.write(compute_updated_totals(self.counts, increments), batch_id)
            affected_days = _expand_day_range(increments, 0, 1)
            trends = self._trends(
                self.counts.read_near(_expand_day_range(increments, -1, 1), "day")
            )
            # Retract stored trends that no longer qualify by overwriting their metrics with nulls.
            existing_trends = self.table.read_near(affected_days, "day").where(
                col("lift").isNotNull()
            )
            changes = trends.join(existing_trends.select(*_WORD_KEY), _WORD_KEY, "full")
            self.table.write(changes.join(affected_days, "day", "left_semi"), batch_id)

    def read(self) -> DataFrame:
        return self.table.read().where(col("lift").isNotNull()).drop("day")

    def _count(self, messages: DataFrame) -> DataFrame:
        sent_at = col("sent_at")
        word = explode(
            array_append(distinct_words(col("msg_key")), _ALL_WORDS_SENTINEL)
        )
        return (
            messages.withColumns(
                {
                    "day": utc_day(sent_at),
                    "hour_start": period_start(sent_at, SECONDS_PER_HOUR),
                }
            )
            .withColumn("word", word)
            .where(~col("word").isin(self.stop_words))
            .groupBy(*_WORD_KEY)
            .agg(
                count("*").alias("messages"),
                count_sentiment(NEGATIVE).alias("negatives"),
                count_sentiment(POSITIVE).alias("positives"),
            )
        )

    def _trends(self, counts: DataFrame) -> DataFrame:
        word_window = Window.partitionBy("topic", "word").orderBy(
            unix_seconds("hour_start")
        )
        baseline_count = coalesce(
            F.sum("messages").over(word_window.rangeBetween(-SECONDS_PER_DAY, -1)),
            lit(0),
        )
        totals = counts.where(col("word") == _ALL_WORDS_SENTINEL).select(
            *_HOUR_KEY,
            col("messages").alias("hour_total"),
            baseline_count.alias("earlier_total"),
        )
        word_counts = counts.where(col("word") != _ALL_WORDS_SENTINEL).withColumn(
            "earlier_messages", baseline_count
        )
        lift_numerator = col("messages").cast("decimal(19)") * (
            col("earlier_total") + 1
        )
        lift_denominator = col("hour_total").cast("decimal(19)") * (
            col("earlier_messages") + 1
        )
        return (
            word_counts.where(col("messages") >= self.min_messages)
            .join(totals, _HOUR_KEY)
            .where(lift_numerator >= self.min_lift * lift_denominator)
            .withColumn(
                "lift", lift_numerator.cast("double") / lift_denominator.cast("double")
            )
        )


def _expand_day_range(df: DataFrame, start_offset: int, end_offset: int) -> DataFrame:
    day_range = sequence(date_add("day", start_offset), date_add("day", end_offset))
    return df.select(explode(day_range).alias("day")).distinct()
