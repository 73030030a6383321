"""Offset-based deduplication, so that redelivered and late messages are counted exactly once."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    expr,
    lit,
    shiftright,
    timestamp_seconds,
    unix_seconds,
)

from tonemill.functions.times import period_start, utc_day
from tonemill.sinks.tables import KeyedTable
from tonemill.workspace import cached, checkpoint_dataframe

PERIOD_SECONDS = 15 * 60

_TIME_COLUMNS = ["day", "period"]
_BITMAP_KEY = [*_TIME_COLUMNS, "topic", "partition_no", "sentiment", "block"]


class OffsetLedger:
    """Tracks processed offsets in bitmaps, using one bit per message.

    Offsets are nearly consecutive, so each row stores a block of 64. This needs far less shuffle
    and storage than one streaming state row per message. Duplicates have the same timestamp and
    sentiment, so a batch reads only its own day partitions and, within them, only the rows for its
    own 15-minute periods.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark,
            path,
            """day date, period bigint, topic string, partition_no bigint, sentiment string,
               block bigint, seen bigint""",
            key=_BITMAP_KEY,
            partition_by=["day"],
        )

    @contextmanager
    def count_new(self, messages: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Yield counts of unseen ``messages``, with ``topic``, ``period`` and ``sentiment``.

        Offsets are committed to the ledger only after the ``with`` block has written its results,
        so a batch that fails midway treats the same messages as unseen on replay.
        """
        with self._entering(messages, batch_id) as bitmaps:
            yield _count_messages_in_bitmaps(bitmaps, "new")

    @contextmanager
    def take_new(self, messages: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Like ``count_new``, but yield the deduplicated unseen messages instead of counts."""
        with self._entering(messages, batch_id) as bitmaps:
            joined = _with_bitmap_key(messages).distinct().join(bitmaps, _BITMAP_KEY)
            yield joined.where(_offset_bitmask().bitwiseAND(col("new")) != 0).select(
                *messages.columns
            )

    def enter(self, messages: DataFrame) -> DataFrame:
        """Record ``messages`` and return counts of all recorded messages for the same days."""
        with self._entering(messages, batch_id=None) as bitmaps:
            days = checkpoint_dataframe(bitmaps.select("day").distinct())
        return _count_messages_in_bitmaps(self.table.read_near(days, "day"), "seen")

    def count_others(self, messages: DataFrame) -> DataFrame:
        """Return counts of recorded messages for the same days, excluding ``messages``."""
        bitmaps = checkpoint_dataframe(_build_offset_bitmaps(messages))
        days = bitmaps.select("day").distinct()
        recorded = self.table.read_near(days, "day").join(days, "day", "left_semi")
        other_bits = col("seen").bitwiseAND(bitwise_not(coalesce("arrived", lit(0))))
        return _count_messages_in_bitmaps(
            recorded.join(bitmaps, _BITMAP_KEY, "left").withColumn(
                "others", other_bits
            ),
            "others",
        )

    @contextmanager
    def _entering(
        self, messages: DataFrame, batch_id: int | None
    ) -> Iterator[DataFrame]:
        bitmaps = _build_offset_bitmaps(messages)
        with (
            cached(bitmaps),
            cached(
                bitmaps.join(
                    self.table.read_near(bitmaps, *_TIME_COLUMNS), _BITMAP_KEY, "left"
                )
            ) as joined,
        ):
            incoming_bits = col("arrived")
            seen_bits = coalesce("seen", lit(0))
            yield joined.select(
                *_BITMAP_KEY,
                incoming_bits.bitwiseAND(bitwise_not(seen_bits)).alias("new"),
            )
            self.table.write(
                joined.withColumn("seen", incoming_bits.bitwiseOR(seen_bits)), batch_id
            )


def _build_offset_bitmaps(messages: DataFrame) -> DataFrame:
    return (
        _with_bitmap_key(messages)
        .groupBy(*_BITMAP_KEY)
        .agg(bit_or(_offset_bitmask()).alias("arrived"))
    )


def _with_bitmap_key(messages: DataFrame) -> DataFrame:
    sent_at = col("sent_at")
    return messages.withColumns(
        {
            "day": utc_day(sent_at),
            "period": unix_seconds(period_start(sent_at, PERIOD_SECONDS)),
            "block": shiftright("offset_no", 6),
        }
    )


def _offset_bitmask() -> Column:
    return expr("shiftleft(1L, int(offset_no & 63))")


def _count_messages_in_bitmaps(bitmaps: DataFrame, bitmap_column: str) -> DataFrame:
    period = timestamp_seconds("period").alias("period")
    return bitmaps.select(
        "topic", period, "sentiment", bit_count(bitmap_column).alias("messages")
    )
