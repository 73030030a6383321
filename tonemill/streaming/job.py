"""Shared streaming utilities: triggers, checkpoints, state store settings and running totals."""

from __future__ import annotations

import threading
import time
from collections.abc import Iterator, Mapping
from concurrent.futures import Future
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tonemill.sinks.tables import BatchTable, KeyedTable
from tonemill.workspace import is_local_mode

BATCH_INTERVAL = "2 seconds"

# Pass as the trigger interval to process all available input and then stop.
AVAILABLE_NOW = None

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count requires a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SPARK_DEFAULT_PARTITIONS = 200


def start_query(
    writer: DataStreamWriter, interval: str | None = BATCH_INTERVAL
) -> StreamingQuery:
    """Start a streaming query with a processing-time trigger, or with ``AVAILABLE_NOW``."""
    if interval is AVAILABLE_NOW:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=interval).start()


class StreamJob:
    """Base class for jobs that incrementally update a ``table`` from a stream.

    The tables and checkpoint share one ``folder`` and must be kept together. A job recreated on
    that folder resumes where the previous run stopped, even after a crash.
    """

    table: BatchTable

    # Set by jobs whose state has one row per author or tweet, and so does not fit on the heap.
    has_large_state = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, source: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Aggregations emit only updated groups."""
        return source

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream. Must be idempotent."""
        self.table.write(batch_df, batch_id)

    def read(self) -> DataFrame:
        """Read the result as of the last committed batch."""
        return self.table.read()

    def start(
        self, source: DataFrame, interval: str | None = BATCH_INTERVAL
    ) -> StreamingQuery:
        """Start the streaming query in the background."""
        return self._start(source, self.store, interval)

    def catch_up(self, source: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start(source, AVAILABLE_NOW).awaitTermination()
        return self.read()

    def step(self, source: DataFrame) -> DataFrame:
        """Write one micro-batch, stop even if input remains, and return the result."""
        batch_stored = threading.Event()
        query_future = Future()

        def store_and_await_stop(batch_df: DataFrame, batch_id: int) -> None:
            self.store(batch_df, batch_id)
            batch_stored.set()
            while query_future.result().isActive:
                time.sleep(0.01)

        query = self._start(source, store_and_await_stop, AVAILABLE_NOW)
        query_future.set_result(query)
        while query.isActive and not batch_stored.wait(0.1):
            pass
        query.stop()
        query.awaitTermination()
        return self.read()

    def _start(
        self, source: DataFrame, batch_handler, interval: str | None
    ) -> StreamingQuery:
        writer = (
            self.prepare(source)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(batch_handler)
        )
        with _temporary_config_defaults(self.spark, self._state_settings()):
            return start_query(writer, interval)

    def _state_settings(self) -> dict[str, str]:
        """Return the state store settings for this job.

        The checkpoint pins the number of state partitions, so it should be sized for the cluster.
        """
        num_partitions = self.spark.sparkContext.defaultParallelism
        if not is_local_mode(self.spark):
            num_partitions = max(num_partitions, _SPARK_DEFAULT_PARTITIONS)
        settings = {"spark.sql.shuffle.partitions": str(num_partitions)}
        return settings | _ROCKSDB_STATE_CONFIG if self.has_large_state else settings


def compute_updated_totals(table: KeyedTable, deltas: DataFrame) -> DataFrame:
    """Return the stored totals plus the increments for each key in ``deltas``.

    For a partitioned table, only the affected partitions are read. Finding them evaluates
    ``deltas`` a second time, so it should be derived from a cached DataFrame.
    """
    count_cols = [name for name in deltas.columns if name not in table.key]
    stored_df = (
        table.read_near(deltas, *table.partition_by)
        if table.partition_by
        else table.read()
    )
    previous_totals = stored_df.select(*table.key, struct(*count_cols).alias("before"))
    return deltas.join(previous_totals, table.key, "left").select(
        *table.key,
        *(
            (col(name) + coalesce(f"before.{name}", lit(0))).alias(name)
            for name in count_cols
        ),
    )


@contextmanager
def _temporary_config_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings that are unset in the session. A query copies them on start."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
