"""Streaming jobs that consume raw feed lines with ``line_id``, ``received_at`` and ``payload``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tonemill.operators.filters import has_language
from tonemill.operators.scoring import SentenceScorer, score_texts
from tonemill.sinks.tables import BatchTable, KeyedTable
from tonemill.sources.feed import DELETE, STATUS, UNUSABLE, filter_by_kind, parse_feed
from tonemill.streaming.job import StreamJob
from tonemill.workspace import cached


class TypedFeed(StreamJob):
    """Ingests every status as a typed row and quarantines unparseable lines."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = BatchTable(
            spark,
            f"{folder}/tweets",
            """line_id bigint, tweet_id bigint, created_at timestamp, author_id bigint,
               text string, lang string""",
        )
        self.quarantine = BatchTable(
            spark,
            f"{folder}/quarantine",
            "line_id bigint, received_at timestamp, payload string",
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        lines = filter_by_kind(parse_feed(source), STATUS, UNUSABLE)
        return lines.withColumn(
            "payload", when(col("kind") == UNUSABLE, col("payload"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.quarantine.write(filter_by_kind(batch_df, UNUSABLE), batch_id)
            self.table.write(filter_by_kind(batch_df, STATUS), batch_id)


class ScoredStore(StreamJob):
    """Scores English tweets, upserts the latest version of each and applies deletes.

    Deletes are stored as tombstones that override every status, even one that arrives later.
    """

    def __init__(self, spark: SparkSession, folder: str, scorer: SentenceScorer):
        super().__init__(spark, folder)
        self.scorer = scorer
        self.table = KeyedTable(
            spark,
            f"{folder}/tweets",
            "tweet_id bigint, line_id bigint, score double, sentiment string, deleted boolean",
            key=["tweet_id"],
            newest_by=["deleted", "line_id"],
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        deleted = col("kind") == DELETE
        changes = filter_by_kind(parse_feed(source), STATUS, DELETE).where(
            deleted | has_language()
        )
        return changes.select("tweet_id", "line_id", "text", deleted.alias("deleted"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(score_texts(batch_df, self.scorer), batch_id)

    def read(self) -> DataFrame:
        return self.table.read().where(~col("deleted")).drop("deleted")
