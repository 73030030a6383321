"""Streaming jobs that score tweets and store the scored rows or their aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    current_timestamp,
    expr,
    max_by,
    struct,
    window,
)

from tonemill.functions.sentiment import NEGATIVE, count_sentiment, score_or_null
from tonemill.functions.times import utc_day
from tonemill.operators.filters import (
    DEFAULT_KEYWORDS,
    filter_tracked_tweets,
    filter_by_language,
)
from tonemill.operators.scoring import SentenceScorer, score_texts
from tonemill.sinks.tables import BatchTable, KeyedTable
from tonemill.streaming.job import StreamJob, compute_updated_totals

LATENESS_THRESHOLD = "10 minutes"


class ScoredTweets(StreamJob):
    """Stores one scored row for every delivery of an English tweet that mentions a keyword."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        scorer: SentenceScorer,
        keywords: Sequence[str] = DEFAULT_KEYWORDS,
    ):
        super().__init__(spark, folder)
        self.scorer = scorer
        self.keywords = keywords
        self.table = BatchTable(
            spark,
            f"{folder}/tweets",
            """tweet_id bigint, received_at timestamp, sentence_sizes array<int>,
               sentence_classes array<int>, score double, sentiment string""",
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return filter_tracked_tweets(source, self.keywords).select(
            "tweet_id", "received_at", "text"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write(score_texts(batch, self.scorer), batch_id)


class _WindowedTotalsJob(StreamJob):
    """Base class for event-time aggregations of English tweets that mention a keyword.

    By default, all late tweets are counted and state is retained indefinitely. A ``late_limit``
    such as "3 days" sets a watermark, which evicts older state and drops tweets that arrive later.
    """

    schema: str
    key: Sequence[str]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        scorer: SentenceScorer,
        keywords: Sequence[str] = DEFAULT_KEYWORDS,
        late_limit: str | None = None,
    ):
        super().__init__(spark, folder)
        self.scorer = scorer
        self.keywords = keywords
        self.late_limit = late_limit
        self.table = KeyedTable(spark, f"{folder}/totals", self.schema, self.key)

    def _scored(self, source: DataFrame) -> DataFrame:
        tweets = filter_tracked_tweets(source, self.keywords)
        tweets = tweets.select("tweet_id", "created_at", "received_at", "text")
        scored = score_texts(tweets, self.scorer)
        return (
            scored.withWatermark("created_at", self.late_limit)
            if self.late_limit
            else scored
        )


class HourlySentiment(_WindowedTotalsJob):
    """Maintains the delivery count, late-arrival count and mean score by hour and sentiment."""

    schema = """
        hour_start timestamp, sentiment string, row_count bigint, late_rows bigint,
        mean_score double
    """
    key = ("hour_start", "sentiment")

    def prepare(self, source: DataFrame) -> DataFrame:
        is_late = col("received_at") > col("created_at") + expr(
            f"INTERVAL {LATENESS_THRESHOLD}"
        )
        return (
            self._scored(source)
            .groupBy(window("created_at", "1 hour"), "sentiment")
            .agg(
                count("*").alias("row_count"),
                count_if(is_late).alias("late_rows"),
                avg("score").alias("mean_score"),
            )
            .withColumn("hour_start", col("window.start"))
        )


class DailyTweetCounts(_WindowedTotalsJob):
    """Maintains distinct tweet counts by day and sentiment, ignoring redeliveries.

    Deduplication uses an aggregation instead of dropDuplicates, because partial aggregation merges
    duplicates within each task before the shuffle. A tweet is new if it was first and last seen in
    the same batch.
    """

    schema = "tweet_day date, sentiment string, tweet_count bigint"
    key = ("tweet_day", "sentiment")
    has_large_state = True

    def prepare(self, source: DataFrame) -> DataFrame:
        # In a stream, current_timestamp() is the batch start time and is checkpointed for replays.
        return (
            self._scored(source)
            .withColumn("batch_time", current_timestamp())
            .groupBy(window("created_at", "1 day"), "sentiment", "tweet_id")
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        increments = (
            batch.where("is_new")
            .groupBy(utc_day(col("window.start")).alias("tweet_day"), "sentiment")
            .agg(count("*").alias("tweet_count"))
        )
        self.table.write(compute_updated_totals(self.table, increments), batch_id)


class AuthorSentiment(StreamJob):
    """Maintains each author's running sentiment aggregates and latest label over English tweets."""

    has_large_state = True

    def __init__(self, spark: SparkSession, folder: str, scorer: SentenceScorer):
        super().__init__(spark, folder)
        self.scorer = scorer
        self.table = KeyedTable(
            spark,
            f"{folder}/authors",
            """author_id bigint, row_count bigint, negative_rows bigint, mean_score double,
               latest_sentiment string""",
            key=["author_id"],
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        recency_key = struct("created_at", "tweet_id", "received_at")
        tweets = source.select(
            "tweet_id", "author_id", "created_at", "received_at", "lang", "text"
        )
        return (
            score_texts(filter_by_language(tweets), self.scorer)
            .groupBy("author_id")
            .agg(
                count("*").alias("row_count"),
                count_sentiment(NEGATIVE).alias("negative_rows"),
                avg(score_or_null()).alias("mean_score"),
                max_by("sentiment", recency_key).alias("latest_sentiment"),
            )
        )
