"""Operations on the stored tweet history, which may contain multiple deliveries of a tweet."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    timestamp_seconds,
    unix_date,
    when,
)

from tonemill import files
from tonemill.functions.sentiment import band
from tonemill.functions.times import SECONDS_PER_DAY, utc_day
from tonemill.operators.filters import has_language
from tonemill.operators.groups import latest_per_key
from tonemill.operators.joins import bloom_filter_by_keys
from tonemill.operators.scoring import SentenceScorer, score_texts
from tonemill.operators.small_tables import collect_at_most, from_records
from tonemill.workspace import make_unique_path, materialize_as_parquet

MAX_DAYS = 100_000


def get_latest_deliveries(tweets: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``tweet_id`` and the given columns from each tweet's latest delivery."""
    deliveries = tweets.select("tweet_id", "received_at", *columns)
    return latest_per_key(deliveries, ["tweet_id"], ["received_at"]).drop("received_at")


def get_latest_english_scores(
    tweets: DataFrame, scorer: SentenceScorer, *columns: str
) -> DataFrame:
    """Return ``score`` and the given columns for each tweet whose latest delivery is in English.

    Scoring runs before deduplication so that scores are shuffled instead of text.
    """
    scored = score_texts(
        tweets.withColumn("text", when(has_language(), col("text"))), scorer
    )
    score = when(has_language(), col("score")).alias("score")
    return get_latest_deliveries(scored, score, *columns).where(
        col("score").isNotNull()
    )


def posted_within(first_day: date | None, last_day: date | None) -> Column:
    """Build an inclusive UTC date range predicate on ``created_at`` that allows Parquet pushdown."""
    predicate = lit(True)
    if first_day:
        predicate &= col("created_at") >= _day_start(first_day, 0)
    if last_day:
        predicate &= col("created_at") < _day_start(last_day, 1)
    return predicate


def backfill(
    tweets: DataFrame,
    scorer: SentenceScorer,
    table_path: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Score the tweets posted in a date range (all dates by default) and return the full table.

    The table is partitioned by ``tweet_day``. Partitions in the range are overwritten only if the
    history has deliveries for that day, so runs are idempotent and expired history never clears an
    existing partition. Other partitions only lose tweets whose date has since moved into the range.
    A partition left empty holds one null placeholder row, which is excluded from the result.
    """
    if first_day and last_day and first_day > last_day:
        raise ValueError(f"the range of days from {first_day} to {last_day} is empty")
    spark = tweets.sparkSession
    in_range = posted_within(first_day, last_day)
    scores = get_latest_english_scores(tweets.where(in_range), scorer, "created_at")
    if first_day or last_day:
        # A later delivery may move a tweet's date out of the range. This check does not read text.
        tweets = bloom_filter_by_keys(tweets, tweets.where(in_range), "tweet_id")
        latest_in_range = get_latest_deliveries(tweets, "created_at").where(in_range)
        scores = scores.join(latest_in_range, "tweet_id", "left_semi")
    output = scores.select(
        "tweet_id", _tweet_day(), "score", band(col("score")).alias("sentiment")
    )
    reader = spark.read.schema(output.schema)
    if files.exists(spark, table_path):
        output = _build_replacement_partitions(
            output, reader.parquet(table_path), tweets, in_range
        )
    writer = output.hint("rebalance", "tweet_day").write.partitionBy("tweet_day")
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
        table_path
    )
    return (
        reader.parquet(table_path)
        .select(*output.columns)
        .where(col("tweet_id").isNotNull())
    )


def _build_replacement_partitions(
    scores: DataFrame, existing: DataFrame, tweets: DataFrame, in_range: Column
) -> DataFrame:
    """Return the new contents of all affected day partitions, with at least one row for each."""
    spark = scores.sparkSession
    staging_dir = make_unique_path(spark, "redone-days")

    def collect_days(df: DataFrame) -> set[date]:
        rows = collect_at_most(df.select("tweet_day").distinct(), MAX_DAYS, "days")
        return {row.tweet_day for row in rows}

    scores = materialize_as_parquet(scores, f"{staging_dir}/scores")
    requested_days = collect_days(tweets.where(in_range).select(_tweet_day()))
    out_of_range_tweets = tweets.where(~in_range).select("tweet_id", _tweet_day())
    stale_days = collect_days(out_of_range_tweets.join(scores, "tweet_id", "left_semi"))
    stale_partitions = existing.where(col("tweet_day").isin(stale_days))
    retained = materialize_as_parquet(
        stale_partitions.join(scores, "tweet_id", "left_anti"), f"{staging_dir}/staying"
    )
    replacements = scores.unionByName(retained)
    placeholders = [
        {"tweet_day": day}
        for day in (requested_days | stale_days) - collect_days(replacements)
    ]
    return replacements.unionByName(
        from_records(spark, placeholders, "tweet_day date"), True
    )


def compute_retweet_amplification(
    tweets: DataFrame, scorer: SentenceScorer
) -> DataFrame:
    """Compute retweet count, distinct retweeters, follower reach and sentiment per retweeted tweet.

    ``original_sentiment`` is null if the original is missing from the history or not in English.
    Retweets are aggregated before the join, so viral tweets cause no join skew. A Bloom filter
    reduces the history to likely originals before scoring, and no text is shuffled.
    """
    retweets = get_latest_deliveries(tweets, "retweet_of", "author_id", "followers")
    totals = materialize_as_parquet(
        retweets.where(col("retweet_of").isNotNull())
        .groupBy(col("retweet_of").alias("tweet_id"))
        .agg(
            count("*").alias("retweets"),
            count_distinct("author_id").alias("retweeters"),
            F.sum(coalesce("followers", lit(0))).alias("reach"),
        ),
        make_unique_path(tweets.sparkSession, "retweets"),
    )
    originals = get_latest_english_scores(
        bloom_filter_by_keys(tweets, totals, "tweet_id"), scorer
    )
    sentiments = originals.select(
        "tweet_id", band(col("score")).alias("original_sentiment")
    )
    return totals.join(sentiments, "tweet_id", "left").withColumnRenamed(
        "tweet_id", "original_id"
    )


def _tweet_day() -> Column:
    return utc_day(col("created_at")).alias("tweet_day")


def _day_start(day: date, offset_days: int) -> Column:
    return timestamp_seconds(
        (unix_date(lit(day)).cast("bigint") + offset_days) * SECONDS_PER_DAY
    )
