"""Batch jobs over the stored tweet history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    desc,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lower,
    percentile_approx,
    size,
    transform,
)

from tonemill.functions.sentiment import (
    NEGATIVE,
    POSITIVE,
    band,
    count_sentiment,
    score_or_null,
)
from tonemill.functions.times import utc_day
from tonemill.operators.groups import top_per_group
from tonemill.operators.history import (
    compute_retweet_amplification,
    backfill,
    get_latest_english_scores,
)
from tonemill.operators.scoring import score_texts
from tonemill.operators.threads import summarise_threads
from tonemill.plans import inputs
from tonemill.sources.tables import read_table
from tonemill.workspace import make_unique_path

TAGS_PER_DAY = 10
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# 2**15 HLL registers give a standard error of 0.6% at 16 KB per sketch.
SKETCH_BITS = 15

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 2_000


def sentiment_backfill(
    spark: SparkSession,
    tables: str,
    folder: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Backfill scores for deduplicated English tweets. Each day can be reprocessed on its own."""
    tweets = read_table(spark, tables, "tweets", spread=True)
    folder = folder or make_unique_path(spark, "backfill")
    return backfill(tweets, inputs.lexicon(spark, tables), folder, first_day, last_day)


def daily_top_hashtags(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten most frequent hashtags per day, with positive and negative counts."""
    tagged_tweets = inputs.read_english_tweets(spark, tables).where(
        size("hashtags") > 0
    )
    tags = array_distinct(transform("hashtags", lambda tag: lower(tag)))
    counts = (
        score_texts(tagged_tweets, inputs.lexicon(spark, tables))
        .withColumn("tag", explode(tags))
        .where(col("tag") != "")
        .groupBy(_tweet_day(), "tag")
        .agg(*_sentiment_counts())
    )
    order_by = [desc("row_count"), "tag"]
    top_tags = top_per_group(counts, ["tweet_day"], order_by, TAGS_PER_DAY, "tag_rank")
    return top_tags.select(
        "tweet_day", "tag", "tag_rank", "row_count", "positive_rows", "negative_rows"
    )


def sentiment_map_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate sentiment by one-degree grid cell, excluding the placeholder coordinate (0, 0)."""
    lat, lon = col("place.lat"), col("place.lon")
    geotagged_tweets = inputs.read_english_tweets(spark, tables).where(
        lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))
    )
    return (
        score_texts(geotagged_tweets, inputs.lexicon(spark, tables))
        .withColumns(
            {"cell_lat": floor(lat).cast("int"), "cell_lon": floor(lon).cast("int")}
        )
        .groupBy("cell_lat", "cell_lon")
        .agg(*_sentiment_counts(), avg(score_or_null()).alias("mean_score"))
    )


def retweet_amplification(spark: SparkSession, tables: str) -> DataFrame:
    """Return the retweet count, reach and sentiment of each retweeted tweet."""
    return compute_retweet_amplification(
        read_table(spark, tables, "tweets"), inputs.lexicon(spark, tables)
    )


def reply_thread_sentiment(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise each English thread's size, depth, root sentiment and reply sentiment."""
    tweets = read_table(spark, tables, "tweets", spread=True)
    scored_tweets = get_latest_english_scores(
        tweets, inputs.lexicon(spark, tables), "reply_to"
    )
    return summarise_threads(scored_tweets.withColumn("sentiment", band(col("score"))))


def approx_distinct_authors(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct authors per sentiment, both daily and overall (null ``tweet_day``).

    The overall estimate merges the daily HLL sketches, so the tweets are scanned once and no
    author IDs are shuffled.
    """
    daily_sketches = (
        inputs.scored_tweets(spark, tables)
        .groupBy(_tweet_day(), "sentiment")
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("author_id", SKETCH_BITS).alias("sketch"),
        )
    )
    return daily_sketches.groupingSets(
        [["tweet_day", "sentiment"], ["sentiment"]], "tweet_day", "sentiment"
    ).agg(
        F.sum("rows").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("authors"),
    )


def approx_score_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate daily score quantiles over English tweets with at least one sentence."""
    score = score_or_null()
    quantiles = percentile_approx(score, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        inputs.scored_tweets(spark, tables)
        .groupBy(_tweet_day())
        .agg(count(score).alias("row_count"), quantiles.alias("quantiles"))
        .where(col("row_count") > 0)
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )


def _tweet_day() -> Column:
    return utc_day(col("created_at")).alias("tweet_day")


def _sentiment_counts() -> list[Column]:
    return [
        count("*").alias("row_count"),
        count_sentiment(POSITIVE).alias("positive_rows"),
        count_sentiment(NEGATIVE).alias("negative_rows"),
    ]
