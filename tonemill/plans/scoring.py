"""Sentence- and text-level sentiment scoring, and evaluation of the scoring methods."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode_outer,
    struct,
    try_divide,
    upper,
)

from tonemill.functions.sentiment import band, class_from_weight
from tonemill.functions.text import utf16_length
from tonemill.operators.filters import filter_tracked_tweets, filter_by_language
from tonemill.operators.groups import grand_total, share_of_small_group
from tonemill.operators.labels import LABEL_COLUMN
from tonemill.operators.lexicon import InlineLexicon, compute_word_polarities
from tonemill.operators.scorers import NegationAwareScorer
from tonemill.operators.scoring import (
    SentenceScorer,
    explode_sentences,
    score_texts,
    with_sentences,
)
from tonemill.plans import inputs
from tonemill.sources.tables import read_table
from tonemill.workspace import checkpoint_dataframe, make_unique_path

# A separate lexicon for documents, which rarely contain words from the tweet lexicon.
DOCUMENT_WEIGHTS = {"the": 1, "is": 1, "of": 1, "and": -1, "on": -1, "to": -1}

LOW_CUTS = (1.0, 1.25, 1.5, 1.75, 2.0)
HIGH_CUTS = (2.25, 2.5, 2.75, 3.0, 3.25)


def keyword_sentiment_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return the row count and mean score per sentiment for tweets matching the keyword."""
    tweets = filter_tracked_tweets(read_table(spark, tables, "tweets", spread=True))
    return (
        score_texts(tweets, inputs.lexicon(spark, tables))
        .groupBy("sentiment")
        .agg(count("*").alias("row_count"), avg("score").alias("mean_score"))
    )


def split_sentences(spark: SparkSession, tables: str) -> DataFrame:
    """Explode tweets into sentences, with the UTF-16 length used to weight each in the score."""
    sentences = explode_sentences(read_table(spark, tables, "tweets", spread=True))
    sentence_size = utf16_length(col("sentence")).alias("sentence_size")
    return sentences.select("tweet_id", "sentence_no", "sentence", sentence_size)


def sentence_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Return each English sentence's sentiment class, lexicon hits and total weight."""
    texts = with_sentences(inputs.read_english_tweets(spark, tables))
    with_stats = inputs.lexicon(spark, tables).tally(texts)
    # Plain posexplode would make Spark evaluate `tallies` again to filter out empty arrays.
    sentences = with_stats.select(
        "tweet_id", posexplode_outer("tallies").alias("place", "tally")
    )
    return sentences.where(col("place").isNotNull()).select(
        "tweet_id",
        (col("place") + 1).alias("sentence_no"),
        "tally.lexicon_hits",
        "tally.weight_sum",
        class_from_weight(col("tally.weight_sum")).alias("sentence_class"),
    )


def tweet_sentiment_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each English tweet's longest-sentence, mean and length-weighted class, and label."""
    return inputs.scored_tweets(spark, tables).select(
        "tweet_id", "sentence_count", "main_class", "mean_class", "score", "sentiment"
    )


def custom_scorer_sentiment(
    spark: SparkSession, tables: str, scorer: SentenceScorer | None = None
) -> DataFrame:
    """Score English tweets with ``scorer``, defaulting to the negation-aware lexicon scorer."""
    scorer = scorer or NegationAwareScorer(inputs.lexicon(spark, tables))
    scored = score_texts(inputs.read_english_tweets(spark, tables), scorer)
    return scored.select("tweet_id", "score", "sentiment")


def document_sentiment(
    spark: SparkSession, tables: str, weights: Mapping[str, int] = DOCUMENT_WEIGHTS
) -> DataFrame:
    """Score the full text of each English document using the given word weights."""
    documents = filter_by_language(read_table(spark, tables, "documents", spread=True))
    scored = score_texts(documents, InlineLexicon(weights))
    return scored.select("doc_id", "sentence_count", "score", "sentiment")


def score_method_agreement(spark: SparkSession, tables: str) -> DataFrame:
    """Cross-tabulate labels from the weighted mean, unweighted mean and longest sentence."""
    grouped = inputs.scored_tweets(spark, tables).groupBy(
        col("sentiment").alias("by_weighted"),
        band(col("mean_class")).alias("by_mean"),
        band(col("main_class")).alias("by_main"),
    )
    counts = checkpoint_dataframe(grouped.agg(count("*").alias("row_count")))
    return counts.withColumn(
        "share", col("row_count") / grand_total(counts, "row_count")
    )


def scorer_vs_human_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Cross-tabulate human labels against the lexicon scorer's labels for the same tweets."""
    return (
        score_texts(
            inputs.read_labelled_tweets(spark, tables), inputs.lexicon(spark, tables)
        )
        .groupBy(LABEL_COLUMN, "sentiment")
        .agg(count("*").alias("row_count"), avg("score").alias("mean_score"))
        .withColumn("share", share_of_small_group("row_count", LABEL_COLUMN))
        .select(LABEL_COLUMN, "sentiment", "row_count", "share", "mean_score")
    )


def band_threshold_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Compute accuracy against human labels for every threshold pair in a single pass."""
    scored = score_texts(
        inputs.read_labelled_tweets(spark, tables), inputs.lexicon(spark, tables)
    )
    threshold_aggs = [
        struct(
            lit(low).alias("low_cut"),
            lit(high).alias("high_cut"),
            count_if(band(col("score"), low, high) == upper(LABEL_COLUMN)).alias(
                "correct_rows"
            ),
        )
        for low, high in product(LOW_CUTS, HIGH_CUTS)
    ]
    return (
        scored.agg(count("*").alias("rows"), array(*threshold_aggs).alias("outcomes"))
        .select(
            "rows", array_max("outcomes.correct_rows").alias("most"), inline("outcomes")
        )
        .withColumn("accuracy", try_divide("correct_rows", "rows"))
        .withColumn("is_best", col("correct_rows") == col("most"))
        .drop("rows", "most")
    )


def derive_lexicon(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Compute word polarities from rated sentences and write them to ``folder`` as a lexicon."""
    rated = read_table(spark, tables, "rated_sentences", spread=True)
    polarities = checkpoint_dataframe(compute_word_polarities(rated))
    polarities.select("token", "weight").write.parquet(
        folder or make_unique_path(spark, "lexicon")
    )
    return polarities
