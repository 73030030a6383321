"""Input loaders shared across jobs."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tonemill.operators.features import load_stop_words, build_term_extractor
from tonemill.operators.filters import filter_by_language
from tonemill.operators.labels import usable_rows
from tonemill.operators.lexicon import Lexicon, load_lexicon, filter_valid_ratings
from tonemill.operators.scoring import score_texts
from tonemill.sources.labelled_csv import restore_files
from tonemill.sources.tables import read_table, stream_table
from tonemill.workspace import make_unique_path

# The topic that single-topic producers publish to, named after the default keyword.
TOPIC = "happy"


def lexicon(spark: SparkSession, tables: str) -> Lexicon:
    """Load the word polarity table as a ``Lexicon`` for scoring sentences."""
    return load_lexicon(read_table(spark, tables, "lexicon"))


def stop_words(spark: SparkSession, tables: str) -> list[str]:
    """Load the stop word table as a list."""
    return load_stop_words(read_table(spark, tables, "stop_words"))


def extractor(spark: SparkSession, tables: str) -> PipelineModel:
    """Build a pipeline that tokenizes text and removes the stored stop words."""
    return build_term_extractor(stop_words(spark, tables))


def read_english_tweets(spark: SparkSession, tables: str) -> DataFrame:
    """Read English tweets, including duplicate deliveries."""
    return filter_by_language(read_table(spark, tables, "tweets", spread=True))


def scored_tweets(spark: SparkSession, tables: str) -> DataFrame:
    """Score English tweets, including duplicate deliveries, with the stored lexicon."""
    return score_texts(read_english_tweets(spark, tables), lexicon(spark, tables))


def read_tweet_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Read all tweet deliveries as a streaming DataFrame."""
    return stream_table(spark, tables, "tweets", spread=True)


def read_labelled_tweets(spark: SparkSession, tables: str) -> DataFrame:
    """Read airline tweets with non-null text and one of the three valid labels."""
    return usable_rows(read_table(spark, tables, "airline_tweets", spread=True))


def rated_sentences(spark: SparkSession, tables: str) -> DataFrame:
    """Read human-rated sentences whose rating is one of the five valid classes."""
    return filter_valid_ratings(
        read_table(spark, tables, "rated_sentences", spread=True)
    )


def restore_csv_deliveries(spark: SparkSession, tables: str) -> str:
    """Restore the archived deliveries as CSV files in a new directory and return its path."""
    archive = read_table(spark, tables, "airline_csv_files", spread=True)
    return restore_files(archive, make_unique_path(spark, "deliveries"))
