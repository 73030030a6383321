"""Feature engineering jobs that turn labelled text into feature vectors and label indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, size, when

from tonemill.functions.times import utc_day
from tonemill.operators import features
from tonemill.operators.drift import compute_term_drift
from tonemill.operators.filters import drop_null_text
from tonemill.operators.groups import share_of_small_group, top_per_group
from tonemill.operators.labels import (
    LABEL_COLUMN,
    LABELS,
    sort_labels_by_frequency,
    encode_label,
    build_label_index,
)
from tonemill.operators.small_tables import collect_at_most, from_records
from tonemill.operators.splits import DEFAULT_SPLIT, Split
from tonemill.plans import inputs
from tonemill.sources.tables import read_table
from tonemill.workspace import make_unique_path, materialize_as_parquet

TERMS_PER_LABEL = 25


def tokenize_text(spark: SparkSession, tables: str) -> DataFrame:
    """Lowercase each labelled text and split it into tokens on whitespace."""
    tokenized = features.tokenizer().transform(_read_airline_texts(spark, tables))
    return tokenized.select("row_id", "tokens", size("tokens").alias("token_count"))


def remove_stop_words(spark: SparkSession, tables: str) -> DataFrame:
    """Remove stop words from each labelled text's tokens and count the tokens removed."""
    removed_count = size("tokens") - size("terms")
    return _extract_airline_terms(spark, tables).select(
        "row_id", "terms", removed_count.alias("removed")
    )


def hashed_term_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count each labelled text's terms per hash bucket, for each feature size used in tuning."""
    return features.explode_buckets(
        _extract_airline_terms(spark, tables).select("row_id", "terms")
    )


def hash_collision_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count distinct terms per hash bucket to check whether a feature size is too small."""
    return features.summarise_buckets(_extract_airline_terms(spark, tables))


def index_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Index the raw labels, including misspelt ones, by descending frequency."""
    return build_label_index(
        drop_null_text(read_table(spark, tables, "airline_tweets"))
    )


def split_and_folds(
    spark: SparkSession, tables: str, split: Split = DEFAULT_SPLIT
) -> DataFrame:
    """Split labelled texts into train and test sets, and assign each training row a fold."""
    split_df = split.apply(
        drop_null_text(read_table(spark, tables, "airline_tweets")), ["row_id"]
    )
    split_name = when(col("held_out"), "test").otherwise("train")
    return split_df.select("row_id", LABEL_COLUMN, split_name.alias("side"), "fold")


def labelled_feature_table(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Write a model-agnostic table of sparse features and label indexes, plus a label lookup."""
    folder = folder or make_unique_path(spark, "feature-table")
    tweets = inputs.read_labelled_tweets(spark, tables)
    labels = sort_labels_by_frequency(
        dict(
            collect_at_most(tweets.groupBy(LABEL_COLUMN).count(), len(LABELS), "labels")
        )
    )
    label_records = [
        {"label": float(index), LABEL_COLUMN: label}
        for index, label in enumerate(labels)
    ]
    from_records(
        spark, label_records, f"label double, {LABEL_COLUMN} string"
    ).write.parquet(f"{folder}/labels")

    hashed = features.build_term_hasher().transform(
        inputs.extractor(spark, tables).transform(tweets)
    )
    feature_df = hashed.select(
        "row_id",
        encode_label(col(LABEL_COLUMN), labels).alias("label"),
        features.bucket_ids("features").alias("bucket_ids"),
        features.bucket_counts("features").alias("term_counts"),
    )
    return materialize_as_parquet(feature_df, f"{folder}/features")


def top_terms_per_label(spark: SparkSession, tables: str) -> DataFrame:
    """Return each label's 25 most frequent terms, with its share of each term's occurrences."""
    terms_df = inputs.extractor(spark, tables).transform(
        inputs.read_labelled_tweets(spark, tables)
    )
    counts = (
        features.compute_term_frequencies(terms_df, [LABEL_COLUMN])
        .where(col("term") != "")
        .withColumn("label_share", share_of_small_group("occurrences", "term"))
    )
    order_by = [desc("occurrences"), "term"]
    top_terms = top_per_group(
        counts, [LABEL_COLUMN], order_by, TERMS_PER_LABEL, "term_rank"
    )
    return top_terms.select(
        LABEL_COLUMN, "term", "term_rank", "occurrences", "row_count", "label_share"
    )


def live_term_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Measure daily term drift from training to live tweets, to show when new labels are needed."""
    extractor = inputs.extractor(spark, tables)
    tweets = drop_null_text(inputs.read_english_tweets(spark, tables))
    live_terms = extractor.transform(
        tweets.withColumn("tweet_day", utc_day(col("created_at")))
    )
    return compute_term_drift(
        live_terms,
        extractor.transform(inputs.read_labelled_tweets(spark, tables)),
        "tweet_day",
    )


def _read_airline_texts(spark: SparkSession, tables: str) -> DataFrame:
    return drop_null_text(read_table(spark, tables, "airline_tweets", spread=True))


def _extract_airline_terms(spark: SparkSession, tables: str) -> DataFrame:
    return inputs.extractor(spark, tables).transform(_read_airline_texts(spark, tables))
