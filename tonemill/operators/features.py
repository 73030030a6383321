"""Text features for the classifiers: tokens, terms and hashed term counts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, StopWordsRemover, Tokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    inline,
    lit,
    min_by,
    stack,
    struct,
    unwrap_udt,
)

from tonemill.operators.small_tables import collect_at_most

FEATURE_SIZES = (10, 100, 1000)
DEFAULT_BUCKETS = 1000

# The stop word list is saved as a parameter of every model, so it must stay small.
MAX_STOP_WORDS = 100_000


def load_stop_words(df: DataFrame) -> list[str]:
    """Collect the ``word`` column into a sorted list."""
    rows = collect_at_most(df.select("word"), MAX_STOP_WORDS, "stop words")
    return sorted(row.word for row in rows)


def tokenizer() -> Tokenizer:
    """Build a tokenizer that lowercases ``text`` and splits it into ``tokens``.

    ``text`` must not be null. Each ASCII whitespace character is a delimiter, so tokens may be
    empty. Trailing empty tokens are dropped.
    """
    return Tokenizer(inputCol="text", outputCol="tokens")


def build_term_extractor(stop_words: Sequence[str] | None = None) -> PipelineModel:
    """Build a pipeline that adds ``tokens`` and ``terms`` (tokens with stop words removed).

    Uses Spark's stop word list by default.
    """
    remover = StopWordsRemover(inputCol="tokens", outputCol="terms", caseSensitive=True)
    if stop_words is not None:
        remover.setStopWords(list(stop_words))
    return PipelineModel([tokenizer(), remover])


def build_term_hasher(
    buckets: int = DEFAULT_BUCKETS, output_col: str = "features"
) -> HashingTF:
    """Build a transformer that hashes ``terms`` into a sparse term frequency vector."""
    return HashingTF(inputCol="terms", outputCol=output_col, numFeatures=buckets)


def features_column(buckets: int) -> str:
    """Return the name of the column that ``with_features`` adds for a feature size."""
    return f"features_{buckets}"


def with_features(df: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Add a hashed frequency vector of ``terms`` for each feature size."""
    hashers = [build_term_hasher(size, features_column(size)) for size in sizes]
    return PipelineModel(hashers).transform(df)


def bucket_ids(features: Column | str) -> Column:
    """Return the indices of a sparse vector's non-empty buckets in ascending order."""
    return unwrap_udt(features)["indices"]


def bucket_counts(features: Column | str) -> Column:
    """Return the counts in a sparse vector's non-empty buckets."""
    return unwrap_udt(features)["values"].cast("array<int>")


def explode_buckets(df: DataFrame, sizes: Sequence[int] = FEATURE_SIZES) -> DataFrame:
    """Hash ``terms`` at each size and explode into ``(buckets, bucket, term_count)`` rows."""
    stack_args = [arg for size in sizes for arg in (lit(size), features_column(size))]
    stacked = stack(lit(len(sizes)), *stack_args).alias("buckets", "vector")
    passthrough_cols = df.drop("terms").columns
    vectors = with_features(df, sizes).select(*passthrough_cols, stacked)
    entries = arrays_zip(bucket_ids("vector"), bucket_counts("vector"))
    return vectors.select(
        *passthrough_cols, "buckets", inline(entries).alias("bucket", "term_count")
    )


def compute_term_frequencies(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``occurrences`` and document frequency (``row_count``) per group and ``term``."""
    # Stack each row's original and deduplicated terms to compute both counts in one pass.
    stacked = stack(lit(2), lit(False), "terms", lit(True), array_distinct("terms"))
    return (
        df.select(*group_cols, stacked.alias("once_per_row", "terms"))
        .withColumn("term", explode("terms"))
        .groupBy(*group_cols, "term")
        .agg(
            count_if(~col("once_per_row")).alias("occurrences"),
            count_if("once_per_row").alias("row_count"),
        )
    )


def summarise_buckets(df: DataFrame, sizes: Sequence[int] = FEATURE_SIZES) -> DataFrame:
    """Summarise the ``terms`` in every hash bucket at each feature size, including empty buckets.

    Returns ``distinct_terms``, ``occurrences``, and the most frequent term with its count. Terms
    are aggregated first, so each distinct term is hashed only once per size.
    """
    vocabulary = (
        df.select(explode_outer("terms").alias("term"))
        .groupBy("term")
        .agg(count("*").alias("occurrences"))
        .where(col("term").isNotNull())
    )
    hashed_terms = explode_buckets(vocabulary.withColumn("terms", array("term")), sizes)
    empty_buckets = [
        df.sparkSession.range(size, numPartitions=1).select(
            lit(size).alias("buckets"),
            col("id").cast("int").alias("bucket"),
            lit(None).cast("string").alias("term"),
            lit(0).cast("bigint").alias("occurrences"),
        )
        for size in sizes
    ]
    return (
        reduce(DataFrame.unionByName, empty_buckets, hashed_terms.drop("term_count"))
        .groupBy("buckets", "bucket")
        .agg(
            count("term").alias("distinct_terms"),
            F.sum("occurrences").alias("occurrences"),
            min_by("term", struct(-col("occurrences"), "term")).alias("top_term"),
            F.max("occurrences").alias("top_occurrences"),
        )
    )
