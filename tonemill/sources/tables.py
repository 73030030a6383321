"""Batch and streaming readers for the stored Parquet tables, with explicit schemas."""

from __future__ import annotations

import math
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from tonemill import files

SCHEMAS = {
    "tweets": """
        tweet_id bigint, created_at timestamp, received_at timestamp, author_id bigint,
        followers int, text string, lang string, retweet_of bigint, reply_to bigint,
        hashtags array<string>, place struct<country string, city string, lat double, lon double>
    """,
    "feed_lines": "line_id bigint, received_at timestamp, payload string",
    "airline_tweets": """
        row_id bigint, tweet_id string, airline_sentiment string, sentiment_confidence string,
        negative_reason string, airline string, author_name string, retweet_count string,
        text string, tweet_created string
    """,
    "airline_csv_files": "file_id bigint, file_name string, csv_text string",
    "topic_messages": """
        offset_no bigint, topic string, partition_no bigint, sent_at timestamp,
        msg_key string, msg_value string
    """,
    "scored_rows": """
        example_id bigint, run_id bigint, model string, label double, prediction double,
        confidence double
    """,
    "rated_sentences": "sentence_id bigint, sentence string, rating int",
    "lexicon": "token string, weight int",
    "stop_words": "word string",
    "track_phrases": "phrase_id bigint, topic string, phrase string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}

# Maximum input bytes per core in a micro-batch, which bounds batch size for a lagging stream.
BATCH_BYTES_PER_CORE = 1 << 30

# Spark's minimum file split size, regardless of how many cores are idle.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 256 << 10
_REPARTITION_FILE_LIMIT = 16


def table_path(base_path: str, name: str) -> str:
    """Return the path of a table, which is either a single Parquet file or a folder of them."""
    return f"{str(base_path).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, base_path: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table.

    Compute-heavy jobs can set ``spread`` to increase parallelism. The table is then repartitioned
    if it has only a few files and its row groups would leave at least half of the cores idle.
    Other tables are not shuffled.
    """
    path = table_path(base_path, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return _repartition_if_needed(df, path) if spread else df


def stream_table(
    spark: SparkSession,
    base_path: str,
    name: str,
    spread: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a table in place, reading existing files first and then new files as they arrive."""
    # The file source treats a plain path as a folder, whereas a glob can also match a single file.
    pattern = table_path(base_path, "{" + name + "}")
    df = stream_files(spark, pattern, SCHEMAS[name], files_per_batch=files_per_batch)
    return _repartition_if_needed(df, table_path(base_path, name)) if spread else df


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a folder in any Spark file format. Files must be moved in fully written."""
    reader = spark.readStream.format(file_format).schema(schema)
    if files_per_batch:
        return reader.load(path, maxFilesPerTrigger=files_per_batch)
    num_cores = spark.sparkContext.defaultParallelism
    return reader.load(path, maxBytesPerTrigger=num_cores * BATCH_BYTES_PER_CORE)


def _repartition_if_needed(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    data_files = list(
        islice(files.iter_data_files(spark, path), _REPARTITION_FILE_LIMIT + 1)
    )
    if len(data_files) > _REPARTITION_FILE_LIMIT:
        return df
    num_cores = spark.sparkContext.defaultParallelism
    num_splits = sum(_estimate_split_count(spark, file) for file in data_files)
    num_partitions = min(
        num_cores, sum(file.size for file in data_files) // _MIN_BYTES_PER_TASK
    )
    return (
        df.repartition(num_partitions) if 0 < 2 * num_splits <= num_partitions else df
    )


def _estimate_split_count(spark: SparkSession, file: files.DataFile) -> int:
    max_splits = math.ceil(file.size / _MIN_SPLIT_BYTES)
    return (
        min(max_splits, files.count_row_groups(spark, file.path))
        if max_splits > 1
        else 1
    )
