"""Helpers for computing decisions on narrow projections and joining them back to documents."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)

from tonemill.operators.joins import fits_broadcast, salted_left_join
from tonemill.workspace import make_unique_path

ROW_KEY_COLUMNS = ("id_key", "content_key")
ROW_KEY_SCHEMA = "id_key bigint, content_key bigint"
# Four default-sized Spark file splits hold about a gigabyte of text.
SPLITS_PER_RANGE = 4


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return the full text as UTF-8 bytes, aliased to ``text`` as the batch helpers expect."""
    return text_or_empty().cast("binary").alias("text")


def build_row_keys(*extra_key_cols: str) -> list[Column]:
    """Build a composite key of two non-null longs that tolerates null or duplicate ids.

    Rows share a key if they have the same id, text and values in ``extra_key_cols``.
    """
    fields = [doc_id(), *(col(name).cast("string") for name in extra_key_cols)]
    content_hash = xxhash64(
        text_or_empty(), *fields, *(field.isNull() for field in fields)
    )
    return [
        coalesce(doc_id(), lit(0)).alias("id_key"),
        content_hash.alias("content_key"),
    ]


def deterministic_uniform(seed: int) -> Column:
    """Return a uniform value in the open interval (0, 1), based only on the seed and row key."""
    return (
        shiftrightunsigned(xxhash64(lit(seed), *ROW_KEY_COLUMNS), 12) + 0.5
    ) / float(1 << 52)


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to compressed Parquet in the shared workspace and read it back."""
    path = make_unique_path(df.sparkSession, label)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def range_partition(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Range-partition a materialised DataFrame using sampled boundaries.

    Large inputs get more partitions than the session's shuffle setting, which keeps partition size
    bounded. Counting the input splits does not read any columns.
    """
    last_split = (
        df.select(spark_partition_id().alias("split")).agg(F.max("split")).first()[0]
    )
    num_partitions = math.ceil(((last_split or 0) + 1) / SPLITS_PER_RANGE)
    if num_partitions > get_shuffle_partitions(df.sparkSession):
        return df.repartitionByRange(num_partitions, *sort_cols)
    return df.repartitionByRange(*sort_cols)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialised DataFrame if its measured size is small enough."""
    return broadcast(df) if fits_broadcast(df) else df


def skew_safe_left_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_col: str
) -> DataFrame:
    """Left join on a possibly skewed key to a materialised lookup table with one row per key.

    The lookup table is broadcast if it is small enough. Otherwise ``df`` is salted by ``salt_col``.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), join_key, "left")
    return salted_left_join(df, lookup_df, join_key, col(salt_col))


def join_decisions(
    docs: DataFrame, decisions: DataFrame, *extra_key_cols: str
) -> DataFrame:
    """Wrap each document in a ``row`` struct and left join materialised decisions by row key."""
    keyed_docs = docs.select(struct("*").alias("row"), *build_row_keys(*extra_key_cols))
    return keyed_docs.join(broadcast_if_small(decisions), list(ROW_KEY_COLUMNS), "left")


def kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter documents using the row keys and ``kept`` flags in ``decisions``.

    At most one row per key may be flagged as kept. If one is, that key is deduplicated to one row.
    """
    removals = materialise(
        decisions.groupBy(*ROW_KEY_COLUMNS)
        .agg(bool_or("kept").alias("one_stays"), bool_and("kept").alias("all_stay"))
        .where(~col("all_stay"))
        .drop("all_stay"),
        "losses",
    )
    joined = join_decisions(docs, removals)
    retained = joined.where(col("one_stays").isNull())
    if not removals.where("one_stays").isEmpty():
        retained = retained.unionByName(
            joined.where("one_stays").dropDuplicates(list(ROW_KEY_COLUMNS))
        )
    return retained.select("row.*")


def with_chunk_offsets(
    df: DataFrame, chunk_col: str, value_col: str, offset_col: str
) -> DataFrame:
    """Add ``offset_col``, the sum of ``value_col`` over preceding chunks, to a materialised table.

    A chunk is one task's rows. The unpartitioned window processes only one row per chunk.
    """
    totals = df.groupBy(chunk_col).agg(F.sum(value_col).alias(value_col))
    preceding_total = F.sum(value_col).over(Window.orderBy(chunk_col)) - col(value_col)
    offsets = materialise(
        totals.select(chunk_col, preceding_total.alias(offset_col)), "offsets"
    )
    return df.join(broadcast_if_small(offsets), chunk_col)
