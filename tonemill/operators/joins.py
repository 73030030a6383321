"""Skew-resistant joins for data where one key holds a large share of the rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

BROADCAST_BYTES = 32 << 20
MIN_SALTS = 64
# Bloom filter size in 64-bit words. Takes 16 MB as rows and suits up to ten million keys.
FILTER_WORDS = 1 << 20

_SALT = "_salt"


def get_salt_count(spark: SparkSession) -> int:
    """Return the number of salts per hot key, enough to use every core in the cluster."""
    return max(MIN_SALTS, spark.sparkContext.defaultParallelism)


def fits_broadcast(df: DataFrame) -> bool:
    """Measure the DataFrame's size and return whether it is small enough to broadcast."""
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES


def join_dimension(
    rows: DataFrame, dimension_df: DataFrame, key: str, small: bool
) -> DataFrame:
    """Inner join a batch or streaming DataFrame with a much smaller dimension table.

    Uses a broadcast join if the caller has measured the dimension as ``small``. Otherwise uses a
    salted join, replicating each dimension row per salt and spreading ``rows`` across the salts.
    """
    if small:
        return rows.join(broadcast(dimension_df), key)
    num_salts = get_salt_count(rows.sparkSession)
    salted_df = rows.withColumn(_SALT, spark_partition_id() % num_salts)
    replicated_df = dimension_df.withColumn(
        _SALT, explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return salted_df.join(replicated_df, [key, _SALT]).drop(_SALT)


def bloom_filter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prefilter ``rows`` by the keys in ``keys_df``, without shuffling ``rows``.

    The keys are broadcast as a Bloom filter of bounded size. The false positive rate grows with
    the number of keys, so use this only to reduce the input to an exact join.
    """
    key_hash = xxhash64(key)
    word_index = pmod(key_hash, FILTER_WORDS)
    one = lit(1).cast("bigint")
    positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52, 58)
    )
    bit_masks = (call_function("shiftleft", one, position) for position in positions)
    mask = reduce(lambda acc, bit_mask: acc.bitwiseOR(bit_mask), bit_masks)
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
    return rows.join(broadcast(bloom_df), might_contain, "left_semi")


def salted_left_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, row_id: Column
) -> DataFrame:
    """Left join with a lookup table that has unique keys and may be as large as ``rows``.

    Rows are salted by ``row_id``. Each lookup row is replicated only for the salts its key uses.
    """
    salted_df = rows.withColumn(
        _SALT, pmod(xxhash64(row_id), get_salt_count(rows.sparkSession))
    )
    replicated_df = salted_df.select(key, _SALT).distinct().join(lookup_df, key)
    return salted_df.join(replicated_df, [key, _SALT], "left").drop(_SALT)
