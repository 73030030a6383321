"""Per-group deduplication, totals and ranking that avoid shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    desc,
    max_by,
    monotonically_increasing_id,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonemill.workspace import (
    checkpoint_dataframe,
    make_unique_path,
    materialize_as_parquet,
)

# A micro-batch has at most 1 GB per core, so each bucket holds at most a few megabytes.
BUCKETS_PER_CORE = 256


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_cols`` values for each key.

    Uses an aggregation, so each task partially aggregates its rows before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    grouped = df.groupBy(*key_cols)
    if len(order_cols) == 1:
        # Avoiding structs lets Spark use hash aggregation instead of sorting for numeric rows.
        latest = grouped.agg(
            *(max_by(name, order_cols[0]).alias(name) for name in value_cols)
        )
    else:
        latest = grouped.agg(
            max_by(struct(*value_cols), struct(*order_cols)).alias("_latest")
        )
        latest = latest.select(*key_cols, "_latest.*")
    return latest.select(*df.columns)


def row_hash_bucket(stream: DataFrame) -> Column:
    """Hash a micro-batch's rows into small buckets. Identical rows get the same bucket id."""
    num_buckets = stream.sparkSession.sparkContext.defaultParallelism * BUCKETS_PER_CORE
    return pmod(xxhash64(struct(*stream.columns).cast("string")), num_buckets)


def apply_per_bucket(
    stream: DataFrame,
    bucket_col: str,
    func: Callable[[pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to each bucket of each micro-batch, to regroup rows after a join.

    A streaming aggregation would retain state indefinitely. This is stateless, so it does not
    affect the checkpoint.
    """
    schema = schema.toNullable()
    arrow_schema = to_arrow_schema(schema)
    return stream.groupBy(bucket_col).applyInArrow(
        lambda table: func(table).cast(arrow_schema), schema
    )


def concat_ordered(text: Column, order_col: str, separator: str = "") -> Column:
    """Aggregate a group's texts by concatenating in ``order_col`` order. Groups must be bounded."""
    sorted_structs = sort_array(collect_list(struct(order_col, text.alias("text"))))
    return array_join(sorted_structs["text"], separator)


def share_of_small_group(count_col: str, *group_cols: str) -> Column:
    """Return each row's share of its group total, for groups with one row per label or class."""
    return col(count_col) / F.sum(count_col).over(Window.partitionBy(*group_cols))


def grand_total(summary: DataFrame, count_col: str) -> Column:
    """Sum ``count_col`` in a scalar subquery, avoiding a single-partition global window.

    This scans ``summary`` a second time, so it should be checkpointed.
    """
    return summary.agg(F.sum(count_col)).scalar()


def with_group_total(
    summary: DataFrame, group_cols: Sequence[str], count_col: str, total_col: str
) -> DataFrame:
    """Add each group's sum of ``count_col``. Groups can be any size, but keys must not be null."""
    totals = summary.groupBy(*group_cols).agg(F.sum(count_col).alias(total_col))
    return summary.join(totals, list(group_cols)).select(*summary.columns, total_col)


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the window group limit in each task before the shuffle, so large groups are safe.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= limit)


def rank_by_count(
    summary: DataFrame, group_cols: Sequence[str], count_col: str, rank_col: str
) -> DataFrame:
    """Rank each group's rows by descending count. Ties share a rank, as in SQL ``RANK``.

    Only distinct counts are sorted. Counts that sum to n have fewer than sqrt(2n) distinct values.
    """
    rank_window = Window.partitionBy(*group_cols).orderBy(desc(count_col))
    tie_counts = summary.groupBy(*group_cols, count_col).agg(count("*").alias("_ties"))
    rank = 1 + F.sum("_ties").over(rank_window) - col("_ties")
    ranks = tie_counts.select(*group_cols, count_col, rank.cast("int").alias(rank_col))
    return summary.join(ranks, [*group_cols, count_col]).select(
        *summary.columns, rank_col
    )


def add_row_number_by_chunk(
    df: DataFrame, group_cols: Sequence[str], chunk_col: str, output_col: str
) -> DataFrame:
    """Number each group's rows from 0 without sorting the group in one task.

    Each chunk must already be sorted and contiguous within a single partition. ``chunk_col`` orders
    the chunks of a group and is dropped from the result. The window processes only one row per
    chunk.
    """
    indexed = materialize_as_parquet(
        df.withColumn(output_col, monotonically_increasing_id()),
        make_unique_path(df.sparkSession, "numbered"),
    )
    chunk_stats = indexed.groupBy(*group_cols, chunk_col).agg(
        F.min(output_col).alias("_first"), count("*").alias("_size")
    )
    chunk_window = Window.partitionBy(*group_cols).orderBy(chunk_col)
    offset = F.sum("_size").over(chunk_window) - col("_size") - col("_first")
    offsets = chunk_stats.select(*group_cols, chunk_col, offset.alias("_shift"))
    return indexed.join(offsets, [*group_cols, chunk_col]).select(
        *df.drop(chunk_col).columns, (col(output_col) + col("_shift")).alias(output_col)
    )


def add_global_row_number(
    df: DataFrame, order_cols: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Number all rows from 0 in the given order, using a distributed sort."""
    ordered = (
        checkpoint_dataframe(df)
        .repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
    )
    partitioned = ordered.withColumn("_range", spark_partition_id())
    return add_row_number_by_chunk(partitioned, [], "_range", output_col)


def with_running_totals(
    summary: DataFrame,
    group_cols: Sequence[str],
    order_col: Column,
    totals: Mapping[str, str],
) -> DataFrame:
    """Add running totals within groups of any size. ``totals`` maps output to source columns.

    Rows are range-partitioned, and each partition is offset by the sum of the preceding ones.
    """
    partitioned = summary.repartitionByRange(*group_cols, order_col).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize_as_parquet(
        partitioned, make_unique_path(summary.sparkSession, "ranges")
    )
    range_keys = [*group_cols, "_range"]
    subtotals = partitioned.groupBy(*range_keys).agg(
        *(F.sum(src).alias(name) for name, src in totals.items())
    )
    group_window = Window.partitionBy(*group_cols).orderBy("_range")
    range_window = Window.partitionBy(*range_keys)
    offsets = subtotals.withColumns(
        {name: F.sum(name).over(group_window) - col(name) for name in totals}
    )
    running_totals = {
        n: col(n) + F.sum(src).over(range_window.orderBy(order_col))
        for n, src in totals.items()
    }
    return (
        partitioned.join(offsets, range_keys).withColumns(running_totals).drop("_range")
    )
