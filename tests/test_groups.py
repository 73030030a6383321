"""Tests for latest-row selection, ranking, row numbering, salted joins and collect limits."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from tests.support import create_df, to_sorted_tuples
from tonemill.operators import groups
from tonemill.operators.joins import salted_left_join
from tonemill.operators.small_tables import collect_at_most, try_collect_at_most


@pytest.mark.parametrize("order", [["time"], ["time", "tie"]])
def test_latest_per_key_preserves_nulls(spark, order):
    rows = [
        (1, 1, 0, "old", 5),
        (1, 2, 0, None, 6),
        (None, 1, 0, "a", 7),
        (None, 3, 0, "b", None),
    ]
    df = create_df(spark, "key int, time int, tie int, name string, size int", *rows)
    assert to_sorted_tuples(groups.latest_per_key(df, ["key"], order)) == [
        rows[3],
        rows[1],
    ]


def test_equal_counts_share_a_rank(spark):
    counts_df = create_df(
        spark, "name string, uses int", ("a", 5), ("a", 5), ("a", 1), ("b", 1)
    )
    ranked_df = groups.rank_by_count(counts_df, ["name"], "uses", "rank")
    assert to_sorted_tuples(ranked_df) == [
        ("a", 1, 3),
        ("a", 5, 1),
        ("a", 5, 1),
        ("b", 1, 1),
    ]


def test_rows_are_numbered_in_order_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    values = random.Random(0).sample(range(10**6), 2000)
    df = create_df(spark, "value int", *values)
    numbered_df = groups.add_global_row_number(df, [desc("value")], "place")
    assert to_sorted_tuples(numbered_df.select("place", "value")) == list(
        enumerate(sorted(values)[::-1])
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(8000).withColumn("key", lit(1) + col("id") % 1)
    lookup_df = create_df(spark, "key bigint, name string", (1, "hot"))
    joined_df = salted_left_join(skewed_df, lookup_df, "key", skewed_df.id)
    rows_per_partition = dict(
        joined_df.where("name = 'hot'").groupBy(spark_partition_id()).count().collect()
    )
    assert sum(rows_per_partition.values()) == 8000
    assert max(rows_per_partition.values()) < 8000 / 3


def test_oversized_table_is_rejected_instead_of_truncated(spark):
    assert len(collect_at_most(spark.range(3), 3, "ids")) == 3
    assert try_collect_at_most(spark.range(4), 3) is None
    with pytest.raises(ValueError, match="at most 3 ids"):
        collect_at_most(spark.range(4), 3, "ids")
