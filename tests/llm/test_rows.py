from __future__ import annotations

from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, spark_partition_id

from tests.support import to_sorted_tuples
from tonemill.llm.rows import SPLITS_PER_RANGE, range_partition, materialise


@pytest.mark.parametrize("splits, expected", [(2, 3), (5 * SPLITS_PER_RANGE, 5)])
def test_range_count_scales_beyond_shuffle_partitions_for_large_inputs(
    spark, configure, splits, expected
):
    configure("spark.sql.shuffle.partitions", "3")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(0, 1000, 1, splits).select((col("id") * 37 % 1000).alias("key"))
    partitioned_df = range_partition(df, "key").withColumn(
        "range", spark_partition_id()
    )
    ranges = to_sorted_tuples(
        partitioned_df.groupBy("range").agg(F.min("key"), F.max("key"))
    )
    assert len(ranges) == expected
    assert all(prev[2] < curr[1] for prev, curr in pairwise(ranges))


def test_counting_input_splits_does_not_read_text_column(spark):
    [path] = materialise(spark.range(0, 9, 1, 1).toDF("text"), "numbers").inputFiles()
    unreadable_df = spark.read.schema("text string").parquet(path)
    salted_df = unreadable_df.select(
        sha2("text", 256).alias("key"), spark_partition_id()
    )
    partitioned_df = range_partition(salted_df, "key")
    with pytest.raises(Exception, match="PARQUET_COLUMN_DATA_TYPE_MISMATCH"):
        partitioned_df.collect()
