"""Mergeable quantile sketches: counts in logarithmic buckets (DDSketch; Masson et al., 2019).

A sketch is stored as (``bucket``, ``count``) rows, and sketches are merged by summing counts. Large
groups can therefore be sketched in parallel, and the result is deterministic regardless of
partitioning, merge order or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, log, rint, signum, when


def sketch(
    df: DataFrame, group_cols: Sequence[str], value_col: str, precision: float
) -> DataFrame:
    """Sketch each group's non-null values with a relative error of at most ``precision``."""
    if precision <= 0:
        raise ValueError("a sketch needs a positive precision")
    log_step = 2 * math.log1p(precision)
    magnitude = exp(rint(log(F.abs(value_col)) / log_step) * log_step)
    bucket = when(col(value_col) == 0, 0.0).otherwise(signum(value_col) * magnitude)
    return (
        df.where(col(value_col).isNotNull())
        .groupBy(*group_cols, bucket.alias("bucket"))
        .count()
    )


def merge(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Losslessly merge sketches of equal precision into one sketch per group."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("count").alias("count"))


def quantiles(
    sketches: DataFrame, group_cols: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return each group's ``size`` and approximate ``quantiles`` at the given probabilities.

    Each quantile is the lowest bucket whose cumulative frequency reaches the probability. The
    window function runs only over buckets: 1,152 per order of magnitude at a precision of 0.001.
    """
    window = Window.partitionBy(*group_cols)
    cumulative_count = F.sum("count").over(window.orderBy("bucket"))
    size = F.sum("count").over(window)
    candidates = (
        when(col("so_far") >= p * col("size"), col("bucket")) for p in probabilities
    )
    return (
        sketches.withColumns({"so_far": cumulative_count, "size": size})
        .groupBy(*group_cols, "size")
        .agg(array(*map(F.min, candidates)).alias("quantiles"))
    )
