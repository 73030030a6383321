"""Helpers to safely collect and create small DataFrames, such as settings, labels and summaries."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def try_collect_at_most(df: DataFrame, limit: int) -> list[Row] | None:
    """Collect all rows, or return None if there are more than ``limit``."""
    rows = df.take(limit + 1)
    return rows if len(rows) <= limit else None


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising ``ValueError`` instead of truncating if they exceed ``limit``."""
    rows = try_collect_at_most(df, limit)
    if rows is None:
        raise ValueError(
            f"expected at most {limit:,} {description}, but there are more"
        )
    return rows


def from_records(
    spark: SparkSession, records: Iterable[Mapping], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which needs no Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema)
