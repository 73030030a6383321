"""Load, validate and upsert records from delivered CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from tonemill.sinks.tables import KeyedTable
from tonemill.sources.labelled_csv import COLUMNS, split_records
from tonemill.workspace import cached, materialize_as_parquet

_QUARANTINE_COLUMNS = ("file_id", "record_no", "reason", "record")


def load_records(
    raw_records: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Quarantine records with a wrong field count, write the rest to a new table and return it."""
    with cached(_with_quarantine_reason(raw_records, _field_count_error())) as records:
        is_valid = col("reason").isNull()
        records.where(~is_valid).select(*_QUARANTINE_COLUMNS).write.parquet(
            quarantine_path
        )
        return materialize_as_parquet(
            records.where(is_valid).select("file_id", *COLUMNS), table_path
        )


def count_anomalies_per_file(files: DataFrame) -> DataFrame:
    """Count the total, multiline, short, long and null-text records in each file's ``csv_text``."""
    field_count = col("field_count")
    # Add a placeholder row per file so that empty files are reported. This only reads file_id.
    records = split_records(files).unionByName(
        files.select("file_id"), allowMissingColumns=True
    )
    return records.groupBy("file_id").agg(
        count("record").alias("records"),
        count_if(col("record").contains("\n")).alias("multiline_records"),
        count_if(field_count < len(COLUMNS)).alias("short_records"),
        count_if(field_count > len(COLUMNS)).alias("long_records"),
        (count("record") - count("text")).alias("textless_records"),
    )


class LabelStore:
    """Stores the latest record for each labelled tweet, upserted from delivered files.

    The record with the highest ``(file_id, record_no)`` takes precedence, so merges are idempotent
    and files can be merged in any order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        fields_ddl = ", ".join(f"{name} string" for name in COLUMNS)
        self.labels = KeyedTable(
            spark,
            f"{folder}/labels",
            f"{fields_ddl}, file_id bigint, record_no bigint",
            key=["tweet_id"],
            newest_by=["file_id", "record_no"],
        )
        self.quarantine = KeyedTable(
            spark,
            f"{folder}/quarantine",
            "file_id bigint, record_no bigint, reason string, record string",
            key=["file_id", "record_no"],
        )

    def merge(self, raw_records: DataFrame) -> None:
        """Upsert valid records and quarantine those with a wrong field count or invalid id."""
        has_numeric_id = coalesce("tweet_id", lit("")).rlike(r"\A[0-9]+\z")
        reason = _field_count_error().when(~has_numeric_id, "bad_tweet_id")
        with cached(_with_quarantine_reason(raw_records, reason)) as records:
            self.quarantine.write(records.where(col("reason").isNotNull()))
            self.labels.write(records.where(col("reason").isNull()))


def _with_quarantine_reason(records: DataFrame, reason: Column) -> DataFrame:
    """Add the quarantine ``reason``, retaining the raw ``record`` only for invalid rows."""
    return records.withColumns(
        {"reason": reason, "record": when(reason.isNotNull(), col("record"))}
    )


def _field_count_error() -> Column:
    count_diff = col("field_count") - len(COLUMNS)
    return when(count_diff < 0, "too_few_fields").when(
        count_diff > 0, "too_many_fields"
    )
