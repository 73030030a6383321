"""Readers for hand-labelled tweets, delivered as CSV files with a header.

The line-based reader is faster but truncates a text at its first line break. The record-based
reader preserves multiline text and reports each record's field count.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, posexplode, regexp_extract, struct
from pyspark.sql.types import StringType, StructField, StructType

from tonemill import files
from tonemill.functions import csv
from tonemill.functions.reuse import prevent_pushdown
from tonemill.operators.groups import add_row_number_by_chunk
from tonemill.shipping import ship_package
from tonemill.sources.large_csv import assemble_records

COLUMNS = (
    "tweet_id",
    "airline_sentiment",
    "sentiment_confidence",
    "negative_reason",
    "airline",
    "author_name",
    "retweet_count",
    "text",
    "tweet_created",
)
SCHEMA = StructType(
    [StructField(name, StringType(), nullable=True) for name in COLUMNS]
)

# Files up to this size are parsed by a single task, without a shuffle.
WHOLE_FILE_BYTES = 32 << 20


def restore_files(archive: DataFrame, output_dir: str) -> str:
    """Write each ``csv_text``, byte for byte, as ``delivery_<file_id>.csv`` in a new folder.

    Spark's writers cannot set file names, so the tasks write the files directly. Task retries are
    idempotent: they write the same bytes to the same paths.
    """
    spark = archive.sparkSession
    if files.exists(spark, output_dir):
        raise FileExistsError(output_dir)
    output_dir = files.qualify_path(spark, output_dir)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = files.resolve_executor_path(output_dir)
        fs.create_dir(base_path)
        for batch in batches:
            for file_id, text in zip(batch["file_id"].to_pylist(), batch["csv_text"]):
                with fs.open_output_stream(
                    f"{base_path}/delivery_{file_id}.csv"
                ) as file:
                    file.write(text.as_buffer())
            yield batch.select(["file_id"])

    ship_package(spark)
    written_ids = archive.select("file_id", "csv_text").mapInArrow(
        write_files, "file_id bigint"
    )
    written_ids.write.format("noop").mode("append").save()
    files.commit(spark, output_dir)
    return output_dir


def read_lines(
    spark: SparkSession, path: str, schema: StructType | None = SCHEMA
) -> DataFrame:
    """Read CSV files as one record per line, splitting even inside quotes, and add ``file_id``.

    All CSV columns are strings, mapped by position. Without a ``schema``, names come from the
    header, and the job fails if a file has a selected column in a different position. Missing and
    empty fields are null and extra fields are ignored. Lines end at LF, CRLF or a lone CR.
    """
    has_schema = schema is not None
    lines = spark.read.csv(
        path, schema, header=True, mode="PERMISSIVE", enforceSchema=has_schema
    )
    return lines.withColumn("file_id", _file_id(lines))


def with_line_numbers(lines: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from the output of ``read_lines`` and add ``file`` and ``line_no``.

    Together these identify a line, regardless of the input location or how Spark splits the files.
    """
    file = coalesce(col("file_id").cast("string"), col("_metadata.file_name"))
    split = struct("_metadata.file_path", "_metadata.file_block_start")
    lines_with_metadata = lines.select(
        *columns, file.alias("file"), split.alias("split")
    )
    return add_row_number_by_chunk(lines_with_metadata, ["file"], "split", "line_no")


def read_records(
    spark: SparkSession, path: str, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Read multiline CSV files of any size, with the same output as ``split_records``."""
    size = col("_metadata.file_size")

    small_df = spark.read.text(path, wholetext=True).where(size <= whole_file_bytes)
    content = col("value").alias("csv_text")
    records = split_records(
        small_df.select(_file_id(small_df).alias("file_id"), content)
    )

    large_df = spark.read.text(path, lineSep="\n").where(size > whole_file_bytes)
    if large_df.isEmpty():
        return records
    file = struct(
        _file_id(large_df).alias("file_id"), "_metadata.file_path", size.alias("size")
    )
    split = col("_metadata.file_block_start")
    lines = large_df.select(
        file.alias("file"), split.alias("split"), col("value").alias("line")
    )
    large_file_records = assemble_records(lines).select(
        "file.file_id", "record_no", "record"
    )
    return records.unionByName(_with_fields(large_file_records))


def split_records(archive: DataFrame) -> DataFrame:
    """Split each ``csv_text`` into one row per record, skipping the header and empty lines.

    Returns ``file_id``, a 1-based ``record_no``, the raw ``record``, its ``field_count`` and the
    nine data columns, mapped by position. Missing and empty fields are null.
    """
    exploded = posexplode(csv.records(col("csv_text"))).alias("record_no", "record")
    records = archive.select("file_id", exploded)
    return _with_fields(
        records.withColumn("record_no", col("record_no").cast("bigint"))
    )


def _with_fields(records: DataFrame) -> DataFrame:
    data_rows = records.where(col("record_no") > 0)
    fields_df = data_rows.withColumn(
        "_fields", prevent_pushdown(csv.split_fields(col("record")))
    )
    field_cols = [
        csv.unquote_field(get("_fields", index)).alias(name)
        for index, name in enumerate(SCHEMA.names)
    ]
    return fields_df.select(
        *records.columns, F.size("_fields").alias("field_count"), *field_cols
    )


def _file_id(df: DataFrame) -> Column:
    """Return the ``file_id`` partition column if present, else the last number in the file name."""
    if "file_id" in df.columns:
        return col("file_id").try_cast("bigint")
    raw_id = regexp_extract("_metadata.file_name", r"((?:(?<=_)-)?\d+)\D*\z", 1)
    return raw_id.try_cast("bigint")
