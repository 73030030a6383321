"""Parallel parsing of arbitrarily large CSV files with multiline records.

Whether a line break ends a record depends on all preceding quotes. The file is therefore split into
chunks of lines, and each chunk is scanned for both possible initial states: outside and inside
quotes. The per-chunk summaries are then combined in order to resolve each actual initial state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    last,
    lead,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    stack,
    struct,
    substr,
    when,
)

from tonemill.functions import csv
from tonemill.operators.groups import concat_ordered, add_row_number_by_chunk
from tonemill.workspace import make_unique_path, materialize_as_parquet

# About a megabyte of labelled tweets.
LINES_PER_CHUNK = 5_000


def assemble_records(
    lines: DataFrame, lines_per_chunk: int = LINES_PER_CHUNK
) -> DataFrame:
    """Assemble each file's lines into CSV records, with ``record_no`` 0 for the header.

    The input must come directly from a file scan, with ``line`` (without its line feed), ``split``
    (the split's starting byte offset) and ``file`` (an identifying struct that includes ``size``).
    """
    chunk_id = struct("split", expr(f"position div {lines_per_chunk}").alias("number"))
    chunks = materialize_as_parquet(
        lines.withColumn("position", monotonically_increasing_id())
        .groupBy("file", chunk_id.alias("chunk"))
        .agg(concat_ordered(concat("line", lit("\n")), "position").alias("text")),
        make_unique_path(lines.sparkSession, "csv-chunks"),
    )

    # Assign the continuation of a cross-chunk record to the chunk where that record starts.
    head = left("text", "head_length")
    body = substr("text", col("head_length") + 1)
    parts = stack(lit(2), "head_owner", head, "chunk", body).alias("owner", "part")
    records = (
        chunks.join(_find_cross_chunk_records(chunks), ["file", "chunk"])
        .withColumn("text", left("text", "true_length"))
        .select("file", "chunk", parts)
        .groupBy("file", "owner")
        .agg(concat_ordered(col("part"), "chunk").alias("text"))
        .select("file", "owner", explode(csv.records(col("text"))).alias("record"))
    )
    return add_row_number_by_chunk(records, ["file"], "owner", "record_no")


def _find_cross_chunk_records(chunks: DataFrame) -> DataFrame:
    """Find the prefix of each chunk that continues a record from an earlier chunk.

    ``head_length`` is the prefix length and ``head_owner`` is the chunk where the record starts.
    ``true_length`` is the chunk length, excluding the final line feed if the file lacks one.
    """
    text = col("text")
    summaries = chunks.select(
        "file",
        "chunk",
        csv.ends_inside_quotes(text, starts_inside=False).alias("opens"),
        csv.ends_inside_quotes(text, starts_inside=True).alias("stays_open"),
        csv.record_continuation_length(text).alias("open_length"),
        length(text).alias("length"),
        octet_length(text).alias("bytes"),
    )
    file_window = Window.partitionBy("file").orderBy("chunk")
    preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
    is_last = lead("chunk").over(file_window).isNull()
    has_extra_newline = is_last & (F.sum("bytes").over(file_window) > col("file.size"))

    # A chunk preserves the quote state, toggles it, or resets it to a fixed value. A chunk's
    # initial state is therefore the last reset value, flipped once for each toggle since then.
    opens = col("opens")
    stays_open = col("stays_open")
    toggle_parity = count_if(opens & ~stays_open).over(preceding) % 2 == 1
    reset_state = when(opens == stays_open, opens != col("reversed"))
    last_reset = coalesce(
        last(reset_state, ignorenulls=True).over(preceding), lit(False)
    )
    head_length = when(last_reset != col("reversed"), col("open_length")).otherwise(0)

    record_start_chunk = when(col("head_length") < col("length"), col("chunk"))
    head_owner = last(record_start_chunk, ignorenulls=True).over(preceding)
    return (
        summaries.withColumn("reversed", toggle_parity)
        .withColumn("true_length", col("length") - has_extra_newline.cast("int"))
        .withColumn("head_length", head_length)
        .select(
            "file",
            "chunk",
            "true_length",
            "head_length",
            head_owner.alias("head_owner"),
        )
    )
