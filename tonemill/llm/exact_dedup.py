"""Exact deduplication by sorting on text content and comparing adjacent rows in full."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    lit,
    regexp_replace,
    sha2,
    spark_partition_id,
    substring,
)

from tonemill.llm.batches import Batches, ColumnBatches, map_batches
from tonemill.llm.rows import (
    ROW_KEY_COLUMNS,
    ROW_KEY_SCHEMA,
    doc_id,
    skew_safe_left_join,
    build_row_keys,
    range_partition,
    kept_rows,
    materialise,
    text_or_empty,
)
from tonemill.llm.words import IRREGULAR_WHITESPACE_PATTERN

RANGE_KEY_BYTES = 64

_PASSTHROUGH_COLUMNS = ("doc_id", *ROW_KEY_COLUMNS, "text_sha256")
_RUNS_SCHEMA = f"""
    doc_id bigint, {ROW_KEY_SCHEMA}, text_sha256 string, run bigint, opens boolean, edge binary
"""


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are duplicates if they match after collapsing each whitespace run to one space. Exactly
    one row per group is kept, the one with the smallest id, even if that row is itself duplicated.

    Null text is treated as empty, and null ids sort last. Texts are never truncated. Other columns
    are ignored regardless of name, and empty input produces empty output.
    """
    return _flag_duplicates(docs).drop(*ROW_KEY_COLUMNS)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the input rows that ``find_exact_duplicates`` marks as kept, unchanged."""
    return kept_rows(docs, _flag_duplicates(docs).where(col("group_size") > 1))


def _flag_duplicates(docs: DataFrame) -> DataFrame:
    runs = materialise(
        map_batches(_sort_by_content(docs), _assign_run_ids, _RUNS_SCHEMA), "runs"
    )
    first_run_id = F.min("run").over(Window.partitionBy("edge")).alias("continues")
    boundary_runs = runs.where(col("edge").isNotNull()).select("run", first_run_id)
    continued_runs = materialise(
        boundary_runs.where(col("run") != col("continues")), "continued"
    )
    rows = skew_safe_left_join(
        runs.where(col("opens").isNotNull()), continued_runs, "run", "content_key"
    )
    rows = rows.withColumn("group", coalesce("continues", "run"))
    groups = rows.groupBy("group").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("size")
    )
    duplicate_groups = materialise(groups.where(col("size") > 1), "copies")
    return skew_safe_left_join(rows, duplicate_groups, "group", "content_key").select(
        "doc_id",
        coalesce("keep_id", "doc_id").alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        (col("opens") & col("continues").isNull()).alias("kept"),
        "text_sha256",
        *ROW_KEY_COLUMNS,
    )


def _sort_by_content(docs: DataFrame) -> DataFrame:
    """Range-partition the normalised text on sampled boundaries and sort within partitions.

    The range key uses only a prefix of the text, which bounds the size of Spark's sample. The
    digest separates texts with a common prefix, and the id and input partition spread a large
    duplicate group over as many consecutive partitions as needed.
    """
    content = (
        regexp_replace(text_or_empty(), IRREGULAR_WHITESPACE_PATTERN, " ")
        .cast("binary")
        .alias("content")
    )
    keyed = docs.select(doc_id(), *build_row_keys(), content).withColumns(
        {
            "head": substring("content", 1, RANGE_KEY_BYTES),
            "text_sha256": sha2("content", 256),
            "salt": spark_partition_id(),
        }
    )
    id_order = asc_nulls_last("doc_id")
    return (
        range_partition(keyed, "head", "text_sha256", id_order, "content_key", "salt")
        .sortWithinPartitions("head", "text_sha256", "content", id_order, "content_key")
        .select(*_PASSTHROUGH_COLUMNS, "content")
    )


def _assign_run_ids(batches: Batches) -> ColumnBatches:
    """Assign an id to each run of equal texts in a sorted partition and drop the text column.

    The first and last runs may cross a partition boundary. Each gets an extra row with its text in
    ``edge``, so that runs are also matched across partitions on their full text.
    """

    def build_boundary_row(run_id: int, content: pa.Scalar) -> tuple:
        return (
            *([None] for _ in _PASSTHROUGH_COLUMNS),
            [run_id],
            [None],
            [content.as_py()],
        )

    first_run_id = TaskContext.get().partitionId() << 36
    run_id, previous = first_run_id - 1, None
    for batch in batches:
        contents = batch["content"]
        if previous is None:
            yield build_boundary_row(first_run_id, contents[0])
        differs = pc.not_equal(contents[1:], contents[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_run_start = np.concatenate(
            [[previous is None or not previous.equals(contents[0])], differs]
        )
        run_ids = run_id + np.cumsum(is_run_start)
        yield *(
            batch[name] for name in _PASSTHROUGH_COLUMNS
        ), run_ids, is_run_start, pa.nulls(len(is_run_start), pa.binary())
        run_id, previous = int(run_ids[-1]), contents[-1]
    if run_id > first_run_id:
        yield build_boundary_row(run_id, previous)
