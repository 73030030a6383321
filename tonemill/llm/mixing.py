"""Mix sources to target weights by weighted fair queueing, using only DataFrame operations."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    when,
)

from tonemill.llm.rows import (
    ROW_KEY_COLUMNS,
    doc_id,
    skew_safe_left_join,
    build_row_keys,
    range_partition,
    materialise,
    get_shuffle_partitions,
    deterministic_uniform,
    text_or_empty,
    join_decisions,
    with_chunk_offsets,
)
from tonemill.llm.words import WORD_PATTERN

WORDS_PER_PARTITION = 20_000_000


def named_weights(weights: Mapping[str | None, float]) -> Column:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""
    cases = (when(col("source").eqNullSafe(name), w) for name, w in weights.items())
    return coalesce(*cases, lit(0.0))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to the sources in code point order, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([float(weight) for weight in weights])[source_index % len(weights)]


@dataclass(frozen=True)
class Mix:
    """A planned training mix of ``docs``.

    ``schedule`` has one row per scheduled occurrence of a document, with its ``epoch``, its virtual
    ``finish`` time, and its ``start`` offset in words in training order.
    """

    docs: DataFrame
    entries: DataFrame
    schedule: DataFrame

    def report(self) -> DataFrame:
        """Return each input row's size, its source's size and target, and its usage in the mix."""
        repeats = coalesce("repeats", lit(0))
        repeat_counts = self.schedule.groupBy(*ROW_KEY_COLUMNS).agg(
            F.count("*").alias("repeats")
        )
        entries = self.entries.join(repeat_counts, list(ROW_KEY_COLUMNS), "left")
        return entries.withColumn("copy", _explode_range("n_rows")).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (repeats * col("size")).alias("taken"),
            repeats.alias("repeats"),
            "origin.source",
        )

    def documents(self) -> DataFrame:
        """Return the input rows in training order, once per scheduled occurrence.

        Partitions cover equal-width ranges of the schedule, so no boundary sampling is needed.
        """
        offsets = self.schedule.groupBy(*ROW_KEY_COLUMNS).agg(
            collect_list("start").alias("starts")
        )
        offsets = materialise(offsets, "places")
        offset_limit = 1 + (offsets.agg(F.max(array_max("starts"))).first()[0] or 0)
        n_partitions = max(
            get_shuffle_partitions(offsets.sparkSession),
            offset_limit // WORDS_PER_PARTITION,
        )
        partition_id = floor(
            col("start") / math.ceil(offset_limit / n_partitions)
        ).cast("int")
        docs_with_offsets = join_decisions(self.docs, offsets, "source")
        occurrences = docs_with_offsets.select("row", explode("starts").alias("start"))
        return (
            occurrences.repartitionById(n_partitions, partition_id)
            .sortWithinPartitions("start")
            .select("row.*")
        )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> Mix:
    """Plan a mix with a word budget of ``budget_share`` times the corpus word count.

    ``weight`` is evaluated on one row per ``source`` with its ``source_size`` in words. The budget
    is allocated by weight, with each source capped at ``max_epochs`` epochs and any shortfall
    redistributed to the others. Each source queues its documents in an order shuffled by ``seed``.
    A document's virtual finish time is the source's cumulative word count through that document
    divided by the source's target. Documents are scheduled by finish time while they fit the
    budget, so every prefix of the schedule matches the target proportions to within one document
    per source.

    Null is treated as its own source. Sources with no words or no positive weight are excluded.
    Rows with the same id, source and text share one queue entry and are scheduled equally often.
    Ties are broken by id and content, so the result does not depend on partitioning.

    Null text has no words, and null ids are passed through. Texts are never truncated or split.
    Other columns may have any name, and empty input produces an empty mix.
    """
    if max_epochs < 1 or budget_share < 0:
        raise ValueError(
            "a mix needs at least one epoch and a budget that is not negative"
        )
    doc_sizes = _compute_document_sizes(docs)
    source_targets = materialise(
        _compute_source_targets(doc_sizes, weight, budget_share, max_epochs), "targets"
    )
    entries = skew_safe_left_join(doc_sizes, source_targets, "origin", "content_key")
    queued_entries = _with_cumulative_words(entries.where(col("target") > 0), seed)
    epoch_entries = queued_entries.withColumn("epoch", _explode_range(lit(max_epochs)))
    cumulative_words = (col("epoch") - 1) * col("source_size") + col("so_far")
    finish_time = (cumulative_words / col("target")).alias("finish")
    queue = epoch_entries.select(
        *ROW_KEY_COLUMNS,
        "doc_id",
        "origin.source",
        "epoch",
        "words",
        "budget",
        finish_time,
    )
    return Mix(docs, entries, _schedule_within_budget(materialise(queue, "queue")))


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    # Wrap the source in a struct to make it a null-safe join key.
    source_key = struct(col("source").cast("string").alias("source")).alias("origin")
    word_count = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint").alias("size")
    )
    rows = docs.select(*build_row_keys("source"), doc_id(), source_key, word_count)
    row_counts = rows.groupBy(*rows.columns).agg(F.count("*").alias("n_rows"))
    return materialise(
        row_counts.withColumn("words", col("size") * col("n_rows")), "sizes"
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weight: Column, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute target word counts by non-iterative water-filling, on one row per source.

    Sources are exhausted in order of capacity per unit weight. Each source's candidate level is the
    remaining budget per unit of remaining weight, assuming all earlier sources are exhausted. The
    highest candidate is the actual water level.
    """
    totals = doc_sizes.groupBy("origin.source").agg(
        F.sum("words").alias("source_size"), F.count("*").alias("source_entries")
    )
    sources = totals.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
    capacity = when(col("weight") > 0, max_epochs * col("source_size")).otherwise(0)
    running_window = Window.orderBy(try_divide(capacity, col("weight")), "source")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    budget = F.sum("source_size").over(full_window) * float(budget_share)
    remaining_words = budget - (F.sum(capacity).over(running_window) - capacity)
    remaining_weight = (
        F.sum("weight").over(full_window)
        - F.sum("weight").over(running_window)
        + col("weight")
    )
    levels = sources.withColumns(
        {"budget": budget, "level": try_divide(remaining_words, remaining_weight)}
    )
    target = least(capacity, col("weight") * F.max("level").over(full_window))
    return levels.select(
        struct("source").alias("origin"),
        "source_size",
        "source_entries",
        "budget",
        target.alias("target"),
    )


def _with_cumulative_words(entries: DataFrame, seed: int) -> DataFrame:
    """Add each source's running total of words in shuffled order.

    A source of n documents is split into sqrt(n) buckets by its random sort key, so no window
    partition holds more than about sqrt(n) rows, however large the source is.
    """
    bucket_id = floor(col("draw") * ceil(sqrt("source_entries")))
    bucketed = entries.withColumn("draw", deterministic_uniform(seed)).withColumn(
        "lot", bucket_id
    )
    bucket_totals = bucketed.groupBy("origin", "lot").agg(F.sum("words").alias("words"))
    bucket_offset = F.sum("words").over(
        Window.partitionBy("origin").orderBy("lot")
    ) - col("words")
    bucket_window = Window.partitionBy("origin", "lot").orderBy(
        "draw", *ROW_KEY_COLUMNS
    )
    with_offsets = bucketed.join(
        bucket_totals.select("origin", "lot", bucket_offset.alias("before")),
        ["origin", "lot"],
    )
    return with_offsets.withColumn(
        "so_far", col("before") + F.sum("words").over(bucket_window)
    )


def _schedule_within_budget(queue: DataFrame) -> DataFrame:
    """Sort the queue globally by finish time and truncate it at the word budget."""
    sort_columns = ["finish", "epoch", *ROW_KEY_COLUMNS]
    partitioned = range_partition(queue, *sort_columns).withColumn(
        "range", spark_partition_id()
    )
    partitioned = with_chunk_offsets(
        materialise(partitioned, "ranges"), "range", "words", "before"
    )
    end_offset = col("before") + F.sum("words").over(
        Window.partitionBy("range").orderBy(*sort_columns)
    )
    with_offsets = partitioned.withColumn("start", end_offset - col("words"))
    within_budget = with_offsets.where(col("start") + col("words") <= col("budget"))
    return within_budget.drop("range", "before", "budget")


def _explode_range(count: Column | str) -> Column:
    return explode(sequence(lit(1), count))
