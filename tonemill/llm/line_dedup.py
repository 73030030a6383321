"""Remove lines duplicated across documents, such as menus, footers and licence notices.

Two Bloom filters, over line hashes seen once and seen twice, select the candidate lines. Only the
candidates' text is shuffled and compared exactly, so the filters affect cost but never the result.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    bit_or,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
    size,
    split,
    transform,
    when,
)

from tonemill.functions.reuse import let
from tonemill.llm import bloom
from tonemill.llm.batches import (
    Batches,
    ColumnBatches,
    distinct,
    map_batches,
    run_start_mask,
    slice_batches_by_bytes,
)
from tonemill.llm.rows import (
    ROW_KEY_COLUMNS,
    ROW_KEY_SCHEMA,
    doc_id,
    build_row_keys,
    materialise,
    get_shuffle_partitions,
    text_bytes,
    text_or_empty,
    join_decisions,
)
from tonemill.operators.joins import get_salt_count

HASHES_PER_SHARD = 16_000_000
MAX_FILTER_BYTES = 64 << 20

_LOCATION_SCHEMA = f"{ROW_KEY_SCHEMA}, line int"
_CANDIDATES_SCHEMA = f"doc_id bigint, {_LOCATION_SCHEMA}, key binary"


class _LineKeys(NamedTuple):
    """A batch's normalised lines that meet the minimum length, with row index and line number."""

    rows: np.ndarray
    numbers: np.ndarray
    keys: pa.Array
    hashes: np.ndarray


def remove_duplicate_lines(
    docs: DataFrame, min_length: int = 10, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped`` and the deduplicated ``text`` for each row.

    Lines are compared after trimming whitespace and lowercasing ASCII letters. A line of at least
    ``min_length`` characters is kept only in the smallest ``doc_id`` containing it, where all its
    occurrences remain. Rows with equal ids count as one document. An empty text is one empty line.

    Null text is treated as empty, and null ids sort last. Texts and lines are never truncated.
    Other columns are ignored regardless of name, and empty input produces empty output.
    """
    texts = docs.select(doc_id(), text_or_empty().alias("text"))
    candidates = materialise(
        suspect_lines(texts, min_length, max_filter_bytes), "suspect-lines"
    )
    lines_to_drop = materialise(_find_lines_to_drop(candidates), "dropped-lines")

    def rebuild_text(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(lines) - 1), col("dropped"))
        return array_join(transform(line_numbers, lambda i: lines[i]), "\n")

    text = col("row.text")
    is_unchanged = col("dropped").isNull()
    return join_decisions(texts, lines_to_drop).select(
        "row.doc_id",
        size(_split_lines(text)).cast("bigint").alias("n_lines"),
        when(is_unchanged, 0)
        .otherwise(size("dropped"))
        .cast("bigint")
        .alias("n_dropped"),
        when(is_unchanged, text)
        .otherwise(let(_split_lines(text), rebuild_text))
        .alias("text"),
    )


def suspect_lines(
    docs: DataFrame, min_length: int = 10, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return the document, ``line`` number and ``key`` of each candidate duplicate line.

    Candidates are all repeated lines plus about 1% of the rest. Both filters are sized from their
    item counts, so this false positive rate does not grow with the corpus. The seen-twice filter is
    broadcast if it fits in ``max_filter_bytes``. Otherwise it is sharded, and the line hashes are
    shuffled to the shards.
    """
    texts = docs.select(doc_id(), text_or_empty().alias("text"))
    n_lines = texts.agg(F.sum(size(_split_lines(col("text"))))).first()[0] or 0
    n_shards = max(
        get_shuffle_partitions(docs.sparkSession), math.ceil(n_lines / HASHES_PER_SHARD)
    )
    repeated_hashes = _find_repeated_hashes(
        texts, min_length, n_shards, bloom.required_filter_words(n_lines / n_shards)
    )
    repeated_hashes = materialise(repeated_hashes, "repeated-hashes")
    n_words = bloom.required_filter_words(repeated_hashes.count())
    if 8 * n_words <= max_filter_bytes:
        return _probe_broadcast_filter(texts, min_length, repeated_hashes, n_words)
    locations = _probe_sharded_filter(
        texts, min_length, repeated_hashes, n_shards, math.ceil(n_words / n_shards)
    )
    return _fetch_candidate_lines(
        texts, min_length, materialise(locations, "suspect-numbers")
    )


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _find_repeated_hashes(
    texts: DataFrame, min_length: int, n_shards: int, n_words: int
) -> DataFrame:
    """Add all line hashes to the seen-once filter and return those it reports as already present.

    The filter grows with the corpus, so it is sharded by hash and each shard stays local to its
    task. The hashes are shuffled instead, at most two copies of each per batch slice, which moves
    far less data than a full copy of the filter per task.
    """

    def hash_lines(batches: Batches) -> ColumnBatches:
        for batch in slice_batches_by_bytes(batches):
            hashes = np.sort(_extract_line_keys(batch["text"], min_length).hashes).view(
                np.int64
            )
            is_first = run_start_mask(hashes)
            yield (np.concatenate([hashes[is_first], distinct(hashes[~is_first])]),)

    def detect_repeats(batches: Batches) -> ColumnBatches:
        seen_once = bloom.BloomFilter(n_words)
        for batch in batches:
            hashes = np.sort(_get_hashes(batch))
            is_repeat = seen_once.may_contain(hashes) | ~run_start_mask(hashes)
            seen_once.add(hashes)
            yield (distinct(hashes[is_repeat]).view(np.int64),)

    line_hashes = map_batches(texts.select(text_bytes()), hash_lines, "hash bigint")
    return map_batches(
        line_hashes.repartition(n_shards, "hash"), detect_repeats, "hash bigint"
    ).distinct()


def _probe_broadcast_filter(
    texts: DataFrame, min_length: int, repeated_hashes: DataFrame, n_words: int
) -> DataFrame:
    """Build and broadcast the seen-twice filter, then probe it map-side for candidate lines."""

    def compute_filter_bits(batches: Batches) -> ColumnBatches:
        for batch in batches:
            word_indices, bits = bloom.cells(_get_hashes(batch), n_words)
            yield word_indices, bits.view(np.int64)

    partial_words = map_batches(
        repeated_hashes, compute_filter_bits, "place int, bits bigint"
    )
    merged = partial_words.groupBy("place").agg(bit_or("bits").alias("bits")).toArrow()
    bloom_filter = bloom.BloomFilter(n_words)
    bloom_filter.words[merged["place"].to_numpy()] = (
        merged["bits"].to_numpy().view(np.uint64)
    )
    seen_twice = texts.sparkSession.sparkContext.broadcast(bloom_filter)

    def probe(batches: Batches) -> ColumnBatches:
        for batch in slice_batches_by_bytes(batches):
            lines = _extract_line_keys(batch["text"], min_length)
            yield _build_candidate_columns(
                batch, lines, seen_twice.value.may_contain(lines.hashes)
            )

    return map_batches(
        texts.select("doc_id", *build_row_keys(), text_bytes()),
        probe,
        _CANDIDATES_SCHEMA,
    )


def _probe_sharded_filter(
    texts: DataFrame,
    min_length: int,
    repeated_hashes: DataFrame,
    n_shards: int,
    n_words: int,
) -> DataFrame:
    """Probe the sharded seen-twice filter and return each document's candidate line numbers."""

    def build_probes(batches: Batches) -> ColumnBatches:
        for batch in slice_batches_by_bytes(batches):
            lines = _extract_line_keys(batch["text"], min_length)
            sorted_hashes = np.sort(lines.hashes)
            # Lines repeated within a slice are always candidates. Null their hashes to avoid skew.
            is_local_repeat = np.isin(
                lines.hashes, sorted_hashes[~run_start_mask(sorted_hashes)]
            )
            row_keys = batch.select(ROW_KEY_COLUMNS).take(lines.rows)
            hashes = pa.array(lines.hashes.view(np.int64), mask=is_local_repeat)
            yield hashes, *row_keys.columns, lines.numbers

    def probe_shard(batches: Batches) -> ColumnBatches:
        seen_twice = bloom.BloomFilter(n_words)
        for batch in batches:
            seen_twice.add(_get_hashes(batch.filter(batch["line"].is_null())))
            probe_rows = batch.filter(batch["line"].is_valid())
            is_candidate = pc.or_(
                probe_rows["hash"].is_null(),
                seen_twice.may_contain(_get_hashes(probe_rows)),
            )
            yield probe_rows.filter(is_candidate).drop_columns("hash").columns

    keyed_texts = texts.select(*build_row_keys(), text_bytes())
    probes = map_batches(keyed_texts, build_probes, f"hash bigint, {_LOCATION_SCHEMA}")
    inserts_then_probes = (
        probes.unionByName(repeated_hashes, allowMissingColumns=True)
        .repartition(n_shards, coalesce("hash", "content_key"))
        .sortWithinPartitions(col("line").isNotNull())
    )
    locations = map_batches(inserts_then_probes, probe_shard, _LOCATION_SCHEMA)
    return locations.groupBy(*ROW_KEY_COLUMNS).agg(collect_set("line").alias("listed"))


def _fetch_candidate_lines(
    texts: DataFrame, min_length: int, locations: DataFrame
) -> DataFrame:
    def extract_candidates(batches: Batches) -> ColumnBatches:
        for batch in slice_batches_by_bytes(batches):
            lines = _extract_line_keys(batch["text"], min_length)
            line_numbers = batch["listed"]
            row_indices = np.repeat(np.arange(len(batch)), line_numbers.value_lengths())
            packed_locations = row_indices << 32 | line_numbers.flatten().to_numpy()
            yield _build_candidate_columns(
                batch,
                lines,
                np.isin(lines.rows << 32 | lines.numbers, packed_locations),
            )

    candidate_docs = join_decisions(texts, locations).where(col("listed").isNotNull())
    candidate_docs = candidate_docs.select(
        "row.*", *ROW_KEY_COLUMNS, "listed"
    ).withColumn("text", text_bytes())
    return map_batches(candidate_docs, extract_candidates, _CANDIDATES_SCHEMA)


def _build_candidate_columns(
    batch: pa.RecordBatch, lines: _LineKeys, is_candidate: np.ndarray
) -> tuple:
    row_keys = batch.select(["doc_id", *ROW_KEY_COLUMNS]).take(lines.rows[is_candidate])
    return (
        *row_keys.columns,
        lines.numbers[is_candidate],
        lines.keys.filter(is_candidate),
    )


def _get_hashes(batch: pa.RecordBatch) -> np.ndarray:
    return batch["hash"].fill_null(0).to_numpy().view(np.uint64)


def _find_lines_to_drop(candidates: DataFrame) -> DataFrame:
    """Return the line numbers to drop from each document.

    The smallest ``doc_id`` per line is found by aggregation and joined back on a salted key, so
    even a line that occurs in every document is spread over many tasks.
    """
    salted = candidates.withColumn(
        "salt", pmod("content_key", get_salt_count(candidates.sparkSession))
    )
    first_doc_ids = (
        salted.groupBy("key")
        .agg(F.min("doc_id").alias("first"), collect_set("salt").alias("salts"))
        .select("key", "first", explode("salts").alias("salt"))
    )
    return (
        salted.join(first_doc_ids, ["key", "salt"])
        .where(~col("doc_id").eqNullSafe(col("first")))
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(collect_set("line").alias("dropped"))
    )


def _extract_line_keys(texts: pa.Array, min_length: int) -> _LineKeys:
    lines = pc.split_pattern(
        texts.cast(pa.large_binary()).view(pa.large_string()), "\n"
    )
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
    eligible_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
    row_indices = lines.value_parent_indices().to_numpy()[eligible_indices]
    keys = keys.take(eligible_indices).view(pa.large_binary())
    hashes = map(xxhash.xxh3_64_intdigest, keys.to_numpy(zero_copy_only=False))
    line_numbers = eligible_indices - lines.offsets.to_numpy()[row_indices]
    return _LineKeys(row_indices, line_numbers, keys, np.fromiter(hashes, np.uint64))
