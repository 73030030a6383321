"""Exact substring deduplication using fixed-size blocks as anchors.

Each document is split into blocks of half the window length. Every window therefore contains a
complete block, and can only be a duplicate if that block is.

1. Index the blocks by hash, and probe the index with a rolling hash at every word position.
2. Expand each block that matches elsewhere into the windows that contain it. Windows are compared
   by a 128-bit digest of their words, which resolves all occurrences of a passage at once without
   pairwise comparison.
3. Merge overlapping duplicate windows into maximal spans and remove them.

The index is sharded by hash and never broadcast. Records are shuffled as packed arrays, at four
bytes per probe. Duplicates within a batch slice are combined map-side, so a passage that appears in
every document sends only one record per slice to its shard.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from enum import IntEnum
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, octet_length, size

from tonemill.llm.batches import (
    Batches,
    ColumnBatches,
    to_binary_array,
    distinct,
    flatten_binary_array,
    map_batches,
    sizes_to_offsets,
    run_start_mask,
    ranges,
    runs,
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
from tonemill.llm.words import WordBatch

BLOCKS_PER_SHARD = 2_000_000
WINDOWS_PER_SHARD = 500_000
PARCEL_BYTES = 256
MAX_WAITING_BYTES = 32 << 20

_TYPICAL_WORD_BYTES = 5
_MERGE_EVERY = 1 << 18
_PLACE = [("id_key", "<i8"), ("content_key", "<i8"), ("position", "<i4")]
_KEY = np.dtype("<u4")
_BLOCK = np.dtype([("key", _KEY), *_PLACE])
_WINDOW = np.dtype([("high", "<u8"), ("low", "<u8"), *_PLACE])
_REPEATED = -1
_PARCELS_SCHEMA = "shard int, kind int, records binary"
_PLACES_SCHEMA = f"{ROW_KEY_SCHEMA}, position int"
_RESULT_SCHEMA = """
    doc_id bigint, n_words bigint, n_removed bigint,
    repeats array<struct<start bigint, length bigint>>, text binary
"""


class _MessageKind(IntEnum):
    """Message payload types, in the order a shard must process them."""

    BLOCK_KEYS = 0
    PROBES = 1
    BLOCKS = 2
    BLOCKS_HIT_NEARBY = 3
    WINDOWS = 4


# (kind, records, hashes) tuples. The upper 32 bits of each record's hash determine its shard.
_Messages = Iterator[tuple[_MessageKind, np.ndarray, np.ndarray]]


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every occurrence of duplicated passages of at least ``window`` words.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``repeats`` and the remaining ``text`` per row.
    A word is removed if it is in a sequence of ``window`` words that also occurs at another
    position in any document, including its own. ``repeats`` lists the maximal removed spans, and
    whitespace in the remaining text is preserved. Documents shorter than a window are unchanged.
    Duplicate rows count as separate occurrences, so all copies are emptied.

    Null text is treated as empty, null ids are preserved, and text is never truncated. Other
    columns are ignored regardless of name. Empty input returns an empty DataFrame.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = docs.select(doc_id(), text_or_empty().alias("text"))
    hits = materialise(_find_matching_blocks(texts, window), "hit-blocks")
    unique_windows = _find_unique_windows(texts, hits, window)
    matches = materialise(
        hits.join(unique_windows, list(ROW_KEY_COLUMNS), "left"), "extensions"
    )
    joined = join_decisions(texts, matches).select("row.*", "hits", "misses")
    joined = joined.withColumn("text", text_bytes())
    result = map_batches(
        joined, partial(_remove_repeated_spans, window), _RESULT_SCHEMA
    )
    return result.withColumn("text", col("text").cast("string"))


def pack_messages(messages: _Messages, num_shards: int) -> ColumnBatches:
    """Pack a task's records into (shard, kind, binary payload) rows.

    A large corpus has more shards than a batch slice has records. To avoid one row per record, each
    kind is buffered until it averages ``PARCEL_BYTES`` per shard or totals ``MAX_WAITING_BYTES``.
    """
    flush_threshold = min(num_shards * PARCEL_BYTES, MAX_WAITING_BYTES)
    buffers = defaultdict(list)
    buffered_bytes = Counter()
    for kind, records, hashes in messages:
        buffers[kind].append(
            (records, ((hashes >> 32) * num_shards >> 32).astype(np.int32))
        )
        buffered_bytes[kind] += records.nbytes
        if buffered_bytes[kind] >= flush_threshold:
            del buffered_bytes[kind]
            yield _parcels(kind, *map(np.concatenate, zip(*buffers.pop(kind))))
    for kind, chunks in buffers.items():
        yield _parcels(kind, *map(np.concatenate, zip(*chunks)))


def _block_length(window: int) -> int:
    return (window + 1) // 2


def _find_matching_blocks(texts: DataFrame, window: int) -> DataFrame:
    """Return, per document, the start positions of blocks whose hash also occurs elsewhere."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    estimated_blocks = total_bytes / _TYPICAL_WORD_BYTES / _block_length(window)
    num_shards = max(
        get_shuffle_partitions(texts.sparkSession),
        math.ceil(estimated_blocks / BLOCKS_PER_SHARD),
    )
    map_fn = partial(_emit_blocks_and_probes, _block_length(window))
    return _shuffle_to_shards(
        texts.select(*build_row_keys(), text_bytes()),
        map_fn,
        num_shards,
        _probe_index,
        "hits",
    )


def _find_unique_windows(texts: DataFrame, hits: DataFrame, window: int) -> DataFrame:
    """Return, per document, the candidate windows that occur only once and so end a match."""
    estimated_windows = (hits.agg(F.sum(size("hits"))).first()[0] or 0) * _block_length(
        window
    )
    num_shards = max(
        get_shuffle_partitions(texts.sparkSession),
        math.ceil(estimated_windows / WINDOWS_PER_SHARD),
    )
    candidates = join_decisions(texts, hits).where(col("hits").isNotNull())
    candidates = candidates.select(*ROW_KEY_COLUMNS, "hits", "row.text").withColumn(
        "text", text_bytes()
    )
    return _shuffle_to_shards(
        candidates,
        partial(_emit_windows, window),
        num_shards,
        _filter_unique_windows,
        "misses",
    )


def _shuffle_to_shards(
    rows: DataFrame,
    map_fn: Callable,
    num_shards: int,
    reduce_fn: Callable,
    output_col: str,
) -> DataFrame:
    """Shuffle ``map_fn`` output by shard, apply ``reduce_fn`` and collect positions by document."""
    messages = map_batches(
        rows,
        lambda batches: pack_messages(map_fn(batches), num_shards),
        _PARCELS_SCHEMA,
    )
    shuffled = messages.repartitionById(num_shards, "shard").sortWithinPartitions(
        "kind"
    )
    locations = map_batches(shuffled, reduce_fn, _PLACES_SCHEMA)
    return locations.groupBy(*ROW_KEY_COLUMNS).agg(
        collect_set("position").alias(output_col)
    )


def _emit_blocks_and_probes(block: int, batches: Batches) -> _Messages:
    for batch in slice_batches_by_bytes(batches):
        words = WordBatch(batch["text"])
        rows, starts = words.windows(block)
        hashes = words.rolling_hashes(block)[starts]
        sorted_hashes = np.sort(hashes)
        is_first = run_start_mask(sorted_hashes)
        yield _MessageKind.PROBES, sorted_hashes[is_first].astype(_KEY), sorted_hashes[
            is_first
        ]

        positions = starts - words.firsts[rows]
        aligned = positions % block == 0
        blocks = _build_records(_BLOCK, batch, rows[aligned], positions[aligned])
        hashes = hashes[aligned]
        blocks["key"] = hashes.astype(_KEY)
        has_local_match = np.isin(hashes, sorted_hashes[~is_first])
        doc_hashes = blocks["content_key"][has_local_match].astype(np.uint64)
        yield _MessageKind.BLOCKS_HIT_NEARBY, blocks[has_local_match], doc_hashes
        yield _MessageKind.BLOCK_KEYS, blocks["key"][~has_local_match], hashes[
            ~has_local_match
        ]
        yield _MessageKind.BLOCKS, blocks[~has_local_match], hashes[~has_local_match]


def _probe_index(batches: Batches) -> ColumnBatches:
    """Probe one index shard, holding its distinct keys in memory and streaming other records."""
    keys = np.empty(0, _KEY)
    hit_counts = np.empty(0, np.int64)
    for kind, payloads in _unpack_messages(batches):
        if kind == _MessageKind.BLOCK_KEYS:
            keys = _merge_incrementally(
                (payload.view(_KEY) for payload in payloads), distinct
            )
            hit_counts = np.zeros(len(keys), np.int64)
        elif kind == _MessageKind.PROBES and len(keys):
            for payload in payloads:
                probes = np.sort(payload.view(_KEY))
                key_indices = np.searchsorted(keys[:-1], probes)
                np.add.at(hit_counts, key_indices[keys[key_indices] == probes], 1)
        elif kind == _MessageKind.BLOCKS:
            for payload in payloads:
                blocks = payload.view(_BLOCK)
                # Every block matches its own probe, so a duplicate needs more than one hit.
                yield _get_location_columns(
                    blocks[hit_counts[np.searchsorted(keys, blocks["key"])] > 1]
                )
        elif kind == _MessageKind.BLOCKS_HIT_NEARBY:
            yield from (
                _get_location_columns(payload.view(_BLOCK)) for payload in payloads
            )


def _emit_windows(window: int, batches: Batches) -> _Messages:
    for batch in slice_batches_by_bytes(batches):
        words = WordBatch(batch["text"])
        rows, starts = _expand_hits_to_windows(words, batch["hits"], window)
        windows = _build_records(_WINDOW, batch, rows, starts - words.firsts[rows])
        digests = np.fromiter(
            map(xxhash.xxh3_128_digest, words.phrases(starts, window)), "S16"
        )
        windows["high"], windows["low"] = digests.view("<u8").reshape(-1, 2).T
        windows = _merge_by_digest(windows)
        yield _MessageKind.WINDOWS, windows, windows["high"]


def _filter_unique_windows(batches: Batches) -> ColumnBatches:
    for _, payloads in _unpack_messages(batches):
        windows = _merge_incrementally(
            (payload.view(_WINDOW) for payload in payloads), _merge_by_digest
        )
        yield _get_location_columns(windows[windows["position"] != _REPEATED])


def _merge_by_digest(windows: np.ndarray) -> np.ndarray:
    """Deduplicate windows by digest, setting the position to ``_REPEATED`` for duplicated ones."""
    windows = windows.take(np.lexsort((windows["low"], windows["high"])))
    is_first = run_start_mask(windows["high"]) | run_start_mask(windows["low"])
    windows["position"][~np.roll(is_first, -1)] = _REPEATED
    return windows[is_first]


def _remove_repeated_spans(window: int, batches: Batches) -> ColumnBatches:
    for batch in slice_batches_by_bytes(batches):
        words = WordBatch(batch["text"])
        candidates = _expand_hits_to_windows(words, batch["hits"], window)[1]
        dup_starts = np.sort(
            candidates[~np.isin(candidates, _listed(words, batch["misses"])[1])]
        )
        rows = np.searchsorted(words.firsts, dup_starts, "right") - 1
        is_span_start = run_start_mask(rows) | (np.diff(dup_starts, prepend=0) > window)
        rows = rows[is_span_start]
        starts = dup_starts[is_span_start]
        stops = dup_starts[np.roll(is_span_start, -1)] + window

        row_offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
        positions = starts - words.firsts[rows]
        lengths = stops - starts
        spans = pa.StructArray.from_arrays([positions, lengths], ["start", "length"])
        repeats = pa.ListArray.from_arrays(row_offsets.astype(np.int32), spans)

        data, text_offsets = flatten_binary_array(batch["text"])
        byte_starts = np.where(
            positions > 0, words.source_ends[starts - 1], text_offsets[rows]
        )
        byte_lengths = words.source_ends[stops - 1] - byte_starts
        remaining = np.delete(data, ranges(byte_starts, byte_lengths))
        texts = to_binary_array(
            remaining, text_offsets - sizes_to_offsets(byte_lengths)[row_offsets]
        )
        yield batch["doc_id"], words.counts, np.diff(
            sizes_to_offsets(lengths)[row_offsets]
        ), repeats, texts


def _expand_hits_to_windows(
    words: WordBatch, hits: pa.Array, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and start word index of every window whose first complete block is a hit."""
    rows, block_starts = _listed(words, hits)
    min_starts = np.maximum(
        block_starts - _block_length(window) + 1, words.firsts[rows]
    )
    max_starts = np.minimum(block_starts, words.firsts[rows + 1] - window)
    counts = np.maximum(max_starts - min_starts + 1, 0)
    return np.repeat(rows, counts), ranges(min_starts, counts)


def _listed(words: WordBatch, positions: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten per-document position lists into row indices and batch-level word indices."""
    rows = np.repeat(np.arange(len(positions)), positions.value_lengths().fill_null(0))
    return rows, words.firsts[rows] + positions.flatten().to_numpy()


def _build_records(
    dtype: np.dtype, batch: pa.RecordBatch, rows: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    records = np.empty(len(rows), dtype)
    for name in ROW_KEY_COLUMNS:
        records[name] = batch[name].to_numpy()[rows]
    records["position"] = positions
    return records


def _get_location_columns(records: np.ndarray) -> list[np.ndarray]:
    return [records[name].copy() for name, _ in _PLACE]


def _parcels(kind: _MessageKind, records: np.ndarray, shard_ids: np.ndarray) -> tuple:
    """Serialise records into one message row per destination shard."""
    order = np.argsort(shard_ids, kind="stable")
    starts = np.flatnonzero(run_start_mask(shard_ids[order]))
    payloads = to_binary_array(records.take(order), np.append(starts, len(order)))
    return shard_ids[order[starts]], np.full(len(starts), int(kind)), payloads


def _unpack_messages(batches: Batches) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
    """Yield each message kind with an iterator over its payload bytes, in size-bounded chunks."""
    payloads = (
        (
            batch["kind"][start].as_py(),
            flatten_binary_array(batch["records"][start:stop])[0],
        )
        for batch in slice_batches_by_bytes(batches, column="records")
        for start, stop in runs(batch["kind"].to_numpy())
    )
    for kind, group in groupby(payloads, itemgetter(0)):
        yield kind, map(itemgetter(1), group)


def _merge_incrementally(
    chunks: Iterable[np.ndarray], merge_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Merge arrays incrementally so memory scales with distinct records rather than input size."""
    buffer, pending_count = [], 0
    for chunk in chunks:
        buffer.append(chunk.copy())
        pending_count += len(chunk)
        if pending_count > max(_MERGE_EVERY, len(buffer[0])):
            buffer = [merge_fn(np.concatenate(buffer))]
            pending_count = 0
    return merge_fn(np.concatenate(buffer))
