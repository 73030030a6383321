"""Sequence packing for LLM training, using online best-fit bin packing with bounded open bins."""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import count, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, col, lit, pmod, rpad, when, xxhash64

from tonemill.llm.batches import (
    Batches,
    ColumnBatches,
    map_batches,
    slice_batches_by_bytes,
)
from tonemill.llm.encoding import ENCODING_SLICE_BYTES, ID_TYPE, Encoder
from tonemill.llm.rows import doc_id, materialise, text_bytes

LEFTOVERS_PER_MERGE = 4096

_TOKENS_PER_BATCH = 1 << 19
_SCHEMA = """
    sequence_id bigint, n_tokens int, token_ids binary,
    pieces array<struct<
        doc_id bigint, row_number bigint, doc_tokens bigint, start bigint, length bigint,
        offset bigint
    >>,
    leftover boolean
"""
_free_space_key = attrgetter("room")


class Segment(NamedTuple):
    """A contiguous slice of one input row's token ids, beginning at token index ``start``."""

    doc_id: int | None
    row_number: int
    doc_tokens: int
    start: int
    ids: np.ndarray

    def split(self, length: int) -> tuple[Segment, Segment]:
        """Split after ``length`` tokens, copying the head so it does not retain the batch."""
        tail = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length].copy()), tail


@dataclass
class SequenceBin:
    """A sequence being packed, with space for ``room`` more tokens."""

    room: int
    pieces: list[Segment] = field(default_factory=list)
    leftover: bool = False


@dataclass
class BestFitPacker:
    """Best-fit packer with at most ``capacity`` open bins (``windows``), sorted by free space."""

    length: int
    capacity: int
    max_padding: int
    windows: list[SequenceBin] = field(default_factory=list)

    def add(self, segment: Segment) -> Iterator[SequenceBin]:
        """Pack a segment and yield any bins that are closed as a result."""
        while len(segment.ids):
            best_fit_index = bisect_left(
                self.windows, len(segment.ids), key=_free_space_key
            )
            if best_fit_index < len(self.windows):
                seq_bin = self.windows.pop(best_fit_index)
            elif len(segment.ids) >= self.length or len(self.windows) < self.capacity:
                seq_bin = SequenceBin(self.length)
            else:
                seq_bin = self.windows.pop(0)
                if seq_bin.room <= self.max_padding:
                    yield seq_bin
                    continue
            head, segment = segment.split(min(seq_bin.room, len(segment.ids)))
            seq_bin.pieces.append(head)
            seq_bin.room -= len(head.ids)
            if seq_bin.room:
                insort(self.windows, seq_bin, key=_free_space_key)
            else:
                yield seq_bin

    def drain(self) -> Iterator[SequenceBin]:
        """Flush all bins, repacking the emptiest until at most one exceeds ``max_padding``."""
        while len(self.windows) > 1 and self.windows[-2].room > self.max_padding:
            emptiest_bin = self.windows.pop()
            self.capacity = len(self.windows)
            for segment in emptiest_bin.pieces:
                yield from self.add(segment)
        yield from self.windows


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    length: int = 2048,
    open_windows: int = 64,
    max_padding_ratio: float = 0.02,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``length`` tokens.

    Each partition keeps up to ``open_windows`` bins open and assigns each document to the best fit.
    If none fits, the fullest bin is emitted and a new one is opened. A document is split only if it
    is longer than a sequence, or to fill a bin whose padding would otherwise exceed
    ``max_padding_ratio``. Only the underfilled bins left at the end of a partition are shuffled.
    They are merged a few thousand at a time, and each merge leaves at most one underfilled.

    Returns one row per sequence, with a unique ``sequence_id``, ``n_tokens``, unpadded
    ``token_ids`` (little-endian uint32) and segment metadata in ``pieces``. Every input token
    appears exactly once. Duplicate rows are all packed and are distinguished by ``row_number``.

    Null or empty text encodes to just the end-of-text token, and null ids are preserved. Other
    columns are ignored regardless of name. Empty input returns an empty DataFrame.
    """
    if length < 1 or open_windows < 1:
        raise ValueError("packing needs a positive length and at least one open window")
    settings = (length, open_windows, int(length * max_padding_ratio))
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    texts = docs.select(doc_id(), text_bytes())
    packed = materialise(
        map_batches(
            texts, partial(_pack_partition, settings, broadcast_encoder), _SCHEMA
        ),
        "packed",
    )
    partial_bins = packed.where(col("leftover"))
    num_merges = max(1, math.ceil(partial_bins.count() / LEFTOVERS_PER_MERGE))
    shuffled = partial_bins.repartition(
        num_merges, pmod(xxhash64("sequence_id"), num_merges)
    )
    merged = map_batches(
        shuffled.sortWithinPartitions("sequence_id"),
        partial(_merge_partial_bins, settings),
        _SCHEMA,
    )
    closed_bins = packed.where(~col("leftover"))
    return closed_bins.unionByName(materialise(merged, "merged")).drop("leftover")


def pad_sequences(sequences: DataFrame, pad_id: int, length: int = 2048) -> DataFrame:
    """Right-pad ``token_ids`` to ``length`` tokens, leaving ``n_tokens`` as the unpadded count.

    Sequences with a power-of-two length form their own batch shape and are not padded. Sequences
    longer than ``length`` are also left unchanged.
    """
    n_tokens = col("n_tokens")
    pad_bytes = np.array([pad_id], ID_TYPE).tobytes()
    needs_padding = (n_tokens < length) & (bit_count(n_tokens) != 1)
    padded = rpad("token_ids", length * ID_TYPE.itemsize, lit(pad_bytes))
    return sequences.withColumn(
        "token_ids", when(needs_padding, padded).otherwise(col("token_ids"))
    )


def _pack_partition(
    settings: tuple, encoder: Broadcast, batches: Batches
) -> ColumnBatches:
    packer = BestFitPacker(*settings)
    partition_id = TaskContext.get().partitionId()

    def iter_bins() -> Iterator[SequenceBin]:
        row_numbers = count(partition_id << 32)
        for batch in slice_batches_by_bytes(batches, ENCODING_SLICE_BYTES):
            for document_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.value.encode(batch["text"])
            ):
                yield from packer.add(
                    Segment(document_id, next(row_numbers), len(ids), 0, ids)
                )
        for seq_bin in packer.windows:
            seq_bin.leftover = seq_bin.room > packer.max_padding
            yield seq_bin

    return _bins_to_columns(iter_bins(), packer.length, first_id=2 * partition_id << 32)


def _merge_partial_bins(settings: tuple, batches: Batches) -> ColumnBatches:
    packer = BestFitPacker(*settings)
    partition_id = TaskContext.get().partitionId()

    def iter_bins() -> Iterator[SequenceBin]:
        for batch in batches:
            for token_ids, segments in zip(batch["token_ids"], batch["pieces"]):
                ids = np.frombuffer(token_ids.as_py(), ID_TYPE)
                for segment in segments.as_py():
                    offset = segment.pop("offset")
                    length = segment.pop("length")
                    yield from packer.add(
                        Segment(**segment, ids=ids[offset : offset + length])
                    )
        yield from packer.drain()

    return _bins_to_columns(
        iter_bins(), packer.length, first_id=(2 * partition_id + 1) << 32
    )


def _bins_to_columns(
    bins: Iterator[SequenceBin], length: int, first_id: int
) -> ColumnBatches:
    while bin_batch := list(islice(bins, math.ceil(_TOKENS_PER_BATCH / length))):
        ids = [
            np.concatenate([segment.ids for segment in b.pieces], dtype=ID_TYPE)
            for b in bin_batch
        ]
        yield (
            np.arange(first_id, first_id + len(bin_batch)),
            [len(sequence) for sequence in ids],
            [sequence.tobytes() for sequence in ids],
            [list(_iter_segment_metadata(seq_bin.pieces)) for seq_bin in bin_batch],
            [seq_bin.leftover for seq_bin in bin_batch],
        )
        first_id += len(bin_batch)


def _iter_segment_metadata(segments: Iterable[Segment]) -> Iterator[tuple]:
    offset = 0
    for seg in segments:
        yield seg.doc_id, seg.row_number, seg.doc_tokens, seg.start, len(
            seg.ids
        ), offset
        offset += len(seg.ids)
