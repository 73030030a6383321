"""On-disk token id storage, compressed per document with a shared Zstandard dictionary.

A store is a directory containing:

``dictionary``
    The compression dictionary, trained on serialized token id arrays.
``shards/*.zst``
    A skippable frame with the dictionary's SHA-256, then one frame of little-endian ids per
    document, in ascending ``doc_id`` order. ``zstd -d -D dictionary`` decompresses a shard.
``index``
    A Parquet table with each document's global token offset (``start``), its ``n_tokens``, and the
    ``shard``, ``offset`` and ``n_bytes`` of its frame. Fetching a document takes one range read.
``manifest.json``
    The dictionary and tokenizer hashes, the id dtype and the end-of-document id. Written last.

The directory can be on any filesystem supported by both Spark and ``pyarrow.fs``.
"""

from __future__ import annotations

import hashlib
import json
import math
import struct
import uuid
from functools import partial

import numpy as np
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    length,
    spark_partition_id,
    xxhash64,
)

from tonemill import files
from tonemill.llm.batches import (
    Batches,
    ColumnBatches,
    to_binary_array,
    map_batches,
    sizes_to_offsets,
    runs,
    chunk_ranges_by_cost,
    slice_batches_by_bytes,
)
from tonemill.llm.encoding import ENCODING_SLICE_BYTES, ID_TYPE, Encoder
from tonemill.llm.rows import (
    doc_id,
    range_partition,
    materialise,
    text_bytes,
    with_chunk_offsets,
)

DICTIONARY_BYTES = 112 << 10
SHORT_TEXT_BYTES = 8 << 10

_INDEX_SCHEMA = """
    doc_id bigint, start bigint, n_tokens bigint, shard string, offset bigint, n_bytes bigint
"""
# Use 200-byte segments and 6-byte d-mers, and train on all samples.
_TRAINER_PARAMS = {"k": 200, "d": 6, "split_point": 1.0}
_SKIPPABLE_FRAME_MAGIC = 0x184D2A50
_TOKENS_PER_READ = 1 << 20


def write_token_store(
    docs: DataFrame,
    folder: str,
    encoder: Encoder,
    sample_documents: int = 2000,
    level: int = 3,
) -> None:
    """Tokenize all documents into a new store. Raise ``FileExistsError`` if ``folder`` exists.

    The dictionary is trained on at most ``sample_documents`` short texts, sampled by hash, and only
    affects file size. Every row becomes one frame, regardless of text length. Null and empty texts
    contain only the end-of-document id. Rows with the same ``doc_id`` are ordered by text hash, and
    null ids sort last. Each task attempt writes a uniquely named shard, and the index references
    only shards from successful attempts.

    Extra columns are ignored regardless of name. Empty input produces a store with an empty index.
    """
    spark = docs.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    folder = files.qualify_path(spark, folder)
    texts = docs.select(doc_id(), text_bytes())
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    dictionary = _train_dictionary(texts, broadcast_encoder, sample_documents, level)
    files.write_bytes(spark, f"{folder}/dictionary", dictionary)

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    partitioned = range_partition(
        texts.withColumn("salt", spark_partition_id()), *sort_keys, "salt"
    )
    frames = map_batches(
        partitioned.drop("salt").sortWithinPartitions(*sort_keys),
        partial(_write_shard, folder, broadcast_encoder, dictionary, level),
        f"{_INDEX_SCHEMA}, part int",
    )
    index = with_chunk_offsets(
        materialise(frames, "frames"), "part", "n_tokens", "before"
    )
    index = index.withColumn("start", col("start") + col("before")).drop(
        "part", "before"
    )
    index.sortWithinPartitions("start").write.parquet(f"{folder}/index")
    manifest = {
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "tokenizer_sha256": encoder.sha256,
        "id_type": encoder.id_type.str,
        "end_id": encoder.end_id,
    }
    files.write_bytes(
        spark, f"{folder}/manifest.json", json.dumps(manifest, indent=2).encode()
    )


def read_token_store(
    spark: SparkSession, folder: str, where: Column | None = None
) -> DataFrame:
    """Return the index columns plus ``token_ids``, packed as little-endian uint32 values.

    Only frames whose index rows match ``where`` are read. Raises an error if a shard was written
    with a different dictionary or a frame fails its checksum.
    """
    folder = files.qualify_path(spark, folder)
    manifest = json.loads(files.read_bytes(spark, f"{folder}/manifest.json"))
    dictionary = files.read_bytes(spark, f"{folder}/dictionary")
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(f"the dictionary in {folder} does not match the manifest")
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    if where is not None:
        index = index.where(where)
    # The index is much smaller than the frames, so its input splits give too little parallelism.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, index.select("shard").distinct().count()
    )
    return map_batches(
        index.repartitionByRange(num_partitions, "start").sortWithinPartitions("start"),
        partial(_read_frames, folder, dictionary, np.dtype(manifest["id_type"])),
        f"{_INDEX_SCHEMA}, token_ids binary",
    )


def _train_dictionary(
    texts: DataFrame, encoder: Broadcast, max_samples: int, level: int
) -> bytes:
    def serialize(batches: Batches) -> ColumnBatches:
        for batch in slice_batches_by_bytes(batches):
            yield ([ids.tobytes() for ids in encoder.value.encode(batch["text"])],)

    row_hash = xxhash64("doc_id", "text")
    modulus = max(1, math.ceil(texts.count() / max_samples))
    sample = texts.where(
        (length("text") <= SHORT_TEXT_BYTES) & (row_hash % modulus == 0)
    )
    serialized = map_batches(
        sample.orderBy(row_hash).limit(max_samples), serialize, "ids binary"
    )
    samples = [bytes(row.ids) for row in serialized.collect()]
    if sum(map(len, samples)) <= 2 * DICTIONARY_BYTES:
        # Not enough data to train on, but Zstandard accepts any bytes as a raw content dictionary.
        return b"".join(samples)[:DICTIONARY_BYTES].rjust(8, b"\0")
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, level=level, **_TRAINER_PARAMS
    ).as_bytes()


def _write_shard(
    folder: str, encoder: Broadcast, dictionary: bytes, level: int, batches: Batches
) -> ColumnBatches:
    slices = slice_batches_by_bytes(batches, ENCODING_SLICE_BYTES)
    batch = next(slices, None)
    if batch is None:
        return
    compressor = zstandard.ZstdCompressor(
        level,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    partition_id = TaskContext.get().partitionId()
    shard_name = f"{partition_id:07d}-{uuid.uuid4().hex}.zst"
    filesystem, shard_dir = files.resolve_executor_path(f"{folder}/shards")
    filesystem.create_dir(shard_dir)
    token_offset = 0
    with filesystem.open_output_stream(
        f"{shard_dir}/{shard_name}", compression=None
    ) as shard:
        shard.write(_build_header(dictionary))
        while batch is not None:
            id_arrays = encoder.value.encode(batch["text"])
            frames = [compressor.compress(ids.tobytes()) for ids in id_arrays]
            n_tokens, n_bytes = (
                np.array([*map(len, items)]) for items in (id_arrays, frames)
            )
            starts = token_offset + sizes_to_offsets(n_tokens)
            byte_offsets = shard.tell() + sizes_to_offsets(n_bytes)[:-1]
            shard.write(b"".join(frames))
            shard_names, partition_ids = [shard_name] * len(frames), [
                partition_id
            ] * len(frames)
            yield batch["doc_id"], starts[
                :-1
            ], n_tokens, shard_names, byte_offsets, n_bytes, partition_ids
            token_offset, batch = starts[-1], next(slices, None)


def _read_frames(
    folder: str, dictionary: bytes, id_type: np.dtype, batches: Batches
) -> ColumnBatches:
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    filesystem, shard_dir = files.resolve_executor_path(f"{folder}/shards")
    header = _build_header(dictionary)
    for entries in _group_adjacent_entries(batches):
        shard_name = entries["shard"][0].as_py()
        frame_offsets = sizes_to_offsets(entries["n_bytes"].to_numpy())
        with filesystem.open_input_file(f"{shard_dir}/{shard_name}") as shard:
            if shard.read_at(len(header), 0) != header:
                raise ValueError(
                    f"shard {shard_name} was written with another dictionary"
                )
            compressed = shard.read_at(
                int(frame_offsets[-1]), entries["offset"][0].as_py()
            )
        frames = np.split(np.frombuffer(compressed, np.uint8), frame_offsets[1:-1])
        ids = np.frombuffer(b"".join(map(decompressor.decompress, frames)), id_type)
        doc_offsets = sizes_to_offsets(entries["n_tokens"].to_numpy())
        if doc_offsets[-1] != len(ids):
            raise ValueError(f"shard {shard_name} does not match the index")
        yield *entries.columns, to_binary_array(ids.astype(ID_TYPE), doc_offsets)


def _group_adjacent_entries(batches: Batches) -> Batches:
    """Group index rows with contiguous frames so that each group needs one bounded range read."""
    for batch in batches:
        shard_ids = batch["shard"].dictionary_encode().indices.to_numpy()
        skipped_bytes = (
            batch["offset"].to_numpy()
            - sizes_to_offsets(batch["n_bytes"].to_numpy())[:-1]
        )
        for start, stop in runs(np.rec.fromarrays([shard_ids, skipped_bytes])):
            entries = batch[start:stop]
            for chunk_start, chunk_stop in chunk_ranges_by_cost(
                entries["n_tokens"].to_numpy(), _TOKENS_PER_READ
            ):
                yield entries[chunk_start:chunk_stop]


def _build_header(dictionary: bytes) -> bytes:
    digest = hashlib.sha256(dictionary).digest()
    return struct.pack("<II", _SKIPPABLE_FRAME_MAGIC, len(digest)) + digest
