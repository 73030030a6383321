"""Near-duplicate detection using SimHash, Hamming distance and connected components."""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
)

from tonemill.llm.batches import (
    Batches,
    ColumnBatches,
    map_batches,
    ranges,
    slice_batches_by_bytes,
)
from tonemill.llm.components import find_connected_components
from tonemill.llm.hamming import build_similarity_edges
from tonemill.llm.rows import (
    ROW_KEY_COLUMNS,
    ROW_KEY_SCHEMA,
    doc_id,
    skew_safe_left_join,
    build_row_keys,
    kept_rows,
    materialise,
    text_bytes,
)
from tonemill.llm.words import WordBatch

SEED = 42

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


def find_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns ``doc_id``, ``fingerprint``, ``component_id``, ``component_size`` and ``kept`` per row.
    Fingerprints are linked if their Hamming distance is at most ``max_distance``. A component's id
    is its smallest document id. Exactly one row per component is kept, even if it has exact
    duplicates. Documents with no words have fingerprint zero and are linked like any other.

    Null text is treated as empty, null ids sort last, and text is never truncated. Other columns
    are ignored regardless of name. Empty input returns an empty DataFrame.
    """
    return _flag_duplicates(docs, shingle, max_distance).drop(*ROW_KEY_COLUMNS)


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the input rows that ``find_near_duplicates`` flags as kept, unchanged."""
    decisions = _flag_duplicates(docs, shingle, max_distance)
    return kept_rows(docs, decisions.where(col("component_size") > 1))


def fingerprint_documents(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Return each document's id, row key and 64-bit SimHash ``fingerprint``.

    A bit is set if it is set in the XXH64 hash of more than half of the document's shingles (word
    n-grams of size ``shingle``), counting duplicates. Only ASCII letters are lowercased. A document
    with fewer than ``shingle`` words is hashed as a single shingle.
    """
    if shingle < 1:
        raise ValueError("a shingle has at least one word")
    texts = docs.select(doc_id(), *build_row_keys(), text_bytes())
    schema = f"doc_id bigint, {ROW_KEY_SCHEMA}, fingerprint bigint"
    return map_batches(texts, partial(_fingerprint_batches, shingle), schema)


def _flag_duplicates(docs: DataFrame, shingle: int, max_distance: int) -> DataFrame:
    """Flag one row to keep per component. Identical fingerprints share a single graph node."""
    fingerprints = fingerprint_documents(docs, shingle).withColumn(
        "row", monotonically_increasing_id()
    )
    fingerprints = materialise(fingerprints, "fingerprints")
    nodes = materialise(
        fingerprints.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    roots = find_connected_components(build_similarity_edges(nodes, max_distance)).toDF(
        "fingerprint", "root"
    )
    clustered = skew_safe_left_join(fingerprints, roots, "fingerprint", "row")
    clustered = clustered.withColumn("root", coalesce("root", "fingerprint"))
    canonical_row = F.min(
        struct(col("doc_id").isNull(), "doc_id", "content_key", "row")
    )
    components = clustered.groupBy("root").agg(
        canonical_row.alias("leader"), count("*").alias("size")
    )
    duplicate_components = materialise(components.where(col("size") > 1), "components")
    return skew_safe_left_join(clustered, duplicate_components, "root", "row").select(
        "doc_id",
        "fingerprint",
        coalesce("leader.doc_id", "doc_id").alias("component_id"),
        coalesce("size", lit(1)).alias("component_size"),
        (coalesce("leader.row", "row") == col("row")).alias("kept"),
        *ROW_KEY_COLUMNS,
    )


def _fingerprint_batches(shingle: int, batches: Batches) -> ColumnBatches:
    for batch in slice_batches_by_bytes(batches):
        words = WordBatch(batch["text"], lower_case=True)
        shingle_counts = np.maximum(words.counts - shingle + 1, words.counts > 0)
        rows = np.repeat(np.arange(len(batch)), shingle_counts)
        lengths = np.minimum(words.counts, shingle)[rows]
        shingles = words.phrases(ranges(words.firsts[:-1], shingle_counts), lengths)
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(rows)
        )
        bit_counts = [
            np.bincount(rows * 256 + byte, minlength=len(batch) * 256).reshape(-1, 256)
            @ _BITS_OF_BYTE
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        fingerprints = np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None], bitorder="little"
        )
        yield *batch.select(["doc_id", *ROW_KEY_COLUMNS]).columns, fingerprints.view(
            "<i8"
        )
