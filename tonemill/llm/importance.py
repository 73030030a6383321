"""Select documents that resemble a target set by importance resampling (Xie et al., 2023)."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, log

from tonemill.llm.batches import (
    Batches,
    ColumnBatches,
    flatten_binary_array,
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
    text_bytes,
    deterministic_uniform,
)
from tonemill.llm.words import fast_hash_ranges, mix64
from tonemill.operators.groups import add_global_row_number

_BLANK, _PUNCTUATION, _WORDLIKE = range(3)
_BYTE_CLASSES = np.full(256, _WORDLIKE, np.uint8)
_BYTE_CLASSES[[byte for byte in range(128) if not bytes([byte]).isalnum()]] = (
    _PUNCTUATION
)
_BYTE_CLASSES[[byte for byte in range(128) if bytes([byte]).isspace()]] = _BLANK


def resample_by_importance(
    raw_docs: DataFrame,
    target_docs: DataFrame,
    fraction: float,
    n_buckets: int = 10_000,
    smoothing: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_ngrams``, ``log_weight``, ``rank`` and ``kept`` for each raw row.

    Fits one bag-of-n-grams model on all target documents and one on all raw documents. A document's
    weight is its likelihood ratio under the two. Ranking by log weight plus Gumbel noise and
    keeping the top ``fraction`` of rows gives a weighted sample without replacement. Only the
    models, of ``n_buckets`` values each, are collected to the driver. The default bucket count
    follows the paper; too many buckets for the target's size underweights long texts.

    The noise is derived from the seed and row content, so results are reproducible and duplicate
    rows get adjacent ranks. An empty text has weight 1. If the target is empty, every text has
    weight 1 and the sample is uniform.

    Null text is treated as empty, and null ids are passed through. Texts are never truncated. Other
    columns are ignored regardless of name, and empty raw input produces empty output.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("the share to keep must lie between 0 and 1")
    log_ratios = compute_log_ratios(
        count_ngrams(target_docs, n_buckets),
        count_ngrams(raw_docs, n_buckets),
        smoothing,
    )
    weighted = map_batches(
        raw_docs.select(doc_id(), *build_row_keys(), text_bytes()),
        partial(
            _compute_log_weights,
            raw_docs.sparkSession.sparkContext.broadcast(log_ratios),
        ),
        f"doc_id bigint, {ROW_KEY_SCHEMA}, n_ngrams bigint, log_weight double",
    )
    gumbel_noise = -log(-log(deterministic_uniform(seed)))
    scored = materialise(
        weighted.withColumn("key", col("log_weight") + gumbel_noise), "weights"
    )
    ranked = add_global_row_number(scored, [desc("key"), *ROW_KEY_COLUMNS], "rank")
    is_sampled = col("rank") < round(fraction * scored.count())
    return ranked.select(
        "doc_id", "n_ngrams", "log_weight", "rank", is_sampled.alias("kept")
    )


def count_ngrams(docs: DataFrame, n_buckets: int) -> np.ndarray:
    """Count the documents' unigrams and bigrams per hash bucket."""

    def count_partition(batches: Batches) -> ColumnBatches:
        counts = np.zeros(n_buckets, np.int64)
        for batch in slice_batches_by_bytes(batches):
            counts += np.bincount(
                _hash_ngrams(batch["text"], n_buckets)[1], minlength=n_buckets
            )
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_batches(
        docs.select(text_bytes()), count_partition, "bucket int, count bigint"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(n_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    return counts


def compute_log_ratios(
    target_counts: np.ndarray, raw_counts: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return the log ratio of target probability to raw probability for each bucket.

    Both models get ``smoothing`` pseudocounts per bucket. The target's pseudocounts follow the raw
    distribution, so n-grams too rare to appear in a small target are not penalised for it.
    """
    total_pseudocount = smoothing * len(raw_counts)
    raw_probs = (raw_counts + smoothing) / (raw_counts.sum() + total_pseudocount)
    target_probs = (target_counts + total_pseudocount * raw_probs) / (
        target_counts.sum() + total_pseudocount
    )
    return np.log(target_probs / raw_probs)


def _compute_log_weights(ratios: Broadcast, batches: Batches) -> ColumnBatches:
    for batch in slice_batches_by_bytes(batches):
        row_indices, bucket_ids = _hash_ngrams(batch["text"], len(ratios.value))
        ngram_counts = np.bincount(row_indices, minlength=len(batch))
        log_weights = np.bincount(
            row_indices, ratios.value[bucket_ids], minlength=len(batch)
        )
        yield *batch.select(
            ["doc_id", *ROW_KEY_COLUMNS]
        ).columns, ngram_counts, log_weights


def _hash_ngrams(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every unigram and bigram.

    A token is a run of ASCII punctuation or a run of any other non-whitespace bytes.
    """
    data, offsets = flatten_binary_array(texts)
    byte_classes = _BYTE_CLASSES[data]
    is_boundary = np.append(run_start_mask(byte_classes), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = byte_classes[boundaries[:-1]] != _BLANK
    token_starts = boundaries[:-1][is_token]
    token_hashes = fast_hash_ranges(data, token_starts, np.diff(boundaries)[is_token])
    row_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(token_starts, offsets))
    )
    is_same_row = row_indices[1:] == row_indices[:-1]
    hashes = np.concatenate(
        [token_hashes, (mix64(token_hashes[:-1]) + token_hashes[1:])[is_same_row]]
    )
    return np.concatenate([row_indices, row_indices[1:][is_same_row]]), (
        hashes % n_buckets
    ).astype(np.int64)
