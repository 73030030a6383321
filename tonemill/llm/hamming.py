"""Hamming-distance similarity join on 64-bit fingerprints, using a positional byte index.

Fingerprints within Hamming distance d share at least 8 - d of their 8 bytes. An inverted index maps
each (position, byte value) to its fingerprints. Scanning the posting lists counts the matching
bytes per pair, and only pairs with at least 8 - d matches have their exact distance computed.

In a global index each posting list would hold 1/256 of the corpus, so the index is sharded by byte
values such that every pair within distance d still shares a shard. For d = 2, the shard key is four
bytes, or six for a large shard, which caps it at 65,536 fingerprints regardless of the number of
near duplicates. All pairs in such a shard pass the count filter, so dense shards are verified by
sorting rather than pairwise. This bounds the work per fingerprint for any data distribution.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    lit,
    struct,
    transform,
    when,
)

from tonemill.llm.batches import (
    Batches,
    ColumnBatches,
    map_batches,
    sizes_to_offsets,
    ranges,
    chunk_ranges_by_cost,
)
from tonemill.llm.rows import skew_safe_left_join, materialise

FINGERPRINT_BYTES = 8
LARGE_SHARD_THRESHOLD = 64
DENSE_SHARD_THRESHOLD = 256

_MEMBERS_PER_INDEX = 1 << 17
_POSTINGS_PER_BATCH = 1 << 20

PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]


def build_similarity_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return (``high``, ``low``) edges over a materialised, distinct ``fingerprint`` column.

    The edges form the same connected components as all pairs within ``max_distance`` bits. Each
    task emits only a spanning forest of the pairs it finds, so edges never outnumber shard members.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("the distance must lie between 0 and 3 bits")
    coarse_masks, fine_masks = (_build_masks(width, max_distance) for width in (16, 8))
    members = fingerprints.select("fingerprint", _explode_shard_keys(coarse_masks))
    shard_sizes = members.groupBy("shard").agg(count("*").alias("crowd"))
    large_shards = materialise(
        shard_sizes.where(col("crowd") > LARGE_SHARD_THRESHOLD), "crowded-shards"
    )
    mask = col("shard.mask")
    refined_masks = F.filter(
        fine_masks, lambda fine_mask: fine_mask.bitwiseAND(mask) == mask
    )
    masks = when(col("crowd").isNull(), array(mask)).otherwise(refined_masks)
    shards = (
        skew_safe_left_join(members, large_shards, "shard", "fingerprint")
        .select("fingerprint", _explode_shard_keys(masks))
        .groupBy("shard")
        .agg(collect_set("fingerprint").alias("members"))
        .where(F.size("members") > 1)
    )
    find_edges = partial(_find_shard_edges, max_distance)
    return map_batches(
        shards.select("shard.mask", "members"), find_edges, "high bigint, low bigint"
    )


def generate_candidate_pairs(
    members: np.ndarray, masks: np.ndarray, sizes: np.ndarray, max_distance: int
) -> PairBatches:
    """Yield candidate pairs as indices into ``members``, in batches of bounded size.

    ``members`` is laid out by shard. Shard i has ``sizes[i]`` members, equal under ``masks[i]``.
    """
    starts = sizes_to_offsets(sizes)[:-1]
    is_dense = sizes > DENSE_SHARD_THRESHOLD
    sparse_indices = ranges(starts[~is_dense], sizes[~is_dense])
    shard_ids = np.repeat(np.flatnonzero(~is_dense), sizes[~is_dense])
    min_matches = FINGERPRINT_BYTES - max_distance
    for left, right in _count_filter_pairs(
        members[sparse_indices], shard_ids, masks[shard_ids], min_matches
    ):
        yield sparse_indices[left], sparse_indices[right]
    for start, size, mask in zip(
        starts[is_dense], sizes[is_dense], masks[is_dense].tolist()
    ):
        for left, right in _sorted_neighbour_pairs(
            members[start : start + size], mask, max_distance
        ):
            yield start + left, start + right


def _build_masks(width: int, max_distance: int) -> Column:
    """Build every mask that clears ``max_distance`` blocks of ``width`` bits.

    Any pair within ``max_distance`` bits is equal under at least one of these masks.
    """
    blocks = [((1 << width) - 1) << shift for shift in range(0, 64, width)]
    ignored_bits = np.array(
        [sum(subset) for subset in combinations(blocks, max_distance)], np.uint64
    )
    return lit((~ignored_bits).view(np.int64).tolist()).cast("array<bigint>")


def _explode_shard_keys(masks: Column) -> Column:
    def build_shard_key(mask: Column) -> Column:
        return struct(
            mask.alias("mask"), col("fingerprint").bitwiseAND(mask).alias("bytes")
        )

    return explode(transform(masks, build_shard_key)).alias("shard")


def _find_shard_edges(max_distance: int, batches: Batches) -> ColumnBatches:
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        for start, stop in chunk_ranges_by_cost(sizes, _MEMBERS_PER_INDEX):
            members = batch["members"][start:stop].flatten().to_numpy()
            masks = batch["mask"][start:stop].to_numpy()
            fingerprints, node_ids = np.unique(members, return_inverse=True)
            roots = np.arange(len(fingerprints))
            for left, right in generate_candidate_pairs(
                members, masks, sizes[start:stop], max_distance
            ):
                diff_bits = (members[left] ^ members[right]).view(np.uint64)
                is_match = np.bitwise_count(diff_bits) <= max_distance
                roots = _union_components(
                    roots, node_ids[left[is_match]], node_ids[right[is_match]]
                )
            is_child = roots != np.arange(len(fingerprints))
            yield fingerprints[is_child], fingerprints[roots[is_child]]


def _count_filter_pairs(
    members: np.ndarray, shard_ids: np.ndarray, masks: np.ndarray, min_matches: int
) -> PairBatches:
    """Apply the count filter: yield same-shard pairs that share at least ``min_matches`` bytes.

    The posting list of a shard key byte would pair all members, so key bytes count as matches
    without a scan. At most ``min_matches - 1`` are skipped, so every qualifying pair still appears
    in a scanned list.
    """
    n_members = len(members)
    is_key_byte = masks.view(np.uint8).reshape(n_members, FINGERPRINT_BYTES) > 0
    is_skipped = is_key_byte & (is_key_byte.cumsum(axis=1) < min_matches)
    required_matches = min_matches - is_skipped.sum(axis=1)
    byte_values = members.view(np.uint8).reshape(n_members, FINGERPRINT_BYTES)
    terms = (
        (shard_ids[:, None] * FINGERPRINT_BYTES + np.arange(FINGERPRINT_BYTES)) * 256
        + byte_values
    ).ravel()
    order = np.argsort(terms, kind="stable")
    postings = order // FINGERPRINT_BYTES
    # For each member and byte position, the offset and length of the rest of its posting list.
    tail_starts = np.argsort(order) + 1
    tail_lengths = (
        np.searchsorted(terms[order], terms, "right") - tail_starts
    ).reshape(n_members, FINGERPRINT_BYTES)
    tail_lengths[is_skipped] = 0
    tail_starts = tail_starts.reshape(n_members, FINGERPRINT_BYTES)
    posting_counts = tail_lengths.sum(axis=1)
    for start, stop in chunk_ranges_by_cost(posting_counts, _POSTINGS_PER_BATCH):
        left = np.repeat(np.arange(start, stop), posting_counts[start:stop])
        right = postings[
            ranges(tail_starts[start:stop].ravel(), tail_lengths[start:stop].ravel())
        ]
        pair_keys, match_counts = np.unique(
            left * n_members + right, return_counts=True
        )
        yield np.divmod(
            pair_keys[match_counts >= required_matches[pair_keys // n_members]],
            n_members,
        )


def _sorted_neighbour_pairs(
    members: np.ndarray, mask: int, max_distance: int
) -> PairBatches:
    """Yield a subset of a shard's matching pairs that preserves its connected components.

    Members that differ only in a given set of ``max_distance`` non-key bits all match each other,
    so for each such set it is enough to sort the members and pair adjacent ones.
    """
    non_key_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    ignored_bits = np.array(
        [sum(subset) for subset in combinations(non_key_bits, max_distance)], np.uint64
    )
    for start, stop in chunk_ranges_by_cost(
        np.full(len(ignored_bits), len(members)), _POSTINGS_PER_BATCH
    ):
        sort_keys = ignored_bits[start:stop, None] | members.view(np.uint64)
        order = np.argsort(sort_keys, axis=1)
        equals_next = np.diff(np.take_along_axis(sort_keys, order, axis=1)) == 0
        yield order[:, :-1][equals_next], order[:, 1:][equals_next]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the given pairs and return each node's root, the smallest node in its component."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
