from __future__ import annotations

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import EDGE_CASE_ROWS, ascii_lower, nulls_last, split_words
from tests.support import create_df, in_order, read_table_records, to_sorted_tuples
from tonemill.llm.components import find_connected_components
from tonemill.llm.hamming import (
    DENSE_SHARD_THRESHOLD,
    generate_candidate_pairs,
    build_similarity_edges,
)
from tonemill.llm.jobs import near_duplicates
from tonemill.llm.simhash import drop_near_duplicates, find_near_duplicates


def fingerprint(text: str | None) -> int:
    words = split_words(ascii_lower(text or ""))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(values: set[int], max_distance: int) -> dict[int, set[int]]:
    components = {value: {value} for value in values}
    for left, right in combinations(values, 2):
        if (
            (left ^ right) % 2**64
        ).bit_count() <= max_distance and right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_near_dedup(rows) -> list[tuple]:
    fingerprints = [(row[0], fingerprint(row[1])) for row in rows]
    components = reference_components({value for _, value in fingerprints}, 2)
    return in_order(
        (
            doc_id,
            value,
            min(
                (d for d, other in fingerprints if other in components[value]),
                key=nulls_last,
            ),
        )
        for doc_id, value in fingerprints
    )


def test_edge_case_rows_match_reference(odd_docs, either_join):
    result = to_sorted_tuples(find_near_duplicates(odd_docs))
    assert in_order(
        (row[0], row[1] % 2**64, row[2]) for row in result
    ) == reference_near_dedup(EDGE_CASE_ROWS)
    deduplicated = to_sorted_tuples(drop_near_duplicates(odd_docs))
    assert set(deduplicated) <= set(to_sorted_tuples(odd_docs))
    assert [row[0] for row in deduplicated] == [row[0] for row in result if row[4]]
    assert len(deduplicated) == len({row[1] for row in result})


def test_job_matches_all_pairs_reference(spark, medium_tables):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_table_records(medium_tables, "documents")
    ]
    result = near_duplicates(spark, medium_tables).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert to_sorted_tuples(result) == [
        (d, f"{value:016x}", min_id) for d, value, min_id in reference_near_dedup(rows)
    ]


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_components_of_dense_clusters_and_chains_match_reference(spark, max_distance):
    rng = random.Random(max_distance)

    def flip_bits(value: int, count: int, bits=range(64)) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(bits, count))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(200):
        chain.append(flip_bits(chain[-1], rng.randint(1, 4)))
    cluster = [flip_bits(centre, rng.randint(1, 5)) for _ in range(600)]
    low_bit_cluster = [
        flip_bits(centre, rng.randint(1, 9), range(20)) for _ in range(300)
    ]
    dense_base = rng.getrandbits(64)
    dense_shard = [
        dense_base ^ (bits << 48)
        for bits in rng.sample(range(1 << 16), DENSE_SHARD_THRESHOLD + 50)
    ]
    values = {
        value - 2**63 for value in chain + cluster + low_bit_cluster + dense_shard
    }
    edges_df = build_similarity_edges(
        create_df(spark, "fingerprint bigint", *values), max_distance
    )
    expected = [
        (value, min(component))
        for value, component in reference_components(values, max_distance).items()
    ]
    assert to_sorted_tuples(find_connected_components(edges_df)) == sorted(
        p for p in expected if p[0] != p[1]
    )


def get_shard_candidate_pairs(
    fingerprints: list[int], mask: int
) -> list[tuple[int, int]]:
    blocks = generate_candidate_pairs(
        np.array(fingerprints), np.array([mask]), np.array([len(fingerprints)]), 2
    )
    return [
        pair for left, right in blocks for pair in zip(left.tolist(), right.tolist())
    ]


@pytest.mark.parametrize("free_bytes", [2, 4])
def test_count_filter_keeps_exactly_the_pairs_sharing_at_least_six_bytes(free_bytes):
    rng = random.Random(free_bytes)
    suffixes = sorted(
        {bytes(rng.choices(range(0, 256, 51), k=free_bytes)) for _ in range(60)}
    )
    fingerprints = [int.from_bytes(suffix, "little") for suffix in suffixes]
    assert get_shard_candidate_pairs(fingerprints, -1 << 8 * free_bytes) == [
        (left, right)
        for left, right in combinations(range(len(suffixes)), 2)
        if sum(a != b for a, b in zip(suffixes[left], suffixes[right])) <= 2
    ]


def test_dense_shard_has_bounded_comparisons_per_fingerprint():
    fingerprints = random.Random(0).sample(range(1 << 16), 5000)
    pairs = get_shard_candidate_pairs(fingerprints, -1 << 16)
    assert len(fingerprints) < len(pairs) < 120 * len(fingerprints)
    assert all(
        (fingerprints[left] ^ fingerprints[right]).bit_count() <= 2
        for left, right in pairs
    )


def test_long_chain_and_large_star_each_form_one_component(spark, either_join):
    chain = random.Random(1).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in pairwise(chain)]
    edges += [(2000, leaf) for leaf in range(1000, 2000)]
    components = to_sorted_tuples(
        find_connected_components(create_df(spark, "high bigint, low bigint", *edges))
    )
    assert components == [(n, 0) for n in range(1, 100)] + [
        (n, 1000) for n in range(1001, 2001)
    ]


def test_empty_input(no_docs):
    assert (
        find_near_duplicates(no_docs).collect()
        == drop_near_duplicates(no_docs).collect()
        == []
    )
