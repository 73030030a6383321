from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, reference_token_ids, get_tokenizer_path
from tests.support import create_df, in_order, records, read_table_records
from tonemill.llm import packing
from tonemill.llm.encoding import Encoder
from tonemill.llm.jobs import packed_sequences
from tonemill.llm.packing import BestFitPacker, Segment, pack_documents, pad_sequences


@pytest.fixture(scope="module")
def tokenizer():
    return get_tokenizer_path("byte_bpe_50k.json")


def make_piece(doc_id: int, length: int) -> Segment:
    return Segment(doc_id, doc_id, length, 0, np.arange(length))


def contents(windows) -> list[list[int]]:
    return [[len(segment.ids) for segment in window.pieces] for window in windows]


def test_packer_uses_best_fit_window_and_evicts_fullest():
    packer = BestFitPacker(length=10, capacity=2, max_padding=10)
    emitted = [
        contents(packer.add(make_piece(0, length))) for length in (5, 7, 2, 6, 5)
    ]
    assert emitted == [[], [], [], [[7, 2]], [[5, 5]]]
    assert contents(packer.windows) == [[6]]


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 150), max_size=60), st.integers(1, 6), st.integers(0, 8))
def test_open_windows_and_padding_stay_bounded_for_any_lengths(
    lengths, capacity, max_padding
):
    packer, emitted = BestFitPacker(64, capacity, max_padding), []
    for doc_id, length in enumerate(lengths):
        emitted += packer.add(make_piece(doc_id, length))
        assert len(packer.windows) <= capacity
    emitted += packer.drain()
    assert sum(window.room > max_padding for window in emitted) <= 1
    assert all(
        sum(sizes) + window.room == 64
        for sizes, window in zip(contents(emitted), emitted)
    )
    packed_tokens = [
        (seg.doc_id, i)
        for window in emitted
        for seg in window.pieces
        for i in seg.ids.tolist()
    ]
    assert sorted(packed_tokens) == [
        (n, i) for n, length in enumerate(lengths) for i in range(length)
    ]


def test_pads_short_sequences_unless_length_is_power_of_two(spark):
    rows = [(n, np.arange(n, dtype="<u4").tobytes()) for n in (3, 4, 7, 8, 9)]
    result = records(
        pad_sequences(
            create_df(spark, "n_tokens int, token_ids binary", *rows), 70_000, 8
        )
    )
    assert {
        r["n_tokens"]: np.frombuffer(r["token_ids"], "<u4").tolist() for r in result
    } == {
        n: [*range(n), *[70_000] * padding]
        for n, padding in {3: 5, 4: 0, 7: 1, 8: 0, 9: 0}.items()
    }


def test_edge_case_rows_round_trip_through_packing(odd_docs, tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "LEFTOVERS_PER_MERGE", 3)
    sequences = records(
        pack_documents(odd_docs, Encoder(tokenizer, 1), length=128, open_windows=4)
    )
    segments_by_row = defaultdict(dict)
    for sequence in sequences:
        ids = np.frombuffer(sequence["token_ids"], "<u4").tolist()
        offset = 0
        for segment in sequence["pieces"]:
            assert segment["offset"] == offset
            offset += segment["length"]
            segments_by_row[segment["doc_id"], segment["row_number"]][
                segment["start"]
            ] = ids[segment["offset"] : offset]
        assert offset == len(ids) == sequence["n_tokens"] <= 128
    actual = [
        (doc_id, [i for start in sorted(segments) for i in segments[start]])
        for (doc_id, _), segments in segments_by_row.items()
    ]
    expected = reference_token_ids(tokenizer, [row[1] for row in EDGE_CASE_ROWS], 1)
    assert in_order(actual) == in_order(
        zip([row[0] for row in EDGE_CASE_ROWS], expected)
    )
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)


def test_job_packs_every_token_once_with_low_padding(spark, medium_tables, tokenizer):
    docs = read_table_records(medium_tables, "documents")
    tokens_by_doc = dict(
        zip(
            [d["doc_id"] for d in docs],
            reference_token_ids(tokenizer, [d["text"] for d in docs], 1),
        )
    )
    segments = records(
        packed_sequences(spark, medium_tables).orderBy("doc_id", "start")
    )
    packed_counts = dict.fromkeys(tokens_by_doc, 0)
    for segment in segments:
        token_ids = tokens_by_doc[segment["doc_id"]]
        assert (segment["start"], segment["doc_tokens"]) == (
            packed_counts[segment["doc_id"]],
            len(token_ids),
        )
        packed_counts[segment["doc_id"]] += segment["length"]
        expected_ids = np.array(
            token_ids[segment["start"] : packed_counts[segment["doc_id"]]], "<u4"
        )
        assert segment["ids_crc32"] == zlib.crc32(expected_ids)
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert sum(packed_counts.values()) > 0.99 * 2048 * len(
        {segment["sequence_id"] for segment in segments}
    )


def test_empty_input_returns_no_sequences(no_docs, tokenizer):
    assert pack_documents(no_docs, Encoder(tokenizer, 1)).collect() == []
