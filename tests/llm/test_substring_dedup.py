from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, split_words
from tests.support import assert_same_rows, in_order, records, run_sql
from tonemill.llm import jobs, jobs_sql, substring_dedup
from tonemill.llm.substring_dedup import pack_messages, remove_repeated_passages


def reference_substring_dedup(rows, window: int) -> list[tuple]:
    def get_ngrams(words: list[str]) -> list[tuple]:
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    counts = Counter(ngram for row in rows for ngram in get_ngrams(split_words(row[1])))
    results = []
    for doc_id, text, *_ in rows:
        words = split_words(text)
        starts = [i for i, ngram in enumerate(get_ngrams(words)) if counts[ngram] > 1]
        removed = {start + offset for start in starts for offset in range(window)}
        remaining_words = [word for i, word in enumerate(words) if i not in removed]
        results.append(
            (doc_id, len(words), len(removed), sorted(removed), remaining_words)
        )
    return in_order(results)


def run_substring_dedup(docs_df, window: int) -> list[tuple]:
    def expand_spans(spans: list[dict]) -> list[int]:
        return [
            span["start"] + offset for span in spans for offset in range(span["length"])
        ]

    return in_order(
        (
            r["doc_id"],
            r["n_words"],
            r["n_removed"],
            expand_spans(r["repeats"]),
            split_words(r["text"]),
        )
        for r in records(remove_repeated_passages(docs_df, window))
    )


def test_edge_case_rows_match_reference(odd_docs, either_join):
    assert run_substring_dedup(odd_docs, 35) == reference_substring_dedup(
        EDGE_CASE_ROWS, 35
    )


def test_detects_shared_passage_at_any_offset_only_if_it_fills_a_window(
    spark, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rows = []
    for pair_index in range(2 * 18 * 18):
        passage = generate_text(pair_index, 34 + pair_index % 2)
        for prefix_length in divmod(pair_index // 2, 18):
            doc_id = len(rows)
            rows.append(
                (
                    doc_id,
                    f"{generate_text(10_000 + doc_id, prefix_length)} {passage} last{doc_id}",
                )
            )
    result = run_substring_dedup(documents(spark, rows, 5), 35)
    assert result == reference_substring_dedup(rows, 35)
    assert sum(n_removed >= 35 for _, _, n_removed, *_ in result) == len(rows) // 2


@pytest.mark.parametrize("window, vocabulary", [(1, 3000), (2, 60), (7, 3), (12, 2)])
def test_partial_and_overlapping_repeats_match_reference(
    spark, window, vocabulary, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "WINDOWS_PER_SHARD", 200)
    rng = random.Random(window)
    rows = [
        (
            n,
            " ".join(
                f"same-start-{rng.randrange(vocabulary):04}-same-end" for _ in range(n)
            ),
        )
        for n in range(70)
    ]
    assert run_substring_dedup(
        documents(spark, rows), window
    ) == reference_substring_dedup(rows, window)


def test_preserves_remaining_whitespace_and_reports_maximal_spans(spark):
    rows = [
        (1, "Keep\tthis:\na b c d\n\nand this."),
        (2, "a b x c  d"),
        (3, " untouched \r\n"),
    ]
    result = records(
        remove_repeated_passages(documents(spark, rows), 2).orderBy("doc_id")
    )
    assert [r["text"] for r in result] == [
        "Keep\tthis:\n\nand this.",
        " x",
        " untouched \r\n",
    ]
    assert result[0]["repeats"] == [{"start": 2, "length": 4}]


@pytest.mark.parametrize("max_waiting, shipments", [(1 << 20, 1), (8000, 10)])
def test_small_slices_are_batched_within_buffer_limit(
    monkeypatch, max_waiting, shipments
):
    monkeypatch.setattr(substring_dedup, "MAX_WAITING_BYTES", max_waiting)
    hashes = np.random.default_rng(0).integers(2**64, size=20_000, dtype=np.uint64)
    slices = np.split(np.arange(len(hashes), dtype="<u4"), 200)
    batches = list(
        pack_messages(((1, indices, hashes[indices]) for indices in slices), 1024)
    )
    assert len(batches) == shipments
    shard_assignments = [
        (index, shard)
        for shards, _, payloads in batches
        for shard, payload in zip(shards.tolist(), payloads.to_pylist())
        for index in np.frombuffer(payload, "<u4").tolist()
    ]
    assert sorted(shard_assignments) == list(enumerate((hashes >> 54).tolist()))


def test_job_matches_reference_sql(spark, medium_tables):
    expected = run_sql(jobs_sql.REPEATED_PASSAGES, medium_tables)
    assert_same_rows(jobs.repeated_passages(spark, medium_tables), expected)


def test_empty_input(no_docs):
    assert remove_repeated_passages(no_docs).collect() == []
