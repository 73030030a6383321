from __future__ import annotations

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, ascii_lower, documents, nulls_last
from tests.support import assert_same_rows, in_order, run_sql, to_sorted_tuples
from tonemill.llm import bloom, jobs_sql
from tonemill.llm.__main__ import main
from tonemill.llm.bloom import HASHES_PER_WORD, BloomFilter
from tonemill.llm.line_dedup import remove_duplicate_lines, suspect_lines

parametrize_filter_modes = pytest.mark.parametrize(
    "max_filter_bytes", [0, 1 << 20], ids=["sharded filter", "whole filter"]
)


def reference_line_dedup(rows) -> list[tuple]:
    first_doc_by_line, results = {}, []
    for doc_id, text, *_ in sorted(rows, key=lambda row: nulls_last(row[0])):
        lines = (text or "").split("\n")
        retained_lines = []
        for line in lines:
            key = ascii_lower(line.strip(" \t\n\x0b\x0c\r"))
            if len(key) < 10 or first_doc_by_line.setdefault(key, doc_id) == doc_id:
                retained_lines.append(line)
        results.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return in_order(results)


@parametrize_filter_modes
def test_deduplicates_lines_in_edge_case_rows(odd_docs, either_join, max_filter_bytes):
    result = remove_duplicate_lines(odd_docs, max_filter_bytes=max_filter_bytes)
    assert to_sorted_tuples(result) == reference_line_dedup(EDGE_CASE_ROWS)


@parametrize_filter_modes
@pytest.mark.parametrize(
    "hashes_per_word", [HASHES_PER_WORD, 10_000], ids=["roomy", "overfull"]
)
def test_matches_normalised_lines_regardless_of_bloom_false_positives(
    spark, monkeypatch, max_filter_bytes, hashes_per_word
):
    monkeypatch.setattr(bloom, "HASHES_PER_WORD", hashes_per_word)
    rows = [
        (
            3,
            "Ten chars!\nnine char\nÉÉÉÉÉÉÉÉÉÉ\n😀😀😀😀😀😀😀😀😀\nonly in this one\nonly in this one",
        ),
        (1, " ten CHARS!\r\nten chars!\nnine char\néééééééééé\n😀😀😀😀😀😀😀😀😀"),
        (2, "\xa0ten chars!\n\x0bten chars!\x0c\n"),
        *(
            (n, f"line number {n}\nAll rights reserved\nline number {n + 1}")
            for n in range(4, 300)
        ),
    ]
    result = to_sorted_tuples(
        remove_duplicate_lines(
            documents(spark, rows), max_filter_bytes=max_filter_bytes
        )
    )
    assert result == reference_line_dedup(rows)
    assert [n_dropped for _, _, n_dropped, _ in result[:5]] == [0, 1, 1, 0, 2]


@parametrize_filter_modes
def test_candidates_include_all_duplicates_and_few_false_positives(
    spark, max_filter_bytes
):
    rows = [
        (n, f"unique line {n}\ndistant twin {n % 2000}\nin every text")
        for n in range(4000)
    ]
    candidates_df = suspect_lines(
        documents(spark, rows), max_filter_bytes=max_filter_bytes
    )
    counts_by_line = dict(to_sorted_tuples(candidates_df.groupBy("line").count()))
    assert counts_by_line[1] == counts_by_line[2] == len(rows)
    assert counts_by_line.get(0, 0) < 0.02 * len(rows)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives():
    members, non_members = np.random.default_rng(0).integers(
        0, 2**64, (2, 40_000), np.uint64
    )
    bloom_filter = BloomFilter(len(members) // HASHES_PER_WORD)
    bloom_filter.add(members)
    assert bloom_filter.may_contain(members).all()
    assert bloom_filter.may_contain(non_members).mean() < 0.01


def test_cli_job_matches_reference_sql(spark, medium_tables, tmp_path):
    main(["shared_lines", "--tables", medium_tables, "--output", f"{tmp_path}/out"])
    expected = run_sql(jobs_sql.SHARED_LINES, medium_tables)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), expected)


@parametrize_filter_modes
def test_empty_input_returns_no_rows(no_docs, max_filter_bytes):
    assert (
        remove_duplicate_lines(no_docs, max_filter_bytes=max_filter_bytes).collect()
        == []
    )
