from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import records, to_sorted_tuples, write_tables
from tonemill.llm.rows import materialise


def test_each_stage_processes_previous_stage_output(spark):
    clean_rows = [
        (n, generate_text(n, 150), "en", "ab"[n % 2]) for n in range(100, 220)
    ]
    long_text = generate_text(99, 6000)
    injected_rows = [
        (300, generate_text(300, 150).replace(" ", "### "), "en", "a"),
        (301, clean_rows[0][1].replace("\n", "  "), "en", "b"),
        (302, long_text, "en", "a"),
        (303, f"{long_text} postscript", "en", "b"),
    ]
    docs = with_conflicting_columns(
        documents(spark, clean_rows + injected_rows + EDGE_CASE_ROWS)
    )
    columns, id_counts_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialise(stage(spark, docs, ""), name)
        doc_starts_df = docs.where("start = 0") if name == "packing" else docs
        id_counts_by_stage[name] = Counter(
            doc_id for (doc_id,) in to_sorted_tuples(doc_starts_df.select("doc_id"))
        )

    def get_remaining_injected_ids(stage_name: str) -> set[int]:
        return id_counts_by_stage[stage_name].keys() & {row[0] for row in injected_rows}

    assert get_remaining_injected_ids("quality_rules") == {301, 302, 303}
    assert get_remaining_injected_ids("exact_dedup") == {302, 303}
    assert get_remaining_injected_ids("near_dedup") == {302}
    assert all(id_counts_by_stage["near_dedup"][row[0]] == 1 for row in clean_rows)
    assert (
        id_counts_by_stage["mixing"].keys() <= id_counts_by_stage["near_dedup"].keys()
    )
    assert id_counts_by_stage["mixing"] != id_counts_by_stage["near_dedup"]
    assert id_counts_by_stage["packing"] == id_counts_by_stage["mixing"]


@pytest.mark.parametrize(
    "name, rows_out",
    [
        ("quality_rules", 2),
        ("exact_dedup", 2),
        ("near_dedup", 2),
        ("mixing", 2),
        ("packing", 4),
    ],
)
def test_each_stage_handles_nulls_and_duplicates_in_isolation(spark, name, rows_out):
    rows = [(None, generate_text(1, 40), None, None)] * 2 + [
        (1, None, "en", "a"),
        (2, "", "en", "a"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert (
        len(dict(corpus_pipeline.STAGES)[name](spark, docs, "").collect()) == rows_out
    )


def test_end_to_end_run_produces_densely_packed_sequences(spark, small_tables):
    sequence_lengths = Counter()
    for segment in records(corpus_pipeline.run(spark, small_tables)):
        assert len(segment["token_ids"]) == 4 * segment["length"]
        sequence_lengths[segment["sequence_id"]] += segment["length"]
    assert max(sequence_lengths.values()) == 2048
    assert sequence_lengths.total() > 0.98 * 2048 * (len(sequence_lengths) - 1)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(tmp_path, documents=[])).collect() == []
    )
