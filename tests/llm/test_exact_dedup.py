from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from tests.llm.corpus import EDGE_CASE_ROWS, documents, nulls_last
from tests.support import assert_same_rows, in_order, run_sql, to_sorted_tuples
from tonemill.llm import jobs, jobs_sql
from tonemill.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates


def reference_exact_dedup(rows) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in sorted(rows, key=lambda row: nulls_last(row[0])):
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return in_order(
        (doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(text.encode()).hexdigest())
        for text, ids in ids_by_text.items()
        for rank, doc_id in enumerate(ids)
    )


def test_deduplicates_edge_case_rows(odd_docs, either_join):
    expected = reference_exact_dedup(EDGE_CASE_ROWS)
    assert to_sorted_tuples(find_exact_duplicates(odd_docs)) == expected
    deduplicated = to_sorted_tuples(drop_exact_duplicates(odd_docs))
    assert set(deduplicated) <= set(to_sorted_tuples(odd_docs))
    assert [row[0] for row in deduplicated] == [row[0] for row in expected if row[3]]
    assert all(
        group_size == 1 for _, _, group_size, *_ in reference_exact_dedup(deduplicated)
    )


def test_finds_duplicates_across_partitions_and_arrow_batches(
    spark, either_join, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    prefix = "a beginning that is longer than any splitter " * 3
    texts = [f"{prefix}hot", f"{prefix}hot", f"{prefix}warm"]
    rows = [(n, texts[n % 4] if n % 4 < 3 else f"{prefix}{n % 80}") for n in range(600)]
    assert to_sorted_tuples(
        find_exact_duplicates(documents(spark, rows))
    ) == reference_exact_dedup(rows)


def test_job_matches_reference_sql(spark, medium_tables):
    expected = run_sql(jobs_sql.EXACT_DUPLICATES, medium_tables)
    assert_same_rows(jobs.exact_duplicates(spark, medium_tables), expected)


def test_empty_input_returns_no_rows(no_docs):
    assert find_exact_duplicates(no_docs).collect() == []
    assert drop_exact_duplicates(no_docs).collect() == []
