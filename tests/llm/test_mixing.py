from __future__ import annotations

from collections import Counter
from itertools import accumulate, cycle

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, split_words
from tests.support import in_order, records, read_table_records, to_sorted_tuples
from tonemill.llm.jobs import source_mix, build_training_mix
from tonemill.llm.mixing import mix_sources, named_weights
from tonemill.llm.rows import deterministic_uniform


def reference_targets(source_sizes: Counter) -> dict:
    sources = sorted(source_sizes, key=lambda name: (name is None, name))
    weights, targets = dict(zip(sources, cycle([5, 2, 1]))), {}
    while True:
        uncapped = [name for name in sources if name not in targets]
        scale = (source_sizes.total() - sum(targets.values())) / sum(
            weights[name] for name in uncapped
        )
        capped = {
            name: 3 * source_sizes[name]
            for name in uncapped
            if scale * weights[name] > 3 * source_sizes[name]
        }
        if not capped:
            return targets | {name: scale * weights[name] for name in uncapped}
        targets |= capped


def assert_valid_report(report: list[dict], rows: list[tuple]) -> None:
    source_sizes, sampled_sizes = Counter(), Counter()
    for _, text, _, source in rows:
        source_sizes[source] += len(split_words(text))
    targets = reference_targets(source_sizes)
    assert in_order((r["doc_id"], r["size"], r["source"]) for r in report) == in_order(
        (doc_id, len(split_words(text)), source) for doc_id, text, _, source in rows
    )
    for row in report:
        assert row["source_size"] == source_sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert row["taken"] in {repeats * row["size"] for repeats in range(4)}
        sampled_sizes[row["source"]] += row["taken"]
    max_doc_size = max(row["size"] for row in report)
    assert 0 <= source_sizes.total() - sampled_sizes.total() < max_doc_size
    assert all(
        abs(sampled_sizes[name] - target) <= max_doc_size
        for name, target in targets.items()
    )


def test_job_samples_each_source_to_target_size(spark, medium_tables):
    rows = [
        tuple(doc.values())[:4]
        for doc in read_table_records(medium_tables, "documents")
    ]
    assert_valid_report(records(source_mix(spark, medium_tables)), rows)


def test_resampled_edge_case_rows_match_report(odd_docs, either_join):
    mix = build_training_mix(odd_docs)
    report = records(mix.report())
    mixed_df = mix.documents()
    assert_valid_report(report, EDGE_CASE_ROWS)
    assert mixed_df.columns == odd_docs.columns
    expected = [
        (r["doc_id"], r["source"], r["size"])
        for r in report
        for _ in range(r["repeats"])
    ]
    actual = [
        (r["doc_id"], r["source"], len(split_words(r["text"])))
        for r in records(mixed_df)
    ]
    assert in_order(actual) == in_order(expected)


def test_schedule_matches_sequential_weighted_fair_queue(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sources = ["hot"] * 300 + ["mild"] * 80 + ["scarce"] * 5 + ["unwanted"] * 15
    rows = [
        (n, generate_text(n, 1 + n % 17), "en", source)
        for n, source in enumerate(sources)
    ]
    weights = named_weights({"hot": 1, "mild": 1.1, "scarce": 4})
    mix = mix_sources(
        documents(spark, rows), weights, budget_share=0.8, max_epochs=2, seed=5
    )

    entries = records(
        mix.entries.where(col("target") > 0).orderBy(deterministic_uniform(5))
    )
    cumulative_sizes, queue = Counter(), []
    for epoch in (1, 2):
        for entry in entries:
            cumulative_sizes[entry["origin"]["source"]] += entry["size"]
            finish_time = cumulative_sizes[entry["origin"]["source"]] / entry["target"]
            queue.append((finish_time, epoch, entry["doc_id"], entry["size"]))
    queue.sort()
    budget = 0.8 * sum(len(split_words(row[1])) for row in rows)
    end_offsets = accumulate(size for *_, size in queue)
    expected = [
        (end - item[3], item[2], item[1])
        for item, end in zip(queue, end_offsets)
        if end <= budget
    ]
    assert to_sorted_tuples(mix.schedule.select("start", "doc_id", "epoch")) == expected
    assert [row.doc_id for row in mix.documents().collect()] == [
        doc_id for _, doc_id, _ in expected
    ]
    assert {sources[doc_id] for _, doc_id, _ in expected} == {"hot", "mild", "scarce"}

    reordered_mix = mix_sources(
        documents(spark, rows[::-1], 7), weights, 0.8, max_epochs=2, seed=5
    )
    assert to_sorted_tuples(reordered_mix.report()) == to_sorted_tuples(mix.report())


def test_empty_or_blank_input_produces_empty_mix(spark, no_docs):
    assert build_training_mix(no_docs).report().collect() == []
    assert build_training_mix(no_docs).documents().collect() == []
    blank_mix = build_training_mix(documents(spark, [(1, ""), (2, None)]))
    assert to_sorted_tuples(blank_mix.report().select("target", "taken")) == [
        (0.0, 0),
        (0.0, 0),
    ]
