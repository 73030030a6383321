from __future__ import annotations

import math
import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import in_order, records, read_table_records, to_sorted_tuples
from tonemill.llm.importance import resample_by_importance
from tonemill.llm.jobs import importance_sample
from tonemill.sources.tables import read_table


def extract_ngrams(text: str) -> list:
    tokens = re.findall(r"[^\x00-/:-@\[-`{-\x7f]+|[^\w\s]+", text)
    return [*tokens, *pairwise(tokens)]


def test_weights_equal_target_to_raw_likelihood_ratios(spark):
    texts = [
        "good plain words, here",
        "buy!!! now!!! buy!!!",
        "plain words",
        "",
        "café words",
    ]
    raw_df = documents(spark, list(enumerate(texts)))
    n_buckets = 1 << 20
    result = resample_by_importance(
        raw_df, raw_df.where("doc_id in (0, 2)"), 0.4, n_buckets, 1e-6
    )
    raw_counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))
    target_counts = Counter(extract_ngrams(texts[0]) + extract_ngrams(texts[2]))
    smoothing_mass = 1e-6 * n_buckets

    def log_ratio(ngram) -> float:
        raw_prob = (raw_counts[ngram] + 1e-6) / (raw_counts.total() + smoothing_mass)
        target_prob = (target_counts[ngram] + smoothing_mass * raw_prob) / (
            target_counts.total() + smoothing_mass
        )
        return math.log(target_prob / raw_prob)

    for row in records(result):
        ngrams = extract_ngrams(texts[row["doc_id"]])
        assert row["n_ngrams"] == len(ngrams)
        assert row["log_weight"] == pytest.approx(sum(map(log_ratio, ngrams)))
        assert row["kept"] == (row["rank"] < 2)


def test_samples_documents_in_proportion_to_weights(spark):
    raw_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'this', 'that') AS text"
    )
    target_df = documents(spark, [(0, "this"), (1, "this"), (2, "this"), (3, "that")])
    sample_df = resample_by_importance(raw_df, target_df, 0.05, 1024, 1e-9).where(
        "kept"
    )
    assert sample_df.count() == 1000
    assert 700 < sample_df.where("doc_id % 2 = 0").count() < 790


def test_selection_predicts_held_out_quality_labels(spark, medium_tables):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_table_records(medium_tables, "labels")
    }
    docs = read_table(spark, medium_tables, "documents")
    train_labels = {doc_id: quality for doc_id, quality in labels.items() if doc_id % 2}
    target_df = docs.where(
        col("doc_id").isin([doc_id for doc_id in train_labels if train_labels[doc_id]])
    )
    result = resample_by_importance(
        docs, target_df, sum(train_labels.values()) / len(train_labels)
    )
    kept_by_id = dict(to_sorted_tuples(result.select("doc_id", "kept")))
    for quality, min_recall in ((1, 0.93), (0, 0.75)):
        held_out_ids = [
            doc_id
            for doc_id in labels.keys() - train_labels
            if labels[doc_id] == quality
        ]
        assert sum(
            kept_by_id[doc_id] == quality for doc_id in held_out_ids
        ) >= min_recall * len(held_out_ids)


def test_job_sample_fraction_matches_positive_label_rate(
    spark, small_tables, either_join
):
    labels = [row["quality"] for row in read_table_records(small_tables, "labels")]
    kept_flags = [
        row["kept"] for row in records(importance_sample(spark, small_tables))
    ]
    assert len(kept_flags) == len(read_table_records(small_tables, "documents"))
    assert sum(kept_flags) == round(len(kept_flags) * sum(labels) / len(labels))


def test_ranks_all_edge_case_rows_independently_of_partitioning(odd_docs):
    target_df = odd_docs.where("doc_id = 1")
    result = to_sorted_tuples(resample_by_importance(odd_docs, target_df, 0.5))
    assert [row[:1] for row in result] == in_order(row[:1] for row in EDGE_CASE_ROWS)
    assert sorted(row[3] for row in result) == list(range(len(EDGE_CASE_ROWS)))
    assert result == to_sorted_tuples(
        resample_by_importance(odd_docs.coalesce(1), target_df, 0.5)
    )


def test_empty_inputs(odd_docs, no_docs):
    assert resample_by_importance(no_docs, odd_docs, 0.5).collect() == []
    weights = [
        row.log_weight
        for row in resample_by_importance(odd_docs, no_docs, 0.5).collect()
    ]
    assert weights == pytest.approx([0] * len(EDGE_CASE_ROWS), abs=1e-6)
