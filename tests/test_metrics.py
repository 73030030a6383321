"""Tests for classification metrics, bootstrap confidence intervals and the text report."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql.functions import lit

from tests import by_hand
from tests.support import create_df, records, to_sorted_tuples
from tonemill.operators.bootstrap import metric_intervals
from tonemill.operators.metrics import (
    METRICS,
    compute_confusion_counts,
    compute_summary_metrics,
)
from tonemill.sinks.reports import build_report_lines, write_reports

# Class 2 is never predicted, and class 7 never appears as a true label.
LABEL_PREDICTION_PAIRS = (
    [(0, 0)] * 60
    + [(0, 1)] * 9
    + [(1, 1)] * 25
    + [(1, 0)] * 11
    + [(2, 0)] * 8
    + [(2, 7)] * 2
)

EXPECTED_REPORT = """\
 Random Forest:
    Accuracy - 0.5
    Precision - 0.25
    Recall - 0.5
    Score - 0.3333333333333333

 Logistic Regression::
    Accuracy - 0.75
    Precision - 1.0
    Recall - 0.75
    Score - 0.8



The best accuracy is of  0.75
"""


@pytest.fixture
def scored(spark):
    return create_df(
        spark, "label double, prediction double", *LABEL_PREDICTION_PAIRS
    ).withColumn("run_id", lit(1))


def test_metrics_match_mllib(scored):
    metric_names = ["accuracy", "weightedPrecision", "weightedRecall", "f1"]
    expected = [
        MulticlassClassificationEvaluator(metricName=name).evaluate(scored)
        for name in metric_names
    ]
    metrics_df = compute_summary_metrics(compute_confusion_counts(scored)).select(
        *METRICS
    )
    assert list(metrics_df.first()) == pytest.approx(expected)


def test_confidence_intervals_match_row_level_bootstrap(scored):
    intervals_df = metric_intervals(
        compute_confusion_counts(scored, ["run_id"]), ["run_id"]
    )
    rng = random.Random(0)
    resamples = [
        rng.choices(LABEL_PREDICTION_PAIRS, k=len(LABEL_PREDICTION_PAIRS))
        for _ in range(4000)
    ]
    rows = {row["metric"]: row for row in records(intervals_df)}
    for name, metric_fn in {
        "accuracy": by_hand.accuracy,
        "weighted_f": by_hand.weighted_f,
    }.items():
        expected_bounds = np.quantile(list(map(metric_fn, resamples)), [0.025, 0.975])
        assert rows[name]["row_count"] == len(LABEL_PREDICTION_PAIRS)
        assert rows[name]["estimate"] == pytest.approx(
            metric_fn(LABEL_PREDICTION_PAIRS)
        )
        assert [rows[name]["lower_end"], rows[name]["upper_end"]] == pytest.approx(
            expected_bounds, abs=0.012
        )

    recomputed_df = metric_intervals(
        compute_confusion_counts(scored.repartition(3), ["run_id"]), ["run_id"]
    )
    assert to_sorted_tuples(recomputed_df) == to_sorted_tuples(intervals_df)


def test_writes_one_report_per_run_with_both_models_and_never_overwrites(
    spark, tmp_path
):
    metrics_df = create_df(
        spark,
        "run_id int, model string, " + ", ".join(f"{name} double" for name in METRICS),
        (1, "logistic_regression", 0.75, 1.0, 0.75, 0.8),
        (1, "random_forest", 0.5, 0.25, 0.5, 1 / 3),
        (1, "decision_tree", 0.9, 0.9, 0.9, 0.9),
        (2, "random_forest", 0.5, 0.5, 0.5, 0.5),
    )
    lines = build_report_lines(metrics_df, per=["run_id"])
    path = tmp_path / "reports"
    write_reports(lines, str(path), per=["run_id"])
    with pytest.raises(FileExistsError):
        write_reports(lines, str(path), per=["run_id"])
    (report_file,) = path.rglob("part-*")
    assert (report_file.parent.name, report_file.read_text()) == (
        "run_id=1",
        EXPECTED_REPORT,
    )
