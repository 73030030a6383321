"""Tests for cross-validation of large random forests, using synthetic text."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql.functions import col
from tonemill.learning import models
from tonemill.learning.evaluation import tune_and_report
from tonemill.learning.forests import CrossValidationForests


def compute_mllib_f1(training_set, estimator, num_buckets: int, fold: int) -> float:
    classifier = training_set.fit(estimator, num_buckets, without_fold=fold)
    predictions_df = training_set.where(col("fold") == fold).scored_by(classifier)
    return MulticlassClassificationEvaluator(metricName="f1").evaluate(predictions_df)


def confusions(training_set, forests: CrossValidationForests) -> np.ndarray:
    matrices = forests.confusions(
        training_set.for_estimator(forests.buckets), models.LABEL_INDEX_COL, [0, 1]
    )
    return np.array([matrices[0], matrices[1]])


def test_report_on_large_input_fits_only_selected_forest_with_mllib(
    spark, tmp_path, monkeypatch
):
    fitted_depths = []
    original_fit = RandomForestClassifier._fit

    def spy_fit(forest, df):
        fitted_depths.append(forest.getMaxDepth())
        return original_fit(forest, df)

    monkeypatch.setattr(RandomForestClassifier, "_fit", spy_fit)
    monkeypatch.setattr("tonemill.learning.forests.SMALL_FOREST_ROWS", 50)
    lines = ["text,airline_sentiment", *["awful,negative", "lovely,positive"] * 50]
    (tmp_path / "labels.csv").write_text("\n".join(lines))
    report_df = tune_and_report(spark, f"{tmp_path}/labels.csv", f"{tmp_path}/report")
    assert fitted_depths == [report_df.where("model = 'random_forest'").first().setting]
