"""Evaluation metrics for the held-out predictions logged by past training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonemill.learning.models import LOGISTIC_REGRESSION, RANDOM_FOREST
from tonemill.operators import metrics
from tonemill.operators.bootstrap import metric_intervals
from tonemill.operators.groups import share_of_small_group
from tonemill.sinks.reports import build_report_lines, write_reports
from tonemill.sources.tables import read_table, stream_table
from tonemill.streaming.metrics import RunningMetrics
from tonemill.workspace import checkpoint_dataframe, make_unique_path

RUN = ["run_id"]
RUN_AND_MODEL = ["run_id", "model"]


def confusion_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each model's confusion matrix counts and each cell's share of its true class."""
    label_share = share_of_small_group("row_count", *RUN_AND_MODEL, "label")
    return _build_confusion_table(spark, tables).withColumn("label_share", label_share)


def per_label_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute per-class precision, recall and F1 for each model."""
    return metrics.compute_label_metrics(
        _build_confusion_table(spark, tables), RUN_AND_MODEL
    )


def weighted_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute accuracy and weighted precision, recall and F1 per run and model."""
    return metrics.compute_summary_metrics(
        _build_confusion_table(spark, tables), RUN_AND_MODEL
    )


def best_model_per_run(spark: SparkSession, tables: str) -> DataFrame:
    """Select each run's most accurate model; ties go to logistic regression as the cheapest."""
    return metrics.select_best_models(
        weighted_metrics(spark, tables), RUN, LOGISTIC_REGRESSION.name
    )


def metrics_report_text(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Write a text report per run and return the report lines.

    Only runs with both a random forest and a logistic regression model are included.
    """
    lines = checkpoint_dataframe(
        build_report_lines(weighted_metrics(spark, tables), per=RUN)
    )
    write_reports(lines, folder or make_unique_path(spark, "reports"), per=RUN)
    return lines


def paired_model_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each run's random forest and logistic regression using McNemar's paired test."""
    comparison = metrics.run_mcnemar_test(
        _scored(spark, tables), RUN, RANDOM_FOREST.name, LOGISTIC_REGRESSION.name
    )
    return comparison.withColumnsRenamed(
        {"first_only": "forest_only", "second_only": "logistic_only"}
    )


def bootstrap_metric_intervals(spark: SparkSession, tables: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each model's accuracy and weighted F1."""
    return metric_intervals(_build_confusion_table(spark, tables), RUN_AND_MODEL)


def confidence_calibration(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each model's mean confidence with its accuracy in ten calibration bins."""
    return metrics.compute_calibration(_scored(spark, tables), RUN_AND_MODEL)


def trusted_prediction_cutoff(spark: SparkSession, tables: str) -> DataFrame:
    """Find each model's confidence threshold for 90% accuracy, used to skip manual review."""
    return metrics.find_confidence_thresholds(_scored(spark, tables), RUN_AND_MODEL)


def stream_running_metrics(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update each model's metrics across all runs from a stream of scored rows."""
    job = RunningMetrics(spark, folder or make_unique_path(spark, "running-metrics"))
    return job.catch_up(stream_table(spark, tables, "scored_rows"))


def _scored(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "scored_rows").where(metrics.is_scored())


def _build_confusion_table(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.compute_confusion_counts(_scored(spark, tables), RUN_AND_MODEL)
