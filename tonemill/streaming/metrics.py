"""Classifier evaluation metrics over a stream of predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tonemill.operators.metrics import (
    METRICS,
    compute_confusion_counts,
    is_scored,
    compute_summary_metrics,
)
from tonemill.sinks.tables import KeyedTable
from tonemill.streaming.job import StreamJob


class RunningMetrics(StreamJob):
    """Maintains a confusion matrix per model and publishes cumulative metrics.

    Rows missing a label or prediction are counted as skipped, with both columns set to null.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.cells = KeyedTable(
            spark,
            f"{folder}/confusion",
            "model string, label double, prediction double, row_count bigint",
            key=["model", "label", "prediction"],
        )
        metrics_schema = ", ".join(f"{metric} double" for metric in METRICS)
        self.table = KeyedTable(
            spark,
            f"{folder}/metrics",
            f"model string, row_count bigint, skipped_rows bigint, {metrics_schema}",
            key=["model"],
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        masked_columns = {
            name: when(is_scored(), col(name)) for name in ("label", "prediction")
        }
        return compute_confusion_counts(source.withColumns(masked_columns), ["model"])

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.cells.write(batch, batch_id)
        confusion_counts = self.cells.read()
        unscored_count = when(is_scored(), 0).otherwise(col("row_count"))
        skipped_counts = confusion_counts.groupBy("model").agg(
            F.sum(unscored_count).alias("skipped_rows")
        )
        metrics = compute_summary_metrics(
            confusion_counts.where(is_scored()), ["model"]
        )
        self.table.write(
            skipped_counts.join(metrics, "model", "left").fillna({"row_count": 0}),
            batch_id,
        )
