"""Format model metrics and write them as text reports."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    inline,
    lit,
    struct,
    when,
)

from tonemill import files
from tonemill.operators.groups import concat_ordered

# Downstream consumers match this text exactly: each model's heading and the number of blank lines
# after its section, the metric captions, and the closing line.
SECTIONS = {
    "random_forest": (" Random Forest:", 1),
    "logistic_regression": (" Logistic Regression::", 2),
    "boosted_trees": (" Gradient Boosted Tree:", 1),
    "decision_tree": (" Decision Tree:", 1),
}
METRIC_CAPTIONS = {
    "accuracy": "    Accuracy - ",
    "weighted_precision": "    Precision - ",
    "weighted_recall": "    Recall - ",
    "weighted_f": "    Score - ",
}
BEST_CAPTION = "The best accuracy is of  "

MAIN_MODELS = ("random_forest", "logistic_regression")


def build_report_lines(
    metrics: DataFrame, models: Sequence[str] = MAIN_MODELS, per: Sequence[str] = ()
) -> DataFrame:
    """Build the report lines for each ``per`` group that has metrics for all ``models``.

    ``metrics`` has one row per ``model``. The result has ``line_no``, ``caption`` and ``figure``.
    """
    lines = [
        struct(
            lit(line_no).alias("line_no"),
            lit(caption).alias("caption"),
            lit(value).cast("double").alias("figure"),
        )
        for line_no, (caption, value) in enumerate(
            _iter_report_entries(models), start=1
        )
    ]
    return (
        metrics.where(col("model").isin(*models))
        .groupBy(*per)
        .agg(count("*").alias("models"), array(*lines).alias("lines"))
        .where(col("models") == len(models))
        .select(*per, inline("lines"))
    )


def write_reports(lines: DataFrame, path: str, per: Sequence[str] = ()) -> None:
    """Write one text file per report, with metrics at full precision. Fail if ``path`` exists."""
    require_no_report(lines.sparkSession, path)
    text = concat_ws("", "caption", col("figure").cast("string"))
    reports = lines.groupBy(*per).agg(
        concat_ordered(text, "line_no", "\n").alias("value")
    )
    reports.write.mode("errorifexists").partitionBy(*per).text(path)


def require_no_report(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` already exists. Long-running jobs call this up front to fail fast."""
    if files.exists(spark, path):
        raise FileExistsError(f"refusing to overwrite the report at {path}")


def _iter_report_entries(models: Sequence[str]) -> Iterator[tuple[str, Column | None]]:
    for model in sorted(models, key=list(SECTIONS).index):
        heading, num_blank_lines = SECTIONS[model]
        yield heading, None
        for metric, caption in METRIC_CAPTIONS.items():
            yield caption, F.max(when(col("model") == model, col(metric)))
        yield from [("", None)] * num_blank_lines
    yield "", None
    yield BEST_CAPTION, F.max("accuracy")
