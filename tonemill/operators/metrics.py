"""Classification metrics for DataFrames with ``label`` and ``prediction`` columns.

Rows are aggregated once into a confusion matrix, and the metrics are derived from its counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    floor,
    isnan,
    lead,
    least,
    lit,
    min_by,
    row_number,
    stack,
    try_divide,
    when,
)

from tonemill.operators.groups import with_running_totals

METRICS = ("accuracy", "weighted_precision", "weighted_recall", "weighted_f")

# The 95th percentile of the chi-squared distribution with one degree of freedom.
MCNEMAR_THRESHOLD = 3.841

CONFIDENCE_BINS = 10


def is_scored() -> Column:
    """Return whether the numeric label and prediction are both non-null and not NaN."""
    label = col("label")
    prediction = col("prediction")
    return (
        label.isNotNull() & prediction.isNotNull() & ~isnan(label) & ~isnan(prediction)
    )


def is_correct() -> Column:
    """Return whether the prediction equals the label."""
    return col("prediction") == col("label")


def compute_confusion_counts(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``row_count`` of each observed (label, prediction) pair."""
    return scored_df.groupBy(*group_cols, "label", "prediction").agg(
        F.count("*").alias("row_count")
    )


def compute_label_metrics(
    confusion_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute per-label precision, recall and F1 from confusion matrix counts.

    A label that is never predicted has precision 0. Values seen only as predictions are omitted.
    """
    count = col("row_count")
    zero = lit(0).cast("bigint")
    # Emit each cell for both its row total and its column total to avoid joining the two.
    contributions = stack(
        lit(2),
        *(col("label"), count, zero, when(is_correct(), count).otherwise(zero)),
        *(col("prediction"), zero, count, zero),
    )
    total_cols = ("label_rows", "predicted_rows", "correct_rows")
    support, predicted, correct = map(col, total_cols)
    return (
        confusion_df.select(*group_cols, contributions.alias("label", *total_cols))
        .groupBy(*group_cols, "label")
        .agg(*(F.sum(name).alias(name) for name in total_cols))
        .where(support > 0)
        .withColumns(
            {
                "label_precision": coalesce(try_divide(correct, predicted), lit(0.0)),
                "label_recall": correct / support,
                "label_f": 2 * correct / (support + predicted),
            }
        )
    )


def compute_summary_metrics(
    confusion_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count``, accuracy, and support-weighted precision, recall and F1."""
    total_rows = F.sum("label_rows")
    accuracy = F.sum("correct_rows") / total_rows
    return (
        compute_label_metrics(confusion_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            total_rows.alias("row_count"),
            accuracy.alias("accuracy"),
            (F.sum(expr("label_rows * label_precision")) / total_rows).alias(
                "weighted_precision"
            ),
            # Support times recall is the true positive count, so weighted recall equals accuracy.
            accuracy.alias("weighted_recall"),
            (F.sum(expr("label_rows * label_f")) / total_rows).alias("weighted_f"),
        )
    )


def select_best_models(
    metrics_df: DataFrame, group_cols: Sequence[str], preferred_model: str
) -> DataFrame:
    """Return the most accurate ``model`` in each group, along with the runner-up's accuracy.

    Ties are broken in favour of ``preferred_model``, then by model name.
    """
    rank_window = Window.partitionBy(*group_cols).orderBy(
        desc("accuracy"), col("model") != preferred_model, "model"
    )
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = metrics_df.select(
        *group_cols,
        F.count("*").over(group_window).cast("int").alias("model_count"),
        col("model").alias("best_model"),
        col("accuracy").alias("best_accuracy"),
        lead("accuracy").over(rank_window).alias("runner_up_accuracy"),
        row_number().over(rank_window).alias("place"),
    )
    return ranked_df.where(col("place") == 1).drop("place")


def run_mcnemar_test(
    scored_df: DataFrame, group_cols: Sequence[str], first_model: str, second_model: str
) -> DataFrame:
    """Run McNemar's test on the ``example_id`` values scored by both models.

    Only discordant pairs contribute to the statistic. Duplicate rows are counted once.
    """
    model = col("model")
    pairs_df = (
        scored_df.where(model.isin(first_model, second_model))
        .groupBy(*group_cols, "example_id")
        .agg(
            bool_or(when(model == first_model, is_correct())).alias("first_right"),
            bool_or(when(model == second_model, is_correct())).alias("second_right"),
        )
        .dropna(subset=["first_right", "second_right"])
    )
    first_correct = col("first_right")
    second_correct = col("second_right")
    first_only = col("first_only")
    second_only = col("second_only")
    statistic = try_divide(F.pow(first_only - second_only, 2), first_only + second_only)
    return (
        pairs_df.groupBy(*group_cols)
        .agg(
            count_if(first_correct & second_correct).alias("both_right"),
            count_if(first_correct & ~second_correct).alias("first_only"),
            count_if(~first_correct & second_correct).alias("second_only"),
            count_if(~first_correct & ~second_correct).alias("both_wrong"),
        )
        .withColumn("mcnemar", statistic)
        .withColumn("differs", coalesce(col("mcnemar") > MCNEMAR_THRESHOLD, lit(False)))
    )


def compute_calibration(
    scored_df: DataFrame, group_cols: Sequence[str], num_bins: int = CONFIDENCE_BINS
) -> DataFrame:
    """Compute mean ``confidence`` and observed accuracy in equal-width bins from 0 to 1."""
    bin_no = least(floor(col("confidence") * num_bins), lit(num_bins - 1)).cast("int")
    return (
        scored_df.where(col("confidence").between(0, 1))
        .groupBy(*group_cols, bin_no.alias("bin_no"))
        .agg(
            F.count("*").alias("row_count"),
            avg("confidence").alias("mean_confidence"),
            avg(is_correct().cast("double")).alias("accuracy"),
        )
    )


def find_confidence_thresholds(
    scored_df: DataFrame, group_cols: Sequence[str], min_accuracy_pct: int = 90
) -> DataFrame:
    """Find the lowest ``confidence`` threshold whose accepted rows reach ``min_accuracy_pct``.

    ``roc_area`` (ROC AUC) is the probability that a correct prediction has higher confidence than
    an incorrect one, with ties counting half. It uses running totals to avoid a self-join.
    """
    counts_df = (
        scored_df.where(col("confidence").between(0, 1))
        .groupBy(*group_cols, "confidence")
        .agg(F.count("*").alias("rows"), count_if(is_correct()).alias("right"))
    )
    total_cols = {"accepted": "rows", "accepted_right": "right"}
    accepted, accepted_correct = map(col, total_cols)
    correct = col("right").cast("double")
    incorrect = col("rows") - col("right")
    meets_target = 100 * accepted_correct >= min_accuracy_pct * accepted
    candidate_threshold = when(meets_target, col("confidence"))
    concordant_pairs = F.sum(incorrect * (accepted_correct - correct / 2))
    return (
        with_running_totals(counts_df, group_cols, desc("confidence"), total_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("rows").alias("row_count"),
            F.min(candidate_threshold).alias("cutoff"),
            F.max(when(meets_target, accepted).otherwise(0)).alias("accepted_rows"),
            min_by(accepted_correct / accepted, candidate_threshold).alias(
                "accepted_accuracy"
            ),
            try_divide(concordant_pairs, F.sum(correct) * F.sum(incorrect)).alias(
                "roc_area"
            ),
        )
    )
