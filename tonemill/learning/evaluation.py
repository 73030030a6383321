"""Model comparison and evaluation on held-out groups."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tonemill.learning.classifier import TrainingData, TextClassifier, prepared_examples
from tonemill.learning.models import (
    ALL_MODEL_SPECS,
    LOGISTIC_REGRESSION,
    RANDOM_FOREST,
    ModelSpec,
)
from tonemill.learning.tuning import NO_LIMITS, Limits, concurrently, grid_search
from tonemill.operators.features import FEATURE_SIZES, build_term_extractor
from tonemill.operators.labels import LABEL_COLUMN, usable_rows
from tonemill.operators.metrics import METRICS
from tonemill.operators.small_tables import collect_at_most, from_records
from tonemill.operators.splits import DEFAULT_SPLIT, Split
from tonemill.sinks.reports import build_report_lines, require_no_report, write_reports
from tonemill.sources.labelled_csv import read_lines, with_line_numbers

# Each group requires one fit. Exceeding this limit suggests the wrong grouping column was used.
MAX_GROUPS = 10_000

_ROW_COUNTS_SCHEMA = "model string, usable_rows bigint, test_rows bigint"
_SCORES_SCHEMA = (
    ", ".join(f"{metric} double" for metric in METRICS) + ", is_best boolean"
)


def tune_and_report(
    spark: SparkSession,
    csv_path: str,
    report_path: str,
    stop_words: Sequence[str] | None = None,
    split: Split = DEFAULT_SPLIT,
    limits: Limits = NO_LIMITS,
) -> DataFrame:
    """Tune logistic regression and a random forest on labelled CSVs and write a metrics report.

    All files must share the same header, with ``text`` and ``airline_sentiment`` in any position.
    Returns each model's best ``buckets`` and ``setting`` and its metrics on the test set.
    """
    require_no_report(spark, report_path)
    lines_df = with_line_numbers(
        usable_rows(read_lines(spark, csv_path, schema=None)), "text", LABEL_COLUMN
    )
    split_df = split.apply(lines_df, ["file", "line_no"])

    def tune(
        train_data: TrainingData, spec: ModelSpec, limits: Limits
    ) -> tuple[TextClassifier, dict]:
        search_result = grid_search(train_data, spec, limits)
        (param_value,) = search_result.chosen.settings.values()
        return search_result.classifier, {
            "buckets": search_result.chosen.buckets,
            "setting": float(param_value),
        }

    model_specs = (LOGISTIC_REGRESSION, RANDOM_FOREST)
    schema = f"{_ROW_COUNTS_SCHEMA}, buckets int, setting double, {_SCORES_SCHEMA}"
    with prepared_examples(
        split_df,
        LABEL_COLUMN,
        build_term_extractor(stop_words),
        "held_out",
        "fold",
        sizes=FEATURE_SIZES,
    ) as examples:
        return _evaluate_and_report(
            examples, model_specs, tune, limits, schema, report_path
        )


def compare_default_models(
    examples: TrainingData,
    report_path: str,
    model_specs: Sequence[ModelSpec] = ALL_MODEL_SPECS,
    limits: Limits = NO_LIMITS,
) -> DataFrame:
    """Train and evaluate each model with default hyperparameters and write a metrics report."""
    require_no_report(examples.rows.sparkSession, report_path)

    def fit(
        train_data: TrainingData, spec: ModelSpec, _: Limits
    ) -> tuple[TextClassifier, dict]:
        return train_data.fit(spec.build()), {}

    return _evaluate_and_report(
        examples,
        model_specs,
        fit,
        limits,
        f"{_ROW_COUNTS_SCHEMA}, {_SCORES_SCHEMA}",
        report_path,
    )


def evaluate_by_group(
    examples: TrainingData,
    group_col: str,
    estimator_factory: Callable[[], Estimator],
    train_filter: Callable[[Column, Column], Column],
) -> DataFrame:
    """Evaluate each group after training on rows matching ``train_filter(row_group, test_group)``.

    ``majority_share`` is the baseline accuracy of always predicting the group's majority class.
    The metrics are null for a group with no training rows.
    """
    spark = examples.rows.sparkSession
    group_rows = collect_at_most(
        examples.rows.select(group_col).distinct(), MAX_GROUPS, "groups"
    )
    group_values = sorted(row[group_col] for row in group_rows)

    def evaluate_group(group_value) -> dict:
        train_data = examples.where(train_filter(col(group_col), lit(group_value)))
        test_data = examples.where(col(group_col) == group_value)
        return {
            group_col: group_value,
            "train_rows": train_data.count,
            "test_rows": test_data.count,
            "majority_share": max(test_data.label_counts.values()) / test_data.count,
            **(
                test_data.evaluate(train_data.fit(estimator_factory()))
                if train_data.count
                else {}
            ),
        }

    schema = f"""
        {group_col} {examples.rows.schema[group_col].dataType.simpleString()}, train_rows bigint,
        test_rows bigint, majority_share double, accuracy double, weighted_f double
    """
    results = concurrently(
        spark, evaluate_group, group_values, NO_LIMITS.fits_at_once(examples)
    )
    return from_records(spark, results, schema)


def _evaluate_and_report(
    examples: TrainingData,
    model_specs: Sequence[ModelSpec],
    train_fn: Callable[[TrainingData, ModelSpec, Limits], tuple[TextClassifier, dict]],
    limits: Limits,
    schema: str,
    report_path: str,
) -> DataFrame:
    """Train and evaluate each model and write the report.

    The most accurate model is marked ``is_best``, with ties broken by order in ``model_specs``.
    """
    spark = examples.rows.sparkSession
    test_count = examples.test.count
    if not test_count:
        raise ValueError("there are no held-out rows to test on")
    row_counts = {
        "usable_rows": examples.training.count + test_count,
        "test_rows": test_count,
    }
    train_data = examples.training.at_most(limits.max_training_rows)
    parallelism = limits.fits_at_once(train_data)
    per_model_limits = replace(
        limits, concurrent_fits=max(1, parallelism // len(model_specs))
    )

    def train_and_evaluate(spec: ModelSpec) -> dict:
        classifier, best_params = train_fn(train_data, spec, per_model_limits)
        return best_params | examples.test.evaluate(classifier)

    results = concurrently(spark, train_and_evaluate, model_specs, parallelism)
    best_result = max(results, key=lambda result: result["accuracy"])
    records = [
        {"model": spec.name, **row_counts, **result, "is_best": result is best_result}
        for spec, result in zip(model_specs, results)
    ]
    metrics_df = from_records(spark, records, schema)
    write_reports(
        build_report_lines(metrics_df, [spec.name for spec in model_specs]), report_path
    )
    return metrics_df
