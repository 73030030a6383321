"""DuckDB reference queries for the metrics jobs."""

_IS_SCORED = "coalesce(NOT isnan(label) AND NOT isnan(prediction), false)"
_SCORED = f"(SELECT * FROM scored_rows WHERE {_IS_SCORED})"


def _label_metrics(keys: str) -> str:
    return f"""
        SELECT
            {keys}, label, label_rows, coalesce(predictions, 0) AS predicted_rows, correct_rows,
            coalesce(correct_rows / predictions, 0) AS label_precision,
            correct_rows / label_rows AS label_recall,
            CASE WHEN correct_rows = 0 THEN 0 ELSE
                2 * label_precision * label_recall / (label_precision + label_recall) END AS label_f
        FROM (
            SELECT
                {keys}, label, count(*) AS label_rows,
                count(*) FILTER (prediction = label) AS correct_rows
            FROM {_SCORED} GROUP BY ALL)
        LEFT JOIN (
            SELECT {keys}, prediction AS label, count(*) AS predictions
            FROM {_SCORED} GROUP BY {keys}, prediction)
        USING ({keys}, label)
    """


def _summary_metrics(keys: str) -> str:
    return f"""
        SELECT
            {keys}, sum(label_rows)::BIGINT AS row_count,
            sum(correct_rows) / row_count AS accuracy,
            sum(label_rows * label_precision) / row_count AS weighted_precision,
            sum(label_rows * label_recall) / row_count AS weighted_recall,
            sum(label_rows * label_f) / row_count AS weighted_f
        FROM ({_label_metrics(keys)})
        GROUP BY {keys}
    """


CONFUSION_COUNTS = f"""
    SELECT
        run_id, model, label, prediction, count(*) AS row_count,
        count(*) / sum(count(*)) OVER (PARTITION BY run_id, model, label) AS label_share
    FROM {_SCORED}
    GROUP BY run_id, model, label, prediction
"""

PER_LABEL_METRICS = _label_metrics("run_id, model")

WEIGHTED_METRICS = _summary_metrics("run_id, model")

BEST_MODEL_PER_RUN = f"""
    SELECT
        run_id, count(*)::INT AS model_count,
        first(model ORDER BY accuracy DESC, model <> 'logistic_regression', model) AS best_model,
        max(accuracy) AS best_accuracy,
        list(accuracy ORDER BY accuracy DESC)[2] AS runner_up_accuracy
    FROM ({WEIGHTED_METRICS})
    GROUP BY run_id
"""

METRICS_REPORT_TEXT = f"""
    WITH figures AS (
        SELECT
            run_id, model, accuracy,
            [accuracy, weighted_precision, weighted_recall, weighted_f] AS four,
            ['    Accuracy - ', '    Precision - ', '    Recall - ', '    Score - '] AS captions
        FROM ({WEIGHTED_METRICS}))
    SELECT
        run_id,
        unnest(range(1, 16))::INT AS line_no,
        unnest(
            [' Random Forest:'] || forest.captions || ['', ' Logistic Regression::']
            || regression.captions || ['', '', '', 'The best accuracy is of  ']) AS caption,
        unnest(
            [NULL] || forest.four || [NULL, NULL] || regression.four
            || [NULL, NULL, NULL, greatest(forest.accuracy, regression.accuracy)]) AS figure
    FROM figures AS forest JOIN figures AS regression USING (run_id)
    WHERE forest.model = 'random_forest' AND regression.model = 'logistic_regression'
"""

PAIRED_MODEL_COMPARISON = f"""
    WITH outcomes AS (
        SELECT DISTINCT run_id, example_id, model, prediction = label AS is_right FROM {_SCORED})
    SELECT
        run_id,
        count(*) FILTER (forest.is_right AND regression.is_right) AS both_right,
        count(*) FILTER (forest.is_right AND NOT regression.is_right) AS forest_only,
        count(*) FILTER (NOT forest.is_right AND regression.is_right) AS logistic_only,
        count(*) FILTER (NOT forest.is_right AND NOT regression.is_right) AS both_wrong,
        pow(forest_only - logistic_only, 2) / nullif(forest_only + logistic_only, 0) AS mcnemar,
        coalesce(mcnemar > 3.841, false) AS differs
    FROM outcomes AS forest JOIN outcomes AS regression USING (run_id, example_id)
    WHERE forest.model = 'random_forest' AND regression.model = 'logistic_regression'
    GROUP BY run_id
"""

CONFIDENCE_CALIBRATION = f"""
    SELECT
        run_id, model, least(floor(confidence * 10), 9)::INT AS bin_no, count(*) AS row_count,
        avg(confidence) AS mean_confidence, avg((prediction = label)::INT) AS accuracy
    FROM {_SCORED}
    WHERE confidence BETWEEN 0 AND 1
    GROUP BY ALL
"""

STREAM_RUNNING_METRICS = f"""
    SELECT
        model, coalesce(row_count, 0) AS row_count, skipped_rows, accuracy, weighted_precision,
        weighted_recall, weighted_f
    FROM (
        SELECT model, count(*) FILTER (NOT {_IS_SCORED}) AS skipped_rows
        FROM scored_rows GROUP BY model)
    LEFT JOIN ({_summary_metrics("model")}) USING (model)
"""

TRUSTED_PREDICTION_CUTOFF = f"""
    WITH ranked AS (
        SELECT
            *, prediction = label AS is_right,
            count(*) OVER surest_first AS accepted,
            sum(is_right::INT) OVER surest_first AS accepted_right,
            count(*) OVER (PARTITION BY run_id, model ORDER BY confidence)
                - (count(*) OVER (PARTITION BY run_id, model, confidence) - 1) / 2 AS midrank
        FROM {_SCORED}
        WHERE confidence BETWEEN 0 AND 1
        WINDOW surest_first AS (PARTITION BY run_id, model ORDER BY confidence DESC))
    SELECT
        run_id, model, count(*) AS row_count, min(confidence) FILTER (qualifies) AS cutoff,
        coalesce(max(accepted) FILTER (qualifies), 0) AS accepted_rows,
        arg_max(accepted_right / accepted, accepted) FILTER (qualifies) AS accepted_accuracy,
        (avg(midrank) FILTER (is_right) - (count(*) FILTER (is_right) + 1) / 2)
            / nullif(count(*) FILTER (NOT is_right), 0) AS roc_area
    FROM (SELECT *, 10 * accepted_right >= 9 * accepted AS qualifies FROM ranked)
    GROUP BY run_id, model
"""
