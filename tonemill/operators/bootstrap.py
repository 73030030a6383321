"""Bootstrap confidence intervals for classification metrics."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

_INTERVAL_SCHEMA = """
    metric string, row_count bigint, estimate double, lower_end double, upper_end double
"""


def metric_intervals(
    confusion_counts: DataFrame,
    group_cols: Sequence[str],
    confidence_level: float = 0.95,
    resamples: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Compute percentile bootstrap intervals for each group's accuracy and weighted F1.

    Sampling n rows with replacement is equivalent to one multinomial draw over the confusion matrix
    cells. Resampling therefore never reads the original rows, and a task only needs one group's
    cells in memory, regardless of the row count.
    """
    quantiles = [(1 - confidence_level) / 2, (1 + confidence_level) / 2]

    def bootstrap_group(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["label", "prediction"])
        counts = group["row_count"].to_numpy()
        total = counts.sum()
        draws = np.random.default_rng(seed).multinomial(
            total, counts / total, size=resamples
        )
        # Put the observed counts first so that the same computation yields the point estimate.
        matrices = np.vstack([counts, draws]).astype(float)

        labels = group["label"].unique()
        has_label = group["label"].to_numpy()[:, None] == labels
        has_prediction = group["prediction"].to_numpy()[:, None] == labels
        support = matrices @ has_label
        predicted = matrices @ has_prediction
        true_positives = matrices @ (has_label & has_prediction)
        f1_per_label = 2 * true_positives / np.maximum(support + predicted, 1)

        metrics = {
            "accuracy": true_positives.sum(axis=1) / total,
            "weighted_f": (support * f1_per_label).sum(axis=1) / total,
        }
        return pd.DataFrame(
            (*key, metric, total, values[0], *np.quantile(values[1:], quantiles))
            for metric, values in metrics.items()
        )

    schema = StructType(
        [
            *confusion_counts.select(*group_cols).schema,
            *StructType.fromDDL(_INTERVAL_SCHEMA),
        ]
    )
    return confusion_counts.groupBy(*group_cols).applyInPandas(bootstrap_group, schema)
