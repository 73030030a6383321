"""Model registry that stores classifier versions and tracks which one is in production."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, max_by

from tonemill.learning.classifier import TextClassifier
from tonemill.operators.small_tables import from_records
from tonemill.sinks.tables import BatchTable

_DECISION_SCHEMA = """
    decision_no bigint, incumbent string, incumbent_accuracy double, candidate string,
    candidate_accuracy double, test_rows bigint, promoted boolean
"""


class ModelRegistry:
    """A directory of saved classifiers with a table of promotion ``decisions``.

    A version reaches production only through a decision, which is committed after the version has
    been fully saved. An interrupted run therefore leaves the previous version in production.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.decisions = BatchTable(spark, f"{folder}/decisions", _DECISION_SCHEMA)

    def version_in_service(self) -> str | None:
        """Return the most recently promoted version, if any."""
        promotions_df = self.decisions.read().where("promoted")
        return promotions_df.agg(max_by("candidate", "decision_no")).first()[0]

    def load(self, version: str) -> TextClassifier:
        """Load a saved version, including its feature settings and label names."""
        return TextClassifier.load(self._path(version))

    def propose(
        self, candidate: TextClassifier, test_df: DataFrame, label_col: str
    ) -> bool:
        """Save a new version and promote it if its test accuracy exceeds the incumbent's.

        The first version is always promoted.
        """
        version = uuid.uuid4().hex
        incumbent = self.version_in_service()
        candidate.save(self._path(version))
        candidate_accuracy = _compute_accuracy(candidate, test_df, label_col)
        incumbent_accuracy = (
            _compute_accuracy(self.load(incumbent), test_df, label_col)
            if incumbent
            else None
        )
        decision = {
            "decision_no": self.decisions.read().count(),
            "incumbent": incumbent,
            "incumbent_accuracy": incumbent_accuracy,
            "candidate": version,
            "candidate_accuracy": candidate_accuracy,
            "test_rows": test_df.count(),
            "promoted": incumbent is None
            or (
                candidate_accuracy is not None
                and candidate_accuracy > incumbent_accuracy
            ),
        }
        self.decisions.write(from_records(self.spark, [decision], _DECISION_SCHEMA))
        return decision["promoted"]

    def _path(self, version: str) -> str:
        return f"{self.folder}/versions/{version}"


def _compute_accuracy(
    classifier: TextClassifier, test_df: DataFrame, label_col: str
) -> float | None:
    is_correct = col("predicted") == col(label_col)
    return classifier.predict(test_df).agg(avg(is_correct.cast("int"))).first()[0]
