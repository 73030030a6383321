"""Text classifier training, inference and persistence."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, lit, xxhash64

from tonemill.learning.models import LABEL_INDEX_COL
from tonemill.operators.features import (
    DEFAULT_BUCKETS,
    features_column,
    build_term_hasher,
    with_features,
)
from tonemill.operators.labels import sort_labels_by_frequency, encode_label
from tonemill.operators.metrics import (
    METRICS,
    compute_confusion_counts,
    compute_summary_metrics,
)
from tonemill.operators.small_tables import collect_at_most
from tonemill.workspace import cached, checkpoint_dataframe

MAX_LABELS = 100
ROWS_PER_TASK = 100_000

_MAX_SINGLE_TASK_ROWS = 4_096
_SAMPLE_KEY_COL = "_draw"


@dataclass(frozen=True)
class TextClassifier:
    """A fitted four-stage pipeline: term extraction, feature hashing, model and label decoding."""

    pipeline: PipelineModel

    @classmethod
    def load(cls, path: str) -> TextClassifier:
        """Load a saved classifier."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model with its stop words, feature size and label names to a new path."""
        self.pipeline.save(path)

    @property
    def buckets(self) -> int:
        """The number of hash buckets, i.e. the feature vector size."""
        return self.pipeline.stages[1].getNumFeatures()

    @property
    def model(self) -> Transformer:
        """The pipeline's fitted MLlib classification model."""
        return self.pipeline.stages[2]

    @property
    def labels(self) -> list[str]:
        """The labels seen in training, ordered by label index."""
        return self.pipeline.stages[3].getLabels()

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``predicted`` label to a batch or streaming DataFrame. ``text`` cannot be null."""
        return self.pipeline.transform(df)

    def probability_of(self, label: str) -> Column:
        """Return a label's probability in ``predict`` output, or 0 if it was unseen in training."""
        if label not in self.labels:
            return lit(0.0)
        return vector_to_array(col("probability"))[self.labels.index(label)]

    def confidence(self) -> Column:
        """Return the predicted label's probability in ``predict`` output."""
        return array_max(vector_to_array(col("probability")))


@dataclass
class TrainingData:
    """Rows with a ``label`` and hashed term counts, plus the term ``extractor`` used for them."""

    rows: DataFrame
    extractor: Transformer
    sizes: Sequence[int]

    def where(self, condition: Column) -> TrainingData:
        """Filter the examples by a condition."""
        return replace(self, rows=self.rows.where(condition))

    def at_most(self, max_rows: int | None) -> TrainingData:
        """Return a deterministic hash-based sample of up to ``max_rows`` rows, or all if None."""
        if max_rows is None or self.count <= max_rows:
            return self
        # Pre-filter to the lowest hashes (about twice the sample size) to avoid sorting every row.
        fraction = min(1.0, (2 * max_rows + 100) / self.count)
        candidates_df = self.rows.select(_SAMPLE_KEY_COL).where(
            col(_SAMPLE_KEY_COL) / 2.0**64 + 0.5 <= fraction
        )
        hash_cutoff = (
            candidates_df.orderBy(_SAMPLE_KEY_COL)
            .limit(max_rows + 1)
            .agg(F.max(_SAMPLE_KEY_COL))
            .first()[0]
        )
        sample_df = _repartition_deterministically(
            self.rows.where(col(_SAMPLE_KEY_COL) < hash_cutoff), max_rows
        )
        return replace(self, rows=checkpoint_dataframe(sample_df))

    @cached_property
    def training(self) -> TrainingData:
        """The training split: examples where ``held_out`` is false."""
        return self.where(~col("held_out"))

    @cached_property
    def test(self) -> TrainingData:
        """The test split: examples where ``held_out`` is true."""
        return self.where(col("held_out"))

    @cached_property
    def label_counts(self) -> dict[str, int]:
        """The number of examples per label."""
        return dict(
            collect_at_most(self.rows.groupBy("label").count(), MAX_LABELS, "labels")
        )

    @property
    def count(self) -> int:
        """The number of examples."""
        return sum(self.label_counts.values())

    def for_estimator(self, buckets: int) -> DataFrame:
        """Return rows with ``features`` of the given size and a frequency-ordered label index."""
        labels = sort_labels_by_frequency(self.label_counts)
        # Declare the number of classes in the metadata so that each fit skips a pass to infer it.
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(2, len(labels))}
        }
        label_index = encode_label(col("label"), labels).alias(
            LABEL_INDEX_COL, metadata=label_metadata
        )
        return self._at_size(buckets).select("*", label_index)

    def fit(
        self,
        estimator: Estimator,
        buckets: int = DEFAULT_BUCKETS,
        without_fold: int | None = None,
    ) -> TextClassifier:
        """Fit a classifier on the examples. Excluding a fold does not change the label indexes."""
        if not self.count:
            raise ValueError("there are no rows to train on")
        train_df = self.for_estimator(buckets)
        if without_fold is not None:
            train_df = train_df.where(col("fold") != without_fold)
        label_decoder = IndexToString(
            inputCol="prediction",
            outputCol="predicted",
            labels=sort_labels_by_frequency(self.label_counts),
        )
        stages = [
            self.extractor,
            build_term_hasher(buckets),
            estimator.fit(train_df),
            label_decoder,
        ]
        return TextClassifier(PipelineModel(stages))

    def scored_by(self, classifier: TextClassifier) -> DataFrame:
        """Return each example's ``label`` and ``prediction`` as the classifier's label indexes."""
        predictions_df = classifier.model.transform(self._at_size(classifier.buckets))
        label_index = encode_label(col("label"), classifier.labels)
        return predictions_df.select(label_index.alias("label"), "prediction")

    def evaluate(self, classifier: TextClassifier) -> dict[str, float | None]:
        """Compute the classifier's four metrics. Each is None if there are no examples."""
        metrics_df = compute_summary_metrics(
            compute_confusion_counts(self.scored_by(classifier))
        )
        return metrics_df.select(*METRICS).first().asDict()

    def _at_size(self, buckets: int) -> DataFrame:
        return self.rows.withColumnRenamed(features_column(buckets), "features")


@contextmanager
def prepared_examples(
    rows: DataFrame,
    label: str,
    extractor: Transformer,
    *carried: str,
    sizes: Sequence[int] = (DEFAULT_BUCKETS,),
) -> Iterator[TrainingData]:
    """Featurize each ``text`` once per feature size and cache the result for reuse across fits.

    Rows are partitioned by a hash of all their columns, so including an ID column prevents skew
    from heavily duplicated texts.
    """
    keyed_df = rows.select(
        "text", label, *carried, xxhash64("*").alias(_SAMPLE_KEY_COL)
    )
    terms_df = extractor.transform(
        _repartition_deterministically(keyed_df, rows.count())
    )
    columns = [
        *map(features_column, sizes),
        col(label).alias("label"),
        *carried,
        _SAMPLE_KEY_COL,
    ]
    with cached(with_features(terms_df, sizes).select(*columns)) as features_df:
        yield TrainingData(features_df, extractor, sizes)


def train(
    rows: DataFrame,
    label: str,
    extractor: Transformer,
    estimator: Estimator,
    buckets: int = DEFAULT_BUCKETS,
    max_training_rows: int | None = None,
) -> TextClassifier:
    """Train a classifier on the ``text`` and label columns, using all rows or a bounded sample."""
    with prepared_examples(rows, label, extractor, sizes=[buckets]) as examples:
        return examples.at_most(max_training_rows).fit(estimator, buckets)


def _repartition_deterministically(rows: DataFrame, row_count: int) -> DataFrame:
    """Repartition and sort rows so that partitioning and row order depend only on the data.

    Tree models sample by partition and row position, so this makes them independent of the file
    layout and cluster, and a lost partition is recomputed identically. The partition count is kept
    low because each partition sends statistics for the whole model on every pass.
    """
    num_partitions = math.ceil(
        max(1, math.sqrt(row_count / _MAX_SINGLE_TASK_ROWS), row_count / ROWS_PER_TASK)
    )
    return rows.repartition(num_partitions, _SAMPLE_KEY_COL).sortWithinPartitions(
        _SAMPLE_KEY_COL
    )
