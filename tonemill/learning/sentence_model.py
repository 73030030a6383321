"""A five-class sentiment model trained on human-rated sentences."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, transform, xxhash64

from tonemill.functions.reuse import let
from tonemill.functions.text import words
from tonemill.operators.features import build_term_hasher
from tonemill.operators.scorers import PythonScorer, is_negated

NUM_BUCKETS = 1 << 15


@dataclass(frozen=True)
class SentenceModel:
    """A logistic regression over hashed words that treats negated words as separate features."""

    model: LogisticRegressionModel

    @classmethod
    def fit(
        cls, train_df: DataFrame, num_buckets: int = NUM_BUCKETS, iterations: int = 20
    ) -> SentenceModel:
        """Train a model to predict the ``rating`` (0 to 4) of each ``sentence``.

        Most words carry no sentiment, so half of the penalty is L1 to zero their coefficients.
        """
        if train_df.isEmpty():
            raise ValueError("there are no rated sentences to train on")
        estimator = LogisticRegression(
            labelCol="rating",
            family="multinomial",
            maxIter=iterations,
            regParam=0.01,
            elasticNetParam=0.5,
        )
        return cls(estimator.fit(_with_features(train_df, num_buckets)))

    @classmethod
    def load(cls, path: str) -> SentenceModel:
        """Load a saved model."""
        return cls(LogisticRegressionModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to a path that does not exist yet."""
        self.model.save(path)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``predicted_class`` of each ``sentence``, which must not be null."""
        predictions_df = self.model.transform(
            _with_features(df, self.model.numFeatures)
        )
        return predictions_df.select(
            *df.columns, col("prediction").cast("int").alias("predicted_class")
        )

    def classify(self, texts_df: DataFrame) -> DataFrame:
        """Classify the sentences of each text, implementing the sentence scorer interface.

        MLlib needs one row per sentence, and regrouping those would require a shuffle. Instead, the
        JVM computes each sentence's hash buckets within the row and NumPy sums their coefficients.
        """
        num_buckets = self.model.numFeatures
        # The broadcast size depends only on the number of classes and buckets.
        weights_bc = texts_df.sparkSession.sparkContext.broadcast(
            (
                self.model.coefficientMatrix.toArray(),
                self.model.interceptVector.toArray(),
            )
        )

        def predict_classes(sentences: pa.Array) -> np.ndarray:
            sentence_indices = sentences.value_parent_indices().to_numpy()
            bucket_ids = sentences.flatten().to_numpy()
            margins = [
                intercept
                + np.bincount(
                    sentence_indices, coefficients[bucket_ids], len(sentences)
                )
                for coefficients, intercept in zip(*weights_bc.value)
            ]
            return np.argmax(margins, axis=0)

        def hash_to_buckets(sentence: Column) -> Column:
            # HashingTF matches the SQL hash function for integers, but not for strings.
            return transform(
                _term_ids(sentence), lambda term: pmod(F.hash(term), num_buckets)
            )

        return PythonScorer(lambda: predict_classes, prepare=hash_to_buckets).classify(
            texts_df
        )


def _term_ids(sentence: Column) -> Column:
    def hash_words(word_list: Column) -> Column:
        return transform(
            word_list, lambda word, index: xxhash64(word, is_negated(word_list, index))
        )

    return let(words(sentence), hash_words)


def _with_features(df: DataFrame, num_buckets: int) -> DataFrame:
    return build_term_hasher(num_buckets).transform(
        df.withColumn("terms", _term_ids(col("sentence")))
    )
