"""Adapters that wrap a custom sentence classifier as a sentence scorer."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    get,
    lit,
    raise_error,
    transform,
    when,
    zip_with,
)

from tonemill.functions.reuse import prevent_pushdown
from tonemill.functions.sentiment import (
    MAX_CLASS,
    MIN_CLASS,
    array_sum,
    class_from_weight,
)
from tonemill.operators.lexicon import Lexicon, with_word_lists

NEGATIONS = ("not", "never")
NEGATION_WINDOW = 2

_CLASSES = tuple(range(MIN_CLASS, MAX_CLASS + 1))
_INVALID_CLASS_MESSAGE = (
    f"a scorer must give each sentence one class from {MIN_CLASS} to {MAX_CLASS}"
)

BatchModel = Callable[[pa.Array], Sequence[int]]


@dataclass(frozen=True)
class ExpressionScorer:
    """Scores in the JVM, using a function that maps a sentence column to a class column."""

    sentence_class: Callable[[Column], Column]

    def classify(self, df: DataFrame) -> DataFrame:
        """Add ``sentence_classes``. An invalid class fails the job."""

        def validate_class(value: Column) -> Column:
            valid_class = when(value.isin(*_CLASSES), value.cast("int"))
            return valid_class.otherwise(raise_error(_INVALID_CLASS_MESSAGE))

        predictions = transform(
            "sentences", lambda sentence: self.sentence_class(sentence)
        )
        return df.withColumn("sentence_classes", transform(predictions, validate_class))


@dataclass(frozen=True)
class PythonScorer:
    """Scores with a Python model that is loaded once per task and called on Arrow batches.

    ``load`` returns the model, a function that maps an array of sentences to one class each.
    If set, ``prepare`` first converts each sentence to the model's input format in the JVM.
    """

    load: Callable[[], BatchModel]
    prepare: Callable[[Column], Column] | None = None

    @classmethod
    def per_sentence(cls, classify_sentence: Callable[[str], int]) -> PythonScorer:
        """Create a scorer from a function that classifies a single sentence."""
        return cls(
            lambda: lambda batch: [
                classify_sentence(text) for text in batch.to_pylist()
            ]
        )

    def classify(self, df: DataFrame) -> DataFrame:
        """Add ``sentence_classes``. An invalid class fails the job."""
        load_model = self.load

        @arrow_udf("array<int>")
        def predict_classes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = load_model()
            for batch in batches:
                flat_inputs = batch.flatten()
                classes = np.asarray(model(flat_inputs) if len(flat_inputs) else [])
                if (
                    classes.shape != (len(flat_inputs),)
                    or not np.isin(classes, _CLASSES).all()
                ):
                    raise ValueError(_INVALID_CLASS_MESSAGE)
                offsets = batch.offsets.to_numpy()
                yield pa.ListArray.from_arrays(
                    offsets - offsets[0], classes.astype(np.int32)
                )

        inputs = (
            transform("sentences", self.prepare) if self.prepare else col("sentences")
        )
        # Spark cannot plan a Python UDF whose argument contains nested lambdas.
        prepared_df = df.withColumn("_inputs", prevent_pushdown(inputs))
        return prepared_df.withColumn(
            "sentence_classes", predict_classes("_inputs")
        ).drop("_inputs")


def is_negated(word_list: Column, index: Column) -> Column:
    """Return whether a negation is within ``NEGATION_WINDOW`` words before zero-based ``index``."""
    negated = lit(False)
    for distance in range(1, NEGATION_WINDOW + 1):
        preceding_word = get(word_list, index - distance)
        negated |= (index >= distance) & preceding_word.isin(*NEGATIONS)
    return negated


@dataclass(frozen=True)
class NegationAwareScorer:
    """Scores with a lexicon, flipping the polarity of words shortly after 'not' or 'never'."""

    lexicon: Lexicon

    def classify(self, df: DataFrame) -> DataFrame:
        """Add ``sentence_classes``."""

        def classify_sentence(word_list: Column, weights: Column) -> Column:
            def apply_negation(weight: Column, index: Column) -> Column:
                zero_if_null = when(weight.isNull(), 0)
                return zero_if_null.when(
                    is_negated(word_list, index), -weight
                ).otherwise(weight)

            return class_from_weight(array_sum(transform(weights, apply_negation)))

        classes = zip_with("word_lists", "word_weights", classify_sentence)
        weighted_df = self.lexicon.weigh(with_word_lists(df))
        return weighted_df.withColumn("sentence_classes", classes).drop(
            "word_lists", "word_weights"
        )
