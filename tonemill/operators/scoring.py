"""Text scoring: split into sentences, classify each, aggregate the classes and assign a label."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, posexplode, size, transform

from tonemill.functions.sentiment import (
    band,
    main_class,
    mean_class,
    weighted_mean_class,
)
from tonemill.functions.text import sentences, utf16_length


class SentenceScorer(Protocol):
    """Interface for pluggable scorers that assign each sentence a class from 0 to 4."""

    def classify(self, df: DataFrame) -> DataFrame:
        """Add the array ``sentence_classes``, aligned with the array ``sentences``."""


def with_sentences(df: DataFrame) -> DataFrame:
    """Split ``text`` into a ``sentences`` array column."""
    return df.withColumn("sentences", sentences(col("text")))


def explode_sentences(df: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per ``sentence``, with a one-based ``sentence_no``."""
    exploded = posexplode(sentences(col("text"))).alias("sentence_no", "sentence")
    return df.select("*", exploded).withColumn("sentence_no", col("sentence_no") + 1)


def score_texts(df: DataFrame, scorer: SentenceScorer) -> DataFrame:
    """Score the ``text`` column of a batch or streaming DataFrame.

    Adds ``sentence_sizes``, ``sentence_classes``, ``sentence_count``, ``main_class``,
    ``mean_class``, ``score`` and ``sentiment``. Spark prunes any that are unused.
    """
    classes = col("sentence_classes")
    sizes = col("sentence_sizes")
    return (
        scorer.classify(with_sentences(df))
        .withColumn("sentence_sizes", transform("sentences", utf16_length))
        .withColumns(
            {
                "sentence_count": size(sizes),
                "main_class": main_class(classes, sizes),
                "mean_class": mean_class(classes),
                "score": weighted_mean_class(classes, sizes),
            }
        )
        .withColumn("sentiment", band(col("score")))
        .drop("sentences")
    )


def classify_with_scorers(
    df: DataFrame, scorers: Mapping[str, SentenceScorer]
) -> DataFrame:
    """Classify each ``sentence``, returning one row per ``scorer`` with its ``sentence_class``."""
    classified_df = df.withColumn("sentences", array("sentence"))
    for name, scorer in scorers.items():
        classified_df = scorer.classify(classified_df).withColumn(
            name, col("sentence_classes")[0]
        )
    return classified_df.unpivot(df.columns, list(scorers), "scorer", "sentence_class")
