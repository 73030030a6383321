"""Column expressions that derive a text's sentiment score and label from its sentence classes.

Sentence classes range from 0 (very negative) to 4 (very positive).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    coalesce,
    col,
    count_if,
    get,
    greatest,
    least,
    lit,
    size,
    try_divide,
    when,
    zip_with,
)

NEGATIVE = "NEGATIVE"
NEUTRAL = "NEUTRAL"
POSITIVE = "POSITIVE"
NOT_UNDERSTOOD = "NOT_UNDERSTOOD"
SENTIMENTS = (NEGATIVE, NEUTRAL, POSITIVE, NOT_UNDERSTOOD)

MIN_CLASS = 0
NEUTRAL_CLASS = 2
MAX_CLASS = 4

# Sentinel class and score for a text with no sentences.
NO_SENTENCES = -1

# Inclusive lower bounds of the NEUTRAL and POSITIVE score ranges.
LOW_THRESHOLD = 1.5
HIGH_THRESHOLD = 3.0


def array_sum(values: Column) -> Column:
    """Sum an array of integers, returning 0 for an empty array."""
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)


def class_from_weight(weight_sum: Column) -> Column:
    """Add the summed word weights to the neutral class and clamp to the valid class range."""
    unclamped = weight_sum + NEUTRAL_CLASS
    return greatest(lit(MIN_CLASS), least(lit(MAX_CLASS), unclamped)).cast("int")


def main_class(classes: Column, lengths: Column) -> Column:
    """Return the class of the longest sentence, choosing the first on a tie."""
    longest_index = array_position(lengths, array_max(lengths)) - 1
    return coalesce(get(classes, longest_index.cast("int")), lit(NO_SENTENCES))


def mean_class(classes: Column) -> Column:
    """Return the unweighted mean of the sentence classes."""
    return _safe_ratio(array_sum(classes), size(classes))


def weighted_mean_class(classes: Column, lengths: Column) -> Column:
    """Return the text's score: the mean class weighted by sentence length."""
    weighted = zip_with(
        classes, lengths, lambda sentence_class, length: sentence_class * length
    )
    return _safe_ratio(array_sum(weighted), array_sum(lengths))


def band(
    score: Column, low_cut: float = LOW_THRESHOLD, high_cut: float = HIGH_THRESHOLD
) -> Column:
    """Map a score to its sentiment label.

    A score of 0 (every sentence is very negative) maps to NOT_UNDERSTOOD, like a text with no
    sentences; topic consumers rely on this. Out-of-range scores also map to NOT_UNDERSTOOD.
    """
    return (
        when(score <= 0, NOT_UNDERSTOOD)
        .when(score < low_cut, NEGATIVE)
        .when(score < high_cut, NEUTRAL)
        .when(score < MAX_CLASS + 0.5, POSITIVE)
        .otherwise(NOT_UNDERSTOOD)
    )


def count_sentiment(label: str) -> Column:
    """Return an aggregate expression counting the rows whose ``sentiment`` equals ``label``."""
    return count_if(col("sentiment") == label)


def score_or_null() -> Column:
    """Return ``score``, or null for texts with no sentences so that aggregates skip them."""
    return when(col("score") != NO_SENTENCES, col("score"))


def _safe_ratio(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(float(NO_SENTENCES)))
