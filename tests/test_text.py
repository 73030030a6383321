"""Tests for sentence splitting, tokenization, keyword matching and timestamp functions."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import col, size

from tests import by_hand
from tests.awkward import EDGE_CASE_TEXTS
from tests.support import at, evaluate
from tonemill.functions import text, times

TEXT_FRAGMENTS = [
    *" \t\n\v\f\r..!?aZ1_#\x85\xa0\u0130\u2028\u212a\U0001f389",
    "Hap",
    "py",
    "happy",
]
SAMPLE_TEXTS = EDGE_CASE_TEXTS[1:] + by_hand.generate_random_texts(
    [*TEXT_FRAGMENTS, "HAPPY"], 3000, 12
)


def test_sentences_are_split_at_terminators_and_trimmed(spark):
    samples = [None, *SAMPLE_TEXTS]
    assert evaluate(spark, text.sentences, samples) == list(
        map(by_hand.sentences, samples)
    )


def test_words_are_lowercase_ascii_letter_sequences(spark):
    assert evaluate(spark, text.words, SAMPLE_TEXTS) == list(
        map(by_hand.words, SAMPLE_TEXTS)
    )


def test_utf16_length_counts_code_units(spark):
    assert evaluate(spark, text.utf16_length, SAMPLE_TEXTS) == list(
        map(by_hand.utf16_length, SAMPLE_TEXTS)
    )


def test_sentence_splitting_is_linear_on_long_whitespace_and_punctuation_runs(spark):
    samples = ["a" + " " * 2_000_000, "." * 2_000_000, "a\U0001f389" * 500_000]
    assert evaluate(spark, lambda value: size(text.sentences(value)), samples) == [
        1,
        0,
        1,
    ]


@pytest.mark.parametrize(
    "phrases", [["happy"], ["#Lost  BAG", None, "a z"], ["ok", "2025"]]
)
def test_phrase_matches_when_text_contains_all_its_words(spark, phrases):
    expected = [
        any(by_hand.has_phrase(sample, phrase) for phrase in phrases)
        for sample in SAMPLE_TEXTS
    ]
    actual = evaluate(
        spark,
        lambda value: text.matches_any_phrase(value, phrases),
        [None, *SAMPLE_TEXTS],
    )
    assert actual == [False, *expected]


@pytest.mark.parametrize("phrases", [[], [None, "", "2025"]])
def test_all_texts_match_when_no_phrase_is_valid(spark, phrases):
    assert all(
        evaluate(
            spark,
            lambda value: text.matches_any_phrase(value, phrases),
            ["anything", None],
        )
    )


def test_matches_any_phrase_rejects_a_single_string(spark):
    with pytest.raises(TypeError):
        text.matches_any_phrase(col("text"), "happy")


def test_parses_only_valid_timestamps_in_the_source_format(spark):
    raw_timestamps = [
        "2025-03-01 17:05:09 -0800",
        "2025-02-29 10:00:00 +0000",
        "2025-03-01 25:00:00 +0000",
        "2025-03-01 17:05:09 +9900",
        "2025-03-01 17:05:09 -0800\n",
        "2025-3-1 17:05:09 -0800",
        "2025-03-01 17:05:09",
        None,
    ]
    assert (
        evaluate(spark, times.parse_offset_time, raw_timestamps)
        == [at(2, 1, 5, 9)] + [None] * 7
    )


def test_day_week_and_hour_truncation_uses_utc(spark):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 1, tzinfo=timezone.utc)
    timestamps = [at(2, 23, 59, 59, 999_999), at(3), before_epoch]

    def evaluate_on_timestamps(function):
        return evaluate(spark, function, timestamps, "timestamp")

    assert evaluate_on_timestamps(times.utc_day) == [
        date(2025, 3, 2),
        date(2025, 3, 3),
        date(1969, 12, 31),
    ]
    assert evaluate_on_timestamps(times.utc_week) == [
        date(2025, 2, 24),
        date(2025, 3, 3),
        date(1969, 12, 29),
    ]
    assert evaluate_on_timestamps(
        lambda ts: times.period_start(ts, times.SECONDS_PER_HOUR)
    ) == [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]
