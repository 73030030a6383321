"""Tests for model training jobs, evaluated by held-out accuracy on the sample tables."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import replace
from statistics import fmean

import pytest

from tests import by_hand
from tests.support import records, run_sql, read_table_records, to_sorted_tuples
from tonemill.operators.labels import LABEL_COLUMN, LABELS
from tonemill.plans import inputs_sql, serving

SIZES = (10, 100, 1000)


@pytest.fixture(scope="module")
def usable(medium_tables):
    return records(run_sql(inputs_sql.LABELLED_TWEETS, medium_tables))


@pytest.fixture(scope="module")
def majority_share(usable):
    return by_hand.majority_share([row[LABEL_COLUMN] for row in usable])


def accuracy_gain_over_baseline(
    rows: list[dict], label_col: str, prediction_col: str
) -> float:
    """Return held-out accuracy minus the majority-class baseline accuracy."""
    pairs = [(row[label_col], row[prediction_col]) for row in rows if row["held_out"]]
    assert len(pairs) / len(rows) == pytest.approx(0.2, abs=0.04)
    return by_hand.accuracy(pairs) - by_hand.majority_share(
        [label for label, _ in pairs]
    )


def assert_great_is_more_positive_than_delayed(
    predictions: list[tuple[str, str]],
) -> None:
    def positive_rate(token: str) -> float:
        labels = [label for text, label in predictions if token in text.lower().split()]
        return fmean(label.lower() == "positive" for label in labels)

    assert positive_rate("great") > positive_rate("delayed")
    assert len(set(predictions)) == len(dict(predictions))


def assert_model_metrics(
    rows: list[dict], expected_models: list[str], min_accuracy: float
) -> None:
    assert [row["model"] for row in rows] == expected_models
    assert len({(row["usable_rows"], row["test_rows"]) for row in rows}) == 1
    assert [row for row in rows if row["is_best"]] == [
        max(rows, key=lambda row: row["accuracy"])
    ]
    for row in rows:
        assert row["weighted_recall"] == row["accuracy"] > min_accuracy


def test_serves_more_accurate_of_incumbent_and_candidate(spark, medium_tables):
    rows = records(serving.retrain_and_promote(spark, medium_tables))
    expected_rows = [
        (file["file_id"], fields[7], fields[1])
        for file in read_table_records(medium_tables, "airline_csv_files")
        for fields in by_hand.parse_csv_records(file["csv_text"])[1:]
        if len(fields) == 9 and fields[7] and fields[1] in LABELS
    ]
    assert sorted(
        (row["file_id"], row["text"], row[LABEL_COLUMN]) for row in rows
    ) == sorted(expected_rows)
    prediction_cols = ("incumbent_label", "candidate_label")
    gains = {
        column: accuracy_gain_over_baseline(rows, LABEL_COLUMN, column)
        for column in prediction_cols
    }
    assert min(gains.values()) > 0.08
    assert all(row["served_label"] == row[max(gains, key=gains.get)] for row in rows)


def test_saved_model_batch_scores_all_english_tweets(spark, medium_tables):
    english_tweets_sql = f"SELECT tweet_id, text FROM ({inputs_sql.ENGLISH_TWEETS}) WHERE text IS NOT NULL"
    tweets = to_sorted_tuples(run_sql(english_tweets_sql, medium_tables))
    rows = to_sorted_tuples(serving.saved_model_batch_scoring(spark, medium_tables))
    assert [row[0] for row in rows] == [tweet_id for tweet_id, _ in tweets]
    assert all(1 / 3 <= confidence <= 1 for *_, confidence in rows)
    text_by_id = dict(tweets)
    assert_great_is_more_positive_than_delayed(
        [(text_by_id[tweet_id], label) for tweet_id, label, _ in rows]
    )


def test_classifier_labels_every_tracked_tweet(spark, medium_tables):
    messages = to_sorted_tuples(
        serving.stream_classifier_to_topic(spark, medium_tables)
    )
    tracked_texts = to_sorted_tuples(
        run_sql(f"SELECT text FROM ({inputs_sql.TRACKED_TWEETS})", medium_tables)
    )
    assert [(key,) for key, _ in messages] == tracked_texts
    assert {value for _, value in messages} == {"NEGATIVE", "NEUTRAL", "POSITIVE"}
    assert_great_is_more_positive_than_delayed(messages)


def test_classifier_predictions_correlate_with_lexicon_sentiment(spark, medium_tables):
    rows = records(serving.classifier_vs_scorer(spark, medium_tables))
    assert all(
        row["row_count"] == sum(row[f"as_{label}"] for label in LABELS) for row in rows
    )
    positive_rates = {
        row["sentiment"]: row["as_positive"] / row["row_count"] for row in rows
    }
    assert positive_rates["POSITIVE"] > positive_rates["NEGATIVE"]


def test_sentence_model_learns_ratings(spark, medium_tables):
    rows = records(serving.train_sentence_model(spark, medium_tables))
    assert {row["predicted_class"] for row in rows} == set(range(5))
    assert accuracy_gain_over_baseline(rows, "rating", "predicted_class") > 0.15


def test_stream_is_scored_with_trained_model(spark, medium_tables):
    tracked_tweets = records(run_sql(inputs_sql.TRACKED_TWEETS, medium_tables))
    text_by_id = {tweet["tweet_id"]: tweet["text"] for tweet in tracked_tweets}
    rows = records(serving.stream_learned_sentiment(spark, medium_tables))
    assert len(rows) == len(tracked_tweets)

    classes_by_word = defaultdict(list)
    for row in rows:
        sentences = by_hand.sentences(text_by_id[row["tweet_id"]])
        assert row["sentence_sizes"] == list(map(by_hand.utf16_length, sentences))
        assert row["score"] == by_hand.score(
            row["sentence_classes"], row["sentence_sizes"]
        )
        assert row["sentiment"] == by_hand.sentiment(row["score"])
        for sentence, sentence_class in zip(sentences, row["sentence_classes"]):
            for word in set(by_hand.words(sentence)):
                classes_by_word[word].append(sentence_class)
    assert fmean(classes_by_word["great"]) >= fmean(classes_by_word["worst"]) + 1


def test_model_trained_on_published_labels_beats_baseline(spark, medium_tables):
    rows = records(serving.imitate_topic_labels(spark, medium_tables))
    assert len(
        {(row["topic"], row["partition_no"], row["offset_no"]) for row in rows}
    ) == len(rows)
    assert accuracy_gain_over_baseline(rows, "msg_value", "predicted") > 0.1
