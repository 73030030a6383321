"""Tests for sentiment scoring and labelling with each type of sentence scorer."""

from __future__ import annotations

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, length, lit, nullif

from tests import by_hand
from tests.awkward import EDGE_CASE_TEXTS, LEXICON_WEIGHTS
from tests.support import evaluate, create_df, in_order, to_sorted_tuples
from tonemill.functions import sentiment
from tonemill.operators import joins
from tonemill.operators.lexicon import (
    InlineLexicon,
    JoinedLexicon,
    load_lexicon,
    compute_word_polarities,
)
from tonemill.operators.scorers import (
    ExpressionScorer,
    NegationAwareScorer,
    PythonScorer,
)
from tonemill.operators.scoring import score_texts, with_sentences
from tonemill.sources.tables import SCHEMAS

SAMPLE_TEXTS = EDGE_CASE_TEXTS * 2 + by_hand.generate_random_texts(
    [*LEXICON_WEIGHTS, "GREAT", " ", " ", " ", ". ", "\n"], 200, 25
)


def scored_by(spark, scorer, texts=SAMPLE_TEXTS):
    scored_df = score_texts(create_df(spark, "text string", *texts), scorer)
    return to_sorted_tuples(
        scored_df.select("text", "sentence_classes", "score", "sentiment")
    )


def reference_scores(classify_sentence):
    rows = []
    for text in SAMPLE_TEXTS:
        sentences = by_hand.sentences(text)
        classes = list(map(classify_sentence, sentences))
        score = by_hand.score(classes, list(map(by_hand.utf16_length, sentences)))
        rows.append((text, classes, score, by_hand.sentiment(score)))
    return in_order(rows)


def test_scores_map_to_sentiment_bands(spark):
    scores_by_label = {
        "NOT_UNDERSTOOD": [-1.0, 0.0, 4.5, 5.0, math.nan, None],
        "NEGATIVE": [0.0001, 1.4999],
        "NEUTRAL": [1.5, 2.9999],
        "POSITIVE": [3.0, 4.0],
    }
    for label, scores in scores_by_label.items():
        assert set(evaluate(spark, sentiment.band, scores, "double")) == {label}


@pytest.mark.parametrize(
    ("classes", "sizes", "expected"),
    [
        ([1, 3], [10, 10], (1, 2.0, 2.0)),
        ([0, 4], [10, 30], (4, 2.0, 3.0)),
        ([0, 0], [5, 9], (0, 0.0, 0.0)),
        ([], [], (-1, -1.0, -1.0)),
    ],
)
def test_main_mean_and_weighted_class(spark, classes, sizes, expected):
    df = create_df(spark, "classes array<int>, sizes array<int>", (classes, sizes))
    result = df.select(
        sentiment.main_class(df.classes, df.sizes),
        sentiment.mean_class(df.classes),
        sentiment.weighted_mean_class(df.classes, df.sizes),
    )
    assert tuple(result.first()) == expected


@pytest.mark.parametrize(
    ("limit", "broadcast_bytes", "kind"),
    [(100, 0, InlineLexicon), (3, 10_000, JoinedLexicon), (3, 0, JoinedLexicon)],
    ids=["inline", "broadcast", "salted"],
)
def test_lexicon_scores_match_across_lookup_strategies(
    spark, monkeypatch, limit, broadcast_bytes, kind
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    lexicon = load_lexicon(
        create_df(spark, SCHEMAS["lexicon"], *LEXICON_WEIGHTS.items()), limit
    )
    assert isinstance(lexicon, kind)
    expected = reference_scores(
        lambda sentence: by_hand.sentence_class(sentence, LEXICON_WEIGHTS)
    )
    assert scored_by(spark, lexicon) == expected

    sentences_df = with_sentences(
        create_df(spark, "text string", "Fine, bad bad :) good. Oh")
    )
    tallies_df = lexicon.tally(sentences_df).select(
        "tallies.lexicon_hits", "tallies.weight_sum"
    )
    assert to_sorted_tuples(tallies_df) == [([3, 0], [-2, 0])]


@pytest.mark.parametrize("weights", [{}, {"it's": 2, "') OR ('": 2}])
def test_lexicon_without_matchable_tokens_scores_neutral(spark, weights):
    assert scored_by(spark, InlineLexicon(weights), ["it's"]) == [
        ("it's", [2], 2.0, "NEUTRAL")
    ]


@pytest.mark.parametrize(
    "scorer",
    [
        ExpressionScorer(lambda sentence: length(sentence) % 5),
        PythonScorer.per_sentence(lambda sentence: len(sentence) % 5),
    ],
    ids=["expression", "python"],
)
def test_custom_scorer_uses_standard_splitting_weighting_and_labelling(
    spark, configure, scorer
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    assert scored_by(spark, scorer) == reference_scores(
        lambda sentence: len(sentence) % 5
    )


@pytest.mark.parametrize(
    "scorer",
    [
        ExpressionScorer(lambda sentence: length(sentence)),
        ExpressionScorer(lambda sentence: nullif(length(sentence), lit(8))),
        PythonScorer.per_sentence(lambda sentence: 2.5),
        PythonScorer(lambda: lambda batch: []),
    ],
    ids=["too high", "null", "fraction", "too few"],
)
def test_invalid_scorer_output_fails_job(spark, scorer):
    with pytest.raises(PySparkException, match="one class from 0 to 4"):
        score_texts(create_df(spark, "text string", "too long"), scorer).collect()


def test_python_model_is_loaded_once_per_task(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    load_count = spark.sparkContext.accumulator(0)

    def load_model():
        load_count.add(1)
        return lambda batch: [2] * len(batch)

    texts_df = spark.range(100, numPartitions=2).select(
        col("id").cast("string").alias("text")
    )
    score_texts(texts_df, PythonScorer(load_model)).collect()
    assert load_count.value == 2


@pytest.mark.parametrize("limit", [100, 3], ids=["inline", "joined"])
def test_negation_flips_polarity_of_next_two_words_in_sentence_once(spark, limit):
    expected_classes = {
        "not great": [0],
        "NEVER very great": [0],
        "not at all great": [4],
        "not never great": [0],
        "not. great": [2, 4],
        "great not": [4],
    }
    lexicon = load_lexicon(
        create_df(spark, SCHEMAS["lexicon"], *LEXICON_WEIGHTS.items()), limit
    )
    scored_rows = scored_by(spark, NegationAwareScorer(lexicon), list(expected_classes))
    assert {text: classes for text, classes, *_ in scored_rows} == expected_classes


def test_derived_weights_round_half_away_from_zero(spark):
    rows = [
        ("Up up", 2),
        ("up", 3),
        ("down", 1),
        ("down", 2),
        ("down", 9),
        ("rare", 4),
        (None, 0),
    ]
    rated_df = create_df(spark, "sentence string, rating int", *rows)
    polarities_df = compute_word_polarities(rated_df, min_sentences=2)
    assert to_sorted_tuples(polarities_df) == [("down", 2, 1.5, -1), ("up", 2, 2.5, 1)]
