"""Tests for model training, tuning and persistence on small synthetic datasets."""

from __future__ import annotations

from itertools import cycle

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql.functions import desc, lit

from tests import by_hand
from tests.support import append_table_file, create_df, to_sorted_tuples
from tonemill.learning import classifier, models
from tonemill.learning.classifier import TextClassifier, prepared_examples, train
from tonemill.learning.evaluation import evaluate_by_group, tune_and_report
from tonemill.learning.registry import ModelRegistry
from tonemill.learning.sentence_model import SentenceModel
from tonemill.operators.features import build_term_extractor, build_term_hasher
from tonemill.operators.scoring import score_texts
from tonemill.operators.threads import find_roots
from tonemill.plans.serving import stream_classifier_to_topic, stream_learned_sentiment

LABELLED_SCHEMA = "row_id int, text string, mood string"
LABEL_BY_KEYWORD = {"awful": "negative", "gate": "neutral", "lovely": "positive"}
FILLER_TEXTS = by_hand.generate_random_texts(
    [" the", " flight", " crew", " ", " today"], 150, 4
)


@pytest.fixture
def rows(spark):
    samples = [
        (word + filler, LABEL_BY_KEYWORD[word])
        for word, filler in zip(cycle(LABEL_BY_KEYWORD), FILLER_TEXTS)
    ]
    samples += [
        ("", "negative"),
        ("   ", "negative"),
        ("the", "negative"),
        ("gate", "negative"),
    ]
    indexed_samples = [(row_id, *sample) for row_id, sample in enumerate(samples)]
    return create_df(spark, LABELLED_SCHEMA, *indexed_samples).coalesce(2)


@pytest.mark.parametrize("kind", models.ALL_MODEL_SPECS, ids=lambda spec: spec.name)
def test_each_model_learns_three_labels_and_matches_after_reload(
    spark, tmp_path, rows, kind
):
    trained_model = train(
        rows, "mood", build_term_extractor(), kind.build(), buckets=100
    )
    trained_model.save(f"{tmp_path}/model")
    loaded_model = TextClassifier.load(f"{tmp_path}/model")
    assert loaded_model.labels == ["negative", "neutral", "positive"]

    texts_df = create_df(
        spark, "text string", *map(str.upper, LABEL_BY_KEYWORD), "", " ", "unheard of"
    )
    predictions = to_sorted_tuples(
        loaded_model.predict(texts_df).select("text", "predicted")
    )
    assert predictions == to_sorted_tuples(
        trained_model.predict(texts_df).select("text", "predicted")
    )
    assert {(word.upper(), label) for word, label in LABEL_BY_KEYWORD.items()} <= set(
        predictions
    )
    assert {label for _, label in predictions} == set(LABEL_BY_KEYWORD.values())


def describe_trees(forest) -> str:
    return forest.toDebugString.partition("\n")[2]


def test_random_forest_is_independent_of_file_layout_and_row_order(
    spark, tmp_path, rows
):
    rows.coalesce(1).write.parquet(f"{tmp_path}/one")
    rows.repartition(9).sortWithinPartitions(desc("row_id")).write.parquet(
        f"{tmp_path}/many"
    )
    first, second = (
        train(
            spark.read.parquet(str(path)),
            "mood",
            build_term_extractor(),
            models.random_forest(),
            100,
        )
        for path in tmp_path.iterdir()
    )
    assert describe_trees(first.model) == describe_trees(second.model)


def test_random_forest_matches_unpruned_mllib_forest_on_large_input(spark):
    noisy_df = spark.range(70_000).selectExpr(
        "concat_ws(' ', transform(sequence(1, 12), n -> hash(id, n))) AS text",
        "if(hash(id) % 2 = 0, 'negative', 'positive') AS mood",
    )
    mllib_estimator = RandomForestClassifier(
        labelCol=models.LABEL_INDEX_COL, numTrees=2, maxDepth=12, seed=1
    )
    with prepared_examples(
        noisy_df, "mood", build_term_extractor(), sizes=[10]
    ) as examples:
        forest = examples.fit(
            models.random_forest(max_depth=12, trees=2, seed=1), 10
        ).model
        assert describe_trees(forest) == describe_trees(
            mllib_estimator.fit(examples.for_estimator(10))
        )


@pytest.mark.parametrize("count", [2_400_000, 18_000_000, 1_000_000_000])
def test_rows_per_training_partition_are_bounded(spark, count):
    repartitioned_df = classifier._repartition_deterministically(
        spark.range(10).toDF(classifier._SAMPLE_KEY_COL), count
    )
    assert count / repartitioned_df.rdd.getNumPartitions() <= 100_000


def test_training_row_limit_samples_deterministically(rows):
    samples = []
    for df in (rows, rows.repartition(5)):
        with prepared_examples(
            df, "mood", build_term_extractor(), "row_id"
        ) as examples:
            assert (
                examples.at_most(None) is examples.at_most(examples.count) is examples
            )
            samples.append(to_sorted_tuples(examples.at_most(20).rows.select("row_id")))
    assert samples[0] == samples[1] and len(samples[0]) == 20


def test_registry_promotes_only_fully_saved_and_more_accurate_models(
    spark, tmp_path, rows, monkeypatch
):
    def train_on_subset(condition: str) -> TextClassifier:
        return train(
            rows.where(condition),
            "mood",
            build_term_extractor(),
            models.logistic_regression(),
        )

    def raise_connection_error(*_):
        raise ConnectionError("died while saving")

    registry = ModelRegistry(spark, str(tmp_path))
    baseline_model = train_on_subset("mood != 'neutral'")
    better_model = train_on_subset("true")
    assert registry.propose(baseline_model, rows, "mood")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(TextClassifier, "save", raise_connection_error)
        registry.propose(better_model, rows, "mood")
    assert registry.load(registry.version_in_service()).labels == baseline_model.labels

    assert [
        registry.propose(model, rows, "mood") for model in (better_model, better_model)
    ] == [True, False]
    _, promotion, tie = registry.decisions.read().orderBy("decision_no").collect()
    assert (
        promotion.incumbent_accuracy
        < promotion.candidate_accuracy
        == tie.candidate_accuracy
    )
    assert registry.version_in_service() == promotion.candidate == tie.incumbent


def test_label_absent_from_training_has_zero_probability(spark, rows):
    binary_df = rows.where("mood != 'neutral'")
    model = train(
        binary_df, "mood", build_term_extractor(), models.logistic_regression()
    )
    probability_cols = [
        model.probability_of(label).alias(label) for label in LABEL_BY_KEYWORD.values()
    ]
    for negative, neutral, positive in to_sorted_tuples(
        model.predict(rows).select(*probability_cols)
    ):
        assert (neutral, negative + positive) == (0, pytest.approx(1))


def test_binary_model_works_after_find_roots_in_same_session(spark, rows):
    find_roots(create_df(spark, "node bigint, parent bigint", (1, None)))
    binary_df = rows.where("mood != 'neutral'")
    model = train(
        binary_df, "mood", build_term_extractor(), models.logistic_regression()
    )
    assert set(to_sorted_tuples(model.predict(rows).select("predicted"))) == {
        ("negative",),
        ("positive",),
    }


def test_training_rejects_empty_input(spark):
    with pytest.raises(ValueError, match="no rows to train on"):
        train(
            create_df(spark, LABELLED_SCHEMA),
            "mood",
            build_term_extractor(),
            models.logistic_regression(),
        )


def test_group_without_training_rows_has_null_metrics(rows):
    single_airline_df = rows.withColumn("airline", lit("Aero"))
    with prepared_examples(
        single_airline_df, "mood", build_term_extractor(), "airline"
    ) as examples:
        result = evaluate_by_group(
            examples,
            "airline",
            models.logistic_regression,
            lambda group, test_group: group != test_group,
        )
    assert to_sorted_tuples(result) == [("Aero", 0, 154, 54 / 154, None, None)]


def test_existing_report_path_is_rejected_before_training(spark, tmp_path):
    with pytest.raises(FileExistsError):
        tune_and_report(spark, f"{tmp_path}/missing.csv", str(tmp_path))


@pytest.mark.parametrize("job", [stream_classifier_to_topic, stream_learned_sentiment])
def test_restarted_stream_reuses_model_when_training_data_changes(spark, tmp_path, job):
    def append_training_rows(text: str, label: str, rating: int, count: int) -> None:
        append_table_file(
            tmp_path,
            "airline_tweets",
            [{"text": text, "airline_sentiment": label}] * count,
        )
        append_table_file(
            tmp_path, "rated_sentences", [{"sentence": text, "rating": rating}] * count
        )

    def ingest_tweet_and_get_labels() -> list[str]:
        tables = append_table_file(
            tmp_path, "tweets", [{"text": "happy", "lang": "en"}]
        )
        return [
            row[-1] for row in to_sorted_tuples(job(spark, tables, f"{tmp_path}/job"))
        ]

    (tmp_path / "job" / "model" / "half-saved").mkdir(parents=True)
    append_table_file(tmp_path, "stop_words", [{"word": "the"}])
    append_training_rows("happy", "positive", 4, 10)
    append_training_rows("awful", "negative", 1, 10)
    assert ingest_tweet_and_get_labels() == ["POSITIVE"]
    append_training_rows("happy", "negative", 1, 100)
    assert ingest_tweet_and_get_labels() == ["POSITIVE", "POSITIVE"]


def test_sentence_model_text_scoring_matches_per_sentence_predictions(spark, tmp_path):
    ratings = {
        "the worst": 0,
        "not great": 1,
        "a flight": 2,
        "not the worst": 3,
        "great": 4,
    }
    rated_df = create_df(
        spark, "sentence string, rating int", *[*ratings.items(), ("", 2)] * 20
    )
    SentenceModel.fit(rated_df).save(f"{tmp_path}/model")
    model = SentenceModel.load(f"{tmp_path}/model")

    sentences = [*ratings, "Unheard of", "\U0001f389", "great great worst"]
    classes = dict(
        to_sorted_tuples(model.predict(create_df(spark, "sentence string", *sentences)))
    )
    assert ratings.items() <= classes.items()

    scored_df = score_texts(
        create_df(spark, "text string", None, "\n".join(sentences)), model
    )
    expected = [([],), ([classes[sentence] for sentence in sentences],)]
    assert to_sorted_tuples(scored_df.select("sentence_classes")) == expected
