"""Batch and streaming model inference on tweets and topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tonemill.learning.classifier import TextClassifier, train
from tonemill.learning.keeping import load_or_train
from tonemill.learning.models import logistic_regression
from tonemill.learning.registry import ModelRegistry
from tonemill.learning.sentence_model import SentenceModel
from tonemill.operators.filters import drop_null_text
from tonemill.operators.labels import LABEL_COLUMN, LABELS, usable_rows
from tonemill.operators.lexicon import load_lexicon, compute_word_polarities
from tonemill.operators.metrics import compute_confusion_counts, compute_summary_metrics
from tonemill.operators.scorers import NegationAwareScorer
from tonemill.operators.scoring import classify_with_scorers
from tonemill.operators.splits import DEFAULT_SPLIT
from tonemill.operators.topics import MESSAGE_ID_COLUMNS, deduplicate_valid_messages
from tonemill.plans import inputs
from tonemill.sinks.brokers import FolderBroker
from tonemill.sources.labelled_csv import COLUMNS, split_records
from tonemill.sources.tables import read_table
from tonemill.streaming.job import AVAILABLE_NOW
from tonemill.streaming.publishing import publish_predictions
from tonemill.streaming.tweets import ScoredTweets
from tonemill.workspace import make_unique_path, materialize_as_parquet


def saved_model_batch_scoring(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Save and reload the airline classifier, then write predictions for stored English tweets."""
    folder = folder or make_unique_path(spark, "batch-scoring")
    _train_airline_classifier(spark, tables).save(f"{folder}/model")
    classifier = TextClassifier.load(f"{folder}/model")
    predictions = classifier.predict(
        drop_null_text(inputs.read_english_tweets(spark, tables))
    ).select("tweet_id", "predicted", classifier.confidence().alias("confidence"))
    return materialize_as_parquet(predictions, f"{folder}/predictions")


def stream_classifier_to_topic(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Publish the airline classifier's predictions for tweets matching the keyword.

    Rerunning with the same ``folder`` resumes from the checkpoint and reuses the saved model.
    """
    folder = folder or make_unique_path(spark, "classifier-producer")
    classifier = load_or_train(
        spark,
        f"{folder}/model",
        TextClassifier,
        lambda: _train_airline_classifier(spark, tables),
    )
    broker = FolderBroker(f"{folder}/messages")
    publish_predictions(
        inputs.read_tweet_stream(spark, tables),
        classifier,
        inputs.TOPIC,
        broker,
        f"{folder}/checkpoint",
        interval=AVAILABLE_NOW,
    ).awaitTermination()
    return broker.read(spark).select("key", "value")


def retrain_and_promote(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Retrain with newly labelled data and evaluate the candidate model for promotion.

    Return the new rows with predictions from the incumbent, the candidate and whichever model is
    served afterwards. ``folder`` is the model registry path. If no model is being served yet, one
    is first trained on the historical data.
    """
    registry = ModelRegistry(spark, folder or make_unique_path(spark, "registry"))
    extractor = inputs.extractor(spark, tables)
    has_text = col("text") != ""
    historical_df = (
        inputs.read_labelled_tweets(spark, tables)
        .where(has_text)
        .select("row_id", "text", LABEL_COLUMN)
    )
    records = split_records(read_table(spark, tables, "airline_csv_files", spread=True))
    valid_df = usable_rows(records).where(
        has_text & (col("field_count") == len(COLUMNS))
    )
    id_columns = ["file_id", "record_no"]
    split_df = DEFAULT_SPLIT.apply(
        valid_df.select(*id_columns, "text", LABEL_COLUMN), id_columns
    )
    new_df = materialize_as_parquet(split_df, make_unique_path(spark, "new-labels"))
    test_df = new_df.where("held_out")
    new_train_df = new_df.where(~col("held_out"))

    if registry.version_in_service() is None:
        registry.propose(
            train(historical_df, LABEL_COLUMN, extractor, logistic_regression()),
            test_df,
            LABEL_COLUMN,
        )
    incumbent = registry.load(registry.version_in_service())
    train_df = historical_df.unionByName(new_train_df, allowMissingColumns=True)
    candidate = train(train_df, LABEL_COLUMN, extractor, logistic_regression())
    registry.propose(candidate, test_df, LABEL_COLUMN)
    served = registry.load(registry.version_in_service())

    result = new_df.select("file_id", "text", LABEL_COLUMN, "held_out")
    for role, model in (
        ("incumbent", incumbent),
        ("candidate", candidate),
        ("served", served),
    ):
        result = model.predict(result).select(
            *result.columns, col("predicted").alias(f"{role}_label")
        )
    return result


def classifier_vs_scorer(spark: SparkSession, tables: str) -> DataFrame:
    """Cross-tabulate lexicon labels against airline classifier predictions for the same tweets."""
    scored = drop_null_text(inputs.scored_tweets(spark, tables))
    return (
        _train_airline_classifier(spark, tables)
        .predict(scored)
        .groupBy("sentiment")
        .agg(
            count("*").alias("row_count"),
            *(
                count_if(col("predicted") == label).alias(f"as_{label}")
                for label in LABELS
            ),
        )
    )


def train_sentence_model(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Train and save a sentence model; return each sentence's rating and predicted class."""
    rated = DEFAULT_SPLIT.apply(inputs.rated_sentences(spark, tables), ["sentence_id"])
    model = SentenceModel.fit(rated.where(~col("held_out")))
    model.save(folder or make_unique_path(spark, "sentence-model"))
    return model.predict(rated).select(
        "sentence_id", "rating", "held_out", "predicted_class"
    )


def sentence_scorer_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate each sentence scorer on held-out rated sentences."""
    rated = DEFAULT_SPLIT.apply(inputs.rated_sentences(spark, tables), ["sentence_id"])
    train_df = rated.where(~col("held_out"))
    test_df = rated.where("held_out")
    lexicon = inputs.lexicon(spark, tables)
    scorers = {
        "lexicon": lexicon,
        "lexicon_with_negation": NegationAwareScorer(lexicon),
        "derived_lexicon": load_lexicon(
            compute_word_polarities(train_df).where(col("weight") != 0)
        ),
        "learned_model": SentenceModel.fit(train_df),
    }
    predictions = classify_with_scorers(test_df, scorers).select(
        "scorer",
        col("rating").alias("label"),
        col("sentence_class").alias("prediction"),
    )
    return compute_summary_metrics(
        compute_confusion_counts(predictions, ["scorer"]), ["scorer"]
    )


def stream_learned_sentiment(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Score streaming tweets matching the keyword with a trained sentence model.

    Rerunning with the same ``folder`` resumes from the checkpoint and reuses the saved model.
    """
    folder = folder or make_unique_path(spark, "learned-scorer")
    rated = inputs.rated_sentences(spark, tables)
    model = load_or_train(
        spark, f"{folder}/model", SentenceModel, lambda: SentenceModel.fit(rated)
    )
    job = ScoredTweets(spark, folder, model)
    return job.catch_up(inputs.read_tweet_stream(spark, tables)).drop("received_at")


def imitate_topic_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Train a cheap surrogate on an expensive scorer's published labels; return its predictions."""
    deduplicated = deduplicate_valid_messages(
        read_table(spark, tables, "topic_messages")
    )
    messages = DEFAULT_SPLIT.apply(
        materialize_as_parquet(deduplicated, make_unique_path(spark, "messages")),
        MESSAGE_ID_COLUMNS,
    )
    messages = messages.withColumnRenamed("msg_key", "text")
    train_df = messages.where(~col("held_out"))
    surrogate = train(
        train_df, "msg_value", inputs.extractor(spark, tables), logistic_regression()
    )
    return surrogate.predict(messages).select(
        *MESSAGE_ID_COLUMNS, "msg_value", "held_out", "predicted"
    )


def _train_airline_classifier(spark: SparkSession, tables: str) -> TextClassifier:
    train_df = inputs.read_labelled_tweets(spark, tables)
    return train(
        train_df, LABEL_COLUMN, inputs.extractor(spark, tables), logistic_regression()
    )
