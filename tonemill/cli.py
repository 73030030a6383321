"""Command-line interface. Master, memory and other Spark settings come from spark-submit."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tonemill.learning.classifier import TextClassifier, train
from tonemill.learning.evaluation import tune_and_report
from tonemill.learning.models import ALL_MODEL_SPECS
from tonemill.learning.sentence_model import SentenceModel
from tonemill.learning.tuning import NO_LIMITS, Limits
from tonemill.operators.filters import DEFAULT_KEYWORDS
from tonemill.operators.history import backfill
from tonemill.operators.labels import LABEL_COLUMN
from tonemill.operators.lexicon import load_lexicon
from tonemill.operators.splits import DEFAULT_SPLIT, Split
from tonemill.plans import inputs
from tonemill.plans.catalog import JOBS
from tonemill.sinks.brokers import (
    ConsoleBroker,
    FolderBroker,
    KafkaBroker,
    as_topic_messages,
)
from tonemill.sources.feed import statuses
from tonemill.sources.tables import SCHEMAS, read_table, stream_files, stream_table
from tonemill.streaming import feed, metrics, topics, tweets
from tonemill.streaming.job import BATCH_INTERVAL, AVAILABLE_NOW
from tonemill.streaming.publishing import (
    publish_predictions,
    publish_sentiment,
    publish_to_matching_topics,
)

SENTENCE_MODEL = "sentence_model"
MODEL_SPECS_BY_NAME = {spec.name: spec for spec in ALL_MODEL_SPECS}

# View name -> (job class, source table). Jobs in SCORING_VIEWS also require a scorer.
NON_SCORING_VIEWS = {
    "typed-feed": (feed.TypedFeed, "feed_lines"),
    "search-index": (topics.SearchIndex, "topic_messages"),
    "sentiment-counts": (topics.SentimentCounts, "topic_messages"),
    "negative-alerts": (topics.NegativeAlerts, "topic_messages"),
    "latest-labels": (topics.LatestLabels, "topic_messages"),
    "hourly-messages": (topics.HourlyMessages, "topic_messages"),
    "running-metrics": (metrics.RunningMetrics, "scored_rows"),
}
SCORING_VIEWS = {
    "scored-store": (feed.ScoredStore, "feed_lines"),
    "scored-tweets": (tweets.ScoredTweets, "tweets"),
    "hourly-sentiment": (tweets.HourlySentiment, "tweets"),
    "daily-tweets": (tweets.DailyTweetCounts, "tweets"),
    "authors": (tweets.AuthorSentiment, "tweets"),
}
VIEWS = NON_SCORING_VIEWS | SCORING_VIEWS


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, exiting with a one-line error message on an invalid input or path."""
    parser = build_parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except (AnalysisException, FileExistsError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def publish(options: argparse.Namespace) -> None:
    """Filter English tweets by keyword, label them and publish them to a topic."""
    spark = _get_spark_session()
    source_df = _read_tweet_stream(spark, options.input, options.format)
    publish_kwargs = {
        "topic": options.topic,
        "sink": options.broker,
        "checkpoint": options.checkpoint,
        "keywords": options.keywords,
        "interval": options.interval,
        "echo": options.echo,
    }
    if options.classifier:
        query = publish_predictions(
            source_df, TextClassifier.load(options.classifier), **publish_kwargs
        )
    elif options.sentence_model:
        query = publish_sentiment(
            source_df, SentenceModel.load(options.sentence_model), **publish_kwargs
        )
    else:
        lexicon = load_lexicon(spark.read.parquet(options.lexicon))
        query = publish_sentiment(source_df, lexicon, **publish_kwargs)
    query.awaitTermination()


def route(options: argparse.Namespace) -> None:
    """Label the English tweets and publish each to every topic whose phrases it matches."""
    spark = _get_spark_session()
    publish_to_matching_topics(
        _read_tweet_stream(spark, options.input, options.format),
        load_lexicon(spark.read.parquet(options.lexicon)),
        spark.read.parquet(options.phrases),
        options.broker,
        options.checkpoint,
        options.interval,
    ).awaitTermination()


def follow(options: argparse.Namespace) -> None:
    """Run a streaming job that keeps a dashboard table up to date."""
    spark = _get_spark_session()
    job_class, source_table = VIEWS[options.view]
    if options.tables:
        source_df = stream_table(spark, options.tables, source_table)
    elif source_table == "topic_messages" and options.topics:
        source_df = as_topic_messages(options.broker.subscribe(spark, *options.topics))
    else:
        raise ValueError("a broker needs --topics and a view of the published messages")
    scorers = (
        [inputs.lexicon(spark, options.tables)] if options.view in SCORING_VIEWS else []
    )
    job = job_class(spark, options.output, *scorers)
    job.start(source_df, options.interval).awaitTermination()
    job.read().show()


def report(options: argparse.Namespace) -> None:
    """Tune a random forest and logistic regression on labelled CSVs and write a metrics report."""
    split = Split(options.test_share, options.folds, options.seed)
    limits = Limits(options.concurrent_fits, options.max_training_rows)
    metrics_df = tune_and_report(
        _get_spark_session(), options.csv, options.report, split=split, limits=limits
    )
    metrics_df.show(truncate=False)


def learn(options: argparse.Namespace) -> None:
    """Train a model on all usable rows and save it for the publish command."""
    spark = _get_spark_session()
    tables_dir = options.tables
    if options.kind == SENTENCE_MODEL:
        model = SentenceModel.fit(inputs.rated_sentences(spark, tables_dir))
    else:
        labelled_df = inputs.read_labelled_tweets(spark, tables_dir)
        estimator = MODEL_SPECS_BY_NAME[options.kind].build()
        extractor = inputs.extractor(spark, tables_dir)
        max_rows = options.max_training_rows
        model = train(
            labelled_df, LABEL_COLUMN, extractor, estimator, max_training_rows=max_rows
        )
    model.save(options.model)


def rescore(options: argparse.Namespace) -> None:
    """Backfill tweet scores for a date range, overwriting those days in the output table."""
    spark = _get_spark_session()
    history_df = read_table(spark, options.tables, "tweets", spread=True)
    scorer = inputs.lexicon(spark, options.tables)
    backfill(history_df, scorer, options.output, options.first_day, options.last_day)


def expire(options: argparse.Namespace) -> None:
    """Roll up old search index documents into hourly counts and list the superseded folders."""
    index_job = topics.SearchIndex(_get_spark_session(), options.index)
    index_job.expire(options.before)
    print(*index_job.table.superseded_folders(), sep="\n")


def run(options: argparse.Namespace) -> None:
    """Run a built-in job and write its result to Parquet or show the first rows."""
    job = JOBS[options.job]
    limits = Limits(options.concurrent_fits, options.max_training_rows)
    optional_kwargs = {
        "folder": options.folder,
        "limits": None if limits == NO_LIMITS else limits,
    }
    job_kwargs = {name: value for name, value in optional_kwargs.items() if value}
    if unsupported := job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise ValueError(f"{options.job} takes no {' or '.join(sorted(unsupported))}")
    result_df = job(_get_spark_session(), options.tables, **job_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def list_jobs(options: argparse.Namespace) -> None:
    """List the built-in jobs."""
    width = max(map(len, JOBS))
    for name, job in JOBS.items():
        print(f"{name:{width}}  {_get_docstring_summary(job)}")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="tonemill")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
        )
        command.set_defaults(command=handler)
        return command

    _add_publish_options(add_command("publish", publish))
    _add_route_options(add_command("route", route))
    _add_follow_options(add_command("follow", follow))

    command = add_command("report", report)
    command.add_argument("csv", help="a CSV file with a header, or a folder of them")
    command.add_argument("report", help="the folder to create for the report")
    command.add_argument("--test-share", type=float, default=DEFAULT_SPLIT.test_share)
    command.add_argument("--folds", type=int, default=DEFAULT_SPLIT.folds)
    command.add_argument("--seed", type=int, default=DEFAULT_SPLIT.seed)
    _add_limit_options(command)

    command = add_command("train", learn)
    command.add_argument("kind", choices=[*MODEL_SPECS_BY_NAME, SENTENCE_MODEL])
    command.add_argument("--tables", required=True, help="the folder of tables")
    command.add_argument(
        "--model", required=True, help="the folder to create for the model"
    )
    command.add_argument(
        "--max-training-rows", type=int, help="train a classifier on a sample"
    )

    command = add_command("backfill", rescore)
    command.add_argument("--tables", required=True, help="the folder of tables")
    command.add_argument(
        "--output", required=True, help="the table of scores, divided by day"
    )
    command.add_argument("--first-day", type=date.fromisoformat, metavar="YYYY-MM-DD")
    command.add_argument("--last-day", type=date.fromisoformat, metavar="YYYY-MM-DD")

    command = add_command("expire", expire)
    command.add_argument(
        "index", help="the folder of a search-index view that is not running"
    )
    command.add_argument(
        "--before", required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
    )

    command = add_command("run", run)
    command.add_argument("job", choices=JOBS, metavar="JOB")
    command.add_argument("--tables", required=True, help="the folder of tables")
    command.add_argument("--output", help="the Parquet table to create")
    command.add_argument(
        "--folder", help="where the job keeps its own tables, model or report"
    )
    _add_limit_options(command)

    add_command("jobs", list_jobs)
    return parser


def _add_publish_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("topic")
    command.add_argument(
        "--keywords",
        nargs="*",
        default=DEFAULT_KEYWORDS,
        metavar="PHRASE",
        help="give the option without a phrase to take every tweet",
    )
    command.add_argument(
        "--echo", action="store_true", help="also print each text with its label"
    )
    model_group = command.add_mutually_exclusive_group(required=True)
    model_group.add_argument("--lexicon", help="a Parquet table of tokens and weights")
    model_group.add_argument("--sentence-model", help="a saved sentence model")
    model_group.add_argument("--classifier", help="a saved classifier")
    _add_producer_options(command)


def _add_route_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--phrases", required=True, help="a Parquet table of topics and phrases"
    )
    command.add_argument(
        "--lexicon", required=True, help="a Parquet table of tokens and weights"
    )
    _add_producer_options(command)


def _add_producer_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--input", required=True, help="the folder in which tweets arrive"
    )
    command.add_argument(
        "--format",
        choices=["parquet", "json", "feed"],
        default="parquet",
        help="files with the columns of the tweets table, or text files of raw feed lines",
    )
    command.add_argument(
        "--checkpoint", required=True, help="where progress is kept for a restart"
    )
    sink_group = command.add_mutually_exclusive_group(required=True)
    _add_broker_options(sink_group)
    sink_group.add_argument(
        "--console", dest="broker", action="store_const", const=ConsoleBroker()
    )
    _add_trigger_options(command)


def _add_follow_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("view", choices=VIEWS)
    command.add_argument(
        "--output", required=True, help="holds the view and its checkpoint"
    )
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--tables", help="the folder of tables")
    _add_broker_options(source_group)
    command.add_argument(
        "--topics", nargs="+", help="the topics to read from the broker"
    )
    _add_trigger_options(command)


def _add_limit_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--concurrent-fits", type=int, help="by default fewer as the rows grow"
    )
    command.add_argument(
        "--max-training-rows", type=int, help="tune and train on a sample"
    )


def _add_broker_options(group) -> None:
    group.add_argument("--kafka", dest="broker", type=KafkaBroker, metavar="SERVERS")
    group.add_argument("--folder", dest="broker", type=FolderBroker, metavar="PATH")


def _add_trigger_options(command: argparse.ArgumentParser) -> None:
    trigger_group = command.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--interval", default=BATCH_INTERVAL, help="by default '%(default)s'"
    )
    trigger_group.add_argument(
        "--once",
        dest="interval",
        action="store_const",
        const=AVAILABLE_NOW,
        help="process the input that is there, then stop",
    )


def _read_tweet_stream(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    if file_format == "feed":
        lines_df = stream_files(spark, path, "value string", "text")
        return statuses(lines_df.withColumnRenamed("value", "payload"))
    return stream_files(spark, path, SCHEMAS["tweets"], file_format)


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("tonemill").getOrCreate()


def _get_docstring_summary(function) -> str:
    return inspect.getdoc(function).splitlines()[0]
