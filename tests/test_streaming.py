"""Tests for streaming jobs under out-of-order input, restarts and failures."""

from __future__ import annotations

import random
import time
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward
from tests.support import (
    assert_same_rows,
    at,
    append_table_file,
    create_df,
    run_sql,
    to_sorted_tuples,
    work_done,
)
from tonemill.cli import main
from tonemill.operators.lexicon import InlineLexicon
from tonemill.plans import intake_sql, live_sql, metrics_sql, topics_sql
from tonemill.sinks.brokers import FolderBroker, as_topic_messages
from tonemill.sinks.tables import FOLDERS_PER_COMPACTION, BatchTable
from tonemill.sources.feed import statuses
from tonemill.sources.tables import SCHEMAS, read_table, stream_table
from tonemill.streaming import feed, metrics, topics, tweets
from tonemill.streaming.job import AVAILABLE_NOW
from tonemill.streaming.publishing import publish_sentiment, publish_to_matching_topics
from tonemill.streaming.trends import TrendingWordsJob

NON_SCORING_JOBS = [
    (feed.TypedFeed, "feed_lines", intake_sql.STREAM_READ_FEED),
    (topics.SearchIndex, "topic_messages", topics_sql.TOPIC_TO_SEARCH_INDEX),
    (topics.SentimentCounts, "topic_messages", topics_sql.TOPIC_SENTIMENT_COUNTS),
    (topics.NegativeAlerts, "topic_messages", topics_sql.STREAM_NEGATIVE_ALERTS),
    (topics.LatestLabels, "topic_messages", topics_sql.TOPIC_LATEST_LABEL_PER_KEY),
    (metrics.RunningMetrics, "scored_rows", metrics_sql.STREAM_RUNNING_METRICS),
]
SCORING_JOBS = [
    (feed.ScoredStore, "feed_lines", intake_sql.STREAM_SCORED_STORE_UPSERT),
    (tweets.ScoredTweets, "tweets", live_sql.STREAM_SENTIMENT_RESTART),
    (tweets.HourlySentiment, "tweets", live_sql.STREAM_HOURLY_SENTIMENT),
    (tweets.DailyTweetCounts, "tweets", live_sql.STREAM_COUNTS_ONCE_PER_TWEET),
    (tweets.AuthorSentiment, "tweets", live_sql.STREAM_AUTHOR_SENTIMENT),
]


@pytest.fixture
def lexicon(spark):
    return InlineLexicon(awkward.LEXICON_WEIGHTS)


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure("spark.sql.shuffle.partitions", "2")


def split_into_random_batches(table_name: str) -> list[list[dict]]:
    rows = random.Random(0).sample(
        awkward.TABLES[table_name], len(awkward.TABLES[table_name])
    )
    return [rows[start::3] for start in range(3)]


def make_tweet(tweet_id: int, day: int = 1, text: str = "happy") -> dict:
    timestamps = {"created_at": at(day), "received_at": at(day)}
    return {
        "tweet_id": tweet_id,
        "author_id": 1,
        "text": text,
        "lang": "en",
    } | timestamps


def delete_last_commit(checkpoint_dir) -> None:
    """Delete the latest checkpoint commit to simulate a crash right after the last batch write."""
    commits_dir = checkpoint_dir / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.iterdir():
        if path.name.lstrip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


@pytest.mark.parametrize(
    "case", NON_SCORING_JOBS + SCORING_JOBS, ids=lambda case: case[0].__name__
)
def test_results_are_independent_of_arrival_order_restarts_and_failures(
    spark, tmp_path, lexicon, case
):
    job_class, table_name, reference_sql = case
    scorers = [lexicon] if case in SCORING_JOBS else []
    first_batch, second_batch, third_batch = split_into_random_batches(table_name)
    tables = append_table_file(tmp_path, "lexicon", awkward.TABLES["lexicon"])
    original_write = BatchTable.write

    def run_job():
        return job_class(spark, f"{tmp_path}/job", *scorers).catch_up(
            stream_table(spark, tables, table_name)
        )

    def write_then_fail(*args):
        original_write(*args)
        raise ConnectionError("died after the batch's first write")

    append_table_file(tmp_path, table_name, first_batch)
    run_job()
    delete_last_commit(tmp_path / "job" / "checkpoint")
    run_job()

    append_table_file(tmp_path, table_name, second_batch)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(BatchTable, "write", write_then_fail)
        with pytest.raises(StreamingQueryException, match="died"):
            run_job()

    append_table_file(tmp_path, table_name, third_batch)
    expected = run_sql(reference_sql, tables)
    assert_same_rows(run_job().select(*expected.column_names), expected)


def test_step_stops_before_consuming_all_input(spark, tmp_path, lexicon):
    for tweet_id in range(3):
        tables = append_table_file(tmp_path, "tweets", [make_tweet(tweet_id)])
    source_df = stream_table(spark, tables, "tweets", files_per_batch=1)
    job = tweets.ScoredTweets(spark, f"{tmp_path}/job", lexicon)
    assert job.step(source_df).count() == 1
    assert to_sorted_tuples(job.catch_up(source_df).select("tweet_id")) == [
        (0,),
        (1,),
        (2,),
    ]
    assert job.step(source_df).count() == 3


def test_replayed_messages_are_deduplicated_across_long_backlog(spark, tmp_path):
    messages = [
        {"topic": "t", "partition_no": 0, "offset_no": hour, "msg_value": "NEUTRAL"}
        | {"sent_at": at(1 + hour // 24, hour % 24)}
        for hour in range(300)
    ]
    job = topics.SentimentCounts(spark, f"{tmp_path}/job")
    for batch in (messages[:200], messages[50:]):
        tables = append_table_file(tmp_path, "topic_messages", batch)
        totals_df = job.catch_up(stream_table(spark, tables, "topic_messages"))
    assert to_sorted_tuples(totals_df) == [("t", "NEUTRAL", 300, 1.0)]


def test_late_messages_add_and_retract_next_day_trends(spark, tmp_path):
    def ingest_and_get_trends(text: str, sent_at, offsets: range) -> list[tuple]:
        message = {"topic": "t", "partition_no": 0, "sent_at": sent_at, "msg_key": text}
        tables = append_table_file(
            tmp_path, "topic_messages", [message | {"offset_no": n} for n in offsets]
        )
        job = TrendingWordsJob(spark, f"{tmp_path}/job", stop_words=["the"])
        trends_df = job.catch_up(stream_table(spark, tables, "topic_messages"))
        return to_sorted_tuples(
            trends_df.select("hour_start", "word", "messages", "lift")
        )

    assert ingest_and_get_trends("the storm", at(2, 5), range(3)) == []
    delete_last_commit(tmp_path / "job" / "checkpoint")
    assert ingest_and_get_trends("calm", at(1, 5), range(10, 12)) == [
        (at(2, 5), "storm", 3, 3.0)
    ]
    assert ingest_and_get_trends("the storm", at(2, 5), range(4)) == [
        (at(2, 5), "storm", 4, 3.0)
    ]
    assert ingest_and_get_trends("storm", at(1, 23), range(20, 21)) == []


def test_expiry_counts_each_document_once_across_failures_and_replays(
    spark, tmp_path, monkeypatch
):
    def index_messages(*offsets_and_days: tuple[int, int]) -> topics.SearchIndex:
        message = {
            "topic": "t",
            "partition_no": 0,
            "msg_key": "",
            "msg_value": "NEUTRAL",
        }
        rows = [
            message | {"offset_no": n, "sent_at": at(day, 7, n)}
            for n, day in offsets_and_days
        ]
        job = topics.SearchIndex(spark, f"{tmp_path}/job")
        tables = append_table_file(tmp_path, "topic_messages", rows)
        job.catch_up(stream_table(spark, tables, "topic_messages"))
        return job

    def raise_connection_error(*_):
        raise ConnectionError("died halfway through the expiry")

    def get_hourly_counts() -> list[int]:
        hourly_counts_df = job.read_with_expired().groupBy("hour_start").sum("messages")
        return [
            message_count for _, message_count in to_sorted_tuples(hourly_counts_df)
        ]

    job = index_messages((1, 1), (20, 1), (3, 2), (4, 3))
    for table, method_name in ((job.expired_counts, "write"), (job.table, "keep_only")):
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(table, method_name, raise_connection_error)
            job.expire(date(2025, 3, 2))
        assert get_hourly_counts() == [2, 1, 1]
    main(["expire", f"{tmp_path}/job", "--before", "2025-03-02"])
    job = index_messages((1, 1), (40, 1))
    assert get_hourly_counts() == [3, 1, 1]
    job.expire(date(2025, 3, 3))
    stored_df = job.read_with_expired().select(
        "hour_start", "offset_no", "expired", "messages"
    )
    expired_rows = [(at(1, 7), None, True, 3), (at(2, 7), None, True, 1)]
    assert to_sorted_tuples(stored_df) == [*expired_rows, (at(3, 7), 4, False, 1)]


def test_hourly_counts_deduplicate_replayed_messages(spark, tmp_path):
    message = {
        "topic": "t",
        "partition_no": 0,
        "sent_at": at(1, 12, 50),
        "msg_value": "NEUTRAL",
    }
    for offsets in ([1, 1, 2], [2, 3]):
        tables = append_table_file(
            tmp_path, "topic_messages", [message | {"offset_no": n} for n in offsets]
        )
        job = topics.HourlyMessages(spark, f"{tmp_path}/job")
        hourly_counts_df = job.catch_up(stream_table(spark, tables, "topic_messages"))
    assert to_sorted_tuples(hourly_counts_df) == [(at(1, 12), "NEUTRAL", 3)]


@pytest.mark.parametrize("batches", [10, pytest.param(100, marks=pytest.mark.slow)])
def test_rows_read_per_batch_do_not_grow_with_history(spark, tmp_path, batches):
    def make_daily_messages(day: int) -> list[tuple]:
        timestamps = (at(1, hour) + timedelta(days=day) for hour in range(1, 24))
        return [
            (100 * sent_at.hour, "t", day, sent_at, "", "NEGATIVE")
            for sent_at in timestamps
        ]

    rows_read = []
    for day in range(1, batches + 1):
        batch_df = create_df(
            spark,
            SCHEMAS["topic_messages"],
            *make_daily_messages(day - 1),
            *make_daily_messages(day),
        )
        job = topics.NegativeAlerts(spark, str(tmp_path), min_messages=1)
        with work_done(spark) as job_metrics:
            job.store(job.prepare(batch_df), batch_id=day)
        if day % FOLDERS_PER_COMPACTION:
            rows_read.append(job_metrics["rows_read"])
    assert 0 < max(rows_read) <= rows_read[1]
    assert to_sorted_tuples(job.read().groupBy("messages").count()) == [
        (1, (batches + 1) * 23 * 4)
    ]
    assert (
        len(job.table.superseded_folders())
        >= batches - batches % FOLDERS_PER_COMPACTION
    )


def test_late_messages_raise_and_retract_alerts(spark, tmp_path):
    job = topics.NegativeAlerts(spark, f"{tmp_path}/job")

    def ingest_and_get_alerts(label: str, offsets: range):
        message = {
            "topic": "t",
            "partition_no": 0,
            "sent_at": at(1, 12),
            "msg_value": label,
        }
        tables = append_table_file(
            tmp_path, "topic_messages", [message | {"offset_no": n} for n in offsets]
        )
        alerts_df = job.catch_up(stream_table(spark, tables, "topic_messages"))
        return to_sorted_tuples(alerts_df.select("window_start", "messages"))

    assert ingest_and_get_alerts("NEGATIVE", range(4)) == []
    window_starts = [at(1, 11, 15), at(1, 11, 30), at(1, 11, 45), at(1, 12)]
    assert ingest_and_get_alerts("NEGATIVE", range(5)) == [
        (start, 5) for start in window_starts
    ]
    assert ingest_and_get_alerts("POSITIVE", range(5, 10)) == []


@pytest.mark.parametrize("job", [tweets.HourlySentiment, tweets.DailyTweetCounts])
def test_late_limit_drops_late_tweets_and_preserves_existing_totals(
    spark, tmp_path, lexicon, job
):
    totals_job = job(spark, f"{tmp_path}/job", lexicon, late_limit="2 days")
    for rows in (
        [make_tweet(1, day=1), make_tweet(2, day=9)],
        [make_tweet(3, day=1), make_tweet(4, day=9)],
    ):
        result = totals_job.catch_up(
            stream_table(spark, append_table_file(tmp_path, "tweets", rows), "tweets")
        )
    assert [row[2] for row in to_sorted_tuples(result)] == [1, 2]


def test_malformed_feed_lines_are_quarantined(spark, tmp_path):
    payloads = [
        awkward.status(1),
        awkward.make_delete_notice(1),
        '{"limit":{"track":1}}',
        " ",
        '{"id',
    ]
    lines = [
        {"line_id": line_id, "payload": payload}
        for line_id, payload in enumerate(payloads)
    ]
    job = feed.TypedFeed(spark, f"{tmp_path}/job")
    job.catch_up(
        stream_table(
            spark, append_table_file(tmp_path, "feed_lines", lines), "feed_lines"
        )
    )
    assert to_sorted_tuples(job.quarantine.read().select("line_id", "payload")) == [
        (4, '{"id')
    ]


def test_invalid_messages_are_quarantined_and_documents_are_partitioned_by_day(
    spark, tmp_path
):
    key_value_pairs = [
        ("", "NEUTRAL"),
        (None, "NEUTRAL"),
        ("a", None),
        ("a", "neutral"),
    ]
    messages = [
        {"topic": "t", "partition_no": 0, "offset_no": offset, "sent_at": at(1, 23)}
        | {"msg_key": key, "msg_value": value}
        for offset, (key, value) in enumerate(key_value_pairs)
    ]
    tables = append_table_file(tmp_path, "topic_messages", messages * 2)
    job = topics.SearchIndex(spark, f"{tmp_path}/job")
    assert job.catch_up(stream_table(spark, tables, "topic_messages")).count() == 1
    quarantined_df = job.quarantine.read().select("offset_no", "reason")
    assert to_sorted_tuples(quarantined_df) == [
        (1, "no_key"),
        (2, "no_value"),
        (3, "unknown_value"),
    ]
    assert list(tmp_path.glob("job/documents/*/index_day=2025-03-01"))


def test_producer_and_consumer_resume_from_separate_checkpoints(
    spark, tmp_path, lexicon
):
    broker = FolderBroker(f"{tmp_path}/messages")
    tables = append_table_file(tmp_path, "lexicon", awkward.TABLES["lexicon"])
    blank_lines = [{"line_id": -1, "received_at": at(1), "payload": ""}]
    for lines in [blank_lines, *split_into_random_batches("feed_lines")]:
        append_table_file(tmp_path, "feed_lines", lines)
        source_df = statuses(stream_table(spark, tables, "feed_lines"))
        publish_sentiment(
            source_df,
            lexicon,
            "joy",
            broker,
            f"{tmp_path}/producer",
            interval=AVAILABLE_NOW,
        ).awaitTermination()
        delete_last_commit(tmp_path / "producer")
        consumer = topics.HourlyMessages(spark, f"{tmp_path}/consumer")
        dashboard_df = consumer.catch_up(
            as_topic_messages(broker.subscribe(spark, "joy"))
        )
    assert_same_rows(dashboard_df, run_sql(live_sql.FEED_TO_DASHBOARD, tables))


def test_routing_resumes_without_losing_or_duplicating_messages(
    spark, tmp_path, lexicon, awkward_tables
):
    broker = FolderBroker(f"{tmp_path}/messages")
    phrases_df = read_table(spark, awkward_tables, "track_phrases")
    for rows in split_into_random_batches("tweets"):
        source_df = stream_table(
            spark, append_table_file(tmp_path, "tweets", rows), "tweets"
        )
        publish_to_matching_topics(
            source_df,
            lexicon,
            phrases_df,
            broker,
            f"{tmp_path}/producer",
            interval=AVAILABLE_NOW,
        ).awaitTermination()
        delete_last_commit(tmp_path / "producer")
    expected = run_sql(live_sql.STREAM_MULTI_TOPIC_ROUTING, awkward_tables)
    assert_same_rows(broker.read(spark).select(*expected.column_names), expected)


def test_running_producer_publishes_tweets_as_they_arrive(spark, tmp_path, lexicon):
    source_df = stream_table(
        spark, append_table_file(tmp_path, "tweets", [make_tweet(1)]), "tweets"
    )
    broker = FolderBroker(f"{tmp_path}/messages")
    query = publish_sentiment(
        source_df,
        lexicon,
        "joy",
        broker,
        f"{tmp_path}/producer",
        ["happy", "lost bag"],
        echo=True,
    )
    try:
        query.processAllAvailable()
        append_table_file(
            tmp_path,
            "tweets",
            [make_tweet(2, text="bag lost, bad"), make_tweet(3, text="bag")],
        )
        deadline = time.monotonic() + 60
        while broker.read(spark).count() < 2 and time.monotonic() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()
    published_df = broker.read(spark).select("topic", "key", "value")
    assert to_sorted_tuples(published_df) == [
        ("joy", "bag lost, bad", "NEGATIVE"),
        ("joy", "happy", "POSITIVE"),
    ]

    with pytest.raises(ValueError, match="another checkpoint"):
        publish_sentiment(source_df, lexicon, "joy", broker, f"{tmp_path}/other")


@pytest.mark.parametrize("topic", [None, "", " "])
def test_missing_topic_is_rejected(spark, tmp_path, lexicon, awkward_tables, topic):
    source_df = stream_table(spark, awkward_tables, "tweets")
    with pytest.raises(ValueError, match="topic is required"):
        publish_sentiment(
            source_df, lexicon, topic, FolderBroker(f"{tmp_path}/m"), f"{tmp_path}/c"
        )
