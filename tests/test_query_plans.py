"""Tests for the physical plan properties that jobs need to scale to large inputs."""

from __future__ import annotations

import random

import pytest

from tests.support import (
    at,
    append_table_file,
    get_physical_plan,
    work_done,
    write_tables,
)
from tonemill.operators.topics import rank_search_hits
from tonemill.plans import features, history, intake, labelled, scoring, topics
from tonemill.sources.tables import read_table


def ranked_search_hits(spark, tables):
    messages_df, phrases_df = (
        read_table(spark, tables, name) for name in ("topic_messages", "track_phrases")
    )
    return rank_search_hits(messages_df, phrases_df, topics.HITS_PER_SEARCH)


@pytest.mark.parametrize(
    "job",
    [
        scoring.split_sentences,
        scoring.sentence_classes,
        scoring.tweet_sentiment_scores,
        scoring.custom_scorer_sentiment,
        scoring.document_sentiment,
        features.hashed_term_counts,
        features.split_and_folds,
    ],
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(spark, awkward_tables, job):
    plan = get_physical_plan(job(spark, awkward_tables))
    assert "Exchange" not in plan and "Python" not in plan


def test_scoring_uses_predicate_pushdown_and_column_pruning(spark, awkward_tables):
    plan = get_physical_plan(scoring.tweet_sentiment_scores(spark, awkward_tables))
    assert "EqualTo(lang,en)" in plan
    assert "ReadSchema: struct<tweet_id:bigint,text:string,lang:string>" in plan


@pytest.mark.parametrize(
    "job",
    [
        scoring.sentence_classes,
        scoring.tweet_sentiment_scores,
        scoring.band_threshold_sweep,
        history.daily_top_hashtags,
        history.sentiment_map_cells,
        history.approx_distinct_authors,
        history.approx_score_quantiles,
    ],
)
def test_each_text_is_split_into_sentences_only_once(spark, awkward_tables, job):
    assert (
        get_physical_plan(job(spark, awkward_tables)).count(
            "regexp_extract_all(coalesce(text"
        )
        == 1
    )


def test_each_feed_line_is_parsed_only_once(spark, awkward_tables):
    assert (
        get_physical_plan(intake.feed_health_hourly(spark, awkward_tables)).count(
            "from_json"
        )
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        history.daily_top_hashtags,
        features.top_terms_per_label,
        ranked_search_hits,
        topics.topic_term_cloud,
    ],
)
def test_top_n_jobs_apply_partial_limit_before_shuffle(spark, awkward_tables, job):
    plan_lines = get_physical_plan(job(spark, awkward_tables)).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in plan_lines)


@pytest.mark.parametrize(
    "job",
    [
        intake.track_phrase_matches,
        topics.topic_keyword_search,
        labelled.airline_complaint_reasons,
    ],
)
def test_jobs_avoid_cartesian_and_nested_loop_joins(spark, awkward_tables, job):
    plan = get_physical_plan(job(spark, awkward_tables))
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


@pytest.mark.parametrize(
    "job", [history.retweet_amplification, topics.topic_keyword_search]
)
def test_most_text_data_is_not_shuffled(spark, tmp_path, configure, job):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    texts = [
        f"lost bag {random.Random(seed).randbytes(2000).hex()}" for seed in range(500)
    ]
    tables = write_tables(
        tmp_path,
        lexicon=[],
        track_phrases=[
            {"phrase_id": 1, "phrase": "bag"},
            {"phrase_id": 2, "phrase": "lost"},
        ],
    )
    for file_index in range(20):
        indexed_texts = list(enumerate(texts))[file_index::20]
        tweet = {"received_at": at(1), "lang": "en", "retweet_of": 7}
        append_table_file(
            tmp_path,
            "tweets",
            [tweet | {"tweet_id": n, "text": text} for n, text in indexed_texts],
        )
        message = {"topic": "t", "partition_no": 0, "sent_at": at(1)}
        messages = [
            message | {"offset_no": n, "msg_key": text} for n, text in indexed_texts
        ]
        append_table_file(tmp_path, "topic_messages", messages)
    with work_done(spark) as job_metrics:
        assert job(spark, tables).collect()
    assert 0 < job_metrics["bytes_shuffled"] < sum(map(len, texts)) / 5
