"""A lexicon too large to inline in the plan changes how jobs run, but not their results."""

from __future__ import annotations

import pytest

from tests import awkward
from tests.support import (
    assert_same_rows,
    append_table_file,
    run_sql,
    get_reference_sql,
    write_tables,
)
from tonemill.operators.lexicon import MAX_INLINE_TOKENS, JoinedLexicon
from tonemill.plans import inputs, live, scoring, serving

FILLER_ENTRIES = [
    {"token": f"unused{i}", "weight": 1} for i in range(MAX_INLINE_TOKENS)
]


@pytest.mark.parametrize(
    "job",
    [
        live.stream_sentiment_to_topic,
        live.feed_to_dashboard,
        live.stream_multi_topic_routing,
        live.stream_hourly_sentiment,
        live.stream_counts_once_per_tweet,
        live.stream_author_sentiment,
    ],
)
def test_stream_resumes_after_lexicon_exceeds_inline_limit(
    spark, tmp_path, configure, job
):
    configure("spark.sql.shuffle.partitions", "2")
    tables = append_table_file(
        tmp_path, "track_phrases", awkward.TABLES["track_phrases"]
    )
    for batch_index, entries in enumerate([awkward.TABLES["lexicon"], FILLER_ENTRIES]):
        append_table_file(tmp_path, "lexicon", entries)
        for name in ("tweets", "feed_lines"):
            append_table_file(tmp_path, name, awkward.TABLES[name][batch_index::2])
        result = job(spark, tables, f"{tmp_path}/job")
    assert isinstance(inputs.lexicon(spark, tables), JoinedLexicon)
    assert_same_rows(result, run_sql(get_reference_sql(job), tables))


@pytest.mark.parametrize(
    "job", [scoring.custom_scorer_sentiment, serving.sentence_scorer_comparison]
)
def test_negation_works_with_joined_lexicon(spark, tmp_path, awkward_tables, job):
    padded_tables = awkward.TABLES | {
        "lexicon": awkward.TABLES["lexicon"] + FILLER_ENTRIES
    }
    assert_same_rows(
        job(spark, write_tables(tmp_path, **padded_tables)), job(spark, awkward_tables)
    )
