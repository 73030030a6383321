"""DuckDB reference queries for the streaming jobs' output after all input is processed."""

from tonemill.plans.inputs_sql import (
    ENGLISH_TWEETS,
    TRACKED_TWEETS,
    MENTIONS_KEYWORD,
    PARSED_FEED,
    PHRASE_MATCHES,
    TOKENIZED_PHRASES,
    utc_day,
    utc_hour,
    with_scores,
    words,
)

STREAM_SENTIMENT_TO_TOPIC = f"""
    {with_scores(TRACKED_TWEETS)}
    SELECT text AS key, sentiment AS value FROM scored
"""

_TRACKED_STATUSES = f"""
    SELECT received_at, text FROM ({PARSED_FEED})
    WHERE kind = 'status' AND lang = 'en' AND {MENTIONS_KEYWORD}
"""
FEED_TO_DASHBOARD = f"""
    {with_scores(_TRACKED_STATUSES)}
    SELECT {utc_hour("received_at")} AS hour_start, sentiment, count(*) AS messages
    FROM scored
    GROUP BY ALL
"""

STREAM_MULTI_TOPIC_ROUTING = f"""
    {with_scores(ENGLISH_TWEETS)},
    phrases AS ({TOKENIZED_PHRASES}),
    deliveries AS (
        SELECT tweet_id, text, sentiment, {words("text")} AS text_words, count(*) AS copies
        FROM scored
        GROUP BY tweet_id, text, sentiment),
    routes AS (
        SELECT DISTINCT topic, tweet_id, text, sentiment, copies
        FROM deliveries
        JOIN (
            SELECT *, coalesce(max(len(phrase_words)) OVER (PARTITION BY topic), 0) = 0 AS takes_all
            FROM phrases)
        ON takes_all OR {PHRASE_MATCHES})
    SELECT topic, tweet_id, text AS key, sentiment AS value
    FROM (SELECT *, unnest(range(copies)) FROM routes)
"""

STREAM_SENTIMENT_RESTART = f"""
    {with_scores(TRACKED_TWEETS)}
    SELECT tweet_id, received_at, sentiment FROM scored
"""

STREAM_HOURLY_SENTIMENT = f"""
    {with_scores(TRACKED_TWEETS)}
    SELECT
        {utc_hour("created_at")} AS hour_start, sentiment, count(*) AS row_count,
        count(*) FILTER (received_at > created_at + INTERVAL 10 MINUTES) AS late_rows,
        avg(score) AS mean_score
    FROM scored
    GROUP BY ALL
"""

STREAM_COUNTS_ONCE_PER_TWEET = f"""
    {with_scores(TRACKED_TWEETS)}
    SELECT {utc_day("created_at")} AS tweet_day, sentiment, count(DISTINCT tweet_id) AS tweet_count
    FROM scored
    GROUP BY ALL
"""

STREAM_AUTHOR_SENTIMENT = f"""
    {with_scores(ENGLISH_TWEETS)}
    SELECT
        author_id, count(*) AS row_count,
        count(*) FILTER (sentiment = 'NEGATIVE') AS negative_rows,
        avg(score) FILTER (sentence_count > 0) AS mean_score,
        last(sentiment ORDER BY created_at, tweet_id, received_at) AS latest_sentiment
    FROM scored
    GROUP BY author_id
"""
