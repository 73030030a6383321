"""DuckDB reference queries for the feed and filter jobs."""

from tonemill.plans.inputs_sql import (
    MENTIONS_KEYWORD,
    PARSED_FEED,
    PHRASE_MATCHES,
    TOKENIZED_PHRASES,
    utc_hour,
    with_scores,
    words,
)

STREAM_READ_FEED = f"""
    SELECT
        line_id,
        id AS tweet_id,
        CASE WHEN milliseconds <= 253402300799999
            THEN make_timestamptz(milliseconds * 1000) END AS created_at,
        CASE WHEN json_type(line, '$.user.id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(line ->> '$.user.id' AS BIGINT) END AS author_id,
        text,
        lang
    FROM (
        SELECT *, CASE
            WHEN json_type(line, '$.timestamp_ms') = 'VARCHAR'
                AND regexp_full_match(line ->> '$.timestamp_ms', '[0-9]+')
            THEN try_cast(line ->> '$.timestamp_ms' AS BIGINT) END AS milliseconds
        FROM ({PARSED_FEED}))
    WHERE kind = 'status'
"""

_UNDELETED_STATUSES = f"""
    WITH feed AS ({PARSED_FEED})
    SELECT id, line_id, text FROM feed
    WHERE kind = 'status' AND lang = 'en'
        AND id NOT IN (SELECT deleted_id FROM feed WHERE kind = 'delete')
    QUALIFY line_id = max(line_id) OVER (PARTITION BY id)
"""
STREAM_SCORED_STORE_UPSERT = f"""
    {with_scores(_UNDELETED_STATUSES)}
    SELECT id AS tweet_id, line_id, score, sentiment FROM scored
"""

FEED_HEALTH_HOURLY = f"""
    SELECT
        {utc_hour("received_at")} AS hour_start,
        count(*) AS line_count,
        count(*) FILTER (kind = 'status') AS statuses,
        count(*) FILTER (kind = 'delete') AS deletes,
        count(*) FILTER (kind = 'limit') AS limit_notices,
        count(*) FILTER (kind = 'keep_alive') AS keep_alives,
        count(*) FILTER (kind = 'unusable') AS unusable
    FROM ({PARSED_FEED})
    GROUP BY ALL
"""

LATE_LIMIT_SWEEP = """
    SELECT *, late_rows / (SELECT nullif(count(*), 0) FROM tweets) AS late_share
    FROM (
        SELECT limit_seconds, (
            SELECT count(*) FROM tweets
            WHERE received_at > created_at + to_seconds(limit_seconds)) AS late_rows
        FROM (SELECT unnest([10, 60, 600, 3600, 21600, 86400, 259200]) AS limit_seconds))
"""

TRACK_PHRASE_MATCHES = f"""
    SELECT
        phrase_id, topic, count(tweet_id) AS matched_rows,
        count(DISTINCT tweet_id) AS matched_tweets, count(*) FILTER (lang = 'en') AS english_rows
    FROM ({TOKENIZED_PHRASES})
    LEFT JOIN (SELECT *, {words("text")} AS text_words FROM tweets) ON {PHRASE_MATCHES}
    GROUP BY ALL
"""

FILTER_YIELD_BY_LANGUAGE = f"""
    SELECT *, tracked_rows / nullif(sum(tracked_rows) OVER (), 0) AS tracked_share
    FROM (
        SELECT
            lang, count(*) AS row_count, count(*) - count(text) AS null_texts,
            count(*) FILTER ({MENTIONS_KEYWORD}) AS tracked_rows,
            count(*) FILTER (lang = 'en' AND {MENTIONS_KEYWORD}) AS kept_rows
        FROM tweets
        GROUP BY lang)
"""
