"""DuckDB reference queries for the topic jobs."""

from tonemill.plans.inputs_sql import (
    PHRASE_MATCHES,
    SENTIMENTS,
    TOKENIZED_PHRASES,
    utc_day,
    words,
)

_MESSAGES = "(SELECT DISTINCT * FROM topic_messages)"
_IS_VALID = f"msg_key IS NOT NULL AND msg_value IN {SENTIMENTS}"

TOPIC_TO_SEARCH_INDEX = f"""
    SELECT
        topic, partition_no, offset_no, sent_at, {utc_day("sent_at")} AS index_day,
        msg_key AS text, msg_value AS sentiment
    FROM {_MESSAGES}
    WHERE {_IS_VALID}
"""

TOPIC_SENTIMENT_COUNTS = f"""
    SELECT
        topic, CASE WHEN msg_value IN {SENTIMENTS} THEN msg_value ELSE 'INVALID' END AS sentiment,
        count(*) AS messages, count(*) / sum(count(*)) OVER (PARTITION BY topic) AS share
    FROM {_MESSAGES}
    GROUP BY topic, sentiment
"""

STREAM_NEGATIVE_ALERTS = f"""
    SELECT
        topic, to_timestamp((floor(epoch(sent_at) / 900) - earlier) * 900) AS window_start,
        count(*) AS messages, count(*) FILTER (msg_value = 'NEGATIVE') AS negatives,
        negatives / messages AS negative_share
    FROM (SELECT *, unnest(range(4)) AS earlier FROM {_MESSAGES})
    WHERE msg_value IN ('NEGATIVE', 'NEUTRAL', 'POSITIVE')
    GROUP BY topic, window_start
    HAVING messages >= 5 AND 2 * negatives > messages
"""

TOPIC_LATEST_LABEL_PER_KEY = """
    SELECT topic, msg_key, msg_value, sent_at
    FROM topic_messages
    WHERE msg_key IS NOT NULL
    QUALIFY msg_value IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY topic, msg_key ORDER BY sent_at DESC, partition_no DESC, offset_no DESC)
"""

TOPIC_DELIVERY_AUDIT = """
    SELECT
        topic, partition_no, count(*) AS messages, sum(copies - 1)::BIGINT AS reread_rows,
        min(offset_no) AS first_offset, max(offset_no) AS last_offset,
        coalesce(sum(skipped), 0)::BIGINT AS missing_offsets, count(*) FILTER (skipped > 0) AS gaps,
        count(*) FILTER (attempt > 1) AS resent, count(*) FILTER (steps_back) AS out_of_order
    FROM (
        SELECT
            *,
            offset_no - lag(offset_no) OVER in_order - 1 AS skipped,
            sent_at < lag(sent_at) OVER in_order AS steps_back,
            row_number() OVER (
                PARTITION BY topic, partition_no, msg_key, msg_value, sent_at ORDER BY offset_no
            ) AS attempt
        FROM (SELECT *, count(*) AS copies FROM topic_messages GROUP BY ALL)
        WINDOW in_order AS (PARTITION BY topic, partition_no ORDER BY offset_no))
    GROUP BY topic, partition_no
"""

TOPIC_KEYWORD_SEARCH = f"""
    SELECT
        phrase_id,
        row_number() OVER (
            PARTITION BY phrase_id ORDER BY sent_at DESC, messages.topic, partition_no, offset_no
        )::INT AS hit_rank,
        sent_at, msg_key, msg_value,
        count(*) OVER (PARTITION BY phrase_id) AS total_hits
    FROM (SELECT *, {words("msg_key")} AS text_words FROM {_MESSAGES}) AS messages
    JOIN ({TOKENIZED_PHRASES}) ON {PHRASE_MATCHES}
    QUALIFY hit_rank <= 10
"""

TOPIC_TERM_CLOUD = f"""
    SELECT
        topic, msg_value AS sentiment, word, count(*) AS messages,
        row_number() OVER (
            PARTITION BY topic, msg_value ORDER BY count(*) DESC, word)::INT AS word_rank
    FROM (
        SELECT *, unnest(list_distinct({words("msg_key")})) AS word
        FROM {_MESSAGES} WHERE {_IS_VALID})
    WHERE word NOT IN (SELECT word FROM stop_words)
    GROUP BY topic, msg_value, word
    QUALIFY word_rank <= 25
"""

APPROX_HEAVY_MESSAGE_KEYS = """
    SELECT
        topic, msg_key, sum(count(*)) OVER (PARTITION BY topic)::BIGINT AS topic_rows,
        count(*) AS estimated_rows
    FROM topic_messages
    WHERE msg_key IS NOT NULL
    GROUP BY topic, msg_key
    QUALIFY 100 * estimated_rows >= topic_rows
"""

_HOUR_START = "to_timestamp(floor(epoch(sent_at) / 3600) * 3600)"

SEARCH_INDEX_RETENTION = f"""
    SELECT
        topic, {_HOUR_START} AS hour_start, sentiment,
        if(expired, NULL, partition_no) AS partition_no, if(expired, NULL, offset_no) AS offset_no,
        if(expired, NULL, text) AS text, expired, count(*) AS messages
    FROM (SELECT *, index_day < DATE '2025-02-28' AS expired FROM ({TOPIC_TO_SEARCH_INDEX}))
    GROUP BY ALL
"""

STREAM_TRENDING_WORDS = f"""
    WITH used AS (
        SELECT topic, {_HOUR_START} AS hour_start, msg_value, {words("msg_key")} AS words
        FROM {_MESSAGES} WHERE msg_key IS NOT NULL),
    frequent AS (
        SELECT
            topic, hour_start, word, count(*) AS messages,
            count(*) FILTER (msg_value = 'NEGATIVE') AS negatives,
            count(*) FILTER (msg_value = 'POSITIVE') AS positives
        FROM (SELECT *, unnest(list_distinct(words)) AS word FROM used)
        WHERE word NOT IN (SELECT word FROM stop_words)
        GROUP BY ALL HAVING messages >= 3),
    around AS (
        SELECT
            frequent.*, used.hour_start < frequent.hour_start AS is_earlier,
            list_contains(words, word) AS has_word
        FROM frequent JOIN used USING (topic)
        WHERE epoch(frequent.hour_start) - epoch(used.hour_start) BETWEEN 0 AND 86400)
    SELECT
        topic, hour_start, word, messages, count(*) FILTER (NOT is_earlier) AS hour_total,
        count(*) FILTER (is_earlier AND has_word) AS earlier_messages,
        count(*) FILTER (is_earlier) AS earlier_total,
        messages * (earlier_total + 1) / (hour_total * (earlier_messages + 1)) AS lift,
        negatives, positives
    FROM around
    GROUP BY topic, hour_start, word, messages, negatives, positives
    HAVING lift >= 3
"""
