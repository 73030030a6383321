"""DuckDB SQL fragments shared by the reference queries."""

from __future__ import annotations

ENGLISH_TWEETS = "SELECT * FROM tweets WHERE lang = 'en'"
MENTIONS_KEYWORD = (
    "regexp_matches(text, '(^|[^A-Za-z])[Hh][Aa][Pp][Pp][Yy]([^A-Za-z]|$)')"
)
TRACKED_TWEETS = f"{ENGLISH_TWEETS} AND {MENTIONS_KEYWORD}"
LATEST_DELIVERIES = """
    SELECT * FROM tweets
    QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY received_at DESC) = 1
"""
AIRLINE_TEXTS = "SELECT * FROM airline_tweets WHERE text IS NOT NULL"
LABELLED_TWEETS = (
    f"{AIRLINE_TEXTS} AND airline_sentiment IN ('negative', 'neutral', 'positive')"
)
SENTIMENTS = "('NEGATIVE', 'NEUTRAL', 'POSITIVE', 'NOT_UNDERSTOOD')"
WHITE_SPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

SENTENCES = rf"""
    list_filter(
        list_transform(
            regexp_extract_all(text, '[^.!?\n]+[.!?]*'), lambda piece: trim(piece, {WHITE_SPACE})),
        lambda piece: piece <> '')
"""
SENTENCE_SIZE = r"length(regexp_replace(sentence, '[\x{10000}-\x{10FFFF}]', 'xx', 'g'))"

PARSED_FEED = f"""
    SELECT
        *,
        CASE
            WHEN id IS NOT NULL AND text IS NOT NULL THEN 'status'
            WHEN deleted_id IS NOT NULL THEN 'delete'
            WHEN json_type(line, '$.limit.track') IN ('BIGINT', 'UBIGINT') THEN 'limit'
            WHEN trim(payload, {WHITE_SPACE}) = '' THEN 'keep_alive'
            ELSE 'unusable'
        END AS kind
    FROM (
        SELECT
            *,
            CASE WHEN json_type(line, '$.id') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(line ->> '$.id' AS BIGINT) END AS id,
            CASE WHEN json_type(line, '$.delete.status.id') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(line ->> '$.delete.status.id' AS BIGINT) END AS deleted_id,
            CASE WHEN json_type(line, '$.text') = 'VARCHAR' THEN line ->> '$.text' END AS text,
            CASE WHEN json_type(line, '$.lang') = 'VARCHAR' THEN line ->> '$.lang' END AS lang
        FROM (SELECT *, try_cast(payload AS JSON) AS line FROM feed_lines))
"""


def words(text: str) -> str:
    """Return SQL that extracts runs of ASCII letters from ``text`` as a list of lowercase words."""
    return f"list_transform(regexp_extract_all({text}, '[A-Za-z]+'), lambda run: lower(run))"


TOKENIZED_PHRASES = f"SELECT *, {words('phrase')} AS phrase_words FROM track_phrases"
PHRASE_MATCHES = "(len(phrase_words) > 0 AND list_has_all(text_words, phrase_words))"


def utc_day(timestamp: str) -> str:
    """Return SQL that converts a timestamp to its UTC date."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def utc_hour(timestamp: str) -> str:
    """Return SQL that truncates a timestamp to the hour in UTC."""
    return f"to_timestamp(floor(epoch({timestamp}) / 3600) * 3600)"


def score_to_sentiment(score: str) -> str:
    """Return SQL that maps a score to its sentiment label."""
    return f"""
        CASE WHEN {score} <= 0 THEN 'NOT_UNDERSTOOD' WHEN {score} < 1.5 THEN 'NEGATIVE'
             WHEN {score} < 3 THEN 'NEUTRAL' ELSE 'POSITIVE' END
    """


def with_scores(source: str, lexicon: str = "lexicon", weight: str = "weight") -> str:
    """Return a WITH clause whose last CTE, ``scored``, adds scores and sentiment to source rows.

    It also defines the CTEs ``source`` and ``classes`` (one row per sentence of each distinct
    text). The ``weight`` expression may reference the sentence's ``word_list`` and ``place``,
    the word's 1-based index in that list.
    """
    return f"""
        WITH source AS ({source}),
        texts AS (
            SELECT text, row_number() OVER (ORDER BY text) AS text_id, {SENTENCES} AS pieces
            FROM (SELECT DISTINCT text FROM source)),
        sentences AS (
            SELECT
                text_id, generate_subscripts(pieces, 1) AS sentence_no, unnest(pieces) AS sentence
            FROM texts),
        occurrences AS (
            SELECT *, generate_subscripts(word_list, 1) AS place, unnest(word_list) AS token
            FROM (SELECT text_id, sentence_no, {words("sentence")} AS word_list FROM sentences)),
        hits AS (
            SELECT text_id, sentence_no, count(*) AS hits, sum({weight}) AS total
            FROM occurrences JOIN {lexicon} USING (token)
            GROUP BY ALL),
        classes AS (
            SELECT
                text_id, sentence_no, {SENTENCE_SIZE} AS size,
                coalesce(hits, 0)::INT AS lexicon_hits, coalesce(total, 0)::BIGINT AS weight_sum,
                greatest(0, least(4, 2 + weight_sum))::INT AS sentence_class
            FROM sentences LEFT JOIN hits USING (text_id, sentence_no)),
        summaries AS (
            SELECT
                text_id,
                count(size)::INT AS sentence_count,
                coalesce(first(sentence_class ORDER BY size DESC, sentence_no), -1) AS main_class,
                coalesce(sum(sentence_class) / count(size), -1) AS mean_class,
                coalesce(sum(sentence_class * size) / sum(size), -1) AS score
            FROM texts LEFT JOIN classes USING (text_id)
            GROUP BY text_id),
        scored AS (
            SELECT source.*, summaries.*, {score_to_sentiment("score")} AS sentiment
            FROM source
            JOIN texts ON source.text IS NOT DISTINCT FROM texts.text
            JOIN summaries USING (text_id))
    """
