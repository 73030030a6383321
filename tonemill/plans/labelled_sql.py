"""DuckDB reference queries for the labelled tweet jobs."""

from tonemill.plans.inputs_sql import utc_day

# Each regex match is one field plus its trailing comma or line terminator. A running count of
# line terminators gives the record number.
_WITH_RECORDS = r"""
    WITH pieces AS (
        SELECT file_id, generate_subscripts(matches, 1) AS place, unnest(matches) AS piece
        FROM (
            SELECT file_id, regexp_extract_all(
                csv_text, '(?:"(?:[^"]|"")*"?)?[^,\n]*[,\n]?') AS matches
            FROM airline_csv_files)),
    parts AS (
        SELECT file_id, place, unnest(regexp_extract(
            piece, '^(?:"((?:[^"]|"")*)"?)?([^,\n]*?)(,|\r?\n|)$', ['quoted', 'plain', 'ending'])),
            piece
        FROM pieces WHERE piece <> ''),
    numbered AS (
        SELECT *, count(*) FILTER (ending LIKE '%' || chr(10)) OVER (
            PARTITION BY file_id ORDER BY place
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS record_no
        FROM parts),
    records AS (
        SELECT
            file_id, record_no,
            list(nullif(replace(quoted, '""', '"') || plain, '') ORDER BY place) AS fields,
            1 + count(*) FILTER (ending = ',') AS field_count,
            bool_or(contains(quoted, chr(10))) AS spans_lines
        FROM numbered
        WHERE record_no > 0
        GROUP BY file_id, record_no
        HAVING field_count > 1 OR bool_or(piece <> ending))
"""

LOAD_LABELLED_CSV_MULTILINE = f"""
    {_WITH_RECORDS}
    SELECT
        file_id, fields[1] AS tweet_id, fields[2] AS airline_sentiment,
        fields[3] AS sentiment_confidence, fields[4] AS negative_reason, fields[5] AS airline,
        fields[6] AS author_name, fields[7] AS retweet_count, fields[8] AS text,
        fields[9] AS tweet_created
    FROM records
    WHERE field_count = 9
"""

CSV_DAMAGE_REPORT = f"""
    {_WITH_RECORDS}
    SELECT
        file_id, count(record_no) AS records,
        count(*) FILTER (spans_lines) AS multiline_records,
        count(*) FILTER (field_count < 9) AS short_records,
        count(*) FILTER (field_count > 9) AS long_records,
        count(record_no) FILTER (fields[8] IS NULL) AS textless_records
    FROM airline_csv_files LEFT JOIN records USING (file_id)
    GROUP BY file_id
"""

MERGE_LABEL_DELIVERIES = f"""
    {_WITH_RECORDS}
    SELECT
        fields[1] AS tweet_id, file_id, fields[2] AS airline_sentiment, fields[5] AS airline,
        fields[8] AS text
    FROM records
    WHERE field_count = 9 AND regexp_full_match(fields[1], '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY fields[1] ORDER BY file_id DESC, record_no DESC) = 1
"""

VALIDATE_LABELLED_ROWS = """
    SELECT row_id, CASE
        WHEN text IS NULL THEN 'no_text'
        WHEN airline_sentiment IS NULL THEN 'no_label'
        WHEN airline_sentiment NOT IN ('negative', 'neutral', 'positive') THEN 'unknown_label'
        ELSE 'usable' END AS verdict
    FROM airline_tweets
"""

_CREATED = r"""
    CASE WHEN regexp_full_match(tweet_created, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d [+-]\d{4}')
        THEN try_strptime(tweet_created, '%Y-%m-%d %H:%M:%S %z') END
"""
AIRLINE_DAILY_SENTIMENT = f"""
    SELECT
        * EXCLUDE (all_rows),
        (positive_rows - negative_rows) / all_rows AS net_sentiment,
        sum(positive_rows - negative_rows) OVER week / sum(all_rows) OVER week AS net_sentiment_7d
    FROM (
        SELECT
            airline, {utc_day(_CREATED)} AS tweet_day, count(*) AS all_rows,
            count(*) FILTER (airline_sentiment = 'negative') AS negative_rows,
            count(*) FILTER (airline_sentiment = 'neutral') AS neutral_rows,
            count(*) FILTER (airline_sentiment = 'positive') AS positive_rows
        FROM airline_tweets
        WHERE airline IS NOT NULL AND tweet_day IS NOT NULL
            AND airline_sentiment IN ('negative', 'neutral', 'positive')
        GROUP BY ALL)
    WINDOW week AS (
        PARTITION BY airline ORDER BY tweet_day
        RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

AIRLINE_COMPLAINT_REASONS = """
    SELECT
        airline, coalesce(negative_reason, 'Unknown') AS reason, count(*) AS row_count,
        count(*) / sum(count(*)) OVER (PARTITION BY airline) AS share,
        sum(count(*)) OVER (PARTITION BY reason) / sum(count(*)) OVER () AS overall_share,
        rank() OVER (PARTITION BY airline ORDER BY count(*) DESC)::INT AS reason_rank
    FROM airline_tweets
    WHERE airline_sentiment = 'negative' AND airline IS NOT NULL
    GROUP BY airline, reason
"""
