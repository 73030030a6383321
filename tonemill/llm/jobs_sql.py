"""DuckDB reference queries for the corpus jobs whose output can be expressed in SQL."""

_WORDS_CTE = r"""
    texts AS (
        SELECT doc_id, coalesce(text, '') AS text,
               regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents
    )
"""

EXACT_DUPLICATES = r"""
    WITH normalised AS (
        SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
        FROM documents
    )
    SELECT doc_id,
           min(doc_id) OVER equals AS keep_id,
           count(*) OVER equals AS group_size,
           row_number() OVER (equals ORDER BY doc_id NULLS LAST) = 1 AS kept,
           sha256(content) AS text_sha256
    FROM normalised
    WINDOW equals AS (PARTITION BY content)
"""

SHARED_LINES = r"""
    WITH split AS (
        SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
    ),
    lines AS (
        SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split
    ),
    keyed AS (
        SELECT *, translate(
            regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS key
        FROM lines
    ),
    judged AS (
        SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
        FROM keyed
    )
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
           sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), ''))
               AS kept_sha256
    FROM judged GROUP BY doc_id
"""

REPEATED_PASSAGES = f"""
    WITH {_WORDS_CTE},
    words AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
    ),
    windows AS (
        SELECT *, count(*) OVER ahead = 35 AS is_whole, string_agg(word, ' ') OVER ahead AS phrase
        FROM words
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
        )
    ),
    counted AS (
        SELECT *, is_whole AND count(*) OVER (PARTITION BY phrase) > 1 AS twice FROM windows
    ),
    covered AS (
        SELECT doc_id, word, place,
               bool_or(twice) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
        FROM counted
    )
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
               AS kept_sha256
    FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

# Covers only the quality_verdicts columns that do not depend on the sketches.
QUALITY_COUNTS = rf"""
    WITH {_WORDS_CTE},
    windows AS (
        SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
               unnest([words[i:i + 4] FOR i IN range(1, len(words) - 3)]) AS phrase
        FROM texts
    ),
    repeated AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
    covered AS (
        SELECT doc_id, count(DISTINCT place) AS repeats
        FROM (SELECT doc_id, unnest(range(start, start + 5)) AS place FROM repeated) GROUP BY doc_id
    ),
    lined AS (
        SELECT *, [l FOR l IN string_split(text, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')]
            AS lines
        FROM texts
    )
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeats, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM lined LEFT JOIN covered USING (doc_id)
"""
