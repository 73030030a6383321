"""DuckDB reference queries for the feature jobs."""

from tonemill.plans.inputs_sql import (
    AIRLINE_TEXTS,
    ENGLISH_TWEETS,
    LABELLED_TWEETS,
    WHITE_SPACE,
    utc_day,
)

_TOKENS = rf"""
    CASE WHEN text <> '' AND rtrim(text, {WHITE_SPACE}) = '' THEN []
        ELSE regexp_split_to_array(lower(rtrim(text, {WHITE_SPACE})), '[ \t\n\v\f\r]') END
"""


def _with_terms(source: str) -> str:
    return f"""
        WITH tokenized AS (
            SELECT
                *, {_TOKENS} AS tokens, (SELECT coalesce(list(word), []) FROM stop_words) AS stops
            FROM ({source})),
        texts AS (
            SELECT *, list_filter(tokens, lambda token: NOT list_contains(stops, token)) AS terms
            FROM tokenized),
        uses AS (SELECT row_id, airline_sentiment, unnest(terms) AS term FROM texts)
    """


def _multiply_uint32(value: str, factor: int) -> str:
    return f"(({value})::UBIGINT * {factor} % 4294967296)"


def _rotate_left_uint32(value: str, bits: int) -> str:
    return f"({_multiply_uint32(value, 1 << bits)} | (({value}) >> {32 - bits}))"


def _murmur3_mix_block(block: str) -> str:
    return _multiply_uint32(
        _rotate_left_uint32(_multiply_uint32(block, 0xCC9E2D51), 15), 0x1B873593
    )


# Hash each term's UTF-8 bytes with MurmurHash3 (x86, 32-bit, seed 42), then compute its bucket
# for each feature size.
_BUCKETS = f"""
    term_bytes AS (
        SELECT term, strlen(term) AS size, hex(encode(term)) || '00000000' AS digits
        FROM (SELECT DISTINCT term FROM uses)),
    term_blocks AS (
        SELECT term, size, list_transform(
            list_transform(
                regexp_extract_all(digits, '.{{8}}'),
                lambda block: regexp_replace(block, '(..)(..)(..)(..)', '0x\\4\\3\\2\\1')::UBIGINT),
            lambda block: {_murmur3_mix_block("block")}) AS blocks
        FROM term_bytes),
    mixed AS (
        SELECT
            term,
            xor(xor(blocks[-1], size::UBIGINT), list_reduce(
                [42::UBIGINT] || blocks[:size // 4],
                lambda state, block:
                    ({_rotate_left_uint32("xor(state, block)", 13)} * 5 + {0xE6546B64}) % 4294967296)) AS h1
        FROM term_blocks),
    hashes AS (
        SELECT
            term,
            {_multiply_uint32("xor(h1, h1 >> 16)", 0x85EBCA6B)} AS h2,
            {_multiply_uint32("xor(h2, h2 >> 13)", 0xC2B2AE35)} AS h3,
            xor(h3, h3 >> 16)::BIGINT AS h4,
            h4 - (h4 >> 31) * 4294967296 AS signed_hash
        FROM mixed),
    placed AS (
        SELECT uses.*, buckets, ((signed_hash % buckets + buckets) % buckets)::INT AS bucket
        FROM uses JOIN (SELECT *, unnest([10, 100, 1000]) AS buckets FROM hashes) USING (term))
"""

TOKENIZE_TEXT = f"""
    SELECT row_id, {_TOKENS} AS tokens, len(tokens)::INT AS token_count FROM ({AIRLINE_TEXTS})
"""

REMOVE_STOP_WORDS = f"""
    {_with_terms(AIRLINE_TEXTS)}
    SELECT row_id, terms, (len(tokens) - len(terms))::INT AS removed FROM texts
"""

HASHED_TERM_COUNTS = f"""
    {_with_terms(AIRLINE_TEXTS)}, {_BUCKETS}
    SELECT row_id, buckets, bucket, count(*)::INT AS term_count FROM placed GROUP BY ALL
"""

HASH_COLLISION_REPORT = f"""
    {_with_terms(AIRLINE_TEXTS)}, {_BUCKETS},
    all_buckets AS (
        SELECT buckets, unnest(range(buckets))::INT AS bucket
        FROM (SELECT unnest([10, 100, 1000]) AS buckets))
    SELECT
        buckets, bucket, count(term) AS distinct_terms,
        coalesce(sum(times), 0)::BIGINT AS occurrences,
        first(term ORDER BY times DESC, term) AS top_term,
        coalesce(max(times), 0) AS top_occurrences
    FROM all_buckets
    LEFT JOIN (SELECT buckets, bucket, term, count(*) AS times FROM placed GROUP BY ALL)
        USING (buckets, bucket)
    GROUP BY buckets, bucket
"""

INDEX_LABELS = f"""
    SELECT
        airline_sentiment, count(*) AS row_count,
        (row_number() OVER (ORDER BY count(*) DESC, airline_sentiment) - 1)::DOUBLE AS label_index
    FROM ({AIRLINE_TEXTS})
    WHERE airline_sentiment IS NOT NULL
    GROUP BY airline_sentiment
"""

LABELLED_FEATURE_TABLE = f"""
    {_with_terms(LABELLED_TWEETS)}, {_BUCKETS},
    indexes AS (
        SELECT
            airline_sentiment,
            (row_number() OVER (ORDER BY count(*) DESC, airline_sentiment) - 1)::DOUBLE AS label
        FROM texts GROUP BY airline_sentiment),
    vectors AS (
        SELECT row_id, list(bucket ORDER BY bucket) AS ids, list(times ORDER BY bucket) AS counts
        FROM (
            SELECT row_id, bucket, count(*)::INT AS times
            FROM placed WHERE buckets = 1000 GROUP BY ALL)
        GROUP BY row_id)
    SELECT row_id, label, coalesce(ids, []) AS bucket_ids, coalesce(counts, []) AS term_counts
    FROM texts JOIN indexes USING (airline_sentiment) LEFT JOIN vectors USING (row_id)
"""

TOP_TERMS_PER_LABEL = f"""
    {_with_terms(LABELLED_TWEETS)}
    SELECT
        airline_sentiment, term,
        row_number() OVER (
            PARTITION BY airline_sentiment ORDER BY count(*) DESC, term)::INT AS term_rank,
        count(*) AS occurrences, count(DISTINCT row_id) AS row_count,
        count(*) / sum(count(*)) OVER (PARTITION BY term) AS label_share
    FROM uses
    WHERE term <> ''
    GROUP BY airline_sentiment, term
    QUALIFY term_rank <= 25
"""

_IS_TERM = "term <> '' AND term NOT IN (SELECT word FROM stop_words)"

LIVE_TERM_DRIFT = f"""
    WITH live AS (
        SELECT
            {utc_day("created_at")} AS tweet_day, term, count(*) AS uses,
            count(*) / sum(count(*)) OVER (PARTITION BY tweet_day) AS p
        FROM (SELECT created_at, unnest({_TOKENS}) AS term FROM ({ENGLISH_TWEETS}))
        WHERE {_IS_TERM} GROUP BY tweet_day, term),
    training AS (
        SELECT term, count(*) / sum(count(*)) OVER () AS q
        FROM (SELECT unnest({_TOKENS}) AS term FROM ({LABELLED_TWEETS}))
        WHERE {_IS_TERM} GROUP BY term),
    daily_training AS (
        SELECT unnest((SELECT list(DISTINCT tweet_day) FROM live)) AS tweet_day, * FROM training)
    SELECT
        tweet_day, sum(uses)::BIGINT AS occurrences,
        coalesce(sum(uses) FILTER (q IS NULL), 0) / sum(uses) AS unseen_share,
        first(term ORDER BY uses DESC, term) FILTER (q IS NULL) AS top_unseen_term,
        (sum(p * log2(2 * p / (p + coalesce(q, 0))))
            + sum(q * log2(2 * q / (q + coalesce(p, 0))))) / 2 AS divergence
    FROM live FULL JOIN daily_training USING (tweet_day, term)
    GROUP BY tweet_day
"""
