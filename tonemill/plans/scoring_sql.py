"""DuckDB reference queries for the scoring jobs."""

from tonemill.plans.inputs_sql import (
    ENGLISH_TWEETS,
    TRACKED_TWEETS,
    LABELLED_TWEETS,
    SENTENCE_SIZE,
    SENTENCES,
    score_to_sentiment,
    with_scores,
    words,
)

KEYWORD_SENTIMENT_SUMMARY = f"""
    {with_scores(TRACKED_TWEETS)}
    SELECT sentiment, count(*) AS row_count, avg(score) AS mean_score FROM scored GROUP BY ALL
"""

SPLIT_SENTENCES = f"""
    SELECT tweet_id, place::INT AS sentence_no, sentence, {SENTENCE_SIZE}::INT AS sentence_size
    FROM (
        SELECT tweet_id, generate_subscripts(pieces, 1) AS place, unnest(pieces) AS sentence
        FROM (SELECT tweet_id, {SENTENCES} AS pieces FROM tweets))
"""

SENTENCE_CLASSES = f"""
    {with_scores(ENGLISH_TWEETS)}
    SELECT tweet_id, sentence_no::INT AS sentence_no, lexicon_hits, weight_sum, sentence_class
    FROM scored JOIN classes USING (text_id)
"""

TWEET_SENTIMENT_SCORES = f"""
    {with_scores(ENGLISH_TWEETS)}
    SELECT tweet_id, sentence_count, main_class, mean_class, score, sentiment FROM scored
"""

_NEGATED_WEIGHT = """
    CASE WHEN (place > 1 AND word_list[place - 1] IN ('not', 'never'))
           OR (place > 2 AND word_list[place - 2] IN ('not', 'never'))
         THEN -weight ELSE weight END
"""
CUSTOM_SCORER_SENTIMENT = f"""
    {with_scores(ENGLISH_TWEETS, weight=_NEGATED_WEIGHT)}
    SELECT tweet_id, score, sentiment FROM scored
"""

_DOCUMENT_WEIGHTS = """
    (VALUES ('the', 1), ('is', 1), ('of', 1), ('and', -1), ('on', -1), ('to', -1))
    AS given(token, weight)
"""
DOCUMENT_SENTIMENT = f"""
    {with_scores("SELECT * FROM documents WHERE lang = 'en'", _DOCUMENT_WEIGHTS)}
    SELECT doc_id, sentence_count, score, sentiment FROM scored
"""

SCORE_METHOD_AGREEMENT = f"""
    {with_scores(ENGLISH_TWEETS)}
    SELECT
        sentiment AS by_weighted, {score_to_sentiment("mean_class")} AS by_mean, {score_to_sentiment("main_class")} AS by_main,
        count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share
    FROM scored
    GROUP BY by_weighted, by_mean, by_main
"""

SCORER_VS_HUMAN_LABELS = f"""
    {with_scores(LABELLED_TWEETS)}
    SELECT
        airline_sentiment, sentiment, count(*) AS row_count,
        count(*) / sum(count(*)) OVER (PARTITION BY airline_sentiment) AS share,
        avg(score) AS mean_score
    FROM scored
    GROUP BY airline_sentiment, sentiment
"""

BAND_THRESHOLD_SWEEP = f"""
    {with_scores(LABELLED_TWEETS)},
    cuts AS (
        SELECT low_cut, unnest([2.25, 2.5, 2.75, 3, 3.25]::DOUBLE[]) AS high_cut
        FROM (SELECT unnest([1, 1.25, 1.5, 1.75, 2]::DOUBLE[]) AS low_cut)),
    outcomes AS (
        SELECT *, (
            SELECT count(*) FROM scored
            WHERE score > 0 AND airline_sentiment = CASE
                WHEN score < low_cut THEN 'negative' WHEN score < high_cut THEN 'neutral'
                ELSE 'positive' END) AS correct_rows
        FROM cuts)
    SELECT
        *, correct_rows / (SELECT nullif(count(*), 0) FROM scored) AS accuracy,
        correct_rows = max(correct_rows) OVER () AS is_best
    FROM outcomes
"""

DERIVE_LEXICON = f"""
    SELECT
        token, count(*) AS sentence_count, avg(rating) AS mean_rating,
        round(avg(rating) - 2)::INT AS weight
    FROM (
        SELECT unnest(list_distinct({words("sentence")})) AS token, rating
        FROM rated_sentences WHERE rating BETWEEN 0 AND 4)
    GROUP BY token
    HAVING count(*) >= 5
"""
