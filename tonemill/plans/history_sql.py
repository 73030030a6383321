"""DuckDB reference queries for the history jobs."""

from tonemill.plans.inputs_sql import (
    ENGLISH_TWEETS,
    LATEST_DELIVERIES,
    utc_day,
    with_scores,
)

_LATEST_ENGLISH = f"SELECT * FROM ({LATEST_DELIVERIES}) WHERE lang = 'en'"
_TWEET_DAY = f"{utc_day('created_at')} AS tweet_day"
_SENTIMENT_COUNTS = """
    count(*) AS row_count,
    count(*) FILTER (sentiment = 'POSITIVE') AS positive_rows,
    count(*) FILTER (sentiment = 'NEGATIVE') AS negative_rows
"""

SENTIMENT_BACKFILL = f"""
    {with_scores(_LATEST_ENGLISH)}
    SELECT tweet_id, {_TWEET_DAY}, score, sentiment FROM scored
"""

DAILY_TOP_HASHTAGS = f"""
    {with_scores(ENGLISH_TWEETS)}
    SELECT
        tweet_day, tag,
        row_number() OVER (PARTITION BY tweet_day ORDER BY count(*) DESC, tag)::INT AS tag_rank,
        {_SENTIMENT_COUNTS}
    FROM (
        SELECT
            {_TWEET_DAY}, sentiment,
            unnest(list_distinct(list_transform(hashtags, lambda written: lower(written)))) AS tag
        FROM scored)
    WHERE tag <> ''
    GROUP BY tweet_day, tag
    QUALIFY tag_rank <= 10
"""

SENTIMENT_MAP_CELLS = f"""
    {with_scores(ENGLISH_TWEETS)}
    SELECT
        floor(place.lat)::INT AS cell_lat, floor(place.lon)::INT AS cell_lon, {_SENTIMENT_COUNTS},
        avg(score) FILTER (sentence_count > 0) AS mean_score
    FROM scored
    WHERE abs(place.lat) <= 90 AND abs(place.lon) <= 180 AND NOT (place.lat = 0 AND place.lon = 0)
    GROUP BY ALL
"""

RETWEET_AMPLIFICATION = f"""
    {with_scores(LATEST_DELIVERIES)}
    SELECT
        retweet.retweet_of AS original_id, count(*) AS retweets,
        count(DISTINCT retweet.author_id) AS retweeters,
        coalesce(sum(retweet.followers), 0)::BIGINT AS reach,
        original.sentiment AS original_sentiment
    FROM scored AS retweet
    LEFT JOIN scored AS original
        ON original.tweet_id = retweet.retweet_of AND original.lang = 'en'
    WHERE retweet.retweet_of IS NOT NULL
    GROUP BY ALL
"""

REPLY_THREAD_SENTIMENT = f"""
    WITH RECURSIVE posts AS (
        {with_scores(_LATEST_ENGLISH)}
        SELECT post.tweet_id, post.sentiment, parent.tweet_id AS parent_id
        FROM scored AS post
        LEFT JOIN scored AS parent
            ON parent.tweet_id = post.reply_to AND parent.tweet_id < post.tweet_id),
    members AS (
        SELECT tweet_id AS root_id, sentiment AS root_sentiment, tweet_id, sentiment, 0 AS depth
        FROM posts WHERE parent_id IS NULL
        UNION ALL
        SELECT root_id, root_sentiment, posts.tweet_id, posts.sentiment, depth + 1
        FROM members JOIN posts ON posts.parent_id = members.tweet_id)
    SELECT
        root_id, root_sentiment, count(*) AS replies, max(depth) AS max_depth,
        count(*) FILTER (sentiment = 'NEGATIVE') AS negative_replies,
        count(*) FILTER (sentiment = 'POSITIVE') AS positive_replies
    FROM members
    WHERE depth > 0
    GROUP BY ALL
"""

# Exact baselines for the two approximate aggregation jobs.
EXACT_DISTINCT_AUTHORS = f"""
    {with_scores(ENGLISH_TWEETS)}
    SELECT tweet_day, sentiment, count(*) AS row_count, count(DISTINCT author_id) AS authors
    FROM (SELECT *, {_TWEET_DAY} FROM scored)
    GROUP BY GROUPING SETS ((tweet_day, sentiment), (sentiment))
"""

SORTED_DAILY_SCORES = f"""
    {with_scores(ENGLISH_TWEETS)}
    SELECT {_TWEET_DAY}, list(score ORDER BY score) AS scores
    FROM scored
    WHERE sentence_count > 0
    GROUP BY ALL
"""
