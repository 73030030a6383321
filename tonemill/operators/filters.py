"""Tweet filters that work on both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tonemill.functions.text import matches_any_phrase

ENGLISH = "en"
DEFAULT_KEYWORDS = ("happy",)


def has_language(lang_code: str = ENGLISH) -> Column:
    """Check whether ``lang`` equals ``lang_code`` exactly; 'EN' and 'en-gb' do not match 'en'."""
    return col("lang") == lang_code


def filter_by_language(tweets: DataFrame, lang_code: str = ENGLISH) -> DataFrame:
    """Return the tweets in the given language."""
    return tweets.where(has_language(lang_code))


def drop_null_text(df: DataFrame) -> DataFrame:
    """Drop rows where ``text`` is null."""
    return df.where(col("text").isNotNull())


def filter_tracked_tweets(
    tweets: DataFrame, keywords: Iterable[str] = DEFAULT_KEYWORDS
) -> DataFrame:
    """Return English tweets matching any keyword phrase, or all English tweets if none is given."""
    return filter_by_language(tweets).where(matches_any_phrase(col("text"), keywords))
