"""Matching texts against a table of keyword phrases.

A phrase matches a text that contains all its words, in any order. Each phrase is indexed by one of
its words, so a text is only compared with the phrases indexed by its own words, and the cost per
text does not grow with the size of the table.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_except,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode_outer,
    forall,
    length,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tonemill.functions.text import distinct_words
from tonemill.operators.groups import row_hash_bucket, apply_per_bucket
from tonemill.operators.joins import fits_broadcast, join_dimension
from tonemill.workspace import checkpoint_dataframe

# Sentinel token appended to every text for catch-all topics. Real words are never empty.
_MATCH_ALL = ""


def match_phrases(
    texts_df: DataFrame, phrases_df: DataFrame, text_col: str = "text"
) -> DataFrame:
    """Return one row per input row and matching phrase, with ``phrase_id`` added.

    Null texts and phrases without words match nothing.
    """
    tokenized_df = texts_df.withColumn("_words", distinct_words(col(text_col)))
    index_df = _with_phrase_words(phrases_df).select("phrase_id", "_phrase").dropna()
    return _join_matching_phrases(
        tokenized_df, index_df, fits_broadcast(phrases_df)
    ).select(*texts_df.columns, "phrase_id")


def route_to_topics(texts_df: DataFrame, phrases_df: DataFrame) -> DataFrame:
    """Return one row per input row and ``topic`` that has a phrase matching its ``text``.

    A topic with no usable phrase matches every row. Routing is stateless, so it supports streams:
    when several of a topic's phrases match a row, only the first match is emitted. Phrases are
    read once, so a stream must be restarted to pick up new ones.
    """
    index_df = _get_topic_phrases(phrases_df)
    text_words = distinct_words(coalesce("text", lit("")))
    tokenized_df = texts_df.withColumn("_words", array_append(text_words, _MATCH_ALL))
    if fits_broadcast(phrases_df):
        deduped_df = _deduplicate_matches_broadcast(tokenized_df, index_df)
    else:
        phrase = array_join("_phrase", " ").alias("_phrase")
        matches_df = _join_matching_phrases(
            tokenized_df, checkpoint_dataframe(index_df), small=False
        )
        deduped_df = _deduplicate_matches_shuffled(
            matches_df.select("topic", *texts_df.columns, phrase)
        )
    return deduped_df.select("topic", *texts_df.columns)


def _deduplicate_matches_broadcast(
    tokenized_df: DataFrame, index_df: DataFrame
) -> DataFrame:
    """Match against a broadcast index, keeping each topic's first matching phrase per row."""
    sorted_phrases = sort_array(collect_list("_phrase")).alias("_phrases")
    topics_df = checkpoint_dataframe(index_df.groupBy("topic").agg(sorted_phrases))
    exploded_df = topics_df.select(
        "topic", posexplode("_phrases").alias("_place", "_phrase")
    )
    matches_df = join_dimension(
        _join_matching_phrases(tokenized_df, exploded_df, small=True),
        topics_df,
        "topic",
        small=True,
    )
    earlier_phrases = F.slice("_phrases", 1, col("_place"))
    return matches_df.where(
        (col("_place") == 0) | ~exists(earlier_phrases, _text_contains_phrase)
    )


def _deduplicate_matches_shuffled(matches_df: DataFrame) -> DataFrame:
    """Keep the lexicographically first matching phrase for each row and topic.

    Uses a shuffle, so the phrase table can be any size. Duplicate input rows have identical
    matches, so each duplicate keeps one.
    """
    routed_df = matches_df.drop("_phrase")
    if not matches_df.isStreaming:
        min_phrase = F.min("_phrase").over(Window.partitionBy(*routed_df.columns))
        return matches_df.withColumn("_least", min_phrase).where(
            col("_phrase") == col("_least")
        )

    def keep_min_phrase(bucket: pa.Table) -> pa.Table:
        keys_pdf = (
            bucket.select(["topic", "text", "_phrase"])
            .to_pandas()
            .sort_values("_phrase")
        )
        min_phrase = keys_pdf.groupby(["topic", "text"], dropna=False)[
            "_phrase"
        ].transform("first")
        return bucket.take(keys_pdf.index[keys_pdf["_phrase"] == min_phrase].to_numpy())

    bucketed_df = matches_df.withColumn("_lot", row_hash_bucket(routed_df))
    return apply_per_bucket(bucketed_df, "_lot", keep_min_phrase, bucketed_df.schema)


def _with_phrase_words(phrases_df: DataFrame) -> DataFrame:
    """Add each phrase's sorted distinct words as ``_phrase``, or null if it has none."""
    word_list = sort_array(distinct_words(col("phrase")))
    return phrases_df.withColumn("_phrase", when(size(word_list) > 0, word_list))


def _get_topic_phrases(phrases_df: DataFrame) -> DataFrame:
    """Return each topic's distinct phrases, or the catch-all phrase if none is usable."""
    tokenized_df = _with_phrase_words(phrases_df).select("topic", "_phrase")
    catch_all_df = (
        tokenized_df.groupBy("topic")
        .agg(count("_phrase").alias("usable"))
        .where("usable = 0")
    )
    usable_df = tokenized_df.where(col("_phrase").isNotNull()).distinct()
    return usable_df.unionByName(
        catch_all_df.select("topic", lit([_MATCH_ALL]).alias("_phrase"))
    )


def _join_matching_phrases(
    tokenized_df: DataFrame, index_df: DataFrame, small: bool
) -> DataFrame:
    # Use the longest word as the join key: it is usually the rarest, giving the fewest candidates.
    by_length = transform(
        "_phrase", lambda word: struct(length(word), word.alias("word"))
    )
    keyed_index_df = index_df.withColumn("_word", array_max(by_length)["word"])
    candidates_df = tokenized_df.withColumn("_word", explode_outer("_words"))
    # A lambda here would disable whole-stage codegen for the join, copying the row for each word.
    has_all_words = (size("_phrase") == 1) | (
        size(array_except("_phrase", "_words")) == 0
    )
    return join_dimension(candidates_df, keyed_index_df, "_word", small).where(
        has_all_words
    )


def _text_contains_phrase(phrase: Column) -> Column:
    return forall(phrase, lambda word: array_contains("_words", word))
