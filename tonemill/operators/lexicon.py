"""Lexicon-based sentence scoring, and word polarity estimation from rated sentences."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterable, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    avg,
    call_function,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    size,
    struct,
    transform,
    when,
)

from tonemill.functions.sentiment import (
    MAX_CLASS,
    MIN_CLASS,
    NEUTRAL_CLASS,
    array_sum,
    class_from_weight,
)
from tonemill.functions.text import distinct_words, words
from tonemill.operators.groups import row_hash_bucket, apply_per_bucket
from tonemill.operators.joins import fits_broadcast, join_dimension
from tonemill.operators.small_tables import from_records, try_collect_at_most
from tonemill.workspace import make_unique_path, materialize_as_parquet

MAX_INLINE_TOKENS = 100_000


class Lexicon(ABC):
    """A sentence scorer that offsets the neutral class by the sum of the word weights."""

    @abstractmethod
    def weigh(self, tokenized_df: DataFrame) -> DataFrame:
        """Add ``word_weights``, shaped like ``word_lists``, with null for unknown words."""

    def tally(self, df: DataFrame) -> DataFrame:
        """Add ``tallies``: ``lexicon_hits`` and ``weight_sum`` per element of ``sentences``."""

        def summarise_weights(weights: Column) -> Column:
            hit_count = size(weights).alias("lexicon_hits")
            return struct(hit_count, array_sum(weights).alias("weight_sum"))

        known_weights = transform(
            "word_weights", lambda weights: array_compact(weights)
        )
        tallies = transform(known_weights, summarise_weights).alias("tallies")
        return self.weigh(with_word_lists(df)).select(*df.columns, tallies)

    def classify(self, df: DataFrame) -> DataFrame:
        """Add ``sentence_classes``."""
        classes = transform("tallies.weight_sum", class_from_weight)
        return self.tally(df).withColumn("sentence_classes", classes).drop("tallies")


class InlineLexicon(Lexicon):
    """A lexicon embedded in the query plan as hash sets, which avoids a shuffle.

    Tokens that are not lower-case ASCII words can never match and are dropped.
    """

    def __init__(self, weights: Mapping[str, int]):
        self.weights = {
            token: int(weight)
            for token, weight in weights.items()
            if re.fullmatch("[a-z]+", token)
        }
        tokens_by_weight = defaultdict(list)
        for token, weight in self.weights.items():
            tokens_by_weight[weight].append(token)
        # Spark scans a map literal linearly, but optimizes an IN list into a hash set.
        when_clauses = " ".join(
            f"WHEN {_word_in_tokens_sql(tokens)} THEN {weight}L"
            for weight, tokens in sorted(
                tokens_by_weight.items(), key=lambda item: -len(item[1])
            )
        )
        is_known_sql = _word_in_tokens_sql(self.weights)
        self._weight_or_null, self._weight_or_zero = (
            expr(
                f"word -> CASE WHEN NOT {is_known_sql} THEN {default} {when_clauses} END"
            )
            for default in ("bigint(NULL)", "0L")
        )

    def weigh(self, tokenized_df: DataFrame) -> DataFrame:
        def lookup_weights(word_list: Column) -> Column:
            return call_function("transform", word_list, self._weight_or_null)

        return tokenized_df.withColumn(
            "word_weights", transform("word_lists", lookup_weights)
        )

    def classify(self, df: DataFrame) -> DataFrame:
        def classify_sentence(sentence: Column) -> Column:
            weights = call_function("transform", words(sentence), self._weight_or_zero)
            return class_from_weight(array_sum(weights))

        return df.withColumn(
            "sentence_classes", transform("sentences", classify_sentence)
        )


class JoinedLexicon(Lexicon):
    """A lexicon table of any size, joined by token to batch or streaming DataFrames."""

    def __init__(self, lexicon_df: DataFrame):
        self.table = lexicon_df.select("token", col("weight").cast("bigint")).where(
            "token != ''"
        )
        self._is_small = fits_broadcast(self.table)

    def weigh(self, tokenized_df: DataFrame) -> DataFrame:
        return (
            self._weigh_stream(tokenized_df)
            if tokenized_df.isStreaming
            else self._weigh_batch(tokenized_df)
        )

    def _weigh_batch(self, tokenized_df: DataFrame) -> DataFrame:
        # Materialize the generated ids so they are stable across both reads and any retries.
        texts_df = materialize_as_parquet(
            tokenized_df.withColumn("_owner", monotonically_increasing_id()),
            make_unique_path(tokenized_df.sparkSession, "texts"),
        )
        weight_map = map_from_entries(collect_list(struct("token", "weight")))
        tokens_df = texts_df.select(
            "_owner", explode(_distinct_words("word_lists")).alias("token")
        )
        matches_df = join_dimension(tokens_df, self.table, "token", self._is_small)
        weights_df = matches_df.groupBy("_owner").agg(weight_map.alias("_known"))

        def lookup_weights(word_list: Column) -> Column:
            return transform(word_list, lambda word: col("_known")[word])

        word_weights = transform("word_lists", lookup_weights).alias("word_weights")
        return texts_df.join(weights_df, "_owner", "left").select(
            *tokenized_df.columns, word_weights
        )

    def _weigh_stream(self, tokenized_df: DataFrame) -> DataFrame:
        """Look up weights statelessly, giving each micro-batch bucket only the entries it needs.

        Each input row passes through the join attached to an empty sentinel token. A separate
        branch for the rows would count as a second source, so a checkpoint written with an inline
        lexicon could not be resumed.
        """

        def add_word_weights(bucket: pa.Table) -> pa.Table:
            texts = bucket.filter(bucket["row"].is_valid()).select(["row"])
            word_lists = texts["row"].combine_chunks().field("word_lists")
            sentences = word_lists.values
            token_indices = pc.index_in(
                sentences.values, bucket["token"].combine_chunks()
            )
            weights = bucket["weight"].combine_chunks().take(token_indices)
            for list_array in (sentences, word_lists):
                weights = pa.ListArray.from_arrays(list_array.offsets, weights)
            return texts.append_column("word_weights", weights)

        token = explode(array_append(_distinct_words("row.word_lists"), "")).alias(
            "token"
        )
        bucketed_df = tokenized_df.select(
            row_hash_bucket(tokenized_df).alias("lot"), struct("*").alias("row")
        )
        tokens_df = bucketed_df.select("lot", "row", token)
        tokens_df = tokens_df.withColumn("row", when(col("token") == "", col("row")))
        sentinel_df = from_records(
            tokenized_df.sparkSession, [{"token": ""}], "token string, weight bigint"
        )
        matches_df = join_dimension(
            tokens_df, self.table.union(sentinel_df), "token", self._is_small
        )
        template_df = bucketed_df.select(
            "row", lit(None).cast("array<array<bigint>>").alias("word_weights")
        )
        return apply_per_bucket(
            matches_df, "lot", add_word_weights, template_df.schema
        ).select("row.*", "word_weights")


def with_word_lists(df: DataFrame) -> DataFrame:
    """Add ``word_lists`` by tokenizing each element of ``sentences``."""
    return df.withColumn("word_lists", transform("sentences", words))


def load_lexicon(
    lexicon_df: DataFrame, max_inline_tokens: int = MAX_INLINE_TOKENS
) -> Lexicon:
    """Build a lexicon from unique tokens and weights: inline if small, otherwise join-based."""
    rows = try_collect_at_most(lexicon_df.select("token", "weight"), max_inline_tokens)
    return JoinedLexicon(lexicon_df) if rows is None else InlineLexicon(dict(rows))


def filter_valid_ratings(ratings_df: DataFrame) -> DataFrame:
    """Return rows with a non-null ``sentence`` and a ``rating`` in the five-class range."""
    is_valid_rating = col("rating").between(MIN_CLASS, MAX_CLASS)
    return ratings_df.where(col("sentence").isNotNull() & is_valid_rating)


def compute_word_polarities(ratings_df: DataFrame, min_sentences: int = 5) -> DataFrame:
    """Compute each word's weight as the rounded offset of its mean sentence rating from neutral.

    Words in fewer than ``min_sentences`` sentences are too rare to estimate and are dropped.
    """
    tokens_df = filter_valid_ratings(ratings_df).select(
        explode(distinct_words(col("sentence"))).alias("token"), "rating"
    )
    return (
        tokens_df.groupBy("token")
        .agg(count("*").alias("sentence_count"), avg("rating").alias("mean_rating"))
        .where(col("sentence_count") >= min_sentences)
        .withColumn("weight", F.round(col("mean_rating") - NEUTRAL_CLASS).cast("int"))
    )


def _distinct_words(word_lists_col: str) -> Column:
    return array_distinct(flatten(word_lists_col))


def _word_in_tokens_sql(tokens: Iterable[str]) -> str:
    # A SQL string takes a single JVM call, whereas Column.isin makes one call per token.
    in_list = ", ".join(f"'{token}'" for token in tokens)
    return f"word IN ({in_list})" if in_list else "false"
