"""Predefined jobs that each run one operator over the documents table with production settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    crc32,
    inline,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    substring,
    trim,
)

from tonemill.llm.encoding import ID_TYPE, Encoder
from tonemill.llm.exact_dedup import find_exact_duplicates
from tonemill.llm.importance import resample_by_importance
from tonemill.llm.line_dedup import remove_duplicate_lines
from tonemill.llm.mixing import Mix, round_robin_weights, mix_sources
from tonemill.llm.packing import pack_documents
from tonemill.llm.quality import evaluate_quality
from tonemill.llm.rows import broadcast_if_small
from tonemill.llm.simhash import find_near_duplicates
from tonemill.llm.substring_dedup import remove_repeated_passages
from tonemill.llm.token_store import read_token_store, write_token_store
from tonemill.llm.words import IRREGULAR_WHITESPACE_PATTERN
from tonemill.sources.tables import read_table, table_path
from tonemill.workspace import make_unique_path

SOURCE_WEIGHTS = (5, 2, 1)


def stored_token_ids(
    spark: SparkSession,
    tables: str,
    folder: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write the corpus to a token store in ``folder``, read it back and checksum each document."""
    folder = folder or make_unique_path(spark, "token-store")
    encoder = Encoder(_get_tokenizer_path(tokenizers, "word_bpe_49k.json"), end_id=2)
    write_token_store(read_table(spark, tables, "documents"), folder, encoder)
    return read_token_store(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32"), "n_bytes"
    )


def packed_sequences(
    spark: SparkSession, tables: str, tokenizers: str | None = None
) -> DataFrame:
    """Return the position of each document segment in the 2,048-token training sequences."""
    return pack_and_list_segments(_read_documents(spark, tables), tokenizers).drop(
        "token_ids"
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    return build_training_mix(_read_documents(spark, tables)).report()


def importance_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Resample the corpus with the documents labelled good as the target set.

    The sampling fraction is the fraction of labels that are good. If there are no quality labels,
    every document is kept.
    """
    docs = _read_documents(spark, tables)
    labels = spark.read.schema("doc_id bigint, quality int").parquet(
        table_path(tables, "labels")
    )
    is_good = col("quality") == 1
    fraction = labels.agg(coalesce(avg(is_good.cast("int")), lit(1.0))).first()[0]
    target_ids = broadcast_if_small(labels.where(is_good).select("doc_id"))
    return resample_by_importance(
        docs, docs.join(target_ids, "doc_id", "left_semi"), fraction
    )


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id kept for that group."""
    return find_exact_duplicates(_read_documents(spark, tables))


def shared_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Count each document's lines that duplicate earlier documents, and hash the remaining text."""
    cleaned = remove_duplicate_lines(_read_documents(spark, tables), min_length=10)
    digest = sha2("text", 256)
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Count each document's words in repeated 35-word windows, and hash the remaining words."""
    cleaned = remove_repeated_passages(_read_documents(spark, tables), window=35)
    digest = sha2(trim(regexp_replace("text", IRREGULAR_WHITESPACE_PATTERN, " ")), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    clustered = find_near_duplicates(
        _read_documents(spark, tables), shingle=3, max_distance=2
    )
    return clustered.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's quality metrics and whether it is typical of its language and source."""
    return evaluate_quality(_read_documents(spark, tables))


JOBS = {
    job.__name__: job
    for job in (
        stored_token_ids,
        packed_sequences,
        source_mix,
        importance_sample,
        exact_duplicates,
        shared_lines,
        repeated_passages,
        near_duplicates,
        quality_verdicts,
    )
}


def build_training_mix(docs: DataFrame) -> Mix:
    """Plan a mix the size of the corpus, with each source capped at three epochs."""
    return mix_sources(
        docs, round_robin_weights(SOURCE_WEIGHTS), budget_share=1.0, max_epochs=3
    )


def pack_and_list_segments(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Pack documents and return one row per segment, with token ids sliced from its sequence."""
    encoder = Encoder(_get_tokenizer_path(tokenizers, "byte_bpe_50k.json"), end_id=1)
    sequences = pack_documents(docs, encoder, length=2048)
    byte_offset, n_bytes = (
        col(name) * ID_TYPE.itemsize for name in ("offset", "length")
    )
    segment_token_ids = substring("token_ids", byte_offset + 1, n_bytes)
    return sequences.select("sequence_id", "token_ids", inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        crc32(segment_token_ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "row_number",
        segment_token_ids.alias("token_ids"),
    )


def _read_documents(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "documents", spread=True)


def _get_tokenizer_path(folder: str | None, name: str) -> Path:
    return Path(folder or os.environ["TOKENIZER_DIR"], name)
