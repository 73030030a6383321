"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except packing preserve the ``documents`` schema.

Every stage treats null text as an empty string, sorts null ids last, and treats a null language or
source as a distinct value. Texts are never truncated, and empty input produces empty output. The
dedup stages keep one copy of each duplicate row; the other stages treat all copies identically.
Extra columns, regardless of name, are passed through until packing drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonemill.llm.exact_dedup import drop_exact_duplicates
from tonemill.llm.jobs import pack_and_list_segments, build_training_mix
from tonemill.llm.quality import drop_low_quality
from tonemill.llm.rows import materialise
from tonemill.llm.simhash import drop_near_duplicates
from tonemill.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the document with the smallest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle=3, max_distance=2)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the training mix, emitting each zero to three times."""
    return build_training_mix(docs).documents()


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences and return the segments with their token ids."""
    return pack_and_list_segments(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each output as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents", spread=True)
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs
