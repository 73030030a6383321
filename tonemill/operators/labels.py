"""Validation and indexing of human-annotated labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_position, col, count, desc, lit, when

from tonemill.operators.groups import add_global_row_number
from tonemill.workspace import materialize_as_parquet

LABEL_COLUMN = "airline_sentiment"
LABELS = ("negative", "neutral", "positive")

USABLE = "usable"


def require_columns(df: DataFrame, *columns: str) -> None:
    """Raise ``ValueError`` if any of the columns is missing."""
    if missing := [name for name in columns if name not in df.columns]:
        raise ValueError(
            f"missing column {', '.join(missing)}; found {', '.join(df.columns)}"
        )


def with_validation_verdict(df: DataFrame) -> DataFrame:
    """Add ``verdict``: the first validation check a training row fails, or 'usable'."""
    require_columns(df, "text", LABEL_COLUMN)
    verdict = (
        when(col("text").isNull(), "no_text")
        .when(col(LABEL_COLUMN).isNull(), "no_label")
        .when(~col(LABEL_COLUMN).isin(*LABELS), "unknown_label")
        .otherwise(USABLE)
    )
    return df.withColumn("verdict", verdict)


def validate_and_quarantine(
    df: DataFrame, output_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid and invalid rows to two new tables and return their union with verdicts."""
    validated_df = with_validation_verdict(df)
    is_usable = col("verdict") == USABLE
    usable_df = materialize_as_parquet(validated_df.where(is_usable), output_path)
    return usable_df.unionByName(
        materialize_as_parquet(validated_df.where(~is_usable), quarantine_path)
    )


def usable_rows(df: DataFrame) -> DataFrame:
    """Return rows with non-null (possibly empty) text and a label in ``LABELS``."""
    require_columns(df, "text", LABEL_COLUMN)
    return df.where(col("text").isNotNull() & col(LABEL_COLUMN).isin(*LABELS))


def build_label_index(df: DataFrame, label_col: str = LABEL_COLUMN) -> DataFrame:
    """Return each distinct label with its ``row_count`` and ``label_index``.

    Labels are indexed from 0.0 by descending frequency, with ties broken by name. Corrupt files
    can put arbitrary text in the label column, so low cardinality is not assumed.
    """
    labelled_df = df.where(col(label_col).isNotNull())
    counts_df = labelled_df.groupBy(label_col).agg(count("*").alias("row_count"))
    indexed_df = add_global_row_number(
        counts_df, [desc("row_count"), label_col], "label_index"
    )
    return indexed_df.withColumn("label_index", col("label_index").cast("double"))


def sort_labels_by_frequency(counts: Mapping[str, int]) -> list[str]:
    """Sort a small set of labels by frequency, in the same order as ``build_label_index``."""
    return sorted(counts, key=lambda label: (-counts[label], label))


def encode_label(label: Column, labels: Sequence[str]) -> Column:
    """Return the label's zero-based index in ``labels`` as a double, or -1.0 if not found."""
    label_array = array(*map(lit, labels)).cast("array<string>")
    return (array_position(label_array, label) - 1).cast("double")
