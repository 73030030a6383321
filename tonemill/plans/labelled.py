"""Jobs that load, validate and summarise the hand-labelled airline tweets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    unix_date,
)

from tonemill.functions.reuse import prevent_pushdown
from tonemill.functions.times import parse_offset_time, utc_day
from tonemill.operators.deliveries import (
    LabelStore,
    count_anomalies_per_file,
    load_records,
)
from tonemill.operators.filters import drop_null_text
from tonemill.operators.groups import grand_total, rank_by_count, with_group_total
from tonemill.operators.labels import LABEL_COLUMN, LABELS, validate_and_quarantine
from tonemill.plans import inputs
from tonemill.sources.labelled_csv import read_lines, read_records, split_records
from tonemill.sources.tables import read_table
from tonemill.workspace import checkpoint_dataframe, make_unique_path

TREND_DAYS = 7


def read_labelled_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Read the delivered CSV files line by line, as training does, dropping rows with null text."""
    lines = read_lines(spark, inputs.restore_csv_deliveries(spark, tables))
    return drop_null_text(lines).select(
        "file_id", "tweet_id", LABEL_COLUMN, "airline", "text"
    )


def load_labelled_csv_multiline(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Load the delivered CSVs, preserving multiline text and quarantining malformed records."""
    records = read_records(spark, inputs.restore_csv_deliveries(spark, tables))
    folder = folder or make_unique_path(spark, "loaded")
    return load_records(records, f"{folder}/records", f"{folder}/quarantine")


def csv_damage_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count each file's malformed records, and multiline ones a line-based read would split."""
    return count_anomalies_per_file(
        read_table(spark, tables, "airline_csv_files", spread=True)
    )


def merge_label_deliveries(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Merge the deliveries in two batches, oldest first, and return each tweet's latest record."""
    archive = read_table(spark, tables, "airline_csv_files", spread=True)
    median_id = archive.agg(percentile_approx("file_id", 0.5)).first()[0]
    is_first_batch = col("file_id") <= lit(median_id)
    store = LabelStore(spark, folder or make_unique_path(spark, "label-store"))
    store.merge(split_records(archive.where(is_first_batch)))
    store.merge(split_records(archive.where(~is_first_batch)))
    return store.labels.read().select(
        "tweet_id", "file_id", LABEL_COLUMN, "airline", "text"
    )


def validate_labelled_rows(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Validate labelled rows for training, marking each as usable or with its rejection reason."""
    folder = folder or make_unique_path(spark, "validated")
    tweets = read_table(spark, tables, "airline_tweets")
    validated = validate_and_quarantine(
        tweets, f"{folder}/usable", f"{folder}/quarantine"
    )
    return validated.select("row_id", "verdict")


def airline_daily_sentiment(spark: SparkSession, tables: str) -> DataFrame:
    """Count labels per airline and day, with daily and rolling 7-day net sentiment."""
    day = utc_day(parse_offset_time(col("tweet_created")))
    daily_counts = (
        read_table(spark, tables, "airline_tweets")
        .where(col("airline").isNotNull() & col(LABEL_COLUMN).isin(*LABELS))
        .withColumn("tweet_day", prevent_pushdown(day))
        .where(col("tweet_day").isNotNull())
        .groupBy("airline", "tweet_day")
        .agg(
            *(
                count_if(col(LABEL_COLUMN) == label).alias(f"{label}_rows")
                for label in LABELS
            )
        )
    )
    net_count = col("positive_rows") - col("negative_rows")
    total_count = col("negative_rows") + col("neutral_rows") + col("positive_rows")
    airline_window = Window.partitionBy("airline").orderBy(unix_date("tweet_day"))
    rolling_window = airline_window.rangeBetween(1 - TREND_DAYS, 0)
    return daily_counts.withColumns(
        {
            "net_sentiment": net_count / total_count,
            "net_sentiment_7d": F.sum(net_count).over(rolling_window)
            / F.sum(total_count).over(rolling_window),
        }
    )


def airline_complaint_reasons(spark: SparkSession, tables: str) -> DataFrame:
    """Rank each airline's complaint reasons, with their airline-level and overall shares."""
    counts = checkpoint_dataframe(
        read_table(spark, tables, "airline_tweets")
        .where((col(LABEL_COLUMN) == "negative") & col("airline").isNotNull())
        .groupBy("airline", coalesce("negative_reason", lit("Unknown")).alias("reason"))
        .agg(count("*").alias("row_count"))
    )
    totals = with_group_total(counts, ["airline"], "row_count", "airline_rows")
    reason_total = F.sum("row_count").over(Window.partitionBy("reason"))
    return rank_by_count(totals, ["airline"], "row_count", "reason_rank").select(
        *counts.columns,
        (col("row_count") / col("airline_rows")).alias("share"),
        (reason_total / grand_total(counts, "row_count")).alias("overall_share"),
        "reason_rank",
    )
