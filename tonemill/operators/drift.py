"""Term distribution drift between live and training texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode_outer,
    greatest,
    least,
    lit,
    log2,
    struct,
    when,
)

from tonemill.operators.groups import grand_total
from tonemill.operators.joins import fits_broadcast, join_dimension
from tonemill.workspace import (
    checkpoint_dataframe,
    make_unique_path,
    materialize_as_parquet,
)


def compute_term_drift(
    live: DataFrame, training: DataFrame, period_col: str
) -> DataFrame:
    """Compare the distribution of non-empty ``terms`` in each live period with the training data.

    Returns each period's ``occurrences``, the fraction unseen in training (``unseen_share``), the
    ``top_unseen_term``, and the Jensen-Shannon ``divergence`` in bits (null if there are no training
    terms). A training term missing from a period contributes half its share to the divergence, so
    these terms are handled in aggregate, avoiding a cross join of periods and vocabulary.
    """
    live_counts = _count_terms(live, period_col)
    training_counts = _count_terms(training)
    totals = checkpoint_dataframe(
        live_counts.groupBy(period_col).agg(F.sum("count").alias("occurrences"))
    )
    training_total = grand_total(training_counts, "count")
    shares = training_counts.select(
        "term", (col("count") / training_total).alias("training_share")
    )
    joined = live_counts.join(shares, "term", "left")
    term_stats = join_dimension(joined, totals, period_col, fits_broadcast(totals))

    live_share = col("count") / col("occurrences")
    training_share = coalesce("training_share", lit(0.0))
    is_unseen = col("training_share").isNull()

    def js_contribution(share: Column) -> Column:
        bits = share * log2(2 * share / (live_share + training_share))
        return when(share > 0, bits / 2).otherwise(0.0)

    divergence = 0.5 + F.sum(
        js_contribution(live_share)
        + js_contribution(training_share)
        - training_share / 2
    )
    clamped_divergence = greatest(lit(0.0), least(lit(1.0), divergence))
    unseen_count = F.sum(when(is_unseen, col("count")).otherwise(0))
    top_unseen = F.min(when(is_unseen, struct(-col("count"), "term")))
    summary = term_stats.groupBy(period_col, "occurrences").agg(
        (unseen_count / col("occurrences")).alias("unseen_share"),
        top_unseen["term"].alias("top_unseen_term"),
        clamped_divergence.alias("divergence"),
    )
    return summary.withColumn("divergence", when(training_total > 0, col("divergence")))


def _count_terms(df: DataFrame, *group_cols: str) -> DataFrame:
    terms = df.select(*group_cols, explode_outer("terms").alias("term")).where(
        col("term") != ""
    )
    return materialize_as_parquet(
        terms.groupBy(*group_cols, "term").count(),
        make_unique_path(df.sparkSession, "terms"),
    )
