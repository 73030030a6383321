"""Quality filtering with adaptive thresholds per language and source, in pure DataFrame code."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    map_from_arrays,
    map_from_entries,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tonemill.functions.reuse import let
from tonemill.llm.quantiles import merge, quantiles, sketch
from tonemill.llm.rows import (
    ROW_KEY_COLUMNS,
    doc_id,
    skew_safe_left_join,
    build_row_keys,
    materialise,
    text_or_empty,
    join_decisions,
)
from tonemill.llm.words import WORD_PATTERN

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_START_BITS = 31


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two per-document counts. Values within ``slack`` of the quartiles always pass."""

    name: str
    count: str
    per: str
    slack: float
    two_sided: bool = False

    def value(self) -> Column:
        """Return the ratio, or null if the denominator is zero."""
        return try_divide(col(self.count), col(self.per))


QUALITY_SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", slack=1.5, two_sided=True),
    QualitySignal("symbols", "n_symbols", "n_words", slack=0.1),
    QualitySignal("capitals", "n_capitals", "word_chars", slack=0.25),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", slack=0.35),
)


@dataclass(frozen=True)
class QualityRules:
    """Configuration for deriving outlier thresholds from each group's quartiles.

    A signal may be up to ``reach`` interquartile ranges beyond the quartiles (Tukey fences). Unlike
    a fixed percentile, this rejects nothing in a clean group, and it is robust until a quarter of
    the group has the same defect. Groups with fewer than ``min_documents`` fall back to language
    quartiles, then to corpus quartiles. ``precision`` bounds the relative error of each quartile.
    """

    signals: Sequence[QualitySignal] = QUALITY_SIGNALS
    reach: float = 6.0
    min_documents: int = 50
    precision: float = 0.001


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's counts, ``base_failed`` and ``kept`` flags, and ``outliers`` signal names.

    A document fails the base rules if it has fewer than 10 words (including empty text), or if more
    than 20% of its words are in repeated 5-grams. The remaining documents are sketched by ``lang``
    and ``source``, with null treated as a regular value, and are kept if they are within their
    group's thresholds. Thresholds are inclusive, and duplicate rows are each counted.

    Null text is treated as empty, null ids are preserved, and text is never truncated. Other
    columns are ignored regardless of name. Empty input returns an empty DataFrame.
    """
    return _apply_quality_rules(docs, rules).select(
        "doc_id", *_COUNT_COLUMNS, "base_failed", "kept", "outliers"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the input rows that pass ``evaluate_quality``, unchanged."""
    rejected = (
        _apply_quality_rules(docs, rules)
        .where(~col("kept"))
        .select(*ROW_KEY_COLUMNS, "kept")
        .distinct()
    )
    joined = join_decisions(docs, materialise(rejected, "rejected"), "lang", "source")
    return joined.where(col("kept").isNull()).select("row.*")


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    counts = materialise(_count(docs), "quality-counts")
    thresholds = materialise(
        _compute_thresholds(counts.where(~col("base_failed")), rules), "quality-limits"
    )

    def flag_outlier(signal: QualitySignal) -> Column:
        bounds = col("limits")[signal.name]
        return when(~signal.value().between(bounds["low"], bounds["high"]), signal.name)

    return (
        skew_safe_left_join(counts, thresholds, "group", "content_key")
        .withColumn("outliers", array_compact(array(*map(flag_outlier, rules.signals))))
        .withColumn("kept", ~col("base_failed") & (size("outliers") == 0))
    )


def _count(docs: DataFrame) -> DataFrame:
    # Wrap language and source in structs to make joins on them null-safe.
    language = struct(col("lang").cast("string").alias("lang")).alias("language")
    group = struct(language, col("source").cast("string").alias("source")).alias(
        "group"
    )
    tokenized = docs.select(
        doc_id(),
        *build_row_keys("lang", "source"),
        group,
        text_or_empty().alias("text"),
        regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0).alias("words"),
        F.filter(
            split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
        ).alias("lines"),
    ).withColumn("window_keys", _window_keys(col("words")))
    count_exprs = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words"), col("window_keys")),
    }
    count_cols = (expr.cast("bigint").alias(name) for name, expr in count_exprs.items())
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return tokenized.select(
        "doc_id", *ROW_KEY_COLUMNS, "group", *count_cols
    ).withColumn("base_failed", (col("n_words") < MIN_WORDS) | is_repetitive)


def _window_words(words: Column, start: Column) -> list[Column]:
    return [words[start + offset] for offset in range(REPEAT_WINDOW)]


def _window_keys(words: Column) -> Column:
    """Return sorted longs, one per window: a hash in the high bits, the start index in the low."""

    def encode_key(_: Column, start: Column) -> Column:
        return shiftleft(xxhash64(*_window_words(words, start)), _START_BITS) + start

    return sort_array(transform(F.slice(words, REPEAT_WINDOW, size(words)), encode_key))


def _count_repeated_words(words: Column, window_keys: Column) -> Column:
    """Count the words covered by windows that repeat within a document, in O(n log n) per row.

    Longs sort much faster than strings, so only windows with matching hashes are compared as text.
    """

    def find_duplicates(
        sorted_items: Column, key_fn: Callable[[Column], Column]
    ) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            prev_key, next_key = (
                key_fn(get(sorted_items, index + offset)) for offset in (-1, 1)
            )
            return (key_fn(item) == prev_key) | (key_fn(item) == next_key)

        return F.filter(sorted_items, is_duplicate)

    def resolve_window(key: Column) -> Column:
        start = key.bitwiseAND((1 << _START_BITS) - 1).cast("int")
        text = concat_ws(" ", *_window_words(words, start))
        return struct(text.alias("words"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return least(start - get(starts, index - 1), lit(REPEAT_WINDOW))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda acc, x: acc + x
        )

    candidates = find_duplicates(window_keys, lambda key: shiftright(key, _START_BITS))
    sorted_windows = sort_array(transform(candidates, resolve_window))
    repeated = let(
        sorted_windows, lambda windows: find_duplicates(windows, lambda w: w["words"])
    )
    return let(sort_array(repeated["start"]), count_covered_words)


def _compute_thresholds(counts: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute per-group thresholds. Small groups fall back to language or corpus quartiles."""

    def compute_bounds(signal: QualitySignal) -> Column:
        q1, q3 = (col("quartiles")[signal.name][index] for index in (0, 1))
        margin = greatest(rules.reach * (q3 - q1), lit(signal.slack))
        low = q1 - margin if signal.two_sided else lit(0.0)
        return struct(low.alias("low"), (q3 + margin).alias("high")).alias(signal.name)

    summary = materialise(_compute_quartiles(counts, rules), "quartiles")
    reliable_quartiles = when(col("size") >= rules.min_documents, col("quartiles"))
    rollups = summary.where(col("group").isNull())
    corpus_quartiles = (
        rollups.where(col("language").isNull()).select("quartiles").scalar()
    )
    languages = rollups.select("language", reliable_quartiles.alias("of_language"))
    groups = skew_safe_left_join(
        summary.where(col("group").isNotNull()), languages, "language", "group"
    )
    resolved = groups.withColumn(
        "quartiles", coalesce(reliable_quartiles, col("of_language"), corpus_quartiles)
    )
    return resolved.select(
        "group", struct(*map(compute_bounds, rules.signals)).alias("limits")
    )


def _compute_quartiles(counts: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute document counts and quartiles at the group, language and corpus levels.

    Only group sketches are built from documents. They are then rolled up by language (null
    ``group``) and across the corpus (null ``group`` and ``language``).
    """
    names = lit([signal.name for signal in rules.signals])
    signal_map = map_from_arrays(
        names, array(*(signal.value() for signal in rules.signals))
    )
    signal_values = counts.select("group", explode(signal_map).alias("signal", "value"))
    group_sketches = sketch(
        signal_values, ["group", "signal"], "value", rules.precision
    )
    depth = col("depth")
    group_cols = ["language", "group", "signal"]
    level_sketches = group_sketches.withColumn(
        "depth", explode(lit([0, 1, 2]))
    ).withColumns(
        {
            "language": when(depth > 0, col("group.language")),
            "group": when(depth > 1, col("group")),
        }
    )
    quartiles_by_signal = map_from_entries(collect_list(struct("signal", "quantiles")))
    return (
        quantiles(merge(level_sketches, group_cols), group_cols, [0.25, 0.75])
        .groupBy("language", "group")
        .agg(F.max("size").alias("size"), quartiles_by_signal.alias("quartiles"))
    )
