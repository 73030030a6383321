"""Point-in-time filtering of web captures against a URL list, using only DataFrame operations.

A list is a change log with the columns ``rule``, ``action`` and ``listed_at``. A rule is a domain,
including its subdomains, optionally followed by complete path segments: ``example.com/forum``. The
``block`` and ``allow`` actions apply until the rule's next entry; ``remove`` deactivates the rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    lag,
    last,
    lead,
    least,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    sequence,
    size,
    spark_partition_id,
    split,
    struct,
    transform,
    trim,
    xxhash64,
)

from tonemill.functions.reuse import let
from tonemill.llm.rows import skew_safe_left_join, materialise
from tonemill.operators.joins import fits_broadcast, join_dimension, get_salt_count

# In ascending precedence, used to break ties between entries with the same rule and timestamp.
ACTIONS = ("remove", "allow", "block")

_HOST_AND_PATH_PATTERN = r"""(?x)
    ^ \s* (?: [A-Za-z][A-Za-z0-9+.-]* : (?=//) )? (?: // )? (?: [^/?\#\\]* @ )?
    ( \[ [^\]]* \] | [^/?\#:\\\s]* ) (?: : [^/?\#]* )? ( [^?\#\s]* )
"""
_DECISION_COLUMNS = ("host", "rule", "action", "valid_from", "valid_to", "kept")


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build the ``[valid_from, valid_to)`` intervals in which each rule's ``action`` applies.

    ``valid_to`` is null for active rules. Entries without a domain, a timestamp or a known action
    are ignored. Repeating the current action, as daily snapshots do, does not start a new interval.
    """
    rule = col("rule")
    parsed = entries.select(
        _build_rule_key(_host_labels(rule), _path_segments(rule)).alias("rule"),
        size(_host_labels(rule)).alias("labels"),
        size(_path_segments(rule)).alias("segments"),
        col("listed_at").try_cast("timestamp").alias("valid_from"),
        array_position(lit(list(ACTIONS)), lower(trim("action"))).alias("strength"),
    )
    is_valid = (
        (col("labels") > 0) & col("valid_from").isNotNull() & (col("strength") > 0)
    )
    rule_window = Window.partitionBy("rule").orderBy("valid_from")
    return (
        parsed.where(is_valid)
        .groupBy("rule", "labels", "segments", "valid_from")
        .agg(lit(list(ACTIONS))[F.max("strength") - 1].alias("action"))
        .withColumn(
            "restates", lag("action").over(rule_window).eqNullSafe(col("action"))
        )
        .where(~col("restates"))
        .withColumn("valid_to", lead("valid_from").over(rule_window))
        .where(col("action") != "remove")
        .select("labels", "segments", "rule", "action", "valid_from", "valid_to")
    )


def evaluate_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``host``, the best matching ``rule`` with its action and interval, and a ``kept`` flag.

    Captures need ``url`` and ``fetched_at`` columns. Among matching rules active at fetch time, the
    longest domain takes precedence, then the longest path. Matching ignores scheme, credentials,
    port, query string and host case. Unmatched captures are kept, including those whose URL is null
    or has no host. Captures without a timestamp are evaluated against the current list. Duplicate
    rows are preserved, and the added columns replace input columns of the same name.
    """
    passthrough_cols = (
        col("row")[name].alias(name)
        for name in captures.drop(*_DECISION_COLUMNS).columns
    )
    return _apply_url_rules(captures, entries).select(
        *passthrough_cols, *_DECISION_COLUMNS
    )


def drop_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the input rows that ``evaluate_captures`` marks as ``kept``, unchanged."""
    return _apply_url_rules(captures, entries).where("kept").select("row.*")


def _apply_url_rules(captures: DataFrame, entries: DataFrame) -> DataFrame:
    fetch_time = col("fetched_at").try_cast("timestamp").alias("time")
    capture_key = struct(col("url").cast("string").alias("url"), fetch_time).alias(
        "capture"
    )
    intervals = materialise(build_validity_intervals(entries), "list-intervals")
    active_matches = _as_of_join(
        _match_rules(captures.select(capture_key), intervals), intervals
    )
    best_matches = materialise(
        active_matches.groupBy("capture").agg(F.max("entry").alias("entry")), "urls"
    )
    partition_id = spark_partition_id().alias("part")
    keyed_rows = captures.select(struct("*").alias("row"), capture_key, partition_id)
    return skew_safe_left_join(keyed_rows, best_matches, "capture", "part").select(
        "row",
        nullif(array_join(_host_labels(col("capture.url")), "."), lit("")).alias(
            "host"
        ),
        "entry.*",
        (~col("entry.action").eqNullSafe("block")).alias("kept"),
    )


def _match_rules(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Pair each capture with all matching rules, active or not, via an equi-join on generated keys.

    Each URL is expanded into domain suffixes and path prefixes, up to the list's maximum depths.
    """
    max_labels, max_segments = intervals.agg(F.max("labels"), F.max("segments")).first()

    def depth_range(parts: Column, max_depth: int | None) -> Column:
        return sequence(lit(0), least(size(parts), lit(max_depth or 0)))

    def build_keys(labels: Column, segments: Column) -> Column:
        def build_domain_keys(depth: Column) -> Column:
            domain = F.slice(labels, size(labels) - depth + 1, depth)
            path_depths = depth_range(segments, max_segments)
            return transform(
                path_depths,
                lambda count: _build_rule_key(domain, F.slice(segments, 1, count)),
            )

        return flatten(
            transform(
                array_remove(depth_range(labels, max_labels), 0), build_domain_keys
            )
        )

    url = col("capture.url")
    rule_keys = let(
        _host_labels(url),
        lambda labels: let(_path_segments(url), lambda s: build_keys(labels, s)),
    )
    listed_rules = materialise(intervals.select("rule").distinct(), "listed-rules")
    candidates = captures.select("capture", explode(rule_keys).alias("rule"))
    return materialise(
        join_dimension(candidates, listed_rules, "rule", fits_broadcast(listed_rules)),
        "asked",
    )


def _as_of_join(matches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each capture to the rule interval containing its timestamp, dropping those without one.

    Captures and intervals are unioned into one timeline per rule to avoid row explosion on long
    histories. Each rule's captures are salted, and its intervals are replicated to each salt used.
    """
    salted = matches.withColumn(
        "salt", pmod(xxhash64("capture"), get_salt_count(matches.sparkSession))
    )
    history = intervals.select("rule", struct("*").alias("entry"))
    replicated_history = salted.select("rule", "salt").distinct().join(history, "rule")
    timeline = salted.distinct().unionByName(
        replicated_history, allowMissingColumns=True
    )
    event_time = coalesce("entry.valid_from", "capture.time")
    as_of_window = (
        Window.partitionBy("rule", "salt")
        .orderBy(event_time.asc_nulls_last(), col("entry").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest = timeline.select(
        "capture", last("entry", True).over(as_of_window).alias("entry")
    )
    is_active = col("entry.valid_to").isNull() | (
        col("capture.time") < col("entry.valid_to")
    )
    return latest.where(
        col("capture").isNotNull() & col("entry").isNotNull() & is_active
    )


def _host_labels(url: Column) -> Column:
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    return array_remove(split(lower(host), r"\."), "")


def _path_segments(url: Column) -> Column:
    path = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)
    return array_remove(split(path, "/"), "")


def _build_rule_key(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)
