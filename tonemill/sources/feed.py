"""Parse the raw feed: JSON lines mixed with keep-alives, error pages and truncated lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    timestamp_millis,
    try_variant_get,
    when,
    xxhash64,
)

from tonemill.functions.reuse import let, prevent_pushdown

STATUS = "status"
DELETE = "delete"
LIMIT = "limit"
KEEP_ALIVE = "keep_alive"
UNUSABLE = "unusable"

# Fields are read as variants to preserve their JSON types: numbers are not coerced to strings, and
# a type mismatch in one field does not affect the others.
LINE_SCHEMA = """struct<
    id variant, text variant, lang variant, timestamp_ms variant, user struct<id variant>,
    `delete` variant, `limit` variant
>"""

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_MAX_TIMESTAMP_MILLIS = 253_402_300_799_999


def parse_feed(lines: DataFrame) -> DataFrame:
    """Parse each ``payload`` and classify it by ``kind``. Malformed lines never fail the job.

    Statuses get ``tweet_id``, ``created_at``, ``author_id``, ``text`` and ``lang``; only the ID and
    text are guaranteed non-null. Delete notices get the ``tweet_id`` of the deleted tweet.
    """
    parsed_df = lines.withColumn(
        "_line", prevent_pushdown(_parse_object(col("payload")))
    )
    line = col("_line")
    fields_df = parsed_df.withColumns(
        {
            "_id": _variant_to_bigint(line["id"]),
            "_withdrawn": _variant_to_bigint(
                _get_variant_field(line["delete"], "$.status.id")
            ),
            "_milliseconds": _variant_to_string(line["timestamp_ms"]),
            "text": _variant_to_string(line["text"]),
        }
    )
    is_status = col("_id").isNotNull() & col("text").isNotNull()
    kind = (
        when(is_status, STATUS)
        .when(col("_withdrawn").isNotNull(), DELETE)
        .when(
            _variant_to_bigint(
                _get_variant_field(line["limit"], "$.track")
            ).isNotNull(),
            LIMIT,
        )
        .when(col("payload").rlike(r"\A\s*\z"), KEEP_ALIVE)
        .otherwise(UNUSABLE)
    )
    return fields_df.select(
        *lines.columns,
        kind.alias("kind"),
        when(is_status, col("_id")).otherwise(col("_withdrawn")).alias("tweet_id"),
        _parse_epoch_millis(col("_milliseconds")).alias("created_at"),
        _variant_to_bigint(line["user"]["id"]).alias("author_id"),
        "text",
        _variant_to_string(line["lang"]).alias("lang"),
    )


def filter_by_kind(parsed_df: DataFrame, *kinds: str) -> DataFrame:
    """Filter parsed lines to the given kinds."""
    return parsed_df.where(col("kind").isin(*kinds))


def statuses(lines: DataFrame) -> DataFrame:
    """Parse each line's ``payload`` and return only the statuses (tweets)."""
    return filter_by_kind(parse_feed(lines), STATUS)


def _parse_object(payload: Column) -> Column:
    """Parse the payload into a struct, or return null unless it is exactly one JSON object.

    Spark's parser ignores trailing content after a complete value. To detect it, the payload is
    wrapped in an array with a hash-based sentinel as the second element. The sentinel is only
    parsed in that position if the payload has no trailing content.
    """
    sentinel = xxhash64(payload)
    wrapped = concat(
        lit("["), payload, lit(',{"id":'), sentinel.cast("string"), lit("}]")
    )

    def unwrap_if_valid(elements: Column) -> Column:
        parsed_sentinel = try_variant_get(get(elements, 1)["id"], "$", "bigint")
        return when(parsed_sentinel == sentinel, get(elements, 0))

    return let(
        from_json(wrapped, f"array<{LINE_SCHEMA}>", _STRICT_JSON), unwrap_if_valid
    )


def _get_variant_field(value: Column, path: str) -> Column:
    return try_variant_get(value, path, "variant")


def _variant_to_bigint(value: Column) -> Column:
    return when(
        schema_of_variant(value) == "BIGINT", try_variant_get(value, "$", "bigint")
    )


def _variant_to_string(value: Column) -> Column:
    return when(
        schema_of_variant(value) == "STRING", try_variant_get(value, "$", "string")
    )


def _parse_epoch_millis(value: Column) -> Column:
    milliseconds = value.try_cast("bigint")
    is_valid = value.rlike(r"\A\d+\z") & (milliseconds <= _MAX_TIMESTAMP_MILLIS)
    return when(is_valid, timestamp_millis(milliseconds))
