"""Column expressions for parsing CSV text into records and fields.

Records end in LF or CRLF. Quoted fields may contain commas, line breaks and doubled quotes. An
unclosed quote extends to the end of the text, and a backslash is not an escape character.

Spark's multi-line reader rewrites CRLF inside quotes, cannot distinguish missing fields from empty
ones, and reads each file in one task regardless of size. These expressions avoid those limitations.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    substr,
    when,
)

# Possessive quantifiers never backtrack, so matching is linear and needs no stack.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_CONTENT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?)?+{_UNQUOTED_CONTENT}'
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
_UP_TO_UNCLOSED_QUOTE = (
    rf'\A(?:(?:"{_QUOTED_CONTENT}"|(?!")){_UNQUOTED_CONTENT}(?:,|\r?\n))*+"'
)


def records(text: Column) -> Column:
    """Split CSV text into raw records, dropping line terminators and empty lines."""
    return array_remove(regexp_extract_all(text, lit(_RECORD), 1), "")


def split_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving quotes."""
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)


def unquote_field(field: Column) -> Column:
    """Unquote a field, returning null if it is empty. Text after the closing quote is preserved."""
    quoted_content = regexp_extract(field, f'"({_QUOTED_CONTENT})', 1)
    suffix = substr(field, length(quoted_content) + 3)
    return (
        when(field.isin("", '"', '""'), None)
        .when(
            field.startswith('"'),
            concat(replace(quoted_content, lit('""'), lit('"')), suffix),
        )
        .otherwise(field)
    )


def ends_inside_quotes(lines: Column, starts_inside: bool) -> Column:
    """Return whether a block of whole lines ends inside quotes, given its initial quote state."""
    return (_prepend_quote(lines) if starts_inside else lines).rlike(
        _UP_TO_UNCLOSED_QUOTE
    )


def record_continuation_length(lines: Column) -> Column:
    """Count the characters remaining in the current record, for lines that start inside quotes."""
    return length(regexp_extract(_prepend_quote(lines), _RECORD, 0)) - 1


def _prepend_quote(lines: Column) -> Column:
    return concat(lit('"'), lines)
