"""Column expressions for sentence splitting, tokenization and keyword matching."""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    encode,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    shiftright,
    transform,
    when,
)

# A sentence spans from a non-whitespace character through its terminal punctuation or, if it has
# none, to the line's last non-whitespace character. Terminal punctuation preceded only by
# whitespace counts as a separate sentence.
_SENTENCE_PATTERN = r"[^.!?\s][^.!?\n]*(?:[.!?]+|(?<!\s))|(?<=[ \t\x0B\f\r])[.!?]+"


def sentences(text: Column) -> Column:
    """Split text into sentences, preserving order and trimming ASCII whitespace.

    A sentence ends at a line break or after a run of ``.``, ``!`` and ``?`` characters.
    Null text returns an empty array.
    """
    return regexp_extract_all(coalesce(text, lit("")), lit(_SENTENCE_PATTERN), 0)


def words(text: Column) -> Column:
    """Tokenize text into lowercased maximal runs of ASCII letters, keeping order and duplicates.

    Only pure ASCII text is lowercased before tokenizing. Unicode case mapping is slow and converts
    some non-ASCII characters, such as the Kelvin sign, to ASCII letters.
    """
    lowercased_tokens = transform(
        _extract_alpha_tokens(text), lambda token: lower(token)
    )
    return when(_is_ascii(text), _extract_alpha_tokens(lower(text))).otherwise(
        lowercased_tokens
    )


def distinct_words(text: Column) -> Column:
    """Return the distinct words in the text."""
    return array_distinct(words(text))


def utf16_length(text: Column) -> Column:
    """Return the length in UTF-16 code units. Most emoji count as two."""
    code_units = shiftright(octet_length(encode(text, "UTF-16BE")), 1)
    return when(_is_ascii(text), octet_length(text)).otherwise(code_units)


def matches_any_phrase(text: Column, phrases: Iterable[str | None]) -> Column:
    """Return whether the text contains all words of at least one phrase, ignoring order and case.

    Phrases with no words are ignored. If no phrases remain, every text matches.
    """
    if isinstance(phrases, str):
        raise TypeError("expected a list of phrases, not one string")
    word_lists = [re.findall("[A-Za-z]+", phrase or "") for phrase in phrases]
    conditions = [
        reduce(and_, (_has_word(text, word) for word in word_list))
        for word_list in word_lists
        if word_list
    ]
    return text.isNotNull() & reduce(or_, conditions) if conditions else lit(True)


def _is_ascii(text: Column) -> Column:
    return length(text) == octet_length(text)


def _extract_alpha_tokens(text: Column) -> Column:
    return regexp_extract_all(text, lit(r"\p{Alpha}+"), 0)


def _has_word(text: Column, word: str) -> Column:
    # Match the literal first so that word boundaries are only checked at candidate matches.
    return text.rlike(f"(?i){word}(?![a-z])(?<![a-z]{word})")
