"""Unoptimised pure-Python reference implementations used to verify the Spark results."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Mapping, Sequence


def generate_random_texts(
    fragments: Sequence[str], count: int, max_fragments: int
) -> list[str]:
    """Generate reproducible random strings of up to ``max_fragments`` fragments each."""
    rng = random.Random(0)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def sentences(text: str | None) -> list[str]:
    candidates = (
        match.strip(" \t\n\v\f\r")
        for match in re.findall(r"[^.!?\n]+[.!?]*", text or "")
    )
    return [sentence for sentence in candidates if sentence]


def words(text: str | None) -> list[str]:
    return [word.lower() for word in re.findall("[A-Za-z]+", text or "")]


def utf16_length(text: str) -> int:
    return len(text.encode("utf-16-le")) // 2


def has_phrase(text: str | None, phrase: str | None) -> bool:
    return bool(words(phrase)) and set(words(phrase)) <= set(words(text))


def sentence_class(sentence: str, weights: Mapping[str, int]) -> int:
    return max(0, min(4, 2 + sum(weights.get(word, 0) for word in words(sentence))))


def score(classes: Sequence[int], weights: Sequence[int]) -> float:
    if not classes:
        return -1.0
    return sum(
        value * weight for value, weight in zip(classes, weights, strict=True)
    ) / sum(weights)


def sentiment(value: float) -> str:
    if value <= 0:
        return "NOT_UNDERSTOOD"
    return "NEGATIVE" if value < 1.5 else "NEUTRAL" if value < 3 else "POSITIVE"


def parse_csv_records(text: str) -> list[list[str | None]]:
    """Parse CSV text character by character and return all records, including the header."""
    records, fields, value, pos = [], [], "", 0
    record_start = field_start = 0
    in_quotes = False
    while pos < len(text):
        char = text[pos]
        lookahead = text[pos : pos + 2]
        step = 1
        if in_quotes and lookahead == '""':
            value, step = value + '"', 2
        elif char == '"' and (in_quotes or pos == field_start):
            in_quotes = not in_quotes
        elif not in_quotes and char == ",":
            fields = [*fields, value or None]
            value = ""
            field_start = pos + 1
        elif not in_quotes and (char == "\n" or lookahead == "\r\n"):
            if pos > record_start:
                records.append([*fields, value or None])
            fields = []
            value = ""
            step = 1 if char == "\n" else 2
            record_start = field_start = pos + step
        else:
            value += char
        pos += step
    return records + [[*fields, value or None]] if pos > record_start else records


def parse_line_fields(line: str, n_fields: int) -> list[str | None] | None:
    """Parse the first ``n_fields`` fields; return None if a quoted one has a backslash or inner quote."""
    fields, remainder = [], line
    for _ in range(n_fields):
        match = re.match(r'"([^"\\]*)(?:",|"?\Z)|(?!")([^,]*),?', remainder)
        if not match:
            return None
        fields.append(match[1] or match[2] or None)
        remainder = remainder[match.end() :]
    return fields


def accuracy(pairs: Sequence[tuple]) -> float:
    return sum(label == prediction for label, prediction in pairs) / len(pairs)


def majority_share(labels: Sequence) -> float:
    return max(Counter(labels).values()) / len(labels)


def weighted_f(pairs: Sequence[tuple]) -> float:
    confusion_matrix = Counter(pairs)
    label_counts = Counter(label for label, _ in pairs)
    prediction_counts = Counter(prediction for _, prediction in pairs)
    total = 0.0
    for label, support in label_counts.items():
        if true_positives := confusion_matrix[label, label]:
            precision = true_positives / prediction_counts[label]
            recall = true_positives / support
            total += support * 2 * precision * recall / (precision + recall)
    return total / len(pairs)
