"""Small synthetic test corpora, including deliberately malformed texts."""

from __future__ import annotations

import os
import random
import re
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import create_df

SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "id_key",
    "content_key",
    "kept",
    "size",
    "group",
    "salt",
    "words",
    "hits",
    "a.b",
)


def generate_text(seed: int, n_words: int, words_per_line: int = 12) -> str:
    """Generate text from random words, so that different seeds produce no shared passages."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdeéfghij", k=rng.randint(3, 7))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, n_words, words_per_line)
    )


EDGE_CASE_ROWS = [
    (1, generate_text(1, 80), "en", "web"),
    (1, generate_text(1, 80), "en", "web"),
    (1, generate_text(2, 60), "en", "books"),
    (2, generate_text(1, 80).replace(" ", " \t\x0b\x0c\r"), "de", "web"),
    (0, generate_text(3, 50), "en", None),
    (None, generate_text(3, 50), None, None),
    (None, generate_text(4, 45), "en", "web"),
    (None, generate_text(4, 45), "en", "web"),
    (None, None, None, None),
    (3, None, "en", "web"),
    (4, "", "en", "empty"),
    (5, " \n\t\r\n", "en", "empty"),
    (6, "one", "en", "Web"),
    (
        7,
        "no\xa0break\u2003wide\x85next\x1c \0 İ\u212a 😀😀 日本語 <|endoftext|> a\u0301",
        "xx",
        "é",
    ),
    (
        8,
        f"{generate_text(5, 30_000)}\n{generate_text(2, 60).upper()}\n{generate_text(3, 50)}\n",
        "en",
        "books",
    ),
    (9, "x" * 60_000, "en", "web"),
    (10, "again " * 400, "en", "web"),
    (-(2**63), generate_text(6, 40), "en", "web"),
    (2**63 - 1, f" {generate_text(6, 40)} ", "en", "web"),
]


def documents(spark, rows, n_partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from (id, text) or (id, text, language, source) tuples."""
    padded_rows = [(*row, "en", "web")[:4] if len(row) == 2 else row for row in rows]
    return create_df(spark, SCHEMA, *padded_rows).repartition(n_partitions)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return docs.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace only."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return text.encode().lower().decode()


def nulls_last(doc_id: int | None) -> tuple:
    """Return a sort key that orders null ids last."""
    return doc_id is None, doc_id


def get_tokenizer_path(filename: str) -> Path:
    """Return the path to a public tokenizer file in ``TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"], filename)


def reference_token_ids(path: Path, texts, eos_id: int) -> list[list[int]]:
    """Encode each full text directly with the tokenizer and append the EOS token id."""
    tokenizer = Tokenizer.from_file(str(path))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]
