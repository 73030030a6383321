from __future__ import annotations

import json
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    reference_token_ids,
    generate_text,
    get_tokenizer_path,
)
from tonemill.llm import encoding
from tonemill.llm.encoding import Encoder

TOKENIZER_FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000\0.,'!-#~@[7aZéß×÷Σİя日😀\u0301",
    *("'s", "  ", "the", "<|endoftext|>", " ~", " word"),
]


def encode(encoder: Encoder, texts) -> list[list[int]]:
    batch = pa.array([(text or "").encode() for text in texts], pa.binary())
    return [ids.tolist() for ids in encoder.encode(batch)]


@cache
def both_ways(name: str) -> tuple[Encoder, Tokenizer]:
    return Encoder(get_tokenizer_path(name), 1), Tokenizer.from_file(
        str(get_tokenizer_path(name))
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text()
    )
)
def test_cached_word_encoding_matches_full_text_encoding(name, texts):
    encoder, tokenizer = both_ways(name)
    assert encoder.wordwise
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]
    assert encode(encoder, texts) == expected


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_full_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr(encoding, "MEMO_BYTES", 2_000)
    encoder = Encoder(get_tokenizer_path(name), 2)
    for texts in (
        [row[1] for row in EDGE_CASE_ROWS],
        [generate_text(1, 900)],
        [generate_text(1, 50), "end."],
    ):
        assert encode(encoder, texts) == reference_token_ids(
            get_tokenizer_path(name), texts, 2
        )


def test_falls_back_to_full_text_when_tokenizer_crosses_word_boundaries(tmp_path):
    tokenizer_config = json.loads(get_tokenizer_path(TOKENIZER_FILES[0]).read_text())
    tokenizer_config["pre_tokenizer"] |= {"use_regex": False, "add_prefix_space": True}
    path = tmp_path / "tokenizer.json"
    path.write_text(json.dumps(tokenizer_config))
    encoder = Encoder(path, 70_000)
    texts = ["one two,\nthree.", ""]
    assert not encoder.wordwise
    assert encode(encoder, texts) == reference_token_ids(path, texts, 70_000)
