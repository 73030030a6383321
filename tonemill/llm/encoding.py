"""Encode texts as token ids with a pretrained tokenizer, caching the ids of each distinct word."""

from __future__ import annotations

import hashlib
import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tonemill.llm.batches import (
    to_binary_array,
    flatten_binary_array,
    sizes_to_offsets,
    chunk_ranges_by_cost,
)
from tonemill.llm.words import SPACE_BYTE, between

# The dtype of token ids wherever operators return them as bytes.
ID_TYPE = np.dtype("<u4")

ENCODING_SLICE_BYTES = 4 << 20
MEMO_BYTES = 32 << 20
_BYTES_PER_CALL = 16 << 10
_MARKER = b" ~"
# Punctuation that never merges with the preceding letter. Apostrophes can, so they are excluded.
_IS_STOP = np.isin(np.arange(256), list(b'!"#$%&()*,-./:;?'))

# Normalizers and pre-tokenizers that never operate across a word boundary.
_WORDWISE_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)
# Pre-tokenizers that always split at the end of a word.
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


class Encoder:
    """Encodes documents with a ``tokenizers`` file, adding ``end_id`` but no other special tokens.

    Most words in a corpus are repeats. If the tokenizer encodes words independently, texts are
    split at word boundaries and only unseen fragments are tokenized; the rest come from a cache of
    at most ``MEMO_BYTES``. Other tokenizers receive whole texts. Both paths produce the same ids.
    Broadcast the encoder so that each Python worker reuses its cache across tasks.
    """

    def __init__(self, tokenizer_path: str | Path, end_id: int):
        config_bytes = Path(tokenizer_path).read_bytes()
        self._tokenizer = Tokenizer.from_buffer(config_bytes)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.end_id = end_id
        self.sha256 = hashlib.sha256(config_bytes).hexdigest()
        max_id = max(end_id, *self._tokenizer.get_vocab().values())
        self.id_type = np.dtype("<u2") if max_id < 1 << 16 else ID_TYPE
        self.wordwise = _supports_per_word_encoding(json.loads(config_bytes))
        self._marker_ids = self._ids_of(_MARKER)
        self._fragments = self._fragment_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each UTF-8 text, with ``end_id`` appended."""
        if not self.wordwise:
            ids_per_text = (self._ids_of(text.as_py()) for text in texts)
            return [
                np.append(ids, self.end_id).astype(self.id_type) for ids in ids_per_text
            ]
        data, text_offsets = flatten_binary_array(texts)
        word_boundaries = _find_word_boundaries(data, text_offsets)
        ids, id_offsets = flatten_binary_array(
            self._recall(to_binary_array(data, word_boundaries))
        )
        text_ends = (
            id_offsets[np.searchsorted(word_boundaries, text_offsets[1:])]
            // self.id_type.itemsize
        )
        terminated_ids = np.insert(ids.view(self.id_type), text_ends, self.end_id)
        return np.split(terminated_ids, text_ends + np.arange(1, len(text_ends) + 1))[
            :-1
        ]

    def _recall(self, fragments: pa.Array) -> pa.Array:
        dict_encoded = fragments.dictionary_encode()
        dict_indices = (
            pc.index_in(self._fragments, dict_encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_hits = np.flatnonzero(dict_indices >= 0)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices[cache_hits]] = cache_hits
        uncached_fragments = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._fragments) + np.arange(
            len(uncached_fragments)
        )
        self._fragments = pa.concat_arrays([self._fragments, uncached_fragments])
        self._fragment_ids = pa.concat_arrays(
            [self._fragment_ids, self._tokenize(uncached_fragments)]
        )
        ids = self._fragment_ids.take(cache_indices).take(dict_encoded.indices)
        # Frequent words tend to appear early, so evict the newest entries when the cache is full.
        while self._fragments.nbytes + self._fragment_ids.nbytes > MEMO_BYTES:
            num_retained = len(self._fragments) * 3 // 4
            self._fragments = self._fragments[:num_retained]
            self._fragment_ids = self._fragment_ids[:num_retained]
        return ids

    def _tokenize(self, fragments: pa.Array) -> pa.Array:
        data, offsets = flatten_binary_array(fragments)
        is_word = (
            _is_space_or_newline(data)[offsets[:-1]]
            & _is_visible_char_end(data)[offsets[1:] - 1]
        )
        words = fragments.filter(is_word)
        chunk_ranges = chunk_ranges_by_cost(np.diff(offsets)[is_word], _BYTES_PER_CALL)
        encoded_chunks = [
            self._together(words[start:stop]) for start, stop in chunk_ranges
        ]
        ids_words_first = pa.concat_arrays(
            [*encoded_chunks, self._one_by_one(fragments.filter(~is_word))]
        )
        return ids_words_first.take(np.argsort(np.argsort(~is_word, kind="stable")))

    def _together(self, words: pa.Array) -> pa.Array:
        """Encode the words as one marker-delimited text to avoid a tokenizer call per word."""
        ids = self._ids_of(_MARKER.join(words.to_numpy(zero_copy_only=False)))
        marker_indices = np.flatnonzero(ids == self._marker_ids[:, None])
        if len(self._marker_ids) != 1 or len(marker_indices) != len(words) - 1:
            return self._one_by_one(words)
        token_counts = np.diff(marker_indices, prepend=-1, append=len(ids)) - 1
        return to_binary_array(
            np.delete(ids, marker_indices), sizes_to_offsets(token_counts)
        )

    def _one_by_one(self, fragments: pa.Array) -> pa.Array:
        ids = [self._ids_of(fragment).tobytes() for fragment in fragments.to_pylist()]
        return pa.array(ids, pa.large_binary())

    def _ids_of(self, text: bytes) -> np.ndarray:
        texts = [text.decode(errors="replace")]
        (encoding,) = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.array(encoding.ids, self.id_type)


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets plus each offset where whitespace or punctuation follows a word."""
    is_letter = between(data | 0x20, "a", "z")
    # Match the second byte of U+00C0 to U+00FF, which are letters except for two arithmetic signs.
    is_letter[1:] |= (
        (data[:-1] == 0xC3) & (data[1:] >> 6 == 2) & (data[1:] | 0x20 != 0xB7)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        _is_visible_char_end(data)[:-1] & _is_space_or_newline(data)[1:]
    ) | (is_letter[:-1] & _IS_STOP[data[1:]])
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _is_space_or_newline(data: np.ndarray) -> np.ndarray:
    return (data == SPACE_BYTE) | (data == ord("\n"))


def _is_visible_char_end(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that end a visible ASCII character or one from U+00C0 to U+07FF."""
    is_visible = between(data, "!", "~")
    is_visible[1:] |= between(data[:-1], "\xc3", "\xdf") & (data[1:] >= 0x80)
    return is_visible


def _supports_per_word_encoding(config: dict) -> bool:
    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(spec.items() <= step.items() for spec in specs)

    steps = _get_pipeline_steps(config["normalizer"]) + _get_pipeline_steps(
        config["pre_tokenizer"]
    )
    splitters = [step for step in steps if not matches_any(step, _WORDWISE_STEPS)]
    added_tokens = config["added_tokens"]
    data, offsets = flatten_binary_array(
        pa.array([token["content"] for token in added_tokens], pa.binary())
    )
    spans_words = len(_find_word_boundaries(data, offsets)) > len(offsets) or any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or token["normalized"]
        for token in added_tokens
    )
    return (
        len(splitters) == 1
        and matches_any(splitters[0], _WORD_SPLITTERS)
        and not spans_words
    )


def _get_pipeline_steps(component: dict | None) -> list[dict]:
    if component is None:
        return []
    return component.get("normalizers") or component.get("pretokenizers") or [component]
