"""Cached tokenization that encodes each distinct word once.

Byte-level BPE never merges across space-delimited words, and words repeat frequently in a corpus.
Each task therefore caches token ids per word and uses Arrow to assemble the ids of whole texts
from the cache.
"""

import json
import os
import string
from collections.abc import Callable
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from airtally.llm.batches import (
    Kernel,
    as_bytes,
    lengths_to_offsets,
    to_binary_array,
    to_list_array,
    iter_slices,
    get_utf8_buffer,
)

_WORD_CACHE_SIZE = 1_000_000
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_SINGLE_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+$"


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename))


def split_into_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed byte-level BPE boundaries; return segments and per-text offsets.

    Splits occur at the start of whitespace, after a single newline, and before a comma or full stop
    that follows a letter. Positions that are ambiguous from the bytes alone are not split.
    """
    data, text_offsets = get_utf8_buffer(texts)
    byte_values = np.arange(256)
    is_space_lead = np.isin(byte_values, _SPACE_LEAD_BYTES)
    is_whitespace = byte_values <= ord(" ")
    is_letter = np.isin(byte_values, list(string.ascii_letters.encode()))

    def byte_at(positions: np.ndarray) -> np.ndarray:
        return data.take(positions, mode="clip")

    space_positions = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    is_ambiguous = (
        is_space_lead[byte_at(space_positions - 2)]
        | is_space_lead[byte_at(space_positions - 3)]
    )
    space_positions = space_positions[
        ~(is_whitespace[byte_at(space_positions - 1)] | is_ambiguous)
    ]
    line_starts = space_positions[data[space_positions] == ord("\n")] + 1
    punct_positions = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[line_starts[~(is_whitespace | is_space_lead)[byte_at(line_starts)]]] = (
        True
    )
    is_boundary[punct_positions[is_letter[byte_at(punct_positions - 1)]]] = is_boundary[
        space_positions
    ] = is_boundary[text_offsets] = True
    segment_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, segment_offsets), np.searchsorted(
        segment_offsets, text_offsets
    )


def concat_id_lists(id_lists: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the token id lists between consecutive offsets."""
    return to_list_array(id_lists.values, id_lists.offsets.to_numpy()[offsets])


class WordCache:
    """A caching text encoder that calls `encode` only for segments missing from the cache."""

    def __init__(self, encode: Callable[[pa.Array], pa.Array]):
        self._encode = encode
        self._forget()

    def _forget(self) -> None:
        self._runs = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.Array:
        if len(self._runs) > _WORD_CACHE_SIZE:
            self._forget()
        segments, text_offsets = split_into_segments(texts)
        num_cached = len(self._runs)
        dict_array = pa.concat_arrays([self._runs, segments]).dictionary_encode()
        self._runs = dict_array.dictionary
        uncached = self._runs[num_cached:].cast(pa.large_string())
        self._ids = pa.concat_arrays(
            [self._ids, *map(self._encode, iter_slices(uncached, 1 << 18))]
        )
        return concat_id_lists(
            self._ids.take(dict_array.indices[num_cached:]), text_offsets
        )


def _is_plain_byte_level(tokenizer_config: dict) -> bool:
    """Check whether a tokenizer is plain byte-level BPE, for which `split_into_segments` is safe."""

    def is_split_sensitive(token: dict) -> bool:
        text = token["content"]
        return (
            token["lstrip"]
            or token["rstrip"]
            or text.isalpha()
            or bool({*text} & {*" \n,."})
        )

    pre_tokenizer = tokenizer_config["pre_tokenizer"] or {}
    return (
        tokenizer_config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(is_split_sensitive, tokenizer_config["added_tokens"]))
    )


def _byte_alphabet() -> str:
    """Map each byte to a character: itself if visible, else the next code point from U+0100."""
    replacement_chars = map(chr, count(256))
    return "".join(
        char if char.isprintable() and char != " " else next(replacement_chars)
        for char in map(chr, range(256))
    )


def build_text_encoder(tokenizer_json: str) -> Kernel:
    """Build an encoding kernel from a `tokenizers` JSON definition. It adds no special tokens."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: pa.Array) -> pa.Array:
        encoding = tokenizer.encode(
            texts.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.intp), minlength=len(texts)
        )
        return to_list_array(
            np.array(encoding.ids, np.int32), lengths_to_offsets(lengths)
        )

    def encode_segments(segments: pa.Array) -> pa.Array:
        """Encode segments. Single words skip pre-tokenization, which is three times as fast."""
        is_word = pc.match_substring_regex(segments, _SINGLE_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        words = as_bytes(segments.filter(is_word))
        mapped_words = (word.decode("latin-1").translate(alphabet) for word in words)
        token_ids = (
            [token.id for token in tokens]
            for tokens in map(tokenizer.model.tokenize, mapped_words)
        )
        fallback_ids = encode_texts(segments.filter(~is_word))
        combined_ids = pa.concat_arrays(
            [fallback_ids, pa.array(map(tuple, token_ids), fallback_ids.type)]
        )
        return combined_ids.take(np.argsort(np.argsort(is_word, kind="stable")))

    alphabet = _byte_alphabet()
    return (
        WordCache(encode_segments)
        if _is_plain_byte_level(json.loads(tokenizer_json))
        else encode_texts
    )


def to_id_arrays(id_lists: pa.Array) -> list[np.ndarray]:
    """Convert each token id list to an array of little-endian unsigned 32-bit integers."""
    end_offsets = np.cumsum(pc.list_value_length(id_lists).to_numpy())
    return np.split(id_lists.flatten().to_numpy().astype("<u4"), end_offsets[:-1])
