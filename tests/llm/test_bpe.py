"""Test the recursive-query BPE implementation for tiktoken parity and lossless round trips."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.llm import bpe
from airtally.llm.tokens import WordCache, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    create_documents_df,
    prose,
    with_extra_columns,
)

LONG_WORDS = [
    "a" * 256,
    "a" * 257,
    "=" * 5_001,
    " " * 999,
    prose(1, 3_000).replace(" ", ""),
]


def load_tiktoken_encoder(path: str):
    vocabulary = bpe.read_ranks(path)[0].to_pydict()
    ranks = dict(zip(vocabulary["bytes"], vocabulary["token"]))
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("plain", **options).encode_ordinary


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_and_round_trips(name):
    codec = bpe.BpeCodec(*bpe.read_ranks(get_tokenizer_path(name)))
    encode = WordCache(codec.encode)
    reference_encode = load_tiktoken_encoder(get_tokenizer_path(name))
    short_texts = st.text("   \n\t  \u0085\x1c\x00aaabehlst'1.!é́中😀")
    long_words = st.text("aehnrst", min_size=250, max_size=300)

    @settings(max_examples=60, deadline=None, database=None)
    @given(st.lists(short_texts, min_size=1, max_size=20), long_words)
    def check_encode_decode(texts, word):
        texts = [*texts, word] if len(texts) == 2 else texts
        ids = encode(pa.array(texts))
        assert ids.to_pylist() == [reference_encode(text) for text in texts]
        assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]

    check_encode_decode()


def test_documents_round_trip(spark):
    path = get_tokenizer_path("byte_bpe_50k.tiktoken")
    texts = [*EDGE_CASE_TEXTS, *LONG_WORDS, "ab" * 20_000, prose(2, 200_000)]
    reference_encode = load_tiktoken_encoder(path)
    docs = with_extra_columns(
        create_documents_df(spark, texts), "ids", "n_tokens", "fields"
    )
    rows_by_id = collect_by_key(
        bpe.audit_round_trip(bpe.decode_ids(bpe.encode_texts(docs, path), path), path)
    )
    for doc_id, row in rows_by_id.items():
        text = texts[doc_id] or ""
        assert (row.ids, row.decoded, row.fields) == (
            reference_encode(text),
            text.encode(),
            "fields",
        )
        assert row.n_tokens == len(row.ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(row.ids, "<u4")).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_handles_unknown_ids_duplicate_rows_and_empty_input(spark):
    path = get_tokenizer_path("byte_bpe_50k.tiktoken")
    rows = [(None,), ([],), ([64, 99_999, None, 65],), ([64, 99_999, None, 65],)]
    decoded_df = bpe.decode_ids(
        spark.createDataFrame(rows, "ids array<long>").coalesce(2), path
    )
    assert [row.decoded for row in decoded_df.collect()] == [b"", b"", b"ab", b"ab"]
    assert bpe.audit_round_trip(documents(spark, []), path).count() == 0
