"""Tests for splitting documents into pieces and packing them with a genetic algorithm."""

import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airtally.llm.genetic import Island
from airtally.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    pack_documents,
    pack_pieces,
)
from airtally.llm.tokens import build_text_encoder, get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_extra_columns

FRAGMENTS = [*"  \n\n\t\u00a0\u2003\x1cab's1.,éíàж×中😀", "<|endoftext|>"]


def group_and_check_sequences(rows, capacity: int) -> list[list]:
    """Group rows by sequence, asserting that each sequence is contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(
            previous.length for previous in sequences[row.sequence_id]
        )
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    return list(sequences.values())


def generate_triplet_sizes(num_bins: int) -> np.ndarray:
    """Generate triplets that exactly fill `num_bins` bins of 1000, a hard case for greedy packing."""
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, num_bins)
    second = rng.integers(250, (1000 - first) // 2)
    return np.sort(np.concatenate((first, second, 1000 - first - second)))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name):
    path = get_tokenizer_path(name)
    tokenizer = Tokenizer.from_file(path)
    encode = build_text_encoder(Path(path).read_text("utf-8"))

    @settings(max_examples=2000, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=5
        )
    )
    def assert_encodings_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encode(pa.array(texts)).to_pylist() == expected

    assert_encodings_match()


def test_genetic_algorithm_outperforms_best_fit_decreasing():
    island = Island(generate_triplet_sizes(60), 1000, [0])
    greedy = island.founder(0)
    evolved = island.evolve([], 4, 400)[0]
    assert island.fills(evolved).max() <= 1000 and evolved.min() == 0
    assert 60 <= island.cost(evolved)[0] <= 63 < island.cost(greedy)[0]


def test_pieces_contain_every_token_exactly_once(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * n for n in (62, 63, 64, 127, 128)),
        prose(0, 20_000),
    ]
    rows = [
        *enumerate(texts + [prose(n, n) for n in range(80)]),
        *[(None, "twice")] * 2,
    ]
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for piece, end in enumerate(sorted(range(len(ids), 0, -64))):
            expected[
                doc_id, piece, max(end - 64, 0), tuple(ids[max(end - 64, 0) : end])
            ] += 1

    docs = with_extra_columns(documents(spark, rows), "length", "piece")
    packed = pack_documents(
        docs, path, capacity=64, evolution=EvolutionConfig(shard_pieces=40)
    )
    actual = packed.collect()
    assert (
        Counter((r.doc_id, r.piece, r.start, tuple(r.ids)) for r in actual) == expected
    )
    assert all(row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4")) for row in actual)
    sequences = [
        [token_id for row in seq for token_id in row.ids]
        for seq in group_and_check_sequences(actual, 64)
    ]
    assert sorted(row.ids for row in assemble_sequences(packed).collect()) == sorted(
        sequences
    )


def test_packing_is_efficient_and_independent_of_input_partitioning(spark):
    rows = list(enumerate(generate_triplet_sizes(120).tolist()))
    pieces = with_extra_columns(
        spark.createDataFrame(rows, "name long, length long"), "item", "offset"
    )
    packings = []
    for num_partitions in (1, 5):
        actual = pack_pieces(
            pieces.repartition(num_partitions), 1000, EvolutionConfig(200)
        ).collect()
        assert {row["item"] for row in actual} == {"item"} and len(actual) == 360
        packings.append(
            sorted(
                [row.name for row in seq]
                for seq in group_and_check_sequences(actual, 1000)
            )
        )
    assert packings[0] == packings[1]
    assert (
        len(packings[0])
        <= 128
        < Island(generate_triplet_sizes(120), 1000, [0]).founder(0).max()
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(
            documents(spark, []), get_tokenizer_path("byte_bpe_50k.json")
        ).count()
        == 0
    )
