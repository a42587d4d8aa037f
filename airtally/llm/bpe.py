"""Byte-level BPE implemented in SQL, run by an in-memory DuckDB database in each Spark task.

Encoding uses one row per token of each distinct word. A recursive query joins adjacent tokens to
the merge table and merges each word's leftmost lowest-rank pair until no merge applies.
Decoding joins token IDs to the vocabulary and concatenates their bytes in order.
"""

import base64
import hashlib
import heapq
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.llm.batches import (
    Kernel,
    lengths_to_offsets,
    to_list_array,
    map_slices,
    iter_slices,
    get_utf8_buffer,
)
from airtally.llm.frames import null_to_empty, with_struct_fields
from airtally.llm.tokens import WordCache, to_id_arrays, concat_id_lists

# Pre-tokenization pattern that splits text into words. Tokens never span two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The recursive query rescans the whole word for each merge, so its cost is quadratic in length.
_MAX_RECURSIVE_WORD_LENGTH = 256

# Each merge drops the left row, stores the merged token in the right row and renumbers positions.
MERGE_TOKENS_SQL = """
WITH RECURSIVE state(word, place, token, following, done) AS (
    SELECT word, place, token, following, false FROM letters
    UNION ALL
    SELECT
        word,
        if(place > chosen, place - 1, place),
        if(place = chosen + 1, merged, token),
        if(place = chosen - 1, merged, following),
        chosen IS NULL
    FROM state
    LEFT JOIN (
        SELECT word, min(rank) AS merged, (min(rank::BIGINT * 65536 + place) % 65536)::INT AS chosen
        FROM state JOIN merges USING (token, following)
        WHERE NOT done
        GROUP BY word
    ) USING (word)
    WHERE NOT done AND place IS DISTINCT FROM chosen
)
SELECT word, place, token FROM state WHERE done
"""

CONCATENATE_TOKENS_SQL = """
SELECT text, unhex(string_agg(digits, '' ORDER BY place)) AS bytes
FROM ids JOIN vocabulary USING (token)
GROUP BY text
"""


def read_ranks(path: str) -> tuple[pa.Table, pa.Table]:
    """Read a rank file into vocabulary `(token, bytes)` and merges `(token, following, rank)`.

    Two tokens can merge if their concatenated bytes form a token, whose ID is the merge rank.
    """
    entries = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {
        base64.b64decode(token_b64): int(rank)
        for token_b64, rank in filter(None, entries)
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some byte")
    merges = [
        (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
        for token, rank in ranks.items()
        for split_pos in range(1, len(token))
        if token[:split_pos] in ranks and token[split_pos:] in ranks
    ]
    columns = np.array(merges, np.int32).reshape(-1, 3).T
    vocabulary = {"token": pa.array(ranks.values(), pa.int32()), "bytes": list(ranks)}
    return pa.table(vocabulary), pa.table(list(columns), ["token", "following", "rank"])


class BpeCodec:
    """A per-task BPE encoder and decoder backed by DuckDB vocabulary and merge tables."""

    def __init__(self, vocabulary: pa.Table, merges: pa.Table):
        self._vocabulary = vocabulary
        self._merges = merges
        self._byte_ids = self._whole_tokens(
            pa.array(bytes([n]) for n in range(256))
        ).to_numpy()
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.from_arrow(merges).create("merges")
        hex_vocabulary = self._database.from_arrow(vocabulary).select(
            "token, hex(bytes) AS digits"
        )
        hex_vocabulary.create("vocabulary")
        self._split = regex.compile(SPLIT_PATTERN).findall

    def _query(self, sql: str, name: str, **columns: np.ndarray | pa.Array) -> pa.Table:
        self._database.register(name, pa.table(columns))
        return self._database.sql(sql).to_arrow_table()

    def _whole_tokens(self, words: pa.Array) -> pa.ChunkedArray:
        indices = pc.index_in(words.cast(pa.binary()), self._vocabulary["bytes"])
        return self._vocabulary["token"].take(indices)

    @cached_property
    def _rank_of_pair(self) -> dict[tuple[int, int], int]:
        left_tokens, right_tokens, ranks = self._merges.to_pydict().values()
        return dict(zip(zip(left_tokens, right_tokens), ranks))

    def _contract_long_word(self, tokens: list[int | None]) -> list[int]:
        """Apply the same merges as the SQL query in O(n log n) time, using a heap of pairs."""
        tokens = [*tokens, None]
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(tokens)))

        def get_rank(pos: int) -> int | None:
            pair = tokens[pos], tokens[next_pos[pos] % len(tokens)]
            return self._rank_of_pair.get(pair)

        heap = sorted(
            (rank, i) for i in range(len(tokens)) if (rank := get_rank(i)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) != rank:
                continue
            tokens[pos], tokens[next_pos[pos]] = rank, None
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for i in (prev_pos[pos], pos):
                if (rank := get_rank(i)) is not None:
                    heapq.heappush(heap, (rank, i))
        return [token for token in tokens if token is not None]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word as token IDs. In-vocabulary words map to one token without merging."""
        data, offsets = get_utf8_buffer(words)
        lengths = np.diff(offsets)
        tokens = self._byte_ids[data]
        vocab_ids = self._whole_tokens(words)
        is_oov = vocab_ids.is_null().to_numpy()
        is_long = lengths > _MAX_RECURSIVE_WORD_LENGTH
        word_indices = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        positions = (np.arange(len(data)) - offsets[word_indices]).astype(np.int32)
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        sql_mask = (is_oov & ~is_long)[word_indices]
        columns = {
            "word": word_indices,
            "place": positions,
            "token": tokens,
            "following": next_tokens,
        }
        rows = self._query(
            MERGE_TOKENS_SQL, "letters", **{k: v[sql_mask] for k, v in columns.items()}
        )

        in_vocab_indices = np.flatnonzero(~is_oov)
        extra_batches = [
            (in_vocab_indices, np.zeros_like(in_vocab_indices), vocab_ids.drop_null())
        ]
        for word_index in np.flatnonzero(is_oov & is_long):
            ids = self._contract_long_word(
                tokens[offsets[word_index] : offsets[word_index + 1]].tolist()
            )
            extra_batches.append(([word_index] * len(ids), np.arange(len(ids)), ids))
        tables = (
            pa.table(list(batch), rows.column_names).cast(rows.schema)
            for batch in extra_batches
        )
        sort_keys = [("word", "ascending"), ("place", "ascending")]
        rows = pa.concat_tables([rows, *tables]).sort_by(sort_keys)
        return to_list_array(
            rows["token"].to_numpy(),
            lengths_to_offsets(np.bincount(rows["word"].to_numpy())),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token IDs."""
        word_lists = [self._split(text) for text in texts.to_pylist()]
        words = pa.array(
            [word for word_list in word_lists for word in word_list], pa.string()
        ).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return concat_id_lists(
            ids, lengths_to_offsets([len(word_list) for word_list in word_lists])
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to bytes."""
        decoded = []
        for batch in iter_slices(id_lists, 1 << 18):
            tokens = batch.flatten()
            lengths = pc.list_value_length(batch).fill_null(0).to_numpy()
            row_indices = np.arange(len(batch), dtype=np.int32)
            text_indices = np.repeat(row_indices, lengths)
            positions = np.arange(len(tokens), dtype=np.int32)
            rows = self._query(
                CONCATENATE_TOKENS_SQL,
                "ids",
                text=text_indices,
                place=positions,
                token=tokens,
            )
            decoded += (
                rows["bytes"]
                .take(pc.index_in(row_indices, rows["text"]))
                .fill_null(b"")
                .chunks
            )
        return pa.concat_arrays(decoded)


def _map_with_codec(
    spark: SparkSession,
    ranks_path: str,
    column: Column,
    kernel_factory: Callable[[BpeCodec], Kernel],
    return_type: str,
) -> Column:
    broadcast_tables = spark.sparkContext.broadcast(read_ranks(ranks_path))
    return map_slices(
        column,
        lambda: kernel_factory(BpeCodec(*broadcast_tables.value)),
        return_type,
        2 << 20,
    )


def encode_texts(docs_df: DataFrame, ranks_path: str) -> DataFrame:
    """Tokenize `text` into an `ids` column, with no special-token handling.

    Null or empty text produces an empty list. Rows are encoded independently, and an empty input
    returns an empty DataFrame.
    """

    def make_encoder(codec: BpeCodec) -> Kernel:
        return WordCache(codec.encode)

    ids = _map_with_codec(
        docs_df.sparkSession,
        ranks_path,
        null_to_empty("text"),
        make_encoder,
        "array<int>",
    )
    return docs_df.withColumn("ids", ids)


def decode_ids(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode `ids` into a binary `decoded` column, which may contain partial UTF-8 sequences.

    Null and out-of-vocabulary IDs are skipped. A null list decodes to empty bytes.
    """
    ids = F.col("ids").cast("array<int>")
    decoded = _map_with_codec(
        encoded_df.sparkSession, ranks_path, ids, lambda codec: codec.decode, "binary"
    )
    return encoded_df.withColumn("decoded", decoded)


def audit_round_trip(docs_df: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode each `text` in one pass, adding only the token count and checksums.

    `n_tokens` counts the IDs, `ids_sha256` hashes them as little-endian unsigned 32-bit integers,
    and `decoded_sha256` hashes the decoded bytes.
    """

    def make_auditor(codec: BpeCodec) -> Kernel:
        encode = WordCache(codec.encode)

        def audit(texts: pa.Array) -> pa.Array:
            id_lists = encode(texts)
            ids = to_id_arrays(id_lists)
            decoded = codec.decode(id_lists).to_pylist()
            digests = (
                [hashlib.sha256(value).hexdigest() for value in values]
                for values in (ids, decoded)
            )
            columns = [pa.array(map(len, ids), pa.int64()), *map(pa.array, digests)]
            return pa.StructArray.from_arrays(
                columns, ["n_tokens", "ids_sha256", "decoded_sha256"]
            )

        return audit

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    digests = _map_with_codec(
        docs_df.sparkSession, ranks_path, null_to_empty("text"), make_auditor, schema
    )
    return with_struct_fields(docs_df, digests)
