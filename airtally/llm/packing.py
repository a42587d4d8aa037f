"""Pack tokenised documents into fixed-length training sequences with little padding.

Only documents longer than a sequence are split. Pieces that do not fill a sequence are sorted by
length and assigned round-robin to bounded shards, so every shard has the length distribution of
the corpus. Each shard is bin-packed by an island-model grouping genetic algorithm. Islands are
separate Spark groups, and between epochs a shuffle migrates each one's best packing to the next.
"""

import zlib
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.llm.batches import (
    Kernel,
    lengths_to_offsets,
    to_list_array,
    map_slices,
    matrix_to_list_array,
)
from airtally.llm.frames import null_to_empty, unique_column_name, with_struct_fields
from airtally.llm.genetic import Island
from airtally.llm.tokens import to_id_arrays, build_text_encoder
from airtally.operators.joins import skew_safe_join
from airtally.operators.ordering import with_global_row_number
from airtally.session import get_shuffle_partitions
from airtally.workspace import store


@dataclass(frozen=True)
class EvolutionConfig:
    """Search budget for each shard. The work per piece is independent of the corpus."""

    shard_pieces: int = 4096
    islands: int = 3
    population: int = 4
    epochs: int = 3
    children_per_epoch: int = 40


def _split_token_ids(
    id_lists: pa.Array, capacity: int, eos_id: int, keep_ids: bool
) -> pa.Array:
    eos = np.array([eos_id], "<u4")
    pieces_by_doc = [
        np.split(
            np.concatenate((ids, eos)),
            range(len(ids) % capacity + 1, len(ids) + 1, capacity),
        )
        for ids in to_id_arrays(id_lists)
    ]
    piece_counts = np.array([len(doc_pieces) for doc_pieces in pieces_by_doc])
    pieces = [piece for doc_pieces in pieces_by_doc for piece in doc_pieces]
    offsets = lengths_to_offsets([len(piece) for piece in pieces])
    first_piece_idx = np.repeat(lengths_to_offsets(piece_counts)[:-1], piece_counts)
    fields = {
        "piece": (np.arange(len(pieces)) - first_piece_idx).astype(np.int32),
        "start": offsets[:-1] - offsets[first_piece_idx],
        "length": np.diff(offsets),
        "ids_crc32": np.array([zlib.crc32(piece) for piece in pieces], np.int64),
    }
    if keep_ids:
        fields["ids"] = to_list_array(np.concatenate(pieces).astype(np.int32), offsets)
    return to_list_array(
        pa.StructArray.from_arrays(fields.values(), list(fields)),
        lengths_to_offsets(piece_counts),
    )


def split_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_id: int,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenise `(doc_id, text)` into pieces `(doc_id, piece, start, length, ids_crc32, ids)`.

    Each document ends with `eos_id`. All its pieces but the first have `capacity` tokens. If
    `keep_ids` is false, `ids` is omitted, and a loader can verify its own tokens with the checksum.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def build_kernel() -> Kernel:
        encode = build_text_encoder(tokenizer_json.value)
        return lambda texts: _split_token_ids(encode(texts), capacity, eos_id, keep_ids)

    fields = (
        "piece int, start long, length long, ids_crc32 long"
        + ", ids array<int>" * keep_ids
    )
    pieces = map_slices(
        null_to_empty("text"), build_kernel, f"array<struct<{fields}>>", 4 << 20
    )
    return docs.select("doc_id", F.inline(pieces))


def _run_epoch(
    packings: DataFrame, epoch: int, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    """Evolve each island and migrate a copy of its best packing to the next island in its shard."""

    def evolve_island(group: pa.Table) -> pa.Table:
        shard_id = group["shard"][0].as_py()
        island_id = group["island"][0].as_py()
        sizes = group["sizes"][0].values.to_numpy()
        island = Island(sizes, capacity, [shard_id, island_id, epoch])
        population = [
            packing.values.to_numpy().astype(np.int64)
            for packing in group["bins"].drop_null()
        ]
        population = island.evolve(
            population, evolution.population, evolution.children_per_epoch
        )
        target_islands = [island_id] * len(population) + [
            (island_id + 1) % evolution.islands
        ]
        bins = np.array([*population, population[0]], np.int32)
        return pa.table(
            {
                "shard": [shard_id] * len(bins),
                "island": pa.array(target_islands, pa.int32()),
                "sizes": matrix_to_list_array(np.tile(sizes, (len(bins), 1))),
                "bins": matrix_to_list_array(bins),
            }
        )

    repartitioned = packings.repartition(
        get_shuffle_partitions(packings.sparkSession), "shard", "island"
    )
    schema = "shard long, island int, sizes array<int>, bins array<int>"
    return repartitioned.groupBy("shard", "island").applyInArrow(evolve_island, schema)


def _pack_items(
    items: DataFrame, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    """Pack `(item, length, tie)` into `(item, sequence_id, offset)`. A sequence's id is its first item."""
    ranked = with_global_row_number(items, "length", "tie", "item")
    num_shards = max(1, -(-items.count() // evolution.shard_pieces))
    sharded = ranked.selectExpr(
        "item",
        "length",
        f"(position - 1) % {num_shards} shard",
        f"(position - 1) div {num_shards} slot",
    )
    sizes = F.sort_array(F.collect_list(F.col("length").cast("int"))).alias("sizes")
    island_id = F.explode(F.sequence(F.lit(0), F.lit(evolution.islands - 1))).alias(
        "island"
    )
    null_bins = F.lit(None).cast("array<int>").alias("bins")
    packings = sharded.groupBy("shard").agg(sizes).select("*", island_id, null_bins)
    for epoch in range(evolution.epochs):
        packings = _run_epoch(packings, epoch, capacity, evolution)

    best_packings = packings.groupBy("shard").agg(
        F.expr("min(struct(array_max(bins), bins)).bins AS bins")
    )
    bin_assignments = best_packings.select(
        "shard", F.posexplode("bins").alias("slot", "bin")
    )
    sequence_window = Window.partitionBy("shard", "bin").orderBy(F.desc("slot"))
    return sharded.join(bin_assignments, ["shard", "slot"]).select(
        "item",
        F.first("item").over(sequence_window).alias("sequence_id"),
        (F.sum("length").over(sequence_window) - F.col("length")).alias("offset"),
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, evolution: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows whose `length` is from 1 to `capacity`.

    The search only uses lengths; all other columns are materialised once and joined to the result.
    """
    item_col = unique_column_name(pieces, "item")
    placement_col = unique_column_name(pieces, "place")
    indexed_pieces = store(
        pieces.withColumn(item_col, F.monotonically_increasing_id()), "pieces"
    )
    short_pieces = indexed_pieces.filter(F.col("length") < capacity)
    tiebreaker = F.xxhash64(F.struct("*").dropFields(item_col)).alias("tie")
    placements = _pack_items(
        short_pieces.select(F.col(item_col).alias("item"), "length", tiebreaker),
        capacity,
        evolution,
    )
    placements = placements.select("item", F.struct("sequence_id", "offset")).toDF(
        item_col, placement_col
    )
    standalone_placement = F.struct(
        F.col(item_col).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    full_pieces = indexed_pieces.filter(F.col("length") >= capacity).withColumn(
        placement_col, standalone_placement
    )
    packed = skew_safe_join(short_pieces, placements, [item_col]).union(full_pieces)
    return with_struct_fields(packed, F.col(placement_col)).drop(
        item_col, placement_col
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    eos_id: int = 2,
    keep_ids: bool = True,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Assign each piece from `split_documents` a `sequence_id` and a contiguous `offset` within it.

    Every row is a document, including duplicates and rows with a null id. A null or empty text
    yields only the EOS token. Pieces of equal length are ordered by a hash, so partitioning does not
    change which pieces share a sequence. Other columns are ignored; empty input gives empty output.
    """
    pieces = split_documents(docs, tokenizer_path, capacity, eos_id, keep_ids)
    return pack_pieces(pieces, capacity, evolution)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build training sequences `(sequence_id, ids, doc_ids, offsets)` from pieces that have `ids`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "flatten(parts.ids) ids",
            "parts.doc_id doc_ids",
            "parts.offset offsets",
        )
    )
