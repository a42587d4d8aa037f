"""Approximate nearest neighbour search by inner product, using cross-polytope LSH.

Vectors are shuffled to their bucket in every hash table, and queries to the buckets they probe.
Each bucket computes an exact top-k for its queries, and these shortlists are then merged. Skewed
buckets are split into tiles to bound the memory used by each task.

The number of buckets grows with the data. The probe count is tuned to the smallest value that
reaches the target recall against brute-force search on a bounded sample of the queries.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    map_slices,
    matrix_to_list_array,
)
from airtally.llm.cross_polytope import CrossPolytopeTables
from airtally.llm.frames import hash_sample, prompt_shuffle_cleanup
from airtally.operators.joins import skew_safe_join
from airtally.session import get_shuffle_partitions
from airtally.workspace import store, checkpoint_and_count

# Shortlists store negated scores, so an ascending sort puts the nearest first and breaks ties by id.
_SHORTLIST_SCHEMA = "id long, part long, found array<struct<cost double, vec_id long>>"
_LISTS_PER_MERGE = 64


@dataclass(frozen=True)
class SearchConfig:
    """Index parameters and the target recall, which is measured on `sample_queries` queries."""

    tables: int = 8
    bucket_rows: int = 256
    tile_rows: int = 1024
    recall: float = 0.97
    sample_queries: int = 256


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    df = vectors.select(F.col("vec_id").cast("long").alias("id"), "embedding")
    df = df.filter(f"id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)")
    return df.groupBy("id").agg(F.max("embedding").alias("vector"))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimensions))
    mask = np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[mask] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _probe_cells(tables: CrossPolytopeTables, num_probes: int) -> Column:
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        buckets = tables.cells(_to_matrix(vectors, tables.dimensions), num_probes)
        return matrix_to_list_array(buckets.reshape(len(vectors), -1))

    return map_slices(
        F.col("vector"), lambda: hash_vectors, "array<long>", (1 << 17) // num_probes
    )


def _rank_neighbours(
    queries: pa.Table, candidates: pa.Table, part_id: int, k: int, dimensions: int
) -> pa.Table:
    """Return a shortlist of the `k` nearest candidates for each query, excluding self-matches.

    Rounding in a matrix product depends on a pair's position, so the product is only a prefilter.
    Final scores are summed in component order, so a pair gets the same score in every tile.
    """
    query_matrix = _to_matrix(queries["vector"], dimensions)
    candidate_matrix = _to_matrix(candidates["vector"], dimensions)
    query_ids = queries["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    not_self = query_ids[:, None] != candidate_ids
    approx_scores = np.where(not_self, query_matrix @ candidate_matrix.T, -np.inf)
    kth = max(len(candidate_matrix) - k, 0)
    tolerance = (
        1e-15 * dimensions * abs(query_matrix).sum(axis=1) * abs(candidate_matrix).max()
    )
    thresholds = np.partition(approx_scores, kth)[:, kth] - tolerance
    query_idx, candidate_idx = np.nonzero(
        not_self & (approx_scores >= thresholds[:, None])
    )
    scores = np.zeros(len(query_idx))
    for query_component, candidate_component in zip(query_matrix.T, candidate_matrix.T):
        scores += query_component[query_idx] * candidate_component[candidate_idx]
    counts = np.bincount(query_idx, minlength=len(query_matrix))
    order = np.lexsort((candidate_ids[candidate_idx], -scores, query_idx))
    order = order[np.arange(len(query_idx)) - lengths_to_offsets(counts)[query_idx] < k]
    pairs = pa.StructArray.from_arrays(
        [-scores, candidate_ids[candidate_idx]], ["cost", "vec_id"]
    )
    shortlists = to_list_array(pairs.take(order), lengths_to_offsets(counts.clip(0, k)))
    return pa.table(
        {
            "id": query_ids,
            "part": np.full(len(query_matrix), part_id),
            "found": shortlists,
        }
    )


def _merge_shortlists(shortlists: DataFrame, k: int, repeats: int) -> DataFrame:
    """Merge each query's shortlists in two stages. A neighbour may appear in up to `repeats` lists."""
    merged = F.slice(F.sort_array(F.flatten(F.collect_list("found"))), 1, k * repeats)
    top_k = F.slice(F.array_distinct(merged), 1, k).alias("found")
    partial_top_k = shortlists.groupBy(
        "id", F.expr(f"part div {_LISTS_PER_MERGE}")
    ).agg(top_k)
    return partial_top_k.groupBy("id").agg(top_k)


def _brute_force_search(
    sample: pa.Table, index: DataFrame, k: int, dimensions: int
) -> DataFrame:
    """Find the exact neighbours `(id, found)` of a bounded query sample in one scan of the index."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _rank_neighbours(
                sample, batch, batch["part"][0].as_py(), k, dimensions
            ).to_batches()

    candidates = index.select("id", "vector", F.spark_partition_id().alias("part"))
    return _merge_shortlists(
        candidates.mapInArrow(scan_partition, _SHORTLIST_SCHEMA), k, repeats=1
    )


def _tune_probe_count(
    queries: DataFrame,
    index: DataFrame,
    tables: CrossPolytopeTables,
    k: int,
    search: SearchConfig,
) -> int:
    sample = hash_sample(queries, search.sample_queries, "id").toArrow()
    ground_truth = _brute_force_search(sample, index, k, tables.dimensions)
    pairs = ground_truth.selectExpr("id AS query_id", "explode(found.vec_id) AS id")
    # Safe to broadcast and collect: there are at most `sample_queries * k` pairs.
    pairs = index.join(F.broadcast(pairs), "id").select("query_id", "cells").toArrow()
    query_idx = pc.index_in(pairs["query_id"], sample["id"]).to_numpy()
    neighbour_buckets = (
        pc.list_flatten(pairs["cells"]).to_numpy().reshape(-1, tables.tables)
    )
    vectors = _to_matrix(sample["vector"], tables.dimensions)
    num_probes = 1
    while num_probes < 2**tables.bits:
        num_probes = min(4 * num_probes, 2**tables.bits)
        cumulative_hits = np.zeros(num_probes)
        for i, vector in enumerate(vectors):
            hits = neighbour_buckets[query_idx == i][:, :, None] == tables.cells(
                vector[None], num_probes
            )
            cumulative_hits += np.logical_or.accumulate(hits.any(axis=1), axis=1).sum(
                axis=0
            )
        meets_recall = cumulative_hits >= search.recall * len(pairs)
        if meets_recall.any():
            return int(meets_recall.argmax()) + 1
    return num_probes


def _search_index(
    queries: DataFrame,
    index: DataFrame,
    tables: CrossPolytopeTables,
    k: int,
    tile_rows: int,
) -> DataFrame:
    """Return each query's nearest neighbours `(id, found)` within the buckets it probes."""
    tagged_inputs = queries.withColumn("asks", F.lit(True)), index.withColumn(
        "asks", F.lit(False)
    )
    entries = DataFrame.union(*tagged_inputs).selectExpr(
        "id", "vector", "asks", "explode(cells) AS cell"
    )
    tile_counts = entries.groupBy("cell").agg(
        F.expr(f"ceil(count_if(asks) / {tile_rows}) AS rows"),
        F.expr(f"ceil(count_if(NOT asks) / {tile_rows}) AS parts"),
    )
    skewed_buckets = store(tile_counts.filter("rows > 1 OR parts > 1"), "crowded-cells")
    entries = skew_safe_join(entries, skewed_buckets, ["cell"], "left").fillna(
        1, ["rows", "parts"]
    )
    salt = "pmod(xxhash64(id), if(asks, rows, parts))"
    tiled = (
        entries.filter("rows * parts > 0")
        .selectExpr("*", "explode(sequence(0, if(asks, parts, rows) - 1)) AS each")
        .selectExpr(
            "*", f"if(asks, {salt}, each) AS row", f"if(asks, each, {salt}) AS part"
        )
        .select("cell", "row", "part", "asks", "id", "vector")
        .repartition(get_shuffle_partitions(index.sparkSession), "cell", "row", "part")
    )

    def rank_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        tile_queries = tile.filter(tile["asks"])
        candidates = tile.filter(pc.invert(tile["asks"]))
        if len(tile_queries) and len(candidates):
            part_id = tile["part"][0].as_py()
            yield from _rank_neighbours(
                tile_queries, candidates, part_id, k, tables.dimensions
            ).to_batches()

    shortlists = tiled.groupBy("cell", "row", "part").applyInArrow(
        rank_tile, _SHORTLIST_SCHEMA
    )
    return _merge_shortlists(shortlists, k, repeats=tables.tables)


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Find the approximate top `k` vectors by inner product for each query, excluding its own id.

    Both inputs have `(vec_id, embedding)`. The result is `(query_id, rank, vec_id, score)`, with
    exact double-precision scores and ties broken by the smaller id. Queries with too few results
    are retried with more probes, so they return fewer than `k` only if no more vectors exist.

    Rows with a null id or a null, zero or non-finite vector are dropped. Rows are deduplicated by
    id, keeping the lexicographically greatest vector. Shorter vectors are padded with zeros.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    with prompt_shuffle_cleanup(vectors.sparkSession):
        # Ties go to smaller ids, so only the first k + 1 copies of a vector can be in any result.
        duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
        pruned = (
            _prepare_vectors(vectors)
            .withColumn("copy", duplicate_rank)
            .filter(f"copy <= {k + 1}")
            .drop("copy")
        )
        candidates, num_candidates = checkpoint_and_count(pruned, "vectors")
        pending_queries = store(_prepare_vectors(queries), "queries")
        dimensions = (
            candidates.union(pending_queries).agg(F.max(F.size("vector"))).first()[0]
            or 1
        )
        bits = (
            max(2, (num_candidates // search.bucket_rows).bit_length())
            if num_candidates > k
            else 0
        )
        tables = CrossPolytopeTables(dimensions, bits, search.tables)
        index = store(candidates.withColumn("cells", _probe_cells(tables, 1)), "index")

        num_probes, results = (
            _tune_probe_count(pending_queries, index, tables, k, search),
            [],
        )
        while True:
            hashed_queries = store(
                pending_queries.withColumn("cells", _probe_cells(tables, num_probes)),
                "probes",
            )
            neighbours = store(
                _search_index(hashed_queries, index, tables, k, search.tile_rows),
                "neighbours",
            )
            is_exhaustive = num_probes >= 2**bits
            results.append(
                neighbours if is_exhaustive else neighbours.filter(F.size("found") == k)
            )
            pending_queries = pending_queries.join(results[-1], "id", "left_anti")
            if is_exhaustive or pending_queries.isEmpty():
                break
            num_probes *= 4
    ranked = reduce(DataFrame.union, results).selectExpr(
        "id", "posexplode(found) AS (place, one)"
    )
    return ranked.selectExpr(
        "id AS query_id", "place + 1 AS rank", "one.vec_id", "-one.cost score"
    )
