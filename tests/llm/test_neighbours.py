"""Tests for cross-polytope hashing, and for nearest-neighbour search against brute force."""

from collections import defaultdict

import numpy as np
import pytest

from airtally.llm.cross_polytope import CrossPolytopeTables, hadamard_transform
from airtally.llm.neighbours import SearchConfig, find_nearest_neighbours
from tests.llm.corpus import with_extra_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def search_all(
    spark, rows, query_stride: int, **options
) -> dict[int, list[tuple[int, float]]]:
    vectors = with_extra_columns(
        spark.createDataFrame(rows, VECTORS_SCHEMA), "id", "vector", "score"
    )
    result = find_nearest_neighbours(
        vectors.filter(f"vec_id % {query_stride} = 0"), vectors, **options
    )
    neighbours_by_query = defaultdict(list)
    for row in sorted(result.collect()):
        neighbours_by_query[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(neighbours_by_query[row.query_id])
    return neighbours_by_query


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert hadamard_transform(np.eye(16)) == pytest.approx(np.array(signs) / 4)


def test_probes_start_at_query_cell_and_cover_all_cells():
    tables = CrossPolytopeTables(5, 8, 3)
    vectors = np.random.default_rng(0).normal(size=(20, 5))
    cells = tables.cells(vectors, 1000)
    assert np.array_equal(cells[:, :, :7], tables.cells(vectors * 2.0**600, 7))
    assert np.array_equal(cells[:, :, :1], tables.cells(vectors))
    assert all(
        sorted(vector_cells.ravel()) == list(range(3 * 256)) for vector_cells in cells
    )


def test_probe_order_for_tied_axes_is_independent_of_probe_count():
    # Rotated basis vectors have only a few distinct coordinate values, which produces ties.
    vectors = np.eye(64)
    tables = CrossPolytopeTables(64, bits=9, tables=4)
    cells = tables.cells(vectors, 512)
    for num_probes in (1, 2, 7, 200):
        assert np.array_equal(
            cells[:, :, :num_probes], tables.cells(vectors, num_probes)
        )


def test_meets_recall_target_with_varying_norms_duplicates_and_skewed_cell(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(3000, 24)) * rng.uniform(0.5, 2, (3000, 1))
    matrix[::3] = matrix[0] + 0.01 * rng.normal(size=(1000, 24))
    matrix[1:300:3] = matrix[1]
    config = SearchConfig(bucket_rows=32, tile_rows=16, sample_queries=40)
    actual = search_all(spark, list(enumerate(matrix.tolist())), 20, search=config)
    assert sorted(actual) == list(range(0, 3000, 20))
    hits = 0
    for query_id, neighbours in actual.items():
        scores = np.cumsum(matrix * matrix[query_id], axis=1)[:, -1]
        ranking = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        ids = {vec_id for vec_id, _ in neighbours}
        assert len(ids) == 20
        assert neighbours == [
            (vec_id, scores[vec_id]) for vec_id in ranking if vec_id in ids
        ]
        hits += len(ids & set(ranking[:20]))
    assert hits / (20 * len(actual)) >= 0.9


def test_query_with_too_few_candidates_probes_more_cells(spark):
    rows = list(enumerate(np.random.default_rng(2).normal(size=(60, 8)).tolist()))
    actual = search_all(
        spark, rows, 10, search=SearchConfig(tables=1, bucket_rows=4, recall=0.01)
    )
    assert [len(neighbours) for neighbours in actual.values()] == [20] * 6


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0]),
        (2, [2.0]),
        (2, [1.0]),
        (1, [-1.0, 0.0]),
    ]
    rows += [
        (None, [9.0, 9.0]),
        *((10 * n, vector) for n, vector in enumerate(invalid, 1)),
    ]
    assert search_all(spark, rows, 10) == {0: [(2, 2.0), (3, 2.0), (1, -1.0)]}


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0])], [(n, [1.0, n / 9]) for n in range(1, 40)]]
)
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert search_all(spark, rows, 100) == {}
