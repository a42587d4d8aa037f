"""Multiprobe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

Each hash applies a pseudo-random rotation to a unit vector and returns the nearest signed axis. A
bucket ID concatenates several such hashes. The last hash may use fewer axes, so the number of
buckets per table can be any power of two.
"""

import numpy as np

# Pad vectors to at least this dimension. Smaller transforms yield too few distinct rotations.
_MIN_WIDTH = 32


def hadamard_transform(matrix: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in O(d log d) additions."""
    dim, num_vectors = matrix.shape
    for level in range(dim.bit_length() - 1):
        halves = matrix.reshape(dim >> level + 1, 2, num_vectors << level)
        matrix = np.stack(
            (halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]), axis=1
        )
    return matrix.reshape(dim, num_vectors) / np.sqrt(dim)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's top `k` scores, best first, breaking ties by lowest index.

    Tie-breaking must be consistent: sparse vectors often tie, and each must be stored in the cell
    that it would probe first.
    """
    kth_score = np.partition(scores, -k)[:, -k, None]
    is_above = scores > kth_score
    is_tied = scores == kth_score
    num_remaining = k - is_above.sum(axis=1, keepdims=True)
    indices = np.nonzero(
        is_above | is_tied & (is_tied.cumsum(axis=1) <= num_remaining)
    )[1].reshape(-1, k)
    order = np.argsort(-np.take_along_axis(scores, indices, 1), kind="stable")
    return np.take_along_axis(indices, order, 1)


class CrossPolytopeTables:
    """LSH tables with `2 ** bits` buckets each. A cell ID packs the table index and bucket ID."""

    def __init__(self, dimensions: int, bits: int, tables: int, seed: int = 0):
        self.dimensions = dimensions
        self.bits = bits
        self.tables = tables
        self._width = max(1 << (dimensions - 1).bit_length(), _MIN_WIDTH)
        num_full_hashes, remaining_bits = divmod(bits, self._width.bit_length())
        self._hash_bits = [self._width.bit_length()] * num_full_hashes + [
            remaining_bits
        ] * bool(remaining_bits)
        shape = (tables, len(self._hash_bits), 3, self._width, 1)
        self._signs = np.random.default_rng(seed).choice([-1.0, 1.0], shape)

    def cells(self, vectors: np.ndarray, num_probes: int = 1) -> np.ndarray:
        """Return the `num_probes` cells per table most likely to contain each vector's neighbours.

        A cell's score is the sum of the rotated vector's coordinates along the cell's axes, so the
        vector's own cell ranks first. Scores are additive across hashes, so a beam search of width
        `num_probes` is exact.
        """
        unit_vectors = np.zeros((self._width, len(vectors)))
        unit_vectors[: vectors.shape[1]] = vectors.T / abs(vectors).max(axis=1)
        unit_vectors /= np.linalg.norm(unit_vectors, axis=0)
        return np.stack(
            [
                self._probe(unit_vectors, table, num_probes)
                for table in range(self.tables)
            ],
            axis=1,
        )

    def _probe(
        self, unit_vectors: np.ndarray, table: int, num_probes: int
    ) -> np.ndarray:
        num_vectors = unit_vectors.shape[1]
        cell_ids = np.full((num_vectors, 1), table)
        scores = np.zeros((num_vectors, 1))
        for bits, sign_flips in zip(self._hash_bits, self._signs[table]):
            rotated = unit_vectors
            for signs in sign_flips:
                rotated = hadamard_transform(rotated * signs)
            coords = rotated[: 1 << bits - 1].T
            candidate_scores = (
                scores[:, :, None] + np.hstack((coords, -coords))[:, None, :]
            ).reshape(num_vectors, -1)
            top_indices = _top_k_indices(
                candidate_scores, min(num_probes, candidate_scores.shape[1])
            )
            cell_ids = (
                np.take_along_axis(cell_ids, top_indices >> bits, 1) << bits
                | top_indices & (1 << bits) - 1
            )
            scores = np.take_along_axis(candidate_scores, top_indices, 1)
        return cell_ids
