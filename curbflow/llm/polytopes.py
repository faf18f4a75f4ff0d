"""Cross-polytope LSH for cosine similarity (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

Each hash applies a pseudo-random rotation to a vector and returns the nearest signed axis. A rotation is three rounds
of random sign flips and a fast Hadamard transform. A table's bucket id concatenates several hashes; the last may use
only a subset of the axes, so that the number of buckets can be any power of two.
"""

import math

import numpy as np

from curbflow.llm.arrays import concat_ranges

# Shorter vectors are zero-padded, since low dimensions allow too few distinct rotations.
_MIN_DIMENSIONS = 64
_ROTATION_ROUNDS = 3


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthogonal Hadamard transform to each column in O(n log n). The length must be a power of two."""
    width, stride = len(columns), 1
    while stride < width:
        halves = columns.reshape(width // (2 * stride), 2, -1)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
        stride *= 2
    return columns.reshape(width, -1) / math.sqrt(width)


class CrossPolytopeLSH:
    """Hash functions for ``tables`` hash tables, each with at least ``buckets`` buckets and one full polytope."""

    def __init__(self, dimensions: int, tables: int, buckets: int, seed: int = 0):
        self.dimensions, self.tables = dimensions, tables
        self._width = max(_MIN_DIMENSIONS, 1 << (dimensions - 1).bit_length())
        n_full_hashes, extra_bits = divmod(
            (max(buckets, 2 * self._width) - 1).bit_length(), self._width.bit_length()
        )
        self._axes = [self._width] * n_full_hashes + (
            [1 << (extra_bits - 1)] if extra_bits else []
        )
        self.buckets = math.prod(2 * n_axes for n_axes in self._axes)
        signs = np.random.default_rng(seed).choice(
            [-1, 1], (tables, len(self._axes), _ROTATION_ROUNDS, self._width, 1)
        )
        self._signs = signs.astype(np.float32)

    def probes(self, unit_vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the ``n_probes`` buckets most likely to contain neighbours, per vector and table.

        Buckets are ranked by the sum of the vector's projections onto their axes, so its own bucket comes first.
        Bucket ids are unique across tables.
        """
        columns = np.zeros((self._width, len(unit_vectors)), np.float32)
        columns[: self.dimensions] = unit_vectors.T
        return np.stack(
            [
                self._probes_of_table(columns, table, n_probes)
                for table in range(self.tables)
            ],
            axis=1,
        )

    def _probes_of_table(
        self, columns: np.ndarray, table: int, n_probes: int
    ) -> np.ndarray:
        buckets = np.full((columns.shape[1], 1), table)
        scores = np.zeros((columns.shape[1], 1))
        for signs, n_axes in zip(self._signs[table], self._axes):
            rotated = columns
            for flips in signs:
                rotated = hadamard_transform(rotated * flips)
            projections = np.concatenate([rotated[:n_axes], -rotated[:n_axes]]).T
            vertices = (
                projections.argmax(axis=1)[:, None]
                if n_probes == 1
                else _top_k_indices(projections, n_probes)
            )
            # At least i * j combinations score as well as the i-th best prefix with the j-th best vertex,
            # so pairs with i * j > n_probes can be pruned.
            vertex_counts = np.minimum(
                n_probes // np.arange(1, buckets.shape[1] + 1), vertices.shape[1]
            )
            prefix_idx = np.repeat(np.arange(len(vertex_counts)), vertex_counts)
            vertices = vertices[
                :, concat_ranges(np.zeros_like(vertex_counts), vertex_counts)
            ]
            scores = scores[:, prefix_idx] + np.take_along_axis(
                projections, vertices, axis=1
            )
            top_idx = _top_k_indices(scores, n_probes)
            buckets = np.take_along_axis(
                buckets[:, prefix_idx] * 2 * n_axes + vertices, top_idx, axis=1
            )
            scores = np.take_along_axis(scores, top_idx, axis=1)
        return buckets


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    return np.argsort(-scores, axis=1, kind="stable")[:, :k]
