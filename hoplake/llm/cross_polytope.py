"""Cross-polytope hashing, based on Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, "Practical
and optimal LSH for angular distance" (2015).

Each vector is pseudo-randomly rotated (three rounds of a sign flip and a fast Hadamard transform)
and assigned to the nearest signed axis. Several such hashes are concatenated into a bucket id.
"""

from dataclasses import dataclass
from math import prod

import numpy as np

_SIGN_FLIP_ROUNDS = 3


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Hadamard transform to each column, in ``O(d log d)`` per column."""
    dimension, n_columns = columns.shape
    for stage in range(dimension.bit_length() - 1):
        halves = columns.reshape(-1, 2, n_columns << stage)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(dimension, n_columns) / dimension**0.5


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH tables with rotations ``signs[table, hash, round]``. Hash ``h`` uses ``axes[h]`` axes."""

    signs: np.ndarray
    axes: tuple[int, ...]

    @classmethod
    def draw(
        cls, dimension: int, tables: int, min_buckets: int, seed: int
    ) -> "CrossPolytopeHash":
        """Sample tables, each with at least ``min_buckets`` buckets and one full cross-polytope."""
        axes = [1 << (dimension - 1).bit_length()]
        while (
            remaining_factor := -(-min_buckets // prod(2 * count for count in axes))
        ) > 1:
            axes.append(min(axes[0], 1 << (remaining_factor - 1).bit_length() - 1))
        shape = (tables, len(axes), _SIGN_FLIP_ROUNDS, axes[0])
        return cls(
            np.random.default_rng(seed).choice(np.float32([-1, 1]), shape), tuple(axes)
        )

    @property
    def dimension(self) -> int:
        """The power-of-two dimension that vectors are zero-padded to."""
        return self.axes[0]

    @property
    def buckets(self) -> int:
        """The number of buckets per table, a power of two."""
        return prod(2 * count for count in self.axes)

    def probes(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the top ``n_probes`` buckets per ``[vector, table]``, the vector's own first.

        Bucket ids are unique across tables. A bucket's score is the sum of the vector's
        coordinates along its axes, so only the top-scoring hash prefixes need to be extended.
        """
        scaled = vectors / np.abs(vectors).max(
            axis=1, keepdims=True, initial=np.finfo(float).tiny
        )
        normalized = (scaled.T / np.linalg.norm(scaled, axis=1).clip(1)).astype(
            np.float32, order="C"
        )
        table_probes = []
        for table, table_signs in enumerate(self.signs):
            buckets, scores = np.full((len(vectors), 1), table), np.zeros(
                (len(vectors), 1)
            )
            for sign_flips, n_axes in zip(table_signs, self.axes, strict=True):
                coords = _rotate(normalized, sign_flips)[:n_axes].T
                vertices, vertex_scores = _best(np.hstack([coords, -coords]), n_probes)
                # A (prefix, vertex) pair is dominated by all pairs ranked at least as high in both.
                min_rank = np.outer(
                    *(np.arange(ids.shape[1]) + 1 for ids in (buckets, vertices))
                )
                prefix_idx, vertex_idx = np.nonzero(min_rank <= n_probes)
                top_idx, scores = _best(
                    scores[:, prefix_idx] + vertex_scores[:, vertex_idx], n_probes
                )
                candidates = (
                    buckets[:, prefix_idx] * 2 * n_axes + vertices[:, vertex_idx]
                )
                buckets = np.take_along_axis(candidates, top_idx, axis=1)
            table_probes.append(buckets)
        return np.stack(table_probes, axis=1)


def _rotate(columns: np.ndarray, sign_flips: np.ndarray) -> np.ndarray:
    for signs in sign_flips:
        columns = hadamard_transform(columns * signs[:, None])
    return columns


def _best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    if k == 1:
        indices = scores.argmax(axis=1, keepdims=True)
    else:
        indices = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(scores, indices, axis=1)
