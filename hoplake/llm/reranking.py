"""Exact top-k by inner product between two bounded blocks of vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from hoplake.llm import arrays

_SCORE_BATCH_SIZE = 1 << 20
_PAIR_BATCH_SIZE = 1 << 13
# Well above the relative rounding error of a double-precision matrix product.
_SCORE_TOLERANCE = 1e-11


def to_dense_matrix(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    """Return a float64 matrix with one vector per row, truncated or zero-padded to ``dimension``."""
    lengths = np.diff(arrays.list_offsets(vectors))
    matrix = np.zeros((len(vectors), lengths.max(initial=dimension)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimension]


@dataclass(frozen=True)
class Block:
    ids: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, dimension: int) -> "Block":
        return cls(
            rows["id"].to_numpy(),
            to_dense_matrix(rows["vector"].combine_chunks(), dimension),
        )


class TopKCandidates:
    """Tracks each query's running top ``k`` rows, excluding the row with the query's own id.

    A matrix product may round the same pair differently depending on its position, so it is used
    only to select candidates. These are then rescored with a fixed summation order.
    """

    def __init__(self, queries: Block, rows: Block, k: int):
        self._queries = queries
        self._rows = rows
        self._k = k
        self._best = np.full((len(queries.ids), k + 1), -np.inf)
        max_norm = np.linalg.norm(rows.vectors, axis=1).max(initial=0)
        self._slack = (
            _SCORE_TOLERANCE * max_norm * np.linalg.norm(queries.vectors, axis=1)
        )
        self._pairs = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        self._unsettled = 0

    def compare(self, query_indices: np.ndarray, start: int, end: int) -> None:
        """Score the queries at the distinct ``query_indices`` against rows ``[start, end)``."""
        batch_size = max(1, _SCORE_BATCH_SIZE // max(1, end - start))
        for batch in np.split(
            query_indices, range(batch_size, len(query_indices), batch_size)
        ):
            scores = self._queries.vectors[batch] @ self._rows.vectors[start:end].T
            partitioned = np.partition(
                np.hstack([scores, self._best[batch]]), end - start, axis=1
            )
            self._best[batch] = partitioned[:, end - start :]
            query_idx, row_idx = np.nonzero(scores >= self._floor(batch)[:, None])
            self._pairs.append(
                (batch[query_idx], start + row_idx, scores[query_idx, row_idx])
            )
            self._unsettled += len(query_idx)
            if self._unsettled > _SCORE_BATCH_SIZE:
                self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rescore the candidates and keep the top ``k`` per query, breaking ties by row id.

        Return the query indices, row indices and scores.
        """
        query_idx, row_idx, approx_scores = map(
            np.concatenate, zip(*self._pairs, strict=True)
        )
        is_not_self = self._queries.ids[query_idx] != self._rows.ids[row_idx]
        query_idx, row_idx = np.stack([query_idx, row_idx])[
            :, is_not_self & (approx_scores >= self._floor(query_idx))
        ]
        scores = np.zeros(len(query_idx))
        for start in range(0, len(query_idx), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            products = (
                self._queries.vectors[query_idx[batch]]
                * self._rows.vectors[row_idx[batch]]
            )
            scores[batch] = np.cumsum(products, axis=1)[:, -1]
        order = np.lexsort([self._rows.ids[row_idx], -scores, query_idx])
        top_k_idx = order[
            arrays.positions_in_row(np.diff(arrays.run_offsets(query_idx[order])))
            < self._k
        ]
        self._pairs, self._unsettled = [
            (query_idx[top_k_idx], row_idx[top_k_idx], scores[top_k_idx])
        ], 0
        return self._pairs[0]

    def _floor(self, query_indices: np.ndarray) -> np.ndarray:
        return self._best[query_indices, 0] - self._slack[query_indices]
