"""Exact sparse integer matrix multiplication using dense floating-point tiles, and per-row top-k selection."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from platewise.llm.batches import parent_indices, start_offsets

# float64 represents every integer below this limit, so BLAS sums are exact regardless of summation order.
FLOAT64_EXACT_LIMIT = 1 << 53


@dataclass(frozen=True)
class SparseRows:
    """A CSR-style matrix of non-negative integers: row lengths plus flattened column indices and values."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, columns: pa.ListArray, values: np.ndarray) -> "SparseRows":
        """Build a matrix from each row's distinct column indices and the corresponding flattened values."""
        return cls(
            pc.list_value_length(columns).to_numpy(),
            columns.flatten().to_numpy(),
            values,
        )

    def tiles(self, n_rows: int) -> Iterator[tuple[slice, "SparseRows"]]:
        """Yield ``(row slice, tile)`` pairs with at most ``n_rows`` rows per tile."""
        offsets = np.append(0, np.cumsum(self.lengths))
        for start in range(0, len(self.lengths), n_rows):
            rows = slice(start, min(start + n_rows, len(self.lengths)))
            entries = slice(offsets[rows.start], offsets[rows.stop])
            yield rows, SparseRows(
                self.lengths[rows], self.columns[entries], self.values[entries]
            )


def exact_matmul(
    left: SparseRows, right: SparseRows, n_columns: int, max_width: int
) -> np.ndarray:
    """Compute the dot product of every left row with every right row, as 64-bit integers.

    Only columns used by both sides are densified, at most ``max_width`` at a time, or fewer if a partial sum could
    otherwise reach 2**53. The partial sums are then accumulated as integers.
    """
    max_product = max(
        int(left.values.max(initial=0)) * int(right.values.max(initial=0)), 1
    )
    if max_product >= FLOAT64_EXACT_LIMIT:
        raise OverflowError("A single product is too large for a double.")
    width = min(max_width, (FLOAT64_EXACT_LIMIT - 1) // max_product)

    is_used = np.zeros((2, n_columns), bool)
    is_used[0, left.columns] = is_used[1, right.columns] = True
    shared_columns = np.flatnonzero(is_used[0] & is_used[1])
    column_map = np.full(n_columns, -1, np.int32)
    column_map[shared_columns] = np.arange(len(shared_columns))

    product = np.zeros((len(left.lengths), len(right.lengths)), np.int64)
    for left_tile, right_tile in zip(
        *(
            _iter_dense_tiles(side, column_map, len(shared_columns), width)
            for side in (left, right)
        )
    ):
        product += (left_tile @ right_tile.T).astype(np.int64)
    return product


def _iter_dense_tiles(
    rows: SparseRows, column_map: np.ndarray, n_columns: int, width: int
) -> Iterator[np.ndarray]:
    row_idx = parent_indices(rows.lengths)
    col_idx = column_map.take(rows.columns)
    for start in range(0, n_columns, width):
        tile = np.zeros((len(rows.lengths), min(width, n_columns - start)))
        in_tile = np.flatnonzero((col_idx >= start) & (col_idx < start + width))
        tile[row_idx[in_tile], col_idx[in_tile] - start] = rows.values[in_tile]
        yield tile


class TopKAccumulator:
    """Tracks the top ``k`` positive scores per row across tiles. Ties are broken by ascending id, nulls last."""

    def __init__(self, n_rows: int, k: int):
        self._k = k
        self._to_reach = np.ones(n_rows, np.int64)
        self._entries = np.zeros((4, 0), np.int64)

    def offer(self, scores: np.ndarray, ids: pa.Array) -> None:
        """Merge a score tile of shape ``(n_rows, len(ids))`` into the running top k."""
        if scores.shape[1] > self._k and self._entries.shape[1] < self._k * len(scores):
            self._to_reach = np.maximum(
                self._to_reach, np.partition(scores, -self._k, axis=1)[:, -self._k]
            )
        # Include ties with the k-th score so that the result does not depend on tile order.
        row_idx, col_idx = np.nonzero(scores >= self._to_reach[:, None])
        if not len(row_idx):
            return
        candidates = [
            row_idx,
            -scores[row_idx, col_idx],
            np.asarray(ids.is_null())[col_idx],
            ids.fill_null(0).to_numpy()[col_idx],
        ]
        entries = np.concatenate([self._entries, candidates], axis=1)
        entries = entries[:, np.lexsort(entries[::-1])]
        rank = (
            np.arange(entries.shape[1])
            - start_offsets(np.bincount(entries[0]))[entries[0]]
        )
        self._entries, kth_entries = (
            entries[:, rank < self._k],
            entries[:, rank == self._k - 1],
        )
        self._to_reach[kth_entries[0]] = -kth_entries[1]

    def entries(self) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Return the row index, id and score of each top-k entry."""
        row_idx, negated_score, is_null_id, ids = self._entries
        return row_idx, pa.array(ids, mask=is_null_id.astype(bool)), -negated_score
