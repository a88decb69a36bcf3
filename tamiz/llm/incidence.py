"""Per-tile kernels for multiplying sparse binary matrices whose rows are stored as lists of column ids."""

import numpy as np
import pyarrow as pa

from tamiz.llm import ragged

_PANEL_COLUMNS = 512
# Dense matrix multiplication updates this many cells in the time a scatter-add takes to update one.
_DENSE_SPEEDUP_FACTOR = 512


class _CscBlock:
    """A compressed sparse column block: column `ids[c]` has `counts[c]` nonzeros, in the rows `rows[starts[c]:]`."""

    def __init__(self, lists: pa.Array):
        column_ids, offsets = ragged.from_lists(lists)
        order = np.argsort(column_ids)
        self.height = len(lists)
        self.rows = ragged.owners(offsets)[order]
        self.ids, self.starts, self.counts = np.unique(
            column_ids[order], return_index=True, return_counts=True
        )

    def rows_of(self, columns: np.ndarray) -> np.ndarray:
        return self.rows[
            ragged.concat_ranges(self.starts[columns], self.counts[columns])
        ]

    def dense(self, columns: np.ndarray) -> np.ndarray:
        panel = np.zeros((self.height, len(columns)), np.float32)
        panel[
            self.rows_of(columns),
            np.repeat(np.arange(len(columns)), self.counts[columns]),
        ] = 1
        return panel


def count_overlaps(left_rows: pa.Array, right_rows: pa.Array) -> np.ndarray:
    """Count the columns shared by each pair of left and right rows, i.e. compute `left @ right.T`.

    The product is accumulated panel by panel. Sparse columns use scatter-add; columns that contribute
    to much of the tile, as is typical of near-duplicates, use dense matrix multiplication.
    """
    left = _CscBlock(left_rows)
    right = _CscBlock(right_rows)
    _, left_indices, right_indices = np.intersect1d(
        left.ids, right.ids, assume_unique=True, return_indices=True
    )
    product = np.zeros((left.height, right.height), np.int64)
    is_dense = (
        left.counts[left_indices] * right.counts[right_indices] * _DENSE_SPEEDUP_FACTOR
        > product.size
    )

    def split_into_panels(mask: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        indices = np.flatnonzero(mask)
        chunks = (
            indices[start : start + _PANEL_COLUMNS]
            for start in range(0, len(indices), _PANEL_COLUMNS)
        )
        return [(left_indices[chunk], right_indices[chunk]) for chunk in chunks]

    for left_columns, right_columns in split_into_panels(is_dense):
        product += (left.dense(left_columns) @ right.dense(right_columns).T).astype(
            np.int64
        )
    for left_columns, right_columns in split_into_panels(~is_dense):
        paired_columns = np.repeat(right_columns, left.counts[left_columns])
        flat_indices = np.repeat(
            left.rows_of(left_columns), right.counts[paired_columns]
        ) * right.height + right.rows_of(paired_columns)
        np.add.at(product.ravel(), flat_indices, 1)
    return product


def find_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node in its connected component, given edges (`left[i]`, `right[i]`)."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots
