"""Compute tiles of the product of a document-by-shingle incidence matrix with its transpose.

A tile pairs two blocks of rows. Its overlap counts are reduced within the task to one row per
linked set, so output grows only linearly with the size of a near-duplicate cluster.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

LINK_SCHEMA = "set_id long, root long, n_links long"

_STRIP_COLUMNS = 2048
# A column that contributes to more than this fraction of a tile's counts is cheaper in a dense product.
_DENSITY_THRESHOLD = 1 / 512


class Block(NamedTuple):
    """Sparse matrix rows: each set's id, size and document count, and each entry's row and shingle."""

    set_ids: np.ndarray
    sizes: np.ndarray
    n_docs: np.ndarray
    rows: np.ndarray
    shingles: np.ndarray

    @classmethod
    def of(cls, sets: pa.StructArray) -> "Block":
        """Build a block from shingle sets, with its entries sorted by column."""
        sizes = sets.field("shingles").value_lengths().to_numpy().astype(np.int64)
        shingles = sets.field("shingles").flatten().to_numpy()
        order = np.argsort(shingles)
        rows = np.repeat(np.arange(len(sizes)), sizes)[order]
        set_ids = sets.field("set_id").to_numpy()
        n_docs = sets.field("n_docs").to_numpy()
        return cls(set_ids, sizes, n_docs, rows, shingles[order])

    def locate(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and entry count of each column."""
        starts = np.searchsorted(self.shingles, columns)
        return starts, np.searchsorted(self.shingles, columns, "right") - starts

    def entries(
        self, starts: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and relative column index of each entry in the located columns."""
        col_idx = np.repeat(np.arange(len(counts)), counts)
        return (
            self.rows[
                np.arange(len(col_idx)) + (starts + counts - np.cumsum(counts))[col_idx]
            ],
            col_idx,
        )

    def dense(self, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(self.sizes), len(counts)), np.float32)
        matrix[self.entries(starts, counts)] = 1
        return matrix


def count_overlaps(left: Block, right: Block) -> np.ndarray:
    """Count the shingles shared by each pair of left and right rows, summing over column strips."""
    counts = np.zeros((len(left.sizes), len(right.sizes)), np.int64)
    columns = left.shingles[np.append(True, left.shingles[1:] != left.shingles[:-1])]
    (left_starts, n_left), (right_starts, n_right) = left.locate(columns), right.locate(
        columns
    )
    is_dense = n_left * n_right > _DENSITY_THRESHOLD * counts.size

    for strip in _iter_column_strips(is_dense):
        left_matrix = left.dense(left_starts[strip], n_left[strip])
        counts += (
            left_matrix @ right.dense(right_starts[strip], n_right[strip]).T
        ).astype(np.int64)
    for strip in _iter_column_strips(~is_dense & (n_right > 0)):
        left_rows, col_idx = left.entries(left_starts[strip], n_left[strip])
        right_rows, entry_idx = right.entries(
            right_starts[strip][col_idx], n_right[strip][col_idx]
        )
        np.add.at(
            counts.reshape(-1), left_rows[entry_idx] * counts.shape[1] + right_rows, 1
        )
    return counts


def link_tiles(
    batches: Iterable[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield the linked sets in each tile of a ``left`` and a ``right`` block.

    ``root`` identifies a set's connected component within the tile, and ``n_links`` counts the
    documents it links to. A diagonal tile has no ``right`` block.
    """
    for batch in batches:
        tiles = zip(batch["left"], batch["right"])
        tile_links = [
            _compute_links(left.values, right.values, percent) for left, right in tiles
        ]
        if tile_links:
            yield pa.record_batch(
                list(np.hstack(tile_links)), names=["set_id", "root", "n_links"]
            )


def _compute_links(
    left_sets: pa.StructArray, right_sets: pa.StructArray | None, percent: int
) -> np.ndarray:
    left = Block.of(left_sets)
    right = left if right_sets is None else Block.of(right_sets)
    # Jaccard threshold for overlap o and sizes a, b: o / (a + b - o) >= t means o * (1 + t) >= t * (a + b).
    scaled_threshold = percent * np.add.outer(left.sizes, right.sizes)
    is_linked = (100 + percent) * count_overlaps(left, right) >= scaled_threshold

    if right is left:
        np.fill_diagonal(is_linked, False)
        set_ids = left.set_ids
        n_links = is_linked @ left.n_docs
        right_offset = 0
    else:
        set_ids = np.concatenate([left.set_ids, right.set_ids])
        right_offset = len(left.set_ids)
        n_links = np.concatenate([is_linked @ right.n_docs, left.n_docs @ is_linked])
    src, dst = np.nonzero(is_linked)
    roots = set_ids[_find_component_roots(len(set_ids), src, dst + right_offset)]
    return np.stack([set_ids, roots, n_links])[:, n_links > 0]


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    return root


def _iter_column_strips(column_mask: np.ndarray) -> Iterator[np.ndarray]:
    columns = np.flatnonzero(column_mask)
    for start in range(0, len(columns), _STRIP_COLUMNS):
        yield columns[start : start + _STRIP_COLUMNS]
