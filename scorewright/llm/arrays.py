"""Small Arrow and NumPy helpers for executor-side code."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def iter_run_slices(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    if len(values):
        boundaries = [
            0,
            *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(),
            len(values),
        ]
        yield from (slice(start, end) for start, end in pairwise(boundaries))


def split_by_size(sizes: pa.Array, limit: int) -> Iterator[slice]:
    """Split a batch of rows into slices of similar total size, each exceeding ``limit`` by at most one row."""
    row_offsets = offsets(sizes.fill_null(0).to_numpy() + 1)
    num_slices = -(-row_offsets[-1] // limit)
    return iter_run_slices(row_offsets[:-1] * num_slices // max(row_offsets[-1], 1))


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node id in its connected component, given edges from ``left`` to ``right``."""
    parents = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        left, right = parents[left], parents[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return parents
