"""Arrow and NumPy helpers for processing many bounded-size groups per batch."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def group_start_mask(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return a boolean mask marking the first row of each group in a sorted table."""
    mask = np.zeros(table.num_rows, dtype=bool)
    mask[:1] = True
    for key in keys:
        values = table[key].to_numpy()
        mask[1:] |= values[1:] != values[:-1]
    return mask


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], batch_size: int
) -> Iterator[pa.Table]:
    """Rebatch sorted input into tables of about ``batch_size`` rows without splitting any group."""
    pending_batches = []
    for batch in batches:
        for offset in range(0, batch.num_rows, batch_size):
            table = pa.Table.from_batches(
                [*pending_batches, batch.slice(offset, batch_size)]
            )
            last_group_start = np.flatnonzero(group_start_mask(table, keys))[-1]
            pending_batches = table.slice(last_group_start).to_batches()
            if last_group_start:
                yield table.slice(0, last_group_start)
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes in ``counts``, return each element's group index and its offset within that group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - (np.cumsum(counts) - counts)[group_indices],
    )


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge pairs into a union-find forest in place, keeping every node pointing at its component's smallest node.

    A task emits this forest instead of its edges, so the output is one row per node however dense the graph is.
    """
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
