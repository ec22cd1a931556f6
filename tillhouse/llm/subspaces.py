"""Geometry helpers for the subspace pigeonhole join: rotated coordinate blocks and grid indexes for range joins."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

from tillhouse.llm.batches import expand_counts

# Coordinates are quantized to integer multiples of 1 / SCALE. This makes squared distances exact even in single
# precision, so all tasks agree on which blocks of a pair are within the distance threshold.
SCALE = 1 << 10
FIXED_POINT = 1 << 24
ROUNDING_TOLERANCE = 1.05  # Maximum rounding error in the difference of two coordinates

LOCAL_CELL_ROWS = 128
COLUMN_BATCH_SIZE = 2048


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize vectors in double precision, first scaling by a power of two to avoid overflow and underflow."""
    scaled = np.ldexp(
        vectors.astype(np.float64),
        -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
    )
    return scaled / np.sqrt(np.cumsum(scaled * scaled, axis=1)[:, -1:])


class Subspaces:
    """Coordinate blocks after a seeded random rotation, which balances the data's variance across blocks.

    Unit vectors with a cosine similarity of at least ``min_cosine`` have a squared distance of at most
    ``2 - 2 * min_cosine``. That bound is split into per-block thresholds (``budgets``) in proportion to block width, so
    such a pair is within the threshold in at least one block.
    """

    def __init__(
        self, dimensions: int, min_cosine: float, block_width: int, seed: int
    ) -> None:
        rotation, _ = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((dimensions, dimensions))
        )
        self.rotation = np.rint(rotation * FIXED_POINT)
        self.blocks = np.array_split(
            np.arange(dimensions), math.ceil(dimensions / block_width)
        )
        self.spread = SCALE / math.sqrt(dimensions)
        distance_per_dim = (
            self.spread * math.sqrt(2 - 2 * min_cosine) + ROUNDING_TOLERANCE
        )
        self.budgets = [
            math.ceil(len(block) * distance_per_dim**2) for block in self.blocks
        ]

    def coordinates(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Rotate and quantize unit vectors. Fixed-point arithmetic makes the result independent of batching."""
        return np.rint(
            np.rint(unit_vectors * FIXED_POINT)
            @ self.rotation
            * (SCALE / FIXED_POINT**2)
        ).astype(np.float32)


def within_squared_distance(
    left: np.ndarray, right: np.ndarray, max_sq_distance: int
) -> np.ndarray:
    """Return a boolean matrix of the (left, right) pairs whose squared distance is at most ``max_sq_distance``."""
    left = np.column_stack(
        [
            2 * left,
            max_sq_distance - (left * left).sum(axis=1),
            np.ones_like(left[:, 0]),
        ]
    )
    right = np.column_stack(
        [right, np.ones_like(right[:, 0]), -(right * right).sum(axis=1)]
    )
    return left @ right.T >= 0


@dataclass(frozen=True)
class Grid:
    """A grid index whose cell boundaries are the sorted ``cuts`` along each dimension."""

    cuts: Sequence[np.ndarray]

    @classmethod
    def for_normal_points(cls, num_dims: int, stddev: float, cells: float) -> Grid:
        inv_cdf = NormalDist(sigma=stddev).inv_cdf
        return cls(
            [
                np.rint([inv_cdf(q) for q in quantiles])
                for quantiles in _grid_cut_quantiles(num_dims, cells)
            ]
        )

    @classmethod
    def fitted_to(cls, points: np.ndarray, cells: float) -> Grid:
        """Fit a grid to the empirical quantiles of ``points``.

        The last dimensions are split first, since ``for_normal_points`` has already split the leading ones.
        """
        quantiles = reversed(_grid_cut_quantiles(points.shape[1], cells))
        return cls(
            [
                np.rint(np.quantile(values, q))
                for values, q in zip(points.T, quantiles, strict=True)
            ]
        )

    def home_cells(self, points: np.ndarray) -> np.ndarray:
        cell_ids = np.zeros(len(points), dtype=np.int64)
        for values, cuts in zip(points.T, self.cuts, strict=True):
            cell_ids = cell_ids * (len(cuts) + 1) + np.searchsorted(cuts, values)
        return cell_ids

    def cells_within(
        self, points: np.ndarray, max_sq_distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (point index, cell id) pairs whose squared distance is at most ``max_sq_distance``."""
        point_ids = np.arange(len(points))
        cell_ids = np.zeros(len(points), dtype=np.int64)
        remaining = np.full(len(points), max_sq_distance)
        for values, cuts in zip(points.T, self.cuts, strict=True):
            coords = values[point_ids]
            radius = np.floor(np.sqrt(remaining))
            first_bin = np.searchsorted(cuts, coords - radius)
            pair_ids, offsets = expand_counts(
                np.searchsorted(cuts, coords + radius) - first_bin + 1
            )
            bins = first_bin[pair_ids] + offsets
            bin_edges = np.concatenate([[-np.inf], cuts, [np.inf]])
            delta = coords[pair_ids] - np.clip(
                coords[pair_ids], bin_edges[bins], bin_edges[bins + 1]
            )
            point_ids = point_ids[pair_ids]
            cell_ids = cell_ids[pair_ids] * (len(cuts) + 1) + bins
            remaining = remaining[pair_ids] - delta * delta
        return point_ids, cell_ids


def range_join(
    left: np.ndarray, right: np.ndarray, max_sq_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each pair within ``max_sq_distance`` once, in small batches of (left indices, right indices, match mask)."""
    grid = Grid.fitted_to(left, len(left) / LOCAL_CELL_ROWS)
    left_cells = grid.home_cells(left)
    right_ids, right_cells = grid.cells_within(right, max_sq_distance)
    order = np.argsort(right_cells, kind="stable")
    right_ids = right_ids[order]
    right_cells = right_cells[order]
    for cell in np.unique(left_cells):
        candidates = right_ids[slice(*np.searchsorted(right_cells, [cell, cell + 1]))]
        for left_rows in _split_into_chunks(
            np.flatnonzero(left_cells == cell), 2 * LOCAL_CELL_ROWS
        ):
            for right_rows in _split_into_chunks(candidates, COLUMN_BATCH_SIZE):
                yield left_rows, right_rows, within_squared_distance(
                    left[left_rows], right[right_rows], max_sq_distance
                )


def _split_into_chunks(values: np.ndarray, size: int) -> list[np.ndarray]:
    return [values[start : start + size] for start in range(0, len(values), size)]


def _grid_cut_quantiles(num_dims: int, cells: float) -> list[np.ndarray]:
    """Return the split quantiles per dimension for a grid with between ``cells`` and ``2 * cells`` cells."""
    bins_per_dim = [1] * num_dims
    while math.prod(bins_per_dim) < cells:
        bins_per_dim[bins_per_dim.index(min(bins_per_dim))] += 1
    return [np.arange(1, num_bins) / num_bins for num_bins in bins_per_dim]
