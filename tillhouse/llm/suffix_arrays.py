"""Suffix arrays and longest previous factors, computed in memory within a single task."""

from __future__ import annotations

import numpy as np

PACKED_BYTES = 8


class SuffixOrder:
    """Ranks the suffixes of a text by at least their first ``depth`` bytes, using prefix doubling.

    ``ranks[level][i]`` is the sort key of the ``2 ** level`` bytes starting at position ``i``. The text is zero-padded.
    """

    def __init__(self, text: np.ndarray, depth: int) -> None:
        self.depth = depth
        levels = (depth - 1).bit_length()
        self.ranks = [np.pad(text, (0, 2 << levels))]
        for width in (1 << level for level in range(levels)):
            rank = self.ranks[-1]
            pairs = rank.astype(np.uint64) << np.uint64(8 * rank.itemsize)
            pairs[:-width] |= rank[width:]
            self.ranks.append(
                pairs.astype(f"u{2 * width}")
                if 2 * width < PACKED_BYTES
                else _dense_ranks(pairs)
            )

    def sort(self, starts: np.ndarray) -> np.ndarray:
        """Return the suffix array of the given suffixes, as indices into ``starts``."""
        return np.argsort(self.ranks[-1][starts])

    def common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each pair of suffixes, capped at ``depth`` bytes."""
        lcp = np.zeros(len(left), dtype=np.int64)
        for level, rank in reversed(list(enumerate(self.ranks))):
            lcp += (rank[left + lcp] == rank[right + lcp]) * (1 << level)
        return np.minimum(lcp, self.depth)


def longest_previous_factors(
    text: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length (capped at ``depth``) and index of each suffix's longest match earlier in ``starts``.

    The best earlier match is the nearest in suffix order, so only two candidates are compared: the previous and the
    next smaller value in the suffix array (Crochemore and Ilie, 2008). The first suffix gets length 0 and index -1.
    """
    suffix_order = SuffixOrder(text, depth)
    suffix_array = suffix_order.sort(starts)
    lengths = np.zeros(len(starts), dtype=np.int64)
    sources = np.full(len(starts), -1)
    for suffixes in (suffix_array, suffix_array[::-1]):
        smaller_indices = previous_smaller(suffixes)
        later = suffixes[smaller_indices >= 0]
        earlier = suffixes[smaller_indices[smaller_indices >= 0]]
        lcp = suffix_order.common_prefix(starts[later], starts[earlier])
        is_longer = lcp > lengths[later]
        lengths[later[is_longer]], sources[later[is_longer]] = (
            lcp[is_longer],
            earlier[is_longer],
        )
    return lengths, sources


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's nearest preceding smaller value, or -1. Values must be non-negative.

    The vectorized search skips blocks with no smaller value, widest first, so it takes O(log n) steps.
    """
    sparse_table = [np.concatenate([[-1], values]).astype(np.int32)]
    while (width := 1 << len(sparse_table) - 1) * 2 <= len(values):
        next_level = sparse_table[-1].copy()
        np.minimum(
            sparse_table[-1][width:], sparse_table[-1][:-width], out=next_level[width:]
        )
        sparse_table.append(next_level)
    positions = np.arange(len(values))
    for level, block_minima in reversed(list(enumerate(sparse_table))):
        positions -= (block_minima[positions] >= sparse_table[0][1:]) * (1 << level)
    return positions - 1


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    sorted_values = values[order]
    ranks = np.zeros(len(values), dtype=np.uint32)
    ranks[order[1:]] = np.cumsum(
        sorted_values[1:] != sorted_values[:-1], dtype=np.uint32
    )
    return ranks
