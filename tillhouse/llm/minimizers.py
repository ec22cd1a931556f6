"""Content-defined text segmentation using minimizers, so identical byte windows always get the same anchor."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

HASH_BASE = 0x9E3779B97F4A7C15  # Must be odd to be invertible modulo 2 ** 64
WINDOW_BATCH_SIZE = 1 << 14
MAX_RUN_LENGTH = 1 << 10


class Minimizers:
    """Segment texts by anchor: the minimum rolling hash of the k-grams in a window (Roberts et al., 2004).

    A segment covers consecutive windows with the same anchor. ``occurrences`` counts the positions at which the anchor
    was selected, which is greater than one in repetitive text.
    """

    SEGMENT = "struct<anchor:long,start:int,length:int,occurrences:int>"

    def __init__(self, window_bytes: int, gram_bytes: int) -> None:
        self.window_bytes = window_bytes
        self.gram_bytes = gram_bytes
        self.piece_bytes = WINDOW_BATCH_SIZE + window_bytes - 1
        self.places = np.arange(self.piece_bytes, dtype=np.uint64)
        self.place_mask = np.uint64((1 << self.piece_bytes.bit_length()) - 1)
        self.powers = np.cumprod(
            np.full(self.piece_bytes, HASH_BASE, dtype=np.uint64)
        ) * np.uint64(HASH_BASE)
        self.inverse_powers = np.cumprod(
            np.full(self.piece_bytes, pow(HASH_BASE, -1, 1 << 64), dtype=np.uint64)
        )

    def segments(self, texts: pa.Array) -> pa.ListArray:
        """Return the list of segments for each text, which is empty if the text is shorter than a window."""
        all_batches = [np.zeros((4, 0), dtype=np.int64)]
        list_offsets = [0]
        for value in texts:
            text = np.frombuffer(value.as_buffer(), np.uint8)
            batch_starts = range(
                0, len(text) - self.window_bytes + 1, WINDOW_BATCH_SIZE
            )
            batches = [self._segments_from(text, start) for start in batch_starts]
            all_batches += batches
            list_offsets.append(
                list_offsets[-1] + sum(batch.shape[1] for batch in batches)
            )
        anchors, *int_fields = np.hstack(all_batches)
        fields = [anchors, *(values.astype(np.int32) for values in int_fields)]
        segments = pa.StructArray.from_arrays(
            fields, ["anchor", "start", "length", "occurrences"]
        )
        return pa.ListArray.from_arrays(list_offsets, segments)

    def _segments_from(self, text: np.ndarray, start: int) -> np.ndarray:
        hashes = self._gram_hashes(text[start : start + self.piece_bytes])
        minima = self._sliding_minima(
            hashes & ~self.place_mask | self.places[: len(hashes)]
        )
        runs = _find_run_boundaries(minima)
        anchors = hashes[minima[runs[:-1]] & self.place_mask].view(np.int64)
        merged = _find_run_boundaries(anchors, runs[:-1] // MAX_RUN_LENGTH)
        boundaries = runs[merged]
        lengths = boundaries[1:] - boundaries[:-1] + self.window_bytes - 1
        return np.array(
            [
                anchors[merged[:-1]],
                start + boundaries[:-1],
                lengths,
                merged[1:] - merged[:-1],
            ]
        )

    def _gram_hashes(self, chunk: np.ndarray) -> np.ndarray:
        prefix_sums = np.zeros(len(chunk) + 1, dtype=np.uint64)
        np.cumsum(chunk * self.powers[: len(chunk)], out=prefix_sums[1:])
        gram_sums = prefix_sums[self.gram_bytes :] - prefix_sums[: -self.gram_bytes]
        return gram_sums * self.inverse_powers[: len(gram_sums)]

    def _sliding_minima(self, values: np.ndarray) -> np.ndarray:
        covered = 1
        width = self.window_bytes - self.gram_bytes + 1
        while step := min(covered, width - covered):
            values = np.minimum(values[:-step], values[step:])
            covered += step
        return values


def _find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the end index of the last run."""
    is_boundary = np.zeros(len(columns[0]) + 1, dtype=bool)
    is_boundary[0] = is_boundary[-1] = True
    for values in columns:
        is_boundary[1:-1] |= values[1:] != values[:-1]
    return is_boundary.nonzero()[0]
