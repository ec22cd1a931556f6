"""Fuzzy hashing with the binary Golay code.

This is a perfect code: every 23-bit word is within Hamming distance 3 of exactly one of its 4096 codewords. Decoding
therefore maps words to 12-bit indices such that nearby words mostly share an index, and the few exceptions can be
enumerated.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
CHECK_BITS = WORD_BITS - INDEX_BITS
GENERATOR_POLYNOMIAL = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
RADIUS = 3
NEARBY_CODEWORDS = 6


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for codewords."""
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ (
            (words >> bit & 1) * (GENERATOR_POLYNOMIAL << bit - CHECK_BITS)
        )
    return words


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the error patterns for all codewords within Hamming distance 4, nearest first.

    A word at distance 3 from its codeword has five more codewords at distance 4. Other words have no more, so their
    rows are padded by repeating their single pattern.
    """
    error_positions = [
        bits
        for weight in range(RADIUS + 2)
        for bits in combinations(range(WORD_BITS), weight)
    ]
    patterns = np.array([sum(1 << bit for bit in bits) for bits in error_positions])
    patterns_by_syndrome: list[list[int]] = [[] for _ in range(1 << CHECK_BITS)]
    for pattern, syndrome in zip(patterns, compute_syndromes(patterns), strict=True):
        patterns_by_syndrome[syndrome].append(pattern)
    return np.array(
        [np.resize(row, NEARBY_CODEWORDS) for row in patterns_by_syndrome],
        dtype=np.int32,
    )


CORRECTION_TABLE = _build_correction_table()


def nearby_indices(words: np.ndarray) -> np.ndarray:
    """Return six codeword indices per word: the nearest first, then those it decodes to after a single bit flip."""
    return (words[:, None] ^ CORRECTION_TABLE[compute_syndromes(words)]) >> CHECK_BITS
