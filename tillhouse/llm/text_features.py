"""Document-level text quality features for any language with whitespace-delimited words."""

from __future__ import annotations

import operator
import string
import zlib
from collections import Counter
from typing import NamedTuple

import numpy as np

# The fraction of bytes in each of these classes is a feature.
BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops_and_commas": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+<=>@[\\]^_`{|}~",
    "beyond_ascii": bytes(range(128, 256)),
}
BYTE_CLASS_MATRIX = np.array(
    [[byte in members for byte in range(256)] for members in BYTE_CLASSES.values()],
    dtype=float,
)
SENTENCE_ENDS = (b".", b"!", b"?", b'"')
SHORT_WORD_BYTES = 3


class TextFeatures(NamedTuple):
    """Quality features of a document. All but the first four are ratios to its byte, word or line count."""

    log_words: float
    word_bytes: float
    log_words_per_line: float
    byte_entropy: float
    upper_case: float
    digits: float
    stops_and_commas: float
    exclamations: float
    symbols: float
    beyond_ascii: float
    compressed: float
    short_words: float
    distinct_words: float
    commonest_word: float
    stuttered_words: float
    distinct_lines: float
    finished_lines: float


def extract_text_features(text: bytes) -> TextFeatures:
    """Compute quality features for UTF-8 text. All values are finite, even for empty input."""
    words = text.split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    n_bytes, n_words, n_lines = (max(len(parts), 1) for parts in (text, words, lines))
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / n_bytes
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    word_lengths = np.fromiter(map(len, words), np.int32, len(words))
    word_counts = Counter(words)
    return TextFeatures(
        log_words=np.log1p(len(words)),
        word_bytes=word_lengths.sum() / n_words,
        log_words_per_line=np.log1p(len(words) / n_lines),
        byte_entropy=-(nonzero_freqs * np.log2(nonzero_freqs)).sum(),
        **dict(zip(BYTE_CLASSES, BYTE_CLASS_MATRIX @ byte_freqs, strict=True)),
        compressed=min(len(zlib.compress(text, 1)) / n_bytes, 1.0),
        short_words=(word_lengths <= SHORT_WORD_BYTES).sum() / n_words,
        distinct_words=len(word_counts) / n_words,
        commonest_word=max(word_counts.values(), default=0) / n_words,
        stuttered_words=sum(map(operator.eq, words, words[1:])) / n_words,
        distinct_lines=len(set(lines)) / n_lines,
        finished_lines=sum(line.endswith(SENTENCE_ENDS) for line in lines) / n_lines,
    )
