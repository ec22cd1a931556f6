import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.comparing import rows_of
from tests.llm.samples import (
    make_df,
    generate_text,
    with_conflicting_columns,
    write_tables,
)
from tillhouse.llm import substring_dedup
from tillhouse.llm.substring_dedup import remove_duplicate_substrings, repeated_passages
from tillhouse.llm.suffix_arrays import longest_previous_factors


def brute_force_dedup(texts, size, keep_first):
    """Yield the removed spans and the remaining bytes for each text."""
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[start : start + size]
        for text in texts
        for start in range(len(text) - size + 1)
    )
    seen = set()
    for text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - size + 1):
            window = text[start : start + size]
            if window in seen or (window_counts[window] > 1 and not keep_first):
                removal_mask[start : start + size] = b"\x01" * size
            seen.add(window)
        spans = [run.span() for run in re.finditer(b"\x01+", removal_mask)]
        yield spans, bytes(
            byte
            for byte, is_removed in zip(text, removal_mask, strict=True)
            if not is_removed
        )


def make_repetitive_texts(size):
    rng = random.Random(size)
    passages = [
        generate_text(rng, 400)[:length]
        for length in (size - 20, size - 1, size, size + 1, 3 * size)
    ]
    texts = [
        None,
        "",
        "a" * size,
        "b" * (size + 1),
        "é" * 20_000,
        "la di " * size,
        "\0" * (size - 1),
        generate_text(rng, 8000),
    ]
    texts += [texts[-1][20_000:], passages[-1][: size // 2], passages[-1][size // 2 :]]
    for _ in range(80):
        texts.append(
            "".join(
                rng.choice([*passages, generate_text(rng, 20), "ü"])
                for _ in range(rng.randint(1, 4))
            )
        )
    return texts + texts[-5:]


@pytest.mark.parametrize("depth", [1, 2, 7, 8, 33])
def test_longest_previous_factors_match_brute_force(depth):
    text = bytes(random.Random(depth).choices(b"\0a\xff", [6, 3, 1], k=300 + depth))
    lengths, sources = longest_previous_factors(
        np.frombuffer(text, np.uint8), np.arange(300), depth
    )
    for start, (length, source) in enumerate(zip(lengths, sources, strict=True)):
        prefix_lengths = [
            len(os.path.commonprefix([text[start : start + depth], text[i:]]))
            for i in range(start)
        ]
        assert length == max(prefix_lengths, default=0)
        assert length == 0 or prefix_lengths[source] == length


@pytest.mark.parametrize(
    ("keep_first", "slice_bytes"), [(True, 1 << 20), (True, 300), (False, 300)]
)
def test_substring_dedup_matches_brute_force(
    spark, many_partitions, monkeypatch, keep_first, slice_bytes
):
    monkeypatch.setattr(substring_dedup, "SLICE_BYTES", slice_bytes)
    texts = make_repetitive_texts(40)
    result = (
        remove_duplicate_substrings(
            make_df(spark, "documents", enumerate(texts)), 40, keep_first
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.spans, row.kept) for row in result] == list(
        brute_force_dedup(texts, 40, keep_first)
    )


def test_report_removes_all_occurrences_of_duplicates(spark, tmp_path):
    texts = make_repetitive_texts(400)
    sizes = [len((text or "").encode()) for text in texts]
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, (spans, deduped) in enumerate(
            brute_force_dedup(texts, 400, keep_first=False)
        )
    ]
    assert (
        rows_of(
            repeated_passages(spark, write_tables(tmp_path, documents=enumerate(texts)))
        )
        == expected
    )


def test_identical_rows_count_as_one_document_and_null_ids_sort_last(spark):
    rows = [
        (None, "0123456789"),
        (5, "abcdefghij"),
        (5, "abcdefghij"),
        (5, "-0123456789"),
        (6, "abcdefghij!"),
    ]
    result = remove_duplicate_substrings(
        with_conflicting_columns(make_df(spark, "documents", rows)), min_bytes=8
    )
    expected = [
        (None, b""),
        (5, b"-0123456789"),
        (5, b"abcdefghij"),
        (5, b"abcdefghij"),
        (6, b"!"),
    ]
    assert rows_of(result, "doc_id", "kept") == expected
    assert remove_duplicate_substrings(make_df(spark, "documents", [])).isEmpty()
