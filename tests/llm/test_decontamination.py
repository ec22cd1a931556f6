import random
import re

import pytest

from tests.comparing import assert_matches_definition, rows_of
from tests.llm.samples import make_df, generate_text, with_conflicting_columns
from tillhouse.llm import decontamination
from tillhouse.llm.decontamination import (
    benchmark_contamination,
    drop_contaminated,
    find_contamination,
)


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(text, items):
    words = tokenize(text)
    hits = set()
    matched_ids = set()
    for item_id, item in items:
        size = min(13, len(item := tokenize(item)))
        ngrams = {
            tuple(item[start : start + size]) for start in range(len(item) - size + 1)
        } - {()}
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in ngrams:
                hits.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hits),
        sorted(matched_ids - {None}),
        len(hits) > 0 and 20 * len(hits) >= len(words),
    )


@pytest.mark.parametrize("broadcast_bytes", [decontamination.BROADCAST_BYTES, 0])
def test_winnowing_matches_brute_force(
    spark, many_partitions, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    items = [
        (size, generate_text(rng, size))
        for size in [1, 2, 3, 5, 7, 8, 11, 12, 13, 14, 30, 60]
    ]
    items += [
        (100, items[-1][1]),
        (101, "la " * 20),
        (102, None),
        (103, "?!"),
        (None, generate_text(rng, 15)),
        items[9],
    ]
    texts = [
        None,
        "",
        "...",
        "LA " * 12,
        "La-" * 40,
        generate_text(rng, 30_000) + " " + items[10][1],
        items[8][1],
    ]
    for _ in range(150):
        item_words = (rng.choice(items)[1] or "").split()
        start = rng.choice([0, 0, rng.randrange(10)])
        excerpt = rng.choice([" ", "_", " -\n"]).join(
            item_words[start : start + rng.choice([12, 13, 14, 99])]
        )
        texts.append(
            " ".join(
                [
                    generate_text(rng, rng.choice([0, 5, 250])),
                    rng.choice([excerpt, excerpt.upper()]),
                    generate_text(rng, 2),
                ]
            )
        )

    result_df = find_contamination(
        make_df(spark, "documents", enumerate(texts)),
        make_df(spark, "benchmark", items),
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        rows_of(result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated")
        == expected
    )
    assert {row[-1] for row in expected if row[2]} == {True, False}


def test_finds_matches_across_block_boundaries_and_with_tied_ngrams(spark):
    rng = random.Random(2)
    items = [(size, generate_text(rng, size)) for size in [3, 9, 13, 25]]
    block_size = decontamination.WINDOWS_PER_BLOCK
    texts = [
        "x " * offset + item
        for _, item in items
        for offset in range(block_size - 26, block_size + 2)
    ]
    repetitive_texts = [
        " ".join(rng.choices("ab", [4, 1], k=size))
        for size in [12, 40, 40, *[3 * block_size] * 10]
    ]
    items += enumerate(repetitive_texts[:3], 100)
    texts += repetitive_texts[3:]

    result_df = find_contamination(
        make_df(spark, "documents", enumerate(texts)),
        make_df(spark, "benchmark", items),
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        rows_of(result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated")
        == expected
    )


def test_drops_at_five_percent_overlap_and_preserves_clean_edge_case_rows(spark):
    excerpt = " ".join(f"q{i}" for i in range(13))
    rows = [
        (1, "x " * 247 + excerpt),
        (2, "x " * 248 + excerpt),
        (3, None),
        (3, None),
        (3, excerpt),
    ]
    rows += [(None, excerpt), (None, "x")]
    docs_df = with_conflicting_columns(make_df(spark, "documents", rows))
    clean_df = drop_contaminated(
        docs_df, with_conflicting_columns(make_df(spark, "benchmark", [(1, excerpt)]))
    )
    assert clean_df.columns == docs_df.columns
    assert rows_of(clean_df, "doc_id", "text") == [rows[6], rows[1], rows[2], rows[3]]


def test_empty_inputs_produce_no_matches(spark):
    rows, items = [(1, "one two")], [(1, "one")]
    result_df = find_contamination(
        make_df(spark, "documents", rows), make_df(spark, "benchmark", [])
    )
    assert rows_of(result_df, "doc_id", "n_words", "n_hit", "spans", "item_ids") == [
        (1, 2, 0, [], [])
    ]
    assert find_contamination(
        make_df(spark, "documents", []), make_df(spark, "benchmark", items)
    ).isEmpty()


def test_report_matches_sql_definition(spark, typical_dir):
    assert_matches_definition(
        benchmark_contamination(spark, typical_dir),
        typical_dir,
        "benchmark_contamination",
    )
