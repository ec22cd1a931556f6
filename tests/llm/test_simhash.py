import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from tests.comparing import rows_of
from tests.llm.samples import (
    make_df,
    reference_component_ids,
    generate_text,
    with_conflicting_columns,
    write_tables,
)
from tillhouse.llm import golay, simhash
from tillhouse.llm.simhash import (
    drop_near_duplicates,
    compute_lsh_keys,
    find_near_duplicate_groups,
    simhash_groups,
)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_close_pairs(fingerprints, max_distance):
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (i, j)
        for i, j in pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_distance
    ]


def test_golay_code_is_perfect():
    words = np.arange(1 << golay.WORD_BITS, dtype=np.int32)
    codewords = words[golay.compute_syndromes(words) == 0]
    assert len(codewords) == 4096 and np.bitwise_count(codewords[1:]).min() == 7
    for word in np.random.default_rng(0).choice(words, 200):
        distances = np.bitwise_count(codewords ^ word)
        [neighbors] = golay.nearby_indices(np.array([word]))
        assert neighbors[0] == distances.argmin() and set(neighbors) == set(
            np.flatnonzero(distances <= 4)
        )


@pytest.mark.parametrize("distance", [1, 2, 3, 4])
def test_fingerprints_within_hamming_distance_share_lsh_key(distance):
    rng = random.Random(distance)
    flips = list(combinations(range(64), distance))
    for original in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]:
        variants = [
            original ^ sum(1 << bit for bit in bits)
            for bits in rng.sample(flips, min(len(flips), 2016))
        ]
        original_keys, _ = compute_lsh_keys(
            np.array([original], np.uint64).view(np.int64), distance
        )
        keys, row_indices = compute_lsh_keys(
            np.array(variants, np.uint64).view(np.int64), distance
        )
        assert len(set(row_indices[np.isin(keys, original_keys)])) == len(variants)


def test_groups_match_brute_force_comparison(spark, tmp_path, many_partitions):
    rng = random.Random(2)
    originals = [generate_text(rng, 600).split() for _ in range(5)]
    texts = [
        None,
        "",
        " \t\x0b",
        "One",
        "one TWO",
        "One\x0ctwo",
        "É",
        "é",
        "a\xa0b",
        generate_text(rng, 40_000),
        "same",
    ] * 2
    for _ in range(120):
        words = list(rng.choice(originals))
        words[rng.randrange(len(words))] = generate_text(rng, rng.randint(1, 4))
        texts.append(" ".join(words))
    ids = rng.sample(range(-50, 500), len(texts))
    fingerprints = [reference_simhash(text) for text in texts]
    groups = reference_component_ids(ids, find_close_pairs(fingerprints, 2))

    result = simhash_groups(
        spark, write_tables(tmp_path, documents=zip(ids, texts, strict=True))
    )
    assert rows_of(result) == sorted(
        zip(ids, (f"{value:016x}" for value in fingerprints), groups, strict=True)
    )
    assert len(set(groups)) < len(set(fingerprints))


def test_groups_are_complete_with_skewed_buckets_and_transitive_matches(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(simhash, "CHUNK_ROWS", 8)
    monkeypatch.setattr(simhash, "fingerprint", lambda text, _: text.cast("long"))
    rng = random.Random(3)
    cluster = [
        0x1234_5678_9ABC_DEF0 ^ sum(1 << bit for bit in rng.sample(range(63), 4))
        for _ in range(600)
    ]
    fingerprints = [
        *cluster,
        *((1 << 2 * steps) - 1 for steps in range(31)),
        *[cluster[0]] * 1500,
    ]
    num_distinct = len(fingerprints) - 1500
    groups = (
        reference_component_ids(
            range(num_distinct), find_close_pairs(fingerprints[:num_distinct], 2)
        )
        + [0] * 1500
    )

    result = find_near_duplicate_groups(
        make_df(spark, "documents", enumerate(map(str, fingerprints)))
    )
    assert rows_of(result, "doc_id", "first.doc_id") == list(enumerate(groups))
    assert 100 < len(set(groups)) < len(set(cluster))


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [(None, "a b c"), (7, "A  b c"), (7, "A  b c"), (9, "a b c")]
    rows += [(7, "other"), (None, "alone"), (4, None), (5, "")]
    documents = with_conflicting_columns(make_df(spark, "documents", rows))
    deduped = drop_near_duplicates(documents)
    assert deduped.columns == documents.columns
    assert rows_of(deduped, "doc_id", "text") == [
        (None, "alone"),
        (4, None),
        (7, "A  b c"),
        (7, "other"),
    ]
    assert drop_near_duplicates(documents.where(lit(False))).isEmpty()
