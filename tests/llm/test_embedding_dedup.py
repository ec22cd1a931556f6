import numpy as np
import pytest

from tests.comparing import rows_of
from tests.llm.samples import (
    make_df,
    reference_component_ids,
    with_conflicting_columns,
    write_tables,
)
from tillhouse.llm.embedding_dedup import embedding_duplicates, find_embedding_groups
from tillhouse.llm.subspaces import (
    Subspaces,
    range_join,
    l2_normalize,
    within_squared_distance,
)


def make_clustered_vectors(dimensions):
    """Generate clusters straddling cosine similarity 0.95, a dense cluster, a chain, duplicates and singletons."""
    rng = np.random.default_rng(dimensions)
    centroids = rng.standard_normal((12, dimensions))
    loose = np.repeat(centroids[:10], 25, axis=0) + 0.25 * rng.standard_normal(
        (250, dimensions)
    )
    dense = centroids[10] + 0.05 * rng.standard_normal((200, dimensions))
    chain = [
        np.cos(angle) * centroids[11] + np.sin(angle) * centroids[0]
        for angle in np.arange(0, 3, 0.22)
    ]
    vectors = np.vstack(
        [
            loose,
            dense,
            chain,
            loose[:5],
            loose[:3],
            rng.standard_normal((150, dimensions)),
        ]
    )
    return (vectors * rng.choice([1, 1, 1e-20, 1e20], (len(vectors), 1))).astype(
        np.float32
    )


def brute_force_groups(ids, vectors, min_cosine):
    vectors = vectors.astype(np.float64)
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= min_cosine) & ~np.eye(
        len(ids), dtype=bool
    )
    group_ids = reference_component_ids(ids, np.argwhere(adjacency).tolist())
    rows = zip(ids, adjacency.sum(axis=1).tolist(), group_ids, strict=True)
    return sorted(
        (vec_id, degree, group_id, vec_id == group_id)
        for vec_id, degree, group_id in rows
    )


@pytest.mark.parametrize(
    ("dimensions", "min_cosine", "cell_rows"),
    [(64, 0.95, 8192), (64, 0.95, 30), (13, 0.9, 30)],
)
def test_groups_match_brute_force(
    spark, many_partitions, dimensions, min_cosine, cell_rows
):
    vectors = make_clustered_vectors(dimensions)
    ids = np.random.default_rng(0).permutation(len(vectors)).tolist()
    embeddings_df = make_df(
        spark, "embeddings", zip(ids, vectors.tolist(), strict=True)
    )
    result_df = find_embedding_groups(embeddings_df, min_cosine, cell_rows=cell_rows)
    assert rows_of(result_df) == brute_force_groups(ids, vectors, min_cosine)


def test_threshold_pair_is_within_budget_when_block_distances_are_equal():
    subspaces = Subspaces(64, 0.95, 8, seed=0)
    rng = np.random.default_rng(1)
    offsets = rng.choice([-1, 1], (500, 64)) / 8
    midpoints = rng.standard_normal((500, 64))
    midpoints = l2_normalize(
        midpoints - (midpoints * offsets).sum(axis=1, keepdims=True) * offsets
    )
    inv_rotation = np.linalg.inv(subspaces.rotation)
    left, right = (
        l2_normalize(
            (0.975**0.5 * midpoints + sign * 0.025**0.5 * offsets) @ inv_rotation
        )
        for sign in (1, -1)
    )
    squared_diffs = (subspaces.coordinates(left) - subspaces.coordinates(right)) ** 2
    assert (left * right).sum(axis=1) == pytest.approx(0.95)
    assert (squared_diffs.reshape(500, 8, 8).sum(axis=2) <= subspaces.budgets).all()


def test_range_join_finds_each_pair_once_and_prunes_most_comparisons():
    left, right = np.rint(np.random.default_rng(2).normal(0, 128, (2, 6000, 4))).astype(
        np.float32
    )
    matches = np.zeros((6000, 6000), dtype=np.int8)
    comparisons = 0
    for rows, columns, match_mask in range_join(left, right, 3000):
        matches[np.ix_(rows, columns)] += match_mask
        comparisons += match_mask.size
    assert (
        np.array_equal(matches, within_squared_distance(left, right, 3000))
        and comparisons < matches.size / 5
    )
    assert np.array_equal(
        matches[:50], ((left[:50, None] - right) ** 2).sum(axis=2) <= 3000
    )


def test_invalid_vectors_have_no_matches(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [-inf, 1.0]] * 2
    rows = list(
        enumerate([*invalid_vectors, [1.0, 0.0], [1.0, 0.0, 0.0], [2.0, -0.0], [3.0]])
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in range(16)]
    expected[12], expected[14] = (12, 1, 12, True), (14, 1, 12, False)
    assert (
        rows_of(embedding_duplicates(spark, write_tables(tmp_path, embeddings=rows)))
        == expected
    )


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    rows = [(4, [1.0, 2.0]), (4, [1.0, 2.0]), (None, [1.0, 2.1])]
    embeddings_df = with_conflicting_columns(make_df(spark, "embeddings", rows))
    assert rows_of(find_embedding_groups(embeddings_df)) == [
        (None, 2, 4, False),
        (4, 2, 4, True),
        (4, 2, 4, True),
    ]
    assert find_embedding_groups(make_df(spark, "embeddings", [])).isEmpty()
