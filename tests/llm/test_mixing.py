import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from tests.comparing import rows_of
from tests.llm.samples import make_df, with_conflicting_columns
from tillhouse.llm.corpus import read_table
from tillhouse.llm.mixing import (
    STANDARD_MIXTURE,
    Mixture,
    allocate_leaf_budgets,
    mix_documents,
    mixed_corpus,
    select_mixture,
    word_count,
)

LEAF_SCHEMA = "domain string, lang string, source string, available long"


def reference_budgets(capacities, weights, budget, path=()):
    """Recursively allocate the budget by weight, redistributing any excess over a child's capacity to its siblings."""
    if len(path) == 3:
        return {path: budget}
    child_capacity = Counter()
    for leaf, capacity in capacities.items():
        if leaf[: len(path)] == path:
            child_capacity[leaf[: len(path) + 1]] += capacity
    allocated, pending = {}, set(child_capacity)
    while pending:
        rate = (budget - sum(allocated.values())) / sum(
            weights[child] for child in pending
        )
        capped = {
            child: child_capacity[child]
            for child in pending
            if child_capacity[child] <= rate * weights[child]
        }
        allocated |= capped or {child: rate * weights[child] for child in pending}
        pending -= set(allocated)
    subtree_budgets = [
        reference_budgets(capacities, weights, share, child)
        for child, share in allocated.items()
    ]
    return {
        leaf: share for subtree in subtree_budgets for leaf, share in subtree.items()
    }


def test_shortfall_is_redistributed_to_siblings_first(spark):
    leaves = [
        ("web", "en", "a", 10),
        ("web", "en", "b", 900),
        ("web", "de", "a", 900),
        ("books", "en", "c", 900),
    ]

    def collect_budgets(mixture):
        return sorted(
            leaf.budget
            for leaf in allocate_leaf_budgets(
                spark.createDataFrame(leaves, LEAF_SCHEMA), mixture
            ).collect()
        )

    mixture = Mixture(total_tokens=400)
    assert collect_budgets(mixture) == [10, 90, 100, 200]
    leaves[1] = ("web", "en", "b", 20)
    assert collect_budgets(mixture) == [10, 20, 170, 200]
    assert collect_budgets(
        replace(mixture, weights={("*", "de"): 0}, max_epochs=2)
    ) == [0, 20, 40, 340]


@pytest.mark.parametrize("share", [0.3, 2.4, 5])
def test_selected_tokens_match_leaf_budgets(spark, many_partitions, share):
    rng = random.Random(6)
    sources = ["hot"] * 12 + list("abcdef")
    rows = [
        (doc_id, "w " * rng.randint(1, 30), rng.choice("xxxyz"), rng.choice(sources))
        for doc_id in range(4000)
    ]
    domains = {"a": "books", "b": "books", "c": "code"}
    available_tokens = Counter()
    for _, text, lang, source in rows:
        available_tokens[domains.get(source, "web"), lang, source] += len(text.split())
    weights = {
        leaf[:depth]: rng.randint(1, 9)
        for leaf in available_tokens
        for depth in (1, 2, 3)
    }
    capacities = {leaf: 3 * tokens for leaf, tokens in available_tokens.items()}
    budgets = reference_budgets(capacities, weights, share * available_tokens.total())

    selected_df = select_mixture(
        make_df(spark, "documents", rows),
        Mixture(weights, domains, share=share, max_epochs=3),
    )
    leaf_stats_df = selected_df.groupBy("domain", "lang", "source").agg(
        F.sum(col("n_tokens") * col("epochs")), F.max("epochs") - F.min("epochs")
    )
    assert leaf_stats_df.count() == len(budgets)
    for *leaf, tokens, epoch_spread in leaf_stats_df.collect():
        assert -0.5 <= tokens - budgets[tuple(leaf)] < 30.5 and epoch_spread <= 1


def test_larger_budget_selects_superset_for_same_seed(spark):
    docs_df = make_df(
        spark, "documents", [(doc_id, "a b", "en", "s") for doc_id in range(300)]
    )
    small, large = (
        set(
            rows_of(
                mix_documents(docs_df.repartition(n), Mixture(share=n / 10)), "doc_id"
            )
        )
        for n in (2, 5)
    )
    assert (len(small), len(large)) == (60, 150) and small < large
    assert (
        set(rows_of(mix_documents(docs_df, Mixture(share=0.2, seed=1)), "doc_id"))
        != small
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, " "),
        (3, "a b"),
        (3, "a b"),
        (None, "c", "en"),
        (4, "word " * 200_000, None, "s"),
    ]
    docs_df = with_conflicting_columns(make_df(spark, "documents", rows)).withColumn(
        "epoch", lit("old")
    )
    mixed_df = mix_documents(docs_df, Mixture(share=2, max_epochs=2))
    assert mixed_df.columns == docs_df.columns
    assert rows_of(mixed_df, "doc_id", "epoch") == [
        (None, 0),
        (None, 1),
        (3, 0),
        (3, 0),
        (3, 1),
        (3, 1),
        (4, 0),
        (4, 1),
    ]
    assert mix_documents(make_df(spark, "documents", []), STANDARD_MIXTURE).isEmpty()


def test_standard_mixture_matches_budget_and_domain_weights(spark, large_dir):
    [(total,)] = (
        read_table(spark, large_dir, "documents").select(F.sum(word_count())).collect()
    )
    tokens = dict(
        mixed_corpus(spark, large_dir)
        .groupBy("domain")
        .agg(F.sum("n_tokens"))
        .collect()
    )
    expected = {"web": 6 / 11, "news": 3 / 11, "books": 2 / 11}
    assert {
        domain: count / (0.8 * total) for domain, count in tokens.items()
    } == pytest.approx(expected, rel=0.04)


def test_mixing_returns_selected_rows_without_shuffle(spark):
    rows = [
        (doc_id, "word " * (doc_id % 7), "en", f"src{doc_id % 3}")
        for doc_id in range(300)
    ]
    rows += [(None, f"unnamed {i}", None, None) for i in range(20)]
    docs_df = make_df(spark, "documents", rows)
    mixture = Mixture({("*", "en"): 30}, share=1.4, max_epochs=3)
    mixed_df = mix_documents(docs_df, mixture)
    assert (
        "Exchange hashpartitioning"
        not in mixed_df._jdf.queryExecution().executedPlan().toString()
    )
    selected_df = select_mixture(docs_df, mixture).where("epochs > 0")
    expected_df = selected_df.select(
        "doc_id", explode(sequence(lit(0), col("epochs") - 1))
    )
    assert rows_of(mixed_df, "doc_id", "epoch") == rows_of(expected_df)
