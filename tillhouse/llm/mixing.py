"""Mix sources to target weights by allocating token budgets over a tree of domains, languages and sources.

Available tokens are aggregated bottom-up, then the token budget is allocated top-down: each node splits its budget
among its children by weight, and any child's shortfall is redistributed to its siblings. A shortfall therefore reaches
an ancestor's other children only once the whole subtree is exhausted. Finally, each leaf fills its budget epoch by
epoch, where an epoch is one pass over its documents in a seeded order.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    call_function,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tillhouse.functions.columns import is_true
from tillhouse.llm.corpus import document_key, read_table, text_or_empty
from tillhouse.llm.expressions import indices
from tillhouse.llm.joins import salted_join
from tillhouse.operators.ordered import OrderedRows
from tillhouse.storage.scratch import materialize

LEVELS = ("domain", "lang", "source")
UNKNOWN = "unknown"
WORD_PATTERN = r"\S+"


@dataclass(frozen=True)
class Mixture:
    """Sampling weights and token budget for a training mixture.

    Weights are relative to a node's siblings. Unlisted nodes default to ``other_weight``, and 0 excludes a node.

    Each key of ``weights`` is a path: ``(domain,)``, ``(domain, lang)`` or ``(domain, lang, source)``. Ancestors may be
    the wildcard ``"*"``, and the first matching key applies. The budget is ``total_tokens`` if set, otherwise a
    ``share`` of the corpus. No document is used more than ``max_epochs`` times.
    """

    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    domains: Mapping[str, str] = field(default_factory=dict)  # source -> domain
    other_domain: str = "web"
    other_weight: float = 1.0
    share: float = 1.0
    total_tokens: int | None = None
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(
                self.other_weight,
                self.share,
                self.total_tokens or 0,
                *self.weights.values(),
            )
            < 0
        ):
            raise ValueError("Weights and budgets cannot be negative.")
        if self.max_epochs < 1 or any(
            not 1 <= len(path) <= len(LEVELS) for path in self.weights
        ):
            raise ValueError(
                "A mixture needs at least one epoch, and paths of one to three names."
            )


# The default mixture upweights curated sources and lower-resource languages relative to their share of the corpus.
STANDARD_MIXTURE = Mixture(
    weights={
        ("web",): 6,
        ("news",): 3,
        ("books",): 2,
        ("*", "en"): 10,
        ("*", "de"): 4,
        ("*", "fr"): 4,
        ("*", "es"): 4,
    },
    domains={
        "src1": "news",
        "src2": "news",
        "src3": "news",
        "src4": "books",
        "src5": "books",
    },
    share=0.8,
    max_epochs=2,
)


def word_count() -> Column:
    """Count words separated by ASCII whitespace. This is the default token count."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN))


def select_mixture(
    documents: DataFrame, mixture: Mixture, token_count: Column | None = None
) -> DataFrame:
    """Compute how many epochs each document is sampled for.

    Returns ``key``, ``doc_id``, ``domain``, ``lang``, ``source``, ``n_tokens`` and ``epochs``.

    ``token_count`` gives a document's size and defaults to ``word_count``. Each leaf samples whole documents until its
    budget is met, so it overshoots by less than one document. If the corpus cannot fill the budget, all of it is used.

    A null language or source maps to ``unknown``. Documents with no tokens, such as null texts, are never sampled. Rows
    are deduplicated by id, text, language and source. Other columns are ignored, and empty input produces empty output.
    The result is deterministic for a given seed, regardless of partitioning.
    """
    epochs = when(
        col("n_tokens") > 0, col("full_epochs") + col("in_prefix").cast("int")
    ).otherwise(0)
    assignments = _assign_epochs(documents, mixture, token_count)
    return assignments.select(
        "key", "key.doc_id", "leaf.*", "n_tokens", epochs.alias("epochs")
    )


def mix_documents(
    documents: DataFrame,
    mixture: Mixture,
    token_count: Column | None = None,
    epoch_column: str | None = "epoch",
) -> DataFrame:
    """Return the rows sampled by ``select_mixture``, once per epoch, preserving all columns.

    The zero-based epoch is written to ``epoch_column``, replacing any column of that name. Duplicate rows are sampled
    or dropped together. Each row only needs its leaf's cutoff, so the texts are not shuffled when there are few leaves.
    """
    sort_key = struct(_sampling_hash(mixture).alias("draw"), "key")
    cutoff = F.max(when(col("in_prefix"), sort_key)).alias("last_taken")
    leaves = _assign_epochs(documents, mixture, token_count).groupBy(
        "leaf", "full_epochs"
    )
    cutoffs = leaves.agg(cutoff, count("*").alias("uses"))

    non_empty = documents.where(
        text_or_empty().rlike(WORD_PATTERN)
        if token_count is None
        else token_count.cast("long") > 0
    )
    rows = non_empty.select(
        document_key().alias("key"),
        _leaf_key(mixture).alias("leaf"),
        struct("*").alias("document"),
    )
    epochs = col("full_epochs") + is_true(sort_key <= col("last_taken")).cast("int")
    copies = salted_join(rows, cutoffs, "leaf", spread_by="key").select(
        "document", explode(indices(epochs)).alias("epoch")
    )
    if epoch_column:
        copies = copies.withColumn(
            "document", col("document").withField(epoch_column, col("epoch"))
        )
    return copies.select("document.*")


def allocate_leaf_budgets(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """Allocate a token ``budget`` to each leaf (``domain``, ``lang``, ``source``), given its ``available`` tokens."""
    is_included = (
        least(*(_node_weight(mixture, depth) for depth in range(1, len(LEVELS) + 1)))
        > 0
    )
    supply = F.sum(
        when(is_included, col("available") * mixture.max_epochs).otherwise(0)
    )
    total = (
        F.sum("available") * mixture.share
        if mixture.total_tokens is None
        else F.max(lit(mixture.total_tokens))
    )

    leaves = leaves.withColumn("root", col("domain").isNotNull())
    budgets = leaves.groupBy("root").agg(total.cast("double").alias("budget"))
    for depth, level in enumerate(LEVELS, 1):
        parent_cols = ["root", *LEVELS[: depth - 1]]
        children = (
            leaves.groupBy(*parent_cols, level)
            .agg(supply.alias("supply"))
            .join(budgets, parent_cols)
        )
        budgets = _allocate_child_budgets(
            children.withColumn("weight", _node_weight(mixture, depth)),
            parent_cols,
            level,
        )
    return budgets.select(*LEVELS, F.round("budget").cast("long").alias("budget"))


def mixed_corpus(
    spark: SparkSession, data_dir: str, mixture: Mixture = STANDARD_MIXTURE
) -> DataFrame:
    """Build the training mix: one row per sampled document and epoch, with domain, language, source and token count."""
    selection = select_mixture(read_table(spark, data_dir, "documents"), mixture)
    return selection.select(
        "doc_id", *LEVELS, "n_tokens", explode(indices(col("epochs"))).alias("epoch")
    )


def _assign_epochs(
    documents: DataFrame, mixture: Mixture, token_count: Column | None
) -> DataFrame:
    """Return ``key``, ``leaf``, ``n_tokens``, ``full_epochs`` and ``in_prefix`` for each document.

    ``in_prefix`` marks the documents that are also sampled in the final, partial epoch.
    """
    size = greatest(word_count() if token_count is None else token_count, lit(0)).cast(
        "long"
    )
    sizes = documents.select(
        document_key().alias("key"),
        _leaf_key(mixture).alias("leaf"),
        size.alias("n_tokens"),
    )
    sizes = materialize(
        sizes.groupBy("key", "leaf").agg(F.max("n_tokens").alias("n_tokens"))
    )
    leaves = materialize(
        sizes.groupBy("leaf").agg(
            F.sum("n_tokens").alias("available"), count("*").alias("uses")
        )
    )
    budgets = allocate_leaf_budgets(leaves.select("leaf.*", "available"), mixture)
    available = greatest("available", lit(1))
    quotas = leaves.join(
        budgets.select(struct(*LEVELS).alias("leaf"), "budget"), "leaf"
    ).select(
        "leaf",
        "uses",
        call_function("div", col("budget"), available).cast("int").alias("full_epochs"),
        (col("budget") % available).alias("rest"),
    )

    # Full epochs include every document, so only the final, partial epoch needs sorting.
    hashed = salted_join(sizes, quotas, "leaf", spread_by="key").withColumn(
        "draw", _sampling_hash(mixture)
    )
    ordered = OrderedRows.of(
        hashed, ["draw", "key"], group_by=["leaf"]
    ).with_running_sums(so_far=col("n_tokens"))
    return ordered.rows.withColumn(
        "in_prefix", col("so_far") - col("n_tokens") < col("rest")
    )


def _sampling_hash(mixture: Mixture) -> Column:
    """Return the seeded hash that orders a leaf's documents in its final, partial epoch."""
    return xxhash64(lit(mixture.seed), "full_epochs", "key")


def _allocate_child_budgets(
    children: DataFrame, parent_cols: list[str], level: str
) -> DataFrame:
    """Split each parent's budget among its children by weighted water-filling.

    Each child gets ``min(supply, weight * rate)``, with the rate chosen to use up the parent's budget. With children
    sorted by saturation point, each yields a candidate rate by assuming that all earlier children are exhausted and the
    others share the remainder by weight. No candidate is too high and one is exact, so the rate is their maximum.
    """
    sibling_window = Window.partitionBy(*parent_cols)
    saturation_point = try_divide("supply", "weight")
    preceding_supply = F.sum("supply").over(
        sibling_window.orderBy(saturation_point, level)
    ) - col("supply")
    remaining_weight = F.sum("weight").over(
        sibling_window.orderBy(saturation_point.desc(), desc(level))
    )
    rates = children.withColumn(
        "rate", try_divide(col("budget") - preceding_supply, remaining_weight)
    )
    budget = least("supply", col("weight") * F.max("rate").over(sibling_window))
    return rates.select(*parent_cols, level, budget.alias("budget"))


def _leaf_key(mixture: Mixture) -> Column:
    lang, source = (coalesce(name, lit(UNKNOWN)) for name in LEVELS[1:])
    domains = create_map(*map(lit, chain.from_iterable(mixture.domains.items()))).cast(
        "map<string,string>"
    )
    domain = coalesce(try_element_at(domains, source), lit(mixture.other_domain))
    return struct(domain.alias("domain"), lang.alias("lang"), source.alias("source"))


def _node_weight(mixture: Mixture, depth: int) -> Column:
    def matches_path(path: tuple[str, ...]) -> Column:
        conditions = [
            col(level) == name
            for level, name in zip(LEVELS, path, strict=False)
            if name != "*"
        ]
        return ~array_contains(array(lit(True), *conditions), False)

    path_weights = (
        when(matches_path(path), float(weight))
        for path, weight in mixture.weights.items()
        if len(path) == depth
    )
    return coalesce(*path_weights, lit(float(mixture.other_weight)))
