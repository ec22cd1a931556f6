"""Exact co-occurrence counts of item pairs that meet a minimum support, for baskets of any size."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    array_union,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from tillhouse.frames import spread
from tillhouse.functions.columns import or_default
from tillhouse.storage.scratch import materialize, materialize_with_metrics

# Baskets of up to this many rows are collected into arrays and paired locally. Larger ones are split across tasks.
MAX_SMALL_BASKET_SIZE = 100


@dataclass(frozen=True)
class PairCounts:
    pairs: DataFrame  # columns a, b and baskets, with a < b
    items: (
        DataFrame  # columns item and baskets, for items that meet the minimum support
    )
    baskets: int


def count_frequent_pairs(
    basket_items: DataFrame,
    min_support: int,
    size_threshold: int = MAX_SMALL_BASKET_SIZE,
) -> PairCounts:
    """Count the item pairs that occur together in at least ``min_support`` baskets.

    ``basket_items`` must have non-null ``basket`` and ``item`` columns; duplicate rows count once.
    Items below ``min_support`` cannot be in a frequent pair, so they are pruned before pairs are generated.
    """
    is_frequent = col("baskets") >= min_support
    deduplicated = materialize(basket_items.distinct())
    frequent_items = materialize(
        _count_baskets(deduplicated.select("item")).where(is_frequent)
    )
    pruned = deduplicated.join(frequent_items, "item", "left_semi")

    sizes = pruned.groupBy("basket").agg(count("*").alias("size"))
    large_baskets, metrics = materialize_with_metrics(
        sizes.where(col("size") > size_threshold), baskets=count("*")
    )
    small_baskets = pruned.join(large_baskets, "basket", "left_anti").groupBy("basket")
    small_pairs = _pairs_in_small_baskets(
        small_baskets.agg(sort_array(collect_list("item")).alias("items"))
    )
    if metrics["baskets"]:
        large_basket_items = materialize(pruned.join(large_baskets, "basket"))
        pairs = _count_with_large_baskets(
            small_pairs, large_basket_items, min_support, size_threshold
        )
    else:
        pairs = _count_baskets(small_pairs)
    return PairCounts(
        pairs.where(is_frequent),
        frequent_items,
        deduplicated.select("basket").distinct().count(),
    )


def _pairs_in_small_baskets(baskets: DataFrame) -> DataFrame:
    remaining_items = F.slice("items", col("index") + 2, size("items"))
    exploded = baskets.select("items", posexplode("items").alias("index", "a"))
    return exploded.select("a", explode(remaining_items).alias("b"))


def _count_with_large_baskets(
    small_pairs: DataFrame,
    large_basket_items: DataFrame,
    min_support: int,
    bucket_size: int,
) -> DataFrame:
    """Count pairs with prefix filtering (Chaudhuri, Ganti and Kaushik, 2006) to avoid expanding the largest baskets.

    A pair in ``min_support`` baskets must occur in one that is not among either item's ``min_support - 1`` largest.
    Those baskets are therefore deferred during candidate generation, then checked only for the resulting candidates.
    """
    size_rank = row_number().over(
        Window.partitionBy("item").orderBy(desc("size"), "basket")
    )
    largest = large_basket_items.withColumn("place", size_rank).where(
        col("place") < min_support
    )
    deferred = materialize(largest.select("basket", "item"))
    large_pairs = _generate_bucketed_pairs(
        large_basket_items.join(deferred, ["basket", "item"], "left_anti"), bucket_size
    )
    candidates = _count_baskets(small_pairs.union(large_pairs))

    deferred_by_item = materialize(
        deferred.groupBy("item").agg(collect_list("basket").alias("held"))
    )
    membership = large_basket_items.select("basket", "item", lit(True))
    return (
        candidates.join(deferred_by_item.toDF("a", "held_a"), "a", "left")
        .join(deferred_by_item.toDF("b", "held_b"), "b", "left")
        .withColumn(
            "held", array_union("held_a", "held_b")
        )  # null unless both items are in large baskets
        .where(col("baskets") + or_default(array_size("held"), 0) >= min_support)
        .select("a", "b", "baskets", explode_outer("held").alias("basket"))
        .join(membership.toDF("basket", "a", "has_a"), ["basket", "a"], "left")
        .join(membership.toDF("basket", "b", "has_b"), ["basket", "b"], "left")
        .groupBy("a", "b")
        .agg(
            (F.max("baskets") + count_if(col("has_a") & col("has_b"))).alias("baskets")
        )
    )


def _generate_bucketed_pairs(basket_items: DataFrame, bucket_size: int) -> DataFrame:
    """Generate pairs by hashing each basket's items into buckets, distributing its self-join across many tasks."""
    num_buckets = ceil(col("size") / bucket_size)
    left = basket_items.select(
        "basket", "item", explode(sequence(lit(0), num_buckets - 1))
    ).toDF("basket", "a", "lane")
    right = basket_items.select(
        "basket", "item", pmod(xxhash64("item"), num_buckets)
    ).toDF("basket", "b", "lane")
    # Force a sort-merge join: Spark would underestimate the exploded side and might broadcast it.
    pairs = spread(left, "basket", "lane").join(right.hint("merge"), ["basket", "lane"])
    return pairs.where("a < b").select("a", "b")


def _count_baskets(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy(*occurrences.columns).agg(count("*").alias("baskets"))
