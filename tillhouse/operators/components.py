"""Connected components by iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillhouse.storage.scratch import materialize, materialize_with_metrics

STEPS_IN_NODE_ORDER = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node on an edge (``a``, ``b``), ignoring self-loops.

    ``component`` is a representative node. In each iteration, every node merges into the node with the minimum hash
    among itself and its neighbours. Reseeding the hash each time shrinks any graph by a constant factor, so a path
    of n nodes takes about log n iterations, each smaller than the last (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020). Neighbours of high-degree nodes are partially aggregated before the shuffle.

    The first iterations order by node ID instead. This immediately resolves the typical input, star graphs centred
    on their minimum node, which hashing would only halve.
    """
    mappings = []
    edges, edge_count = _deduplicate_edges(edges)
    while edge_count:
        mapping = materialize(_merge_into_min_neighbour(edges, seed=len(mappings)))
        mappings.append(mapping)
        relabelled = edges.join(mapping.toDF("a", "new_a"), "a").join(
            mapping.toDF("b", "new_b"), "b"
        )
        edges, edge_count = _deduplicate_edges(
            relabelled.select("new_a", "new_b").toDF("a", "b")
        )

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        joined = mapping.join(
            components.toDF("component", "later"), "component", "left"
        )
        components = joined.select(
            "node", coalesce("later", "component").alias("component")
        )
    return components


def _merge_into_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(node_col: str) -> Column:
        node_hash = (
            xxhash64(node_col, lit(seed)) if seed >= STEPS_IN_NODE_ORDER else lit(0)
        )
        return struct(node_hash.alias("hash"), col(node_col).alias("id"))

    symmetric_edges = edges.union(edges.select("b", "a")).toDF("node", "other")
    return symmetric_edges.groupBy("node").agg(
        F.min(least(build_sort_key("node"), build_sort_key("other")))["id"].alias(
            "component"
        )
    )


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    canonical_edges = edges.where("a <> b").select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    distinct_edges, metrics = materialize_with_metrics(
        canonical_edges.distinct(), edges=count("*")
    )
    return distinct_edges, metrics["edges"]
