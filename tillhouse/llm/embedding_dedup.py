"""Detect near-duplicate embeddings with an exact similarity join based on the pigeonhole principle.

Vectors are rotated and split into low-dimensional blocks, so any similar pair is close in at least one block. Each
block is range-joined on a grid: a vector is assigned to one home cell and probes the other cells within its distance
budget. Candidates are verified by exact cosine similarity in the first block that finds them. Tasks emit link counts
and a spanning forest instead of pairs, so a dense cluster produces only one row per vector.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    exists,
    first,
    forall,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
)

from tillhouse.frames import spread
from tillhouse.functions.columns import alias_columns
from tillhouse.llm.batches import group_start_mask, union_pairs, rebatch_by_group
from tillhouse.llm.corpus import read_table
from tillhouse.llm.expressions import indices
from tillhouse.llm.joins import salted_join
from tillhouse.llm.subspaces import (
    Grid,
    Subspaces,
    range_join,
    l2_normalize,
    within_squared_distance,
)
from tillhouse.operators.components import connected_components
from tillhouse.storage.scratch import materialize, materialize_with_metrics

TILE_KEY = ("dimensions", "block", "cell", "left_chunk", "right_chunk")
VECTOR_BATCH_SIZE = 2048


def find_embedding_groups(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    *,
    block_width: int = 8,
    cell_rows: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicate ``embeddings`` (``vec_id``, ``embedding``) into connected components.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if their double-precision cosine similarity is at least ``min_cosine``. ``component_id`` is the
    minimum id in the component, and the row with that id is kept. The other parameters only affect performance: a grid
    cell holds about ``cell_rows`` vectors, and oversized cells are split into tiles across multiple tasks.

    Null, empty and zero vectors, and vectors with a null or non-finite element, have no links. Vectors of different
    dimensions are never linked. Identical vectors are deduplicated before the join, but duplicate rows are preserved in
    the output and linked to each other. Rows with a null id are never marked as kept. Other columns are ignored, and
    empty input produces empty output.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("A cosine lies between -1 and 1.")
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    vector = when(
        is_finite & exists("embedding", lambda value: value != 0), col("embedding")
    )
    rows = embeddings.select("vec_id", vector.alias("vector"))
    content_hash = unhex(sha2(col("vector").cast("string"), 256))
    rows = materialize(rows.withColumn("content", content_hash))

    distinct = rows.where("content IS NOT NULL").groupBy("content")
    distinct = distinct.agg(
        *alias_columns(
            {"vector": first("vector"), "least": F.min("vec_id"), "uses": count("*")}
        )
    )
    nodes, metrics = materialize_with_metrics(
        distinct.withColumns(
            {"node": monotonically_increasing_id(), "dimensions": size("vector")}
        ),
        vectors=count("*"),
        lengths=collect_set("dimensions"),
    )
    spaces = {
        dim: Subspaces(dim, min_cosine, block_width, seed) for dim in metrics["lengths"]
    }
    tiles = _assign_tiles(nodes, spaces, metrics["vectors"] / cell_rows, cell_rows)
    join_fn = partial(_join_tiles, spaces=spaces, min_cosine=min_cosine)
    partitioned_tiles = spread(tiles, *TILE_KEY).sortWithinPartitions(*TILE_KEY)
    forest = materialize(
        partitioned_tiles.mapInArrow(join_fn, "node long, root long, links long")
    )

    components = connected_components(forest.select("node", "root").toDF("a", "b"))
    link_counts = (
        forest.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components, "node")
    )
    labeled = (
        nodes.drop("vector")
        .join(link_counts, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    labeled = materialize(
        labeled.withColumn("n_links", coalesce("links", lit(0)) + col("uses") - 1)
    )
    min_ids = labeled.groupBy("component").agg(
        F.min("least").alias("first"), count("*").alias("uses")
    )
    groups = salted_join(labeled, min_ids, "component", spread_by="node").select(
        "content", "n_links", "first", "uses"
    )

    component_id = coalesce("first", "vec_id").cast("long")
    # Give invalid vectors non-matching join keys, since a shared null key would send them all to one partition.
    keyed = rows.select(
        "vec_id",
        coalesce("content", col("vec_id").cast("string").cast("binary")).alias(
            "content"
        ),
    )
    return salted_join(keyed, groups, "content", spread_by="vec_id").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(component_id == col("vec_id"), lit(False)).alias("kept"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's link count, component and ``kept`` flag at a cosine similarity threshold of 0.95."""
    return find_embedding_groups(read_table(spark, data_dir, "embeddings"))


def _assign_tiles(
    nodes: DataFrame, spaces: Mapping[int, Subspaces], cells: float, cell_rows: int
) -> DataFrame:
    """Replicate each vector to its tiles: the left side in its home cell, the right side in its home and probed cells.

    A tile pairs one left chunk of a cell with one right chunk, which bounds the tile size even in skewed cells.
    """
    vectors = spread(
        nodes.select("node", col("uses").alias("copies"), "dimensions", "vector"),
        "node",
    )
    schema = f"{vectors.schema.toDDL()}, block int, cell long, is_home boolean"
    assigned = vectors.mapInArrow(
        partial(_assign_cells, spaces=spaces, cells=cells), schema
    )
    assigned = assigned.withColumn("place", struct(*TILE_KEY[:3]))
    cell_sizes = assigned.groupBy("place").agg(
        ceil(count_if("is_home") / (2 * cell_rows)).cast("int").alias("left_chunks"),
        ceil(count("*") / (4 * cell_rows)).cast("int").alias("right_chunks"),
        count("*").alias("uses"),
    )
    with_sizes = salted_join(
        assigned,
        cell_sizes.where("left_chunks > 0 AND uses > 1"),
        "place",
        spread_by="node",
        how="inner",
    )

    def make_tile(left: Column, right: Column) -> Column:
        return struct(left.alias("left_chunk"), right.alias("right_chunk"))

    node_left_chunk, node_right_chunk = (
        pmod(F.hash("node"), chunks) for chunks in ("left_chunks", "right_chunks")
    )
    left_tiles = transform(
        indices(when(col("is_home"), col("right_chunks"))),
        lambda right: make_tile(node_left_chunk, right),
    )
    right_tiles = transform(
        indices(col("left_chunks")), lambda left: make_tile(left, node_right_chunk)
    )
    return with_sizes.select("*", inline(array_union(left_tiles, right_tiles))).select(
        *TILE_KEY,
        "node",
        "copies",
        "vector",
        "is_home",
        (col("is_home") & (node_left_chunk == col("left_chunk"))).alias("is_left"),
        (node_right_chunk == col("right_chunk")).alias("is_right"),
    )


def _units(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return l2_normalize(
        pc.list_flatten(table["vector"]).to_numpy().reshape(table.num_rows, -1)
    )


def _assign_cells(
    batches: Iterable[pa.RecordBatch], spaces: Mapping[int, Subspaces], cells: float
) -> Iterator[pa.RecordBatch]:
    """Assign each vector to its home cell and any higher-numbered cells in range, for every block.

    Lower-numbered cells are skipped because their vectors probe this vector's home cell instead.
    """
    sub_batches = (
        batch.slice(i, VECTOR_BATCH_SIZE)
        for batch in batches
        for i in range(0, batch.num_rows, VECTOR_BATCH_SIZE)
    )
    for sub_batch in sub_batches:
        for dim in sub_batch["dimensions"].unique().to_pylist():
            space = spaces[dim]
            vectors = sub_batch.filter(pc.equal(sub_batch["dimensions"], dim))
            coordinates = space.coordinates(_units(vectors))
            for block, (columns, budget) in enumerate(
                zip(space.blocks, space.budgets, strict=True)
            ):
                grid = Grid.for_normal_points(len(columns), space.spread, cells)
                points = coordinates[:, columns]
                row, cell = grid.cells_within(points, budget)
                home_cell = grid.home_cells(points)[row]
                mask = cell >= home_cell
                cell_columns = [
                    np.full(mask.sum(), block, dtype=np.int32),
                    cell[mask],
                    (cell == home_cell)[mask],
                ]
                names = [*vectors.schema.names, "block", "cell", "is_home"]
                yield pa.record_batch(
                    [*vectors.take(row[mask]).columns, *cell_columns], names
                )


def _join_tiles(
    batches: Iterable[pa.RecordBatch],
    spaces: Mapping[int, Subspaces],
    min_cosine: float,
) -> Iterator[pa.RecordBatch]:
    for tiles in rebatch_by_group(batches, TILE_KEY, VECTOR_BATCH_SIZE):
        starts = np.flatnonzero(group_start_mask(tiles, TILE_KEY))
        for start, end in zip(starts, [*starts[1:], tiles.num_rows], strict=True):
            tile = tiles.slice(start, end - start)
            if pc.any(tile["is_left"]).as_py():
                yield _join_tile(
                    tile.sort_by("node"),
                    spaces[tile["dimensions"][0].as_py()],
                    min_cosine,
                )


def _join_tile(tile: pa.Table, space: Subspaces, min_cosine: float) -> pa.RecordBatch:
    """Return the union-find root and the number of linked rows for each vector with links in this tile."""
    node, copies, is_home = (
        tile[name].to_numpy() for name in ("node", "copies", "is_home")
    )
    left_side, right_side = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    block = tile["block"][0].as_py()
    unit_vectors = _units(tile)
    coordinates = space.coordinates(unit_vectors)
    points = [
        np.ascontiguousarray(coordinates[:, columns])
        for columns in space.blocks[: block + 1]
    ]
    roots = np.arange(len(node))
    link_counts = np.zeros(len(node), dtype=np.int64)

    for rows, columns, pairs in range_join(
        points[block][left_side], points[block][right_side], space.budgets[block]
    ):
        left, right, pairs = _drop_unpaired(left_side[rows], right_side[columns], pairs)
        left, right, pairs = _drop_unpaired(
            left, right, pairs & ((left[:, None] < right) | ~is_home[right])
        )
        left, right, pairs = _drop_unpaired(
            left,
            right,
            pairs & (unit_vectors[left] @ unit_vectors[right].T >= min_cosine),
        )
        for prev_block in range(block):
            if len(left):
                already_matched = within_squared_distance(
                    points[prev_block][left],
                    points[prev_block][right],
                    space.budgets[prev_block],
                )
                left, right, pairs = _drop_unpaired(
                    left, right, pairs & ~already_matched
                )
        link_counts[left] += pairs @ copies[right]
        link_counts[right] += copies[left] @ pairs
        row, column = pairs.nonzero()
        union_pairs(roots, left[row], right[column])
    return pa.record_batch(
        [node, node[roots], link_counts], ["node", "root", "links"]
    ).filter(link_counts > 0)


def _drop_unpaired(
    left: np.ndarray, right: np.ndarray, pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Drop the rows and columns of the pair mask that have no matches, along with their indices."""
    rows = pairs.any(axis=1)
    columns = pairs.any(axis=0)
    return left[rows], right[columns], pairs[rows][:, columns]
