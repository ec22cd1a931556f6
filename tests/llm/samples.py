"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba de ki lo mu na pe ri so tu ven wal xer yo zu é".split()
SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}
# Column names that the transformations use internally.
CONFLICTING_COLUMN_NAMES = """
    key document row salt uses words fingerprint first bucket size end ticket leaf domain n_tokens epochs spans bytes
    anchor start site host content payload digest vector node features score draw matches window seeds quality
""".split()


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate random sentences of synthetic words."""
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", ".", ".\n"]) for word in words
    ).capitalize()


def make_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the named schema, filling missing trailing fields with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row, strict=False)) for row in rows],
        SCHEMAS[name],
    )


def make_df(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]}
    )


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def reference_component_ids(
    ids: Sequence[int], edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the minimum ID in each node's connected component. Edges are pairs of indices into ``ids``."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [min(ids[node] for node in component) for component in components]


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "Pandas", "MapInArrow"))
