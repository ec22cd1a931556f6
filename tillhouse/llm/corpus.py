"""Helpers for reading corpus tables and for identifying, filtering and sampling documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, shiftrightunsigned, struct, xxhash64


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def document_key() -> Column:
    """Build a join key from ``doc_id`` and a text hash. Unlike ``doc_id`` alone, it handles null and duplicate IDs."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("version"))


def filter_documents_by_key(
    documents_df: DataFrame, keys_df: DataFrame, how: str
) -> DataFrame:
    """Keep the documents whose key is (``left_semi``) or is not (``left_anti``) in ``keys_df.key``."""
    keyed_df = documents_df.select(
        document_key().alias("key"), struct("*").alias("document")
    )
    return keyed_df.join(keys_df.select("key"), "key", how).select("document.*")


def sample_by_hash(df: DataFrame, hash_col: Column, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by the 64-bit ``hash_col``, so the result is independent of partitioning.

    Prefiltering on the hash means the final sort and limit see about ``2 * max_rows`` rows at any table size.
    """
    fraction = 2 * max_rows / max(df.count(), 1)
    sort_key = shiftrightunsigned(hash_col, 1)
    return df.where(sort_key / 2.0**63 <= fraction).orderBy(sort_key).limit(max_rows)
