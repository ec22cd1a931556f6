"""Generate surrogate keys without a global sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, pmod, row_number, xxhash64

ROWS_PER_BUCKET = 10_000


def with_surrogate_keys(
    rows: DataFrame,
    key_col: str,
    natural_key: Sequence[str],
    max_existing_key: int,
    expected_rows: int,
) -> DataFrame:
    """Assign each row a unique surrogate key greater than ``max_existing_key``, in parallel and with few gaps.

    Rows are hashed into n buckets, and bucket i assigns every n-th key from offset i. Keys depend only on the data,
    so a task retried after executor loss produces the same keys. ``expected_rows`` only sets the number of buckets.
    """
    num_buckets = expected_rows // ROWS_PER_BUCKET + 1
    row_index = (
        row_number()
        .over(Window.partitionBy("lane").orderBy(*natural_key))
        .cast("bigint")
        - 1
    )
    return (
        rows.withColumn("lane", pmod(xxhash64(*natural_key), num_buckets))
        .withColumn(
            key_col, row_index * num_buckets + col("lane") + (max_existing_key + 1)
        )
        .drop("lane")
    )
