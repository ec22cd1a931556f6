"""Rank rows by value without sorting a whole group in one task.

``rank() OVER (PARTITION BY category ...)`` shuffles each category to a single task, and a global rank does so for all
rows. Here rows are first counted per distinct value, the values are ranked within narrow range buckets, and the
cumulative bucket counts provide the rank offsets.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor
from pyspark.sql.types import DecimalType

from tillhouse.storage.scratch import materialize

# Maximum distinct values per bucket. Populating k buckets requires values that sum to about k * k / 2 bucket
# widths, so a group has at most a few hundred thousand buckets, even at the scale of worldwide retail revenue.
VALUES_PER_BUCKET = 100_000


def with_ranks(
    rows: DataFrame, value_col: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add the columns from ``compute_value_ranks``. ``rows`` is read several times.

    The ranks are materialized first, so Spark knows their size and can broadcast them if small, avoiding a shuffle.
    """
    return rows.join(
        materialize(compute_value_ranks(rows, value_col, group_by)),
        [*group_by, value_col],
        "left",
    )


def compute_value_ranks(
    rows: DataFrame, value_col: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and distinct value of ``value_col``, a non-null integer or decimal column, with:

    - ``rank``: 1 plus the number of rows in the group with a greater value
    - ``dense_rank``: 1 plus the number of distinct greater values in the group
    - ``ties``: the number of rows with this value
    - ``group_rows`` and ``group_total``: the group's row count and sum of values

    The ``group_by`` columns must also be non-null.
    """
    value_type = rows.schema[value_col].dataType
    bucket_width = Decimal(VALUES_PER_BUCKET).scaleb(
        -value_type.scale if isinstance(value_type, DecimalType) else 0
    )
    value, ties = col(value_col), col("ties")
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    group_window = Window.partitionBy(*group_by)
    across_buckets = group_window.orderBy(desc("band")).rowsBetween(*running_frame)
    within_bucket = (
        Window.partitionBy(*group_by, "band")
        .orderBy(value.desc())
        .rowsBetween(*running_frame)
    )

    value_counts = rows.groupBy(*group_by, value_col).agg(count("*").alias("ties"))
    value_counts = value_counts.withColumn("band", floor(value / bucket_width))
    bucket_offsets = (
        value_counts.groupBy(*group_by, "band")
        .agg(
            count("*").alias("band_values"),
            F.sum(ties).alias("band_rows"),
            F.sum(value * ties).alias("band_total"),
        )
        .select(
            *group_by,
            "band",
            (F.sum("band_rows").over(across_buckets) - col("band_rows")).alias(
                "rows_above"
            ),
            (F.sum("band_values").over(across_buckets) - col("band_values")).alias(
                "values_above"
            ),
            F.sum("band_rows").over(group_window).alias("group_rows"),
            F.sum("band_total").over(group_window).alias("group_total"),
        )
    )
    return value_counts.join(bucket_offsets, [*group_by, "band"], "left").select(
        *group_by,
        value_col,
        (col("rows_above") + F.sum(ties).over(within_bucket) - ties + 1).alias("rank"),
        (col("values_above") + count("*").over(within_bucket)).alias("dense_rank"),
        "ties",
        "group_rows",
        "group_total",
    )
