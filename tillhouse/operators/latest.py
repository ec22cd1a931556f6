"""Deduplicate to the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tillhouse.functions.columns import alias_columns


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key, plus ``aggregates`` over all of the key's rows.

    This uses an aggregation rather than a window, so each task reduces a key to one row before the shuffle.
    Ties are broken by the remaining columns, so the result never depends on row order.
    """
    other_cols = [
        name for name in rows.columns if name not in keys and name not in order_by
    ]
    latest = rows.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("latest"),
        *alias_columns(aggregates),
    )
    return latest.select(*keys, "latest.*", *aggregates)
