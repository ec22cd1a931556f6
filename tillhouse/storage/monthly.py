"""Monthly partitioning and date-filtered reads with partition pruning.

Sets of dates are passed as epoch days, which can be offset by a day without overflowing Python's date range.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.times import epoch_day, month_of
from tillhouse.storage.tables import SEED_PART, Partitioning, StoredTable

EPOCH_DATE = date(1970, 1, 1)


def partition_by_month(name: str, column: str) -> Partitioning:
    return Partitioning(name, column, month_of)


def collect_distinct_days(df: DataFrame, column: str) -> list[int]:
    return [row[0] for row in df.select(epoch_day(column)).distinct().collect()]


def read_days(snapshot: StoredTable, epoch_days: Collection[int]) -> DataFrame:
    """Read the rows for the given epoch days, pruning partitions for other months."""
    ordinals = (EPOCH_DATE.toordinal() + day for day in epoch_days)
    months = {
        _month_partition_name(date.fromordinal(ordinal))
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }
    return snapshot.read({SEED_PART, *months}).where(
        epoch_day(snapshot.table.partitioning.column).isin(list(epoch_days))
    )


def read_since(
    snapshot: StoredTable, start_date: date, end_date: date | None = None
) -> DataFrame:
    """Read rows from ``start_date`` through the optional ``end_date`` (inclusive), pruning other months."""
    date_col = col(snapshot.table.partitioning.column)
    start_month = _month_partition_name(start_date)
    end_month = _month_partition_name(end_date or date.max)
    months = [
        month for month in snapshot.partitions if start_month <= month <= end_month
    ]
    return snapshot.read({SEED_PART, *months}).where(
        date_col.between(start_date, end_date) if end_date else date_col >= start_date
    )


def _month_partition_name(day: date) -> str:
    return day.replace(day=1).isoformat()
