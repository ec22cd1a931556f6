"""As-of (point-in-time) joins at daily granularity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, last, struct, to_date

from tillhouse.operators.latest import latest_per_key


def join_as_of_day(
    events: DataFrame, versions: DataFrame, key: str, date_col: str, valid_from: str
) -> DataFrame:
    """Left join each event to its key's latest version by ``valid_from``, as of the end of the day in ``date_col``.

    Events are never joined to all versions of their key. Both sides are deduplicated to one row per key and day, so
    the forward-fill window is bounded by the number of days, however many events or versions a key has.
    ``events`` is read twice.
    """
    version = struct(*(name for name in versions.columns if name != key))
    daily_versions = latest_per_key(
        versions.withColumn(date_col, to_date(valid_from)),
        [key, date_col],
        [valid_from],
    )
    is_event = col("version").isNull()
    fill_window = (
        Window.partitionBy(key)
        .orderBy(date_col, is_event)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    effective_versions = (
        daily_versions.select(key, date_col, version.alias("version"))
        .unionByName(events.select(key, date_col).distinct(), allowMissingColumns=True)
        .withColumn("in_force", last("version", ignorenulls=True).over(fill_window))
        .where(is_event & col("in_force").isNotNull())
        .select(key, date_col, "in_force.*")
    )
    return events.join(effective_versions, [key, date_col], "left")
