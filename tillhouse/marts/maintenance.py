"""Incrementally refresh the daily sales mart without re-aggregating the whole fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from tillhouse.cleaning.rules import SALES
from tillhouse.cleaning.staging import stage_feed
from tillhouse.concurrency import concurrent_jobs
from tillhouse.functions.times import epoch_day
from tillhouse.marts.daily import (
    build_daily_sales,
    aggregate_daily_totals,
    with_trend_metrics,
)
from tillhouse.marts.refresh import DAILY_SALES, read_mart_rows, write_mart
from tillhouse.storage.monthly import collect_distinct_days, read_days
from tillhouse.storage.tables import StoredTable, Warehouse
from tillhouse.warehouse.loads import draft_sales
from tillhouse.warehouse.schema import FCT_SALES


def get_affected_days(incoming: DataFrame, matches: DataFrame) -> list[int]:
    """Return the days affected by a merge: the sale dates of the incoming rows and of their existing ``matches``."""
    return collect_distinct_days(
        matches.select("stored.sale_date").union(incoming.select("sale_date")),
        "sale_date",
    )


def recompute_days(mart: DataFrame, fact: StoredTable, days: list[int]) -> DataFrame:
    """Return the daily mart with ``days`` recomputed, reading only those days from the fact table.

    Distinct customer counts are non-additive, so each day is fully re-aggregated. Days left with no sales are dropped.
    """
    recomputed = aggregate_daily_totals(read_days(fact, days))
    unchanged = mart.where(~epoch_day("sale_date").isin(days)).select(
        *recomputed.columns
    )
    return with_trend_metrics(unchanged.union(recomputed))


def with_change_type(before: DataFrame, after: DataFrame) -> DataFrame:
    """Add a ``change`` column to ``after``, marking each day as new, changed or same relative to ``before``."""
    row_struct = struct(*after.columns)
    previous_row = col("earlier")
    change_type = (
        when(previous_row.isNull(), "new")
        .when(previous_row == row_struct, "same")
        .otherwise("changed")
    )
    joined = after.join(
        before.select("sale_date", row_struct.alias("earlier")), "sale_date", "left"
    )
    return joined.select(*after.columns, change_type.alias("change"))


def maintain_daily_mart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the sales feed into the fact table, update the daily mart for the affected days, and flag changes.

    The result is equivalent to a full rebuild. Running totals and growth can also change on later days.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    fact = warehouse.table(FCT_SALES)
    with concurrent_jobs(spark) as submit:
        previous_mart_future = submit(_read_or_rebuild_mart, warehouse, fact)
        staged = stage_feed(warehouse, data_dir, SALES)
        merge = draft_sales(warehouse, staged.read(), staged.size).publish()
    affected_days = get_affected_days(staged.read(), merge.matches)
    updated_mart = write_mart(
        warehouse,
        DAILY_SALES,
        recompute_days(previous_mart_future.result(), merge.draft, affected_days),
        merge.draft,
    )
    return with_change_type(previous_mart_future.result(), read_mart_rows(updated_mart))


def _read_or_rebuild_mart(warehouse: Warehouse, fact: StoredTable) -> DataFrame:
    """Read the daily mart, rebuilding it first if it was not built from this version of the fact table."""
    snapshot = warehouse.table(DAILY_SALES.table)
    if snapshot.notes.get("sales_version") != fact.version.number:
        snapshot = write_mart(
            warehouse, DAILY_SALES, build_daily_sales(fact.read()), fact
        )
    return read_mart_rows(snapshot)
