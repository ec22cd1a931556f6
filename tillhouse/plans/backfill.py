"""Backfill historical sales by replaying them as monthly incremental loads."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date

from tillhouse.cleaning.rules import SALES
from tillhouse.cleaning.staging import Staged, stage_records
from tillhouse.concurrency import concurrent_jobs
from tillhouse.frames import conform_to_schema, create_local_df
from tillhouse.functions.money import MONEY_TYPE, total
from tillhouse.functions.text import strip
from tillhouse.functions.times import TIMESTAMP_TYPE, timestamp_literal
from tillhouse.operators.key_sets import KeySet
from tillhouse.sources.checkpoints import read_checkpoints, save_checkpoints
from tillhouse.sources.feeds import SALES_FEED, read_feed
from tillhouse.storage.monthly import partition_by_month
from tillhouse.storage.scratch import materialize_with_metrics, released_scratch
from tillhouse.storage.tables import StoredTable, Table, Warehouse
from tillhouse.warehouse.loads import draft_sales
from tillhouse.warehouse.merge import build_key_set
from tillhouse.warehouse.schema import FCT_SALES

# Partitioned by arrival month. Min/max statistics on the version_day column let Spark skip earlier months' files.
ARRIVALS = Table(
    "sales_arrivals", partitioning=partition_by_month("arrival_month", "received_at")
)
REPORT_SCHEMA = {
    "month": "date",
    "extracted": "bigint",
    "inserted": "bigint",
    "updated": "bigint",
    "missed": "bigint",
    "checkpoint": TIMESTAMP_TYPE,
    "fact_rows": "bigint",
    "fact_revenue": MONEY_TYPE,
}
Report = dict[str, str | None]  # a REPORT_SCHEMA row with values serialized as strings


@dataclass(frozen=True)
class MonthlyDelta:
    staged: Staged
    missed: int  # late records: received this month, but timestamped at or before the checkpoint
    checkpoint: datetime | None  # value after the delta is merged


def backfill_sales(warehouse: Warehouse, records: DataFrame) -> Iterator[str]:
    """Load each pending arrival month and yield it once its fact rows and checkpoint are committed.

    Each month's report is committed to the fact table's notes together with its rows, so an interrupted backfill
    always resumes after the last committed month.

    Sales that are redelivered in a later month are written to separate files. Each merge rewrites only those files
    rather than the whole fact table, no matter how widely its updates are spread.
    """
    reports = _get_completed_runs(warehouse)
    checkpoint = _resume_checkpoint(warehouse, reports)
    versioned = records.withColumn("version_time", SALES_FEED.version_time)
    arrivals = (
        warehouse.table(ARRIVALS)
        .draft(versioned.withColumn("version_day", to_date("version_time")))
        .publish()
    )
    months = [
        month
        for month in arrivals.partitions
        if not reports or month > reports[-1]["month"]
    ]
    if not months:
        return
    with concurrent_jobs(warehouse.spark) as submit:
        delta_future = submit(
            _extract_month, warehouse, arrivals, months[0], checkpoint
        )
        fact_totals = (
            warehouse.read(FCT_SALES).agg(count("*"), total("total_amount")).first()
        )
        recurring, metrics = materialize_with_metrics(
            _find_recurring_sales(warehouse, arrivals), sales=count("*")
        )
        for month, next_month in zip_longest(months, months[1:]):
            delta = delta_future.result()
            if (
                next_month
            ):  # depends only on this month's checkpoint, so stage it concurrently with the merge
                delta_future = submit(
                    _extract_month, warehouse, arrivals, next_month, delta.checkpoint
                )
            volatile = build_key_set(
                recurring.where(col("last_month") > month).select("sale_id"),
                metrics["sales"],
            )
            with released_scratch():
                fact_totals = _merge_month(
                    warehouse,
                    month,
                    delta,
                    volatile if next_month else None,
                    *fact_totals,
                )
            yield month


def build_backfill_report(warehouse: Warehouse) -> DataFrame:
    """Return one row per completed month with its record counts and the resulting checkpoint and fact totals."""
    raw_reports = create_local_df(
        warehouse.spark,
        _get_completed_runs(warehouse),
        dict.fromkeys(REPORT_SCHEMA, "string"),
    )
    return conform_to_schema(raw_reports, REPORT_SCHEMA)


def _find_recurring_sales(warehouse: Warehouse, arrivals: StoredTable) -> DataFrame:
    """Return incoming sale IDs already in the fact table or an earlier arrival month, with their ``last_month``."""
    incoming = arrivals.read().select(strip("sale_id"), ARRIVALS.partitioning.value)
    combined = (
        warehouse.read(FCT_SALES)
        .select("sale_id", lit("0001-01-01").cast("date").alias("month"))
        .union(incoming)
    )
    month_ranges = combined.groupBy("sale_id").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month")
    )
    return month_ranges.where("first_month < last_month").select(
        "sale_id", col("last_month").cast("string")
    )


def _extract_month(
    warehouse: Warehouse, arrivals: StoredTable, month: str, checkpoint: datetime | None
) -> MonthlyDelta:
    received = arrivals.read(
        [partition for partition in arrivals.partitions if partition <= month]
    )
    missed_count = 0
    if checkpoint is not None:
        cutoff = timestamp_literal(checkpoint)
        is_newer = col("version_time") > cutoff
        received = received.where((col("version_day") >= to_date(cutoff)) & is_newer)
        missed_count = arrivals.read([month]).where(~is_newer).count()
    staged = stage_records(warehouse, received, SALES).publish()
    return MonthlyDelta(staged, missed_count, staged.newest or checkpoint)


def _merge_month(
    warehouse: Warehouse,
    month: str,
    delta: MonthlyDelta,
    volatile: KeySet | None,
    fact_rows: int,
    fact_revenue: Decimal,
) -> tuple[int, Decimal]:
    """Merge one month's delta and return the fact table's incrementally updated row count and revenue."""
    merge = draft_sales(
        warehouse, delta.staged.read(), delta.staged.size, volatile=volatile
    )
    amounts = (
        merge.draft.written()
        .select("total_amount")
        .union(merge.superseded.select(-col("total_amount")))
    )
    fact_rows += merge.inserted
    fact_revenue += amounts.agg(total("total_amount")).first()[0]
    report = {
        "month": month,
        "extracted": delta.staged.counters["extracted"],
        "inserted": merge.inserted,
        "updated": merge.updated,
        "missed": delta.missed,
        "checkpoint": delta.checkpoint,
        "fact_rows": fact_rows,
        "fact_revenue": fact_revenue,
    }
    serialized_report = {
        name: None if value is None else str(value) for name, value in report.items()
    }
    merge.publish(backfill=[*_get_completed_runs(warehouse), serialized_report])
    save_checkpoints(warehouse, {SALES_FEED.name: delta.staged.newest})
    return fact_rows, fact_revenue


def _get_completed_runs(warehouse: Warehouse) -> list[Report]:
    return warehouse.table(FCT_SALES).notes.get("backfill", [])


def _resume_checkpoint(warehouse: Warehouse, reports: list[Report]) -> datetime | None:
    """Return the sales checkpoint, first advancing it if the last month was merged but not checkpointed."""
    stored_checkpoint = read_checkpoints(warehouse).get(SALES_FEED.name)
    if reports and reports[-1]["checkpoint"]:
        reported_checkpoint = datetime.fromisoformat(reports[-1]["checkpoint"])
        if stored_checkpoint is None or stored_checkpoint < reported_checkpoint:
            save_checkpoints(warehouse, {SALES_FEED.name: reported_checkpoint})
            return reported_checkpoint
    return stored_checkpoint


def replay_monthly_loads(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill the sales feed month by month and report how many late records the checkpoint filter misses.

    Each run extracts the records received by month end that are newer than the checkpoint. Returns one row per
    month; ``checkpoint``, ``fact_rows`` and ``fact_revenue`` reflect the state after that month's run.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    list(backfill_sales(warehouse, read_feed(spark, data_dir, SALES_FEED)))
    return build_backfill_report(warehouse)
