"""Running aggregates over the POS stream. Each micro-batch applies only its deltas to the stored totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    when,
)

from tillhouse.cleaning.rules import SALES
from tillhouse.cleaning.steps import IS_VALID, validate_each
from tillhouse.frames import union_all
from tillhouse.functions.columns import is_true
from tillhouse.functions.money import MONEY_TYPE, percent
from tillhouse.functions.times import TIMESTAMP_TYPE, truncate_to_hour
from tillhouse.operators.latest import latest_per_key
from tillhouse.quality.profiling import is_late
from tillhouse.storage.keyed import KeyedRows
from tillhouse.storage.monthly import partition_by_month
from tillhouse.storage.scratch import materialize
from tillhouse.storage.tables import Table, Warehouse
from tillhouse.streaming.batches import (
    AVAILABLE_NOW,
    VERSION_ORDER_COLUMNS,
    MicroBatch,
    Trigger,
    run_foreach_batch,
    read_matching_days,
    read_feed_stream,
)

STORE_DAY_REVENUE = Table(
    "live_store_day_revenue",
    {
        "store_id": "string",
        "sale_date": "date",
        "orders": "bigint",
        "items_sold": "bigint",
        "revenue": MONEY_TYPE,
    },
    key=("store_id", "sale_date"),
    partitioning=partition_by_month("sale_month", "sale_date"),
)
# The version of each sale currently included in the totals
COUNTED_SALES = Table(
    "live_counted_sales",
    {
        "sale_date": "date",
        "sale_id": "string",
        "store_id": "string",
        "quantity": "int",
        "total_amount": MONEY_TYPE,
    },
    key=("sale_date", "sale_id"),
    partitioning=partition_by_month("sale_month", "sale_date"),
    sort_by=("sale_date", "sale_id"),
)

FEED_QUALITY = Table(
    "live_feed_quality",
    {
        "hour_start": TIMESTAMP_TYPE,
        "deliveries": "bigint",
        "records": "bigint",
        "invalid": "bigint",
        "late": "bigint",
        "invalid_pct": MONEY_TYPE,
    },
    key=("hour_start",),
)
# One row per record for each micro-batch that delivered it
DELIVERIES = Table(
    "live_deliveries",
    {
        "seq": "bigint",
        "hour_start": TIMESTAMP_TYPE,
        "copies": "bigint",
        "is_first": "boolean",
        "is_valid": "boolean",
        "is_late": "boolean",
    },
    partitioning=partition_by_month("arrival_month", "hour_start"),
)


def update_revenue(batch: MicroBatch) -> None:
    """For each sale in the batch, retract the previously counted version and add the latest version if it is valid.

    The previous version falls on one of the sale's historical ``dates``, so the lookup is limited to those dates.
    """

    def to_deltas(sales: DataFrame, sign: int) -> DataFrame:
        return sales.select(
            *STORE_DAY_REVENUE.key,
            lit(sign).alias("orders"),
            (col("quantity") * sign).alias("items_sold"),
            (col("total_amount") * sign).alias("revenue"),
        )

    lookup_keys = batch.rows.select("sale_id", explode("dates").alias("sale_date"))
    counted = KeyedRows.of(batch.warehouse.table(COUNTED_SALES), lookup_keys)
    valid = batch.rows.where("is_valid")
    deltas = materialize(
        _sum_by_key(
            STORE_DAY_REVENUE, to_deltas(valid, 1), to_deltas(counted.read(), -1)
        )
    )
    totals = KeyedRows.of(batch.warehouse.table(STORE_DAY_REVENUE), deltas)
    updated = _sum_by_key(STORE_DAY_REVENUE, totals.read(), deltas).where("orders > 0")
    batch.publish(totals.draft_replacement(updated), counted.draft_replacement(valid))


def update_feed_quality(batch: MicroBatch) -> None:
    """Update the hourly feed metrics. Every delivery is counted, but quality metrics use only first deliveries."""
    deliveries, hourly = map(batch.warehouse.table, (DELIVERIES, FEED_QUALITY))
    seen = (
        read_matching_days(deliveries, batch.rows)
        .where("is_first")
        .select("seq", lit(True).alias("is_seen"))
    )
    incoming = batch.rows.groupBy(*batch.rows.columns).agg(count("*").alias("copies"))
    deliveries = deliveries.draft_append(
        incoming.join(seen, "seq", "left").withColumn("is_first", isnull("is_seen"))
    )

    is_first = col("is_first")
    deltas = (
        deliveries.written()
        .groupBy("hour_start")
        .agg(
            F.sum("copies").alias("deliveries"),
            count_if(is_first).alias("records"),
            count_if(is_first & ~col("is_valid")).alias("invalid"),
            count_if(is_first & col("is_late")).alias("late"),
        )
    )
    updated = _sum_by_key(FEED_QUALITY, hourly.read().drop("invalid_pct"), deltas)
    batch.publish(
        hourly.draft(updated.withColumn("invalid_pct", percent("invalid", "records"))),
        deliveries,
    )


def _sum_by_key(table: Table, *dfs: DataFrame) -> DataFrame:
    df = union_all(dfs)
    return df.groupBy(*table.key).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in table.key)
    )


def stream_store_day_revenue(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain revenue per store and day. A correction restates a sale, and an invalid latest version retracts it."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    validated = validate_each(
        read_feed_stream(spark, data_dir, SALES.feed, trigger), SALES, ["seq"]
    )
    is_valid = expr(IS_VALID).alias("is_valid")
    versions = validated.where("is_version").select(
        *COUNTED_SALES.schema, *VERSION_ORDER_COLUMNS, is_valid
    )
    valid_dates = collect_set(when(col("is_valid"), col("sale_date")))
    latest = latest_per_key(
        versions, ["sale_id"], VERSION_ORDER_COLUMNS, dates=valid_dates
    )
    run_foreach_batch(latest, warehouse, "store_day_revenue", update_revenue, trigger)
    return warehouse.read(STORE_DAY_REVENUE)


def stream_feed_quality(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> DataFrame:
    """Monitor the POS stream by arrival hour for volume, redeliveries, invalid records and records over a day late.

    ``deliveries`` includes duplicates; the other metrics count each record once.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    flags = validate_each(
        read_feed_stream(spark, data_dir, SALES.feed, trigger),
        SALES,
        ["seq", "received_at"],
    ).select(
        "seq",
        truncate_to_hour("received_at").alias("hour_start"),
        expr(IS_VALID).alias("is_valid"),
        is_true(is_late()).alias("is_late"),
    )
    run_foreach_batch(flags, warehouse, "feed_quality", update_feed_quality, trigger)
    return warehouse.read(FEED_QUALITY)
