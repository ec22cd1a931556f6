"""Streaming jobs that maintain the stock count history and low-stock alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, pmod, struct, to_date, when, xxhash64

from tillhouse.cleaning.rules import INVENTORY
from tillhouse.cleaning.steps import clean_each
from tillhouse.functions.times import TIMESTAMP_TYPE
from tillhouse.marts.inventory import CRITICAL_LOW, OUT_OF_STOCK, STORE_PRODUCT_KEY
from tillhouse.operators.latest import latest_per_key
from tillhouse.storage.keyed import KeyedRows
from tillhouse.storage.monthly import partition_by_month
from tillhouse.storage.scratch import materialize
from tillhouse.storage.tables import Partitioning, Table, Warehouse
from tillhouse.streaming.batches import (
    AVAILABLE_NOW,
    VERSION_ORDER_COLUMNS,
    MicroBatch,
    Trigger,
    run_foreach_batch,
    read_feed_stream,
    filter_new_rows,
)

_STORE_PRODUCT_SCHEMA = {"store_id": "string", "product_id": "string"}
_STOCK_LEVEL_SCHEMA = {"quantity_on_hand": "int", "reorder_level": "int"}
_VERSION_SCHEMA = {"updated_at": TIMESTAMP_TYPE, "seq": "bigint"}

COUNT_HISTORY = Table(
    "live_stock_counts",
    {
        "seq": "bigint",
        **_STORE_PRODUCT_SCHEMA,
        **_STOCK_LEVEL_SCHEMA,
        "last_restock_date": "date",
        "snapshot_date": "date",
        "updated_at": TIMESTAMP_TYPE,
    },
    partitioning=partition_by_month("arrival_month", "snapshot_date"),
)
NUM_STORE_BUCKETS = 8
_STORE_PRODUCT_LAYOUT = {
    "key": tuple(STORE_PRODUCT_KEY),
    "partitioning": Partitioning(
        "store_group",
        "store_id",
        lambda store: pmod(xxhash64(store), NUM_STORE_BUCKETS),
    ),
    "sort_by": (*STORE_PRODUCT_KEY, "updated_at"),
}
ALERTS = Table(
    "live_stock_alerts",
    {
        **_STORE_PRODUCT_SCHEMA,
        **_STOCK_LEVEL_SCHEMA,
        "stock_status": "string",
        "low_since": TIMESTAMP_TYPE,
        "updated_at": TIMESTAMP_TYPE,
    },
    **_STORE_PRODUCT_LAYOUT,
)
RECENT_COUNTS = Table(
    "live_recent_counts",
    {**_STORE_PRODUCT_SCHEMA, **_VERSION_SCHEMA, **_STOCK_LEVEL_SCHEMA},
    **_STORE_PRODUCT_LAYOUT,
)


def append_counts(batch: MicroBatch) -> None:
    history = batch.warehouse.table(COUNT_HISTORY)
    batch.publish(history.draft_append(filter_new_rows(batch.rows, history, ["seq"])))


def update_alerts(batch: MicroBatch) -> None:
    """Retain each store-product pair's last healthy count and all later low counts, and alert on pairs with low counts.

    All of those low counts are needed, since a late-arriving healthy count can fall between them and shift ``low_since``.
    """
    state, alerts = (
        KeyedRows.of(batch.warehouse.table(table), batch.rows)
        for table in (RECENT_COUNTS, ALERTS)
    )
    on_hand = col("quantity_on_hand")
    version = struct(*VERSION_ORDER_COLUMNS)
    is_low = on_hand <= col("reorder_level")

    counts = state.read().unionByName(batch.rows).distinct()
    last_healthy = (
        counts.where(~is_low)
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(F.max(version).alias("last_healthy"))
    )
    is_recent = isnull("last_healthy") | (version >= col("last_healthy"))
    recent = materialize(
        counts.join(last_healthy, STORE_PRODUCT_KEY, "left")
        .where(is_recent)
        .drop("last_healthy")
    )
    open_alerts = latest_per_key(
        recent.where(is_low),
        STORE_PRODUCT_KEY,
        VERSION_ORDER_COLUMNS,
        low_since=F.min("updated_at"),
    )
    status = when(on_hand == 0, OUT_OF_STOCK).otherwise(CRITICAL_LOW)
    alerts = alerts.draft_replacement(open_alerts.withColumn("stock_status", status))
    batch.publish(alerts, state.draft_replacement(recent))


def stream_inventory_snapshots(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> DataFrame:
    """Append valid stock counts to the history table by arrival date, deduplicating redelivered records."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    counts = clean_each(
        read_feed_stream(spark, data_dir, INVENTORY.feed, trigger),
        INVENTORY,
        ["seq", "received_at"],
    )
    snapshots = counts.withColumn("snapshot_date", to_date("received_at")).select(
        *COUNT_HISTORY.schema
    )
    run_foreach_batch(snapshots, warehouse, "stock_counts", append_counts, trigger)
    return warehouse.read(COUNT_HISTORY)


def stream_stock_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain out-of-stock and critically low stock alerts per store and product, with each alert's start time.

    Counts are ordered by event time, not arrival time. A store-product pair has an alert if its latest valid count is
    at or below its reorder level.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    counts = clean_each(
        read_feed_stream(spark, data_dir, INVENTORY.feed, trigger), INVENTORY, ["seq"]
    )
    run_foreach_batch(
        counts.select(*RECENT_COUNTS.schema),
        warehouse,
        "stock_alerts",
        update_alerts,
        trigger,
    )
    return warehouse.read(ALERTS)
