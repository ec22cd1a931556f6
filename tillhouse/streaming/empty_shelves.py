"""Join the sales and inventory streams. A sale shortly after a reported stockout indicates an incorrect stock count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, collect_set, explode, lit, to_date

from tillhouse.cleaning.rules import INVENTORY, SALES
from tillhouse.cleaning.steps import clean_each
from tillhouse.functions.times import TIMESTAMP_TYPE, epoch_day, hours_interval
from tillhouse.marts.inventory import STORE_PRODUCT_KEY
from tillhouse.storage.monthly import partition_by_month, read_days
from tillhouse.storage.tables import Table, Warehouse
from tillhouse.streaming.batches import (
    AVAILABLE_NOW,
    MicroBatch,
    Trigger,
    run_foreach_batch,
    read_feed_stream,
    filter_new_rows,
)

_SALE_SCHEMA = {
    "sale_id": "string",
    "store_id": "string",
    "product_id": "string",
    "quantity": "int",
}

STOCKOUT_SALES = Table(
    "live_sales_of_empty_shelves",
    {
        "sale_seq": "bigint",
        "stock_seq": "bigint",
        **_SALE_SCHEMA,
        "counted_at": TIMESTAMP_TYPE,
        "sold_at": TIMESTAMP_TYPE,
    },
)
# Join state: valid sales and stockouts, retained to match late-arriving events
STOCK_EVENTS = Table(
    "live_shelf_events",
    {
        "is_sale": "boolean",
        "seq": "bigint",
        **_SALE_SCHEMA,
        "updated_at": TIMESTAMP_TYPE,
    },
    partitioning=partition_by_month("event_month", "updated_at"),
)


def join_sales_to_stockouts(
    sale_events_df: DataFrame, stockout_events_df: DataFrame
) -> DataFrame:
    """Join sales to stockouts in the preceding 24 hours. The join key includes the day to reduce skew on hot keys."""
    day = to_date("updated_at")
    counted_at = col("counted_at")
    sales_df = sale_events_df.where("is_sale").select(
        *_SALE_SCHEMA,
        col("seq").alias("sale_seq"),
        col("updated_at").alias("sold_at"),
        day.alias("day"),
    )
    stockouts_df = stockout_events_df.where("NOT is_sale").select(
        *STORE_PRODUCT_KEY,
        col("seq").alias("stock_seq"),
        col("updated_at").alias("counted_at"),
        explode(array(day, day + 1)).alias("day"),
    )
    is_within_window = col("sold_at").between(
        counted_at, counted_at + hours_interval(24)
    )
    return (
        sales_df.join(stockouts_df, [*STORE_PRODUCT_KEY, "day"])
        .where(is_within_window)
        .select(*STOCKOUT_SALES.schema)
    )


def append_matches(batch: MicroBatch) -> None:
    """Append each sale-stockout match exactly once, in the batch where the second of its two events arrives."""
    events_snapshot, matches_snapshot = map(
        batch.warehouse.table, (STOCK_EVENTS, STOCKOUT_SALES)
    )
    deduplicated_df = filter_new_rows(batch.rows, events_snapshot, ["is_sale", "seq"])
    events_draft = events_snapshot.draft_append(
        deduplicated_df, days=collect_set(epoch_day("updated_at"))
    )
    new_df = events_draft.written()
    existing_df = read_days(
        events_snapshot,
        {
            day + offset
            for day in events_draft.measures["days"]
            for offset in (-1, 0, 1)
        },
    )
    matches_df = join_sales_to_stockouts(new_df, new_df.union(existing_df)).union(
        join_sales_to_stockouts(existing_df, new_df)
    )
    batch.publish(matches_snapshot.draft_append(matches_df), events_draft)


def stream_sales_of_empty_shelves(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> DataFrame:
    """Detect sales made within 24 hours after a stockout of the same store and product, regardless of arrival order.

    Returns one row per pair of a valid sales record and a zero stock count. Later versions of a sale do not
    supersede earlier ones here.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    sales_df = clean_each(
        read_feed_stream(spark, data_dir, SALES.feed, trigger), SALES, ["seq"]
    )
    inventory_df = clean_each(
        read_feed_stream(spark, data_dir, INVENTORY.feed, trigger), INVENTORY, ["seq"]
    )
    events_df = sales_df.withColumn("is_sale", lit(True)).unionByName(
        inventory_df.where("quantity_on_hand = 0").withColumn("is_sale", lit(False)),
        allowMissingColumns=True,
    )
    run_foreach_batch(
        events_df.select(*STOCK_EVENTS.schema),
        warehouse,
        "empty_shelves",
        append_matches,
        trigger,
    )
    return warehouse.read(STOCKOUT_SALES)
