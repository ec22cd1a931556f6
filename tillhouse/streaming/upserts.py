"""Streaming upserts into the sales fact table and the product dimension.

Records are validated independently, so an invalid version never removes a valid one. The state store tracks the latest
version of each key, which prevents an older, late-arriving record from overwriting a newer one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.cleaning.rules import PRODUCTS, SALES, CleaningRules
from tillhouse.cleaning.steps import clean_each
from tillhouse.storage.tables import Warehouse
from tillhouse.streaming.batches import (
    AVAILABLE_NOW,
    MicroBatch,
    Trigger,
    run_foreach_batch,
    stream_latest_versions,
    read_feed_stream,
)
from tillhouse.warehouse.loads import draft_products, draft_sales
from tillhouse.warehouse.merge import MergeResult
from tillhouse.warehouse.schema import DIM_PRODUCTS, FCT_SALES

DraftMerge = Callable[[Warehouse, DataFrame, int], MergeResult]


def upsert_stream(
    warehouse: Warehouse,
    records: DataFrame,
    rules: CleaningRules,
    draft_merge: DraftMerge,
    trigger: Trigger,
) -> None:
    def upsert_batch(batch: MicroBatch) -> None:
        batch.publish(
            draft_merge(warehouse, batch.rows.drop("seq"), batch.rows.count()).draft
        )

    latest_versions = stream_latest_versions(
        clean_each(records, rules, ["seq"]), rules.key
    )
    run_foreach_batch(
        latest_versions, warehouse, f"{rules.feed.name}_upsert", upsert_batch, trigger
    )


def stream_sales_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> DataFrame:
    """Add costs to POS records as they arrive, upsert them into the sales fact table, and return the table.

    The latest valid record for each sale wins regardless of arrival order, and overwrites any batch-loaded row.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    records = read_feed_stream(spark, data_dir, SALES.feed, trigger)
    upsert_stream(warehouse, records, SALES, draft_sales, trigger)
    return warehouse.read(FCT_SALES)


def stream_products_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert catalogue changes into the product dimension as they arrive, and return the dimension."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    records = read_feed_stream(spark, data_dir, PRODUCTS.feed, trigger)
    upsert_stream(warehouse, records, PRODUCTS, draft_products, trigger)
    return warehouse.read(DIM_PRODUCTS)
