"""Build a single mart from the raw sources: load its upstream tables, ignoring checkpoints, then refresh it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.dates import FEED_RUN_DATE
from tillhouse.marts.refresh import INVENTORY_BALANCE, STORE_SALES, refresh_mart
from tillhouse.storage.tables import Warehouse
from tillhouse.warehouse.loads import merge_retail_feeds


def sources_to_store_mart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank stores by existing and newly delivered sales. A corrected sale counts once, using its updated version."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    merge_retail_feeds(warehouse, data_dir)
    return refresh_mart(warehouse, STORE_SALES)


def sources_to_inventory_mart(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = FEED_RUN_DATE,
) -> DataFrame:
    """Merge new inventory, sales and products, then return stock, sales rate and status per store and product.

    New snapshots are dated ``run_date``. A store-product pair whose latest count is invalid keeps its stored snapshot.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    merge_retail_feeds(warehouse, data_dir, snapshot_date=run_date)
    return refresh_mart(warehouse, INVENTORY_BALANCE, run_date)
