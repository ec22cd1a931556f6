"""Mart job entry points. Each ``mart_`` job refreshes its mart from the warehouse and returns the written rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.dates import PERIOD_CLOSE_DATE
from tillhouse.marts import refresh
from tillhouse.marts.inventory import (
    get_latest_snapshots,
    get_rate_window_start,
    compute_sales_rates,
)
from tillhouse.storage.monthly import read_since
from tillhouse.storage.tables import Warehouse, open_tables, read_tables
from tillhouse.warehouse.schema import FCT_SALES, FCT_SNAPSHOTS


def mart_daily_sales(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh daily revenue, orders and customers, with month-to-date revenue and growth over the previous trading day.

    Days without sales are omitted, and anonymous sales are excluded from the customer count. Growth is 0 when the
    previous revenue is missing or not positive.
    """
    return refresh.refresh_mart(
        Warehouse(spark, data_dir, warehouse_dir), refresh.DAILY_SALES
    )


def mart_store_sales(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh revenue, profit and average order value per store, with its rank and share of the chain total.

    Returns one row per store with sales, including stores missing from the dimension. Revenue is dense-ranked.
    """
    return refresh.refresh_mart(
        Warehouse(spark, data_dir, warehouse_dir), refresh.STORE_SALES
    )


def mart_product_sales(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh units, revenue, cost and margin per product, with its rank and revenue share within its category.

    Returns one row per product sold. Products missing from the dimension default to the General category.
    """
    return refresh.refresh_mart(
        Warehouse(spark, data_dir, warehouse_dir), refresh.PRODUCT_SALES
    )


def mart_average_check(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh average, min and max order value per store and day, with the deviation from the store's average."""
    return refresh.refresh_mart(
        Warehouse(spark, data_dir, warehouse_dir), refresh.AVERAGE_CHECK
    )


def mart_top_products(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh the top five products by revenue in each category, with their overall rank.

    Within a category, ties are broken by product id; in the overall ranking, tied products share a rank.
    """
    return refresh.refresh_mart(
        Warehouse(spark, data_dir, warehouse_dir), refresh.TOP_PRODUCTS
    )


def mart_inventory_balance(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = PERIOD_CLOSE_DATE,
) -> DataFrame:
    """Refresh the latest stock per store-product pair, with 30-day sales rate, days of cover, status and category rank.

    The status is the first that applies: OUT_OF_STOCK at 0 units or fewer, CRITICAL_LOW at or below the reorder level,
    OVERSTOCK above 90 days of cover, otherwise OPTIMAL.
    """
    return refresh.refresh_mart(
        Warehouse(spark, data_dir, warehouse_dir), refresh.INVENTORY_BALANCE, as_of
    )


def latest_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot the inventory mart uses for each store-product pair, with its date for freshness checks."""
    return get_latest_snapshots(*read_tables(spark, data_dir, FCT_SNAPSHOTS))


def sales_velocity(
    spark: SparkSession, data_dir: str, as_of: date = PERIOD_CLOSE_DATE
) -> DataFrame:
    """Return the 30-day sales rate for each store-product pair with recent sales.

    Includes pairs that the inventory mart omits because they have no snapshot.
    """
    return compute_sales_rates(
        read_since(
            *open_tables(spark, data_dir, FCT_SALES), get_rate_window_start(as_of)
        ),
        as_of,
    )


def refresh_all_marts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = PERIOD_CLOSE_DATE,
) -> DataFrame:
    """Rebuild all six marts, and read back each one's row count and control total."""
    return refresh.compute_mart_totals(
        refresh.refresh_marts(Warehouse(spark, data_dir, warehouse_dir), as_of)
    )


def read_mart_rows(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    name: str = refresh.PRODUCT_SALES.name,
    limit: int = refresh.DEFAULT_READ_LIMIT,
) -> DataFrame:
    """Return the first ``limit`` rows of a mart, building it first if it has never been written."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    if not warehouse.table(refresh.get_mart(name).table).version.number:
        refresh.refresh_marts(warehouse, PERIOD_CLOSE_DATE, [name])
    return refresh.read_mart(warehouse, name, limit)
