"""Inventory mart: the stock position of each store-product pair."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillhouse.functions.columns import or_default
from tillhouse.functions.money import ratio
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.ranking import with_ranks
from tillhouse.storage.scratch import materialize
from tillhouse.warehouse.labels import with_product_attributes, with_store_attributes

STORE_PRODUCT_KEY = ["store_id", "product_id"]
SNAPSHOT_ORDER = [
    "snapshot_date",
    "snapshot_key",
]  # same-day ties go to the snapshot appended last
SALES_RATE_WINDOW_DAYS = 30
OVERSTOCK_DAYS = 90
NO_SALES_DAYS_OF_COVER = 999  # sentinel for store-product pairs with no recent sales
OUT_OF_STOCK, CRITICAL_LOW, OVERSTOCK, OPTIMAL = STATUSES = (
    "OUT_OF_STOCK",
    "CRITICAL_LOW",
    "OVERSTOCK",
    "OPTIMAL",
)


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot for each store-product pair."""
    stock_levels = snapshots.select(
        *STORE_PRODUCT_KEY, *SNAPSHOT_ORDER, "quantity_on_hand", "reorder_level"
    )
    return latest_per_key(stock_levels, STORE_PRODUCT_KEY, SNAPSHOT_ORDER)


def get_rate_window_start(as_of: date) -> date:
    return as_of - timedelta(SALES_RATE_WINDOW_DAYS)


def compute_sales_rates(sales: DataFrame, as_of: date) -> DataFrame:
    """Compute average daily units sold for each store-product pair with recent sales.

    The window starts 30 days before ``as_of`` and has no upper bound, so future-dated orders are included.
    """
    recent_sales = sales.where(col("sale_date") >= get_rate_window_start(as_of))
    return recent_sales.groupBy(*STORE_PRODUCT_KEY).agg(
        ratio(F.sum("quantity"), lit(SALES_RATE_WINDOW_DAYS)).alias(
            "avg_daily_sales_30d"
        )
    )


def compute_stock_status(
    sales: DataFrame, snapshots: DataFrame, as_of: date
) -> DataFrame:
    """Compute stock level, sales rate, days of cover and status for each store-product pair.

    Stock above its reorder level with no recent sales is classified as OPTIMAL rather than OVERSTOCK.
    """
    on_hand = col("quantity_on_hand")
    sales_rate = col("avg_daily_sales_30d")
    days_of_cover = when(sales_rate > 0, on_hand / sales_rate).otherwise(
        NO_SALES_DAYS_OF_COVER
    )
    status = (
        when(on_hand <= 0, OUT_OF_STOCK)
        .when(on_hand <= col("reorder_level"), CRITICAL_LOW)
        .when((sales_rate > 0) & (on_hand > sales_rate * OVERSTOCK_DAYS), OVERSTOCK)
        .otherwise(OPTIMAL)
    )
    inventory = get_latest_snapshots(snapshots).join(
        compute_sales_rates(sales, as_of), STORE_PRODUCT_KEY, "left"
    )
    return inventory.select(
        *STORE_PRODUCT_KEY,
        "quantity_on_hand",
        "reorder_level",
        or_default(sales_rate, 0).alias("avg_daily_sales_30d"),
        days_of_cover.cast("decimal(22,1)").alias("days_of_stock_remaining"),
        status.alias("stock_status"),
    )


def build_inventory_balance(
    sales: DataFrame,
    snapshots: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    as_of: date,
) -> DataFrame:
    """Enrich ``compute_stock_status`` with names and a rank by quantity within each category (ties leave gaps)."""
    stock_status = compute_stock_status(sales, snapshots, as_of)
    inventory = materialize(
        with_product_attributes(stock_status, products, "product_name", "category")
    )
    ranked = with_ranks(inventory, "quantity_on_hand", ["category"])
    return with_store_attributes(ranked, stores, "store_name").select(
        *STORE_PRODUCT_KEY,
        "store_name",
        "product_name",
        "category",
        *(name for name in stock_status.columns if name not in STORE_PRODUCT_KEY),
        col("rank").alias("category_stock_rank"),
    )
