"""Replenishment analytics: reorder quantities, inter-store transfers, dead stock and availability."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    datediff,
    desc,
    greatest,
    isnull,
    last,
    lead,
    lit,
    when,
)

from tillhouse.dates import PERIOD_CLOSE_DATE
from tillhouse.functions.money import to_money, percent
from tillhouse.marts import inventory
from tillhouse.marts.inventory import (
    STORE_PRODUCT_KEY,
    get_latest_snapshots,
    get_rate_window_start,
    compute_stock_status,
)
from tillhouse.operators.ordered import OrderedRows
from tillhouse.storage.monthly import read_since
from tillhouse.storage.tables import open_tables, read_tables
from tillhouse.warehouse.labels import with_product_attributes
from tillhouse.warehouse.schema import DIM_PRODUCTS, FCT_SALES, FCT_SNAPSHOTS

ORDER_COVER_DAYS = 30
DEAD_STOCK_DAYS = 90


def _is_low_stock() -> Column:
    return col("stock_status").isin(inventory.OUT_OF_STOCK, inventory.CRITICAL_LOW)


def _expected_demand(days: int) -> Column:
    return ceil(col("avg_daily_sales_30d") * days).cast("bigint")


def compute_reorder_quantities(
    stock_status: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute order quantities that restore low stock to its reorder level plus 30 days of demand.

    Expects the output of ``compute_stock_status``. Discontinued products are excluded.
    """
    quantity = greatest(
        _expected_demand(ORDER_COVER_DAYS)
        + col("reorder_level")
        - col("quantity_on_hand"),
        lit(1),
    )
    orders = (
        with_product_attributes(
            stock_status.where(_is_low_stock()), products, "is_active", "cost_price"
        )
        .where("is_active IS NOT FALSE")
        .select(
            *STORE_PRODUCT_KEY,
            "stock_status",
            "avg_daily_sales_30d",
            quantity.alias("order_quantity"),
            to_money(quantity * col("cost_price")).alias("order_cost"),
        )
    )
    priority_order = [
        col("stock_status") != inventory.OUT_OF_STOCK,
        desc("avg_daily_sales_30d"),
        "product_id",
    ]
    return (
        OrderedRows.of(orders, priority_order, ["store_id"])
        .with_row_number("priority")
        .rows.drop("avg_daily_sales_30d")
    )


def plan_transfers(stock_status: DataFrame) -> DataFrame:
    """Allocate each product's surpluses to its shortfalls, largest first on both sides.

    Running totals turn surpluses and shortfalls into intervals on a shared axis. Each segment between consecutive
    endpoints maps to one source and one destination and becomes a transfer, which avoids a self-join of stores.
    Each window partition has at most one row per store.
    """
    on_hand = col("quantity_on_hand")
    is_source = col("gives")
    amount = col("amount")
    min_stock = col("reorder_level").cast("bigint") + 1
    surplus = on_hand - greatest(min_stock, _expected_demand(inventory.OVERSTOCK_DAYS))
    product_window = Window.partitionBy("product_id")
    cumulative_frame = (Window.unboundedPreceding, Window.currentRow)
    amount_window = product_window.orderBy(amount.desc(), "store_id").rowsBetween(
        *cumulative_frame
    )
    endpoint_window = product_window.orderBy(desc("ends_at"), is_source)

    def running_total(condition: Column) -> Column:
        return F.sum(when(condition, amount)).over(amount_window)

    def get_segment_store(condition: Column) -> Column:
        return last(when(condition, col("store_id")), ignorenulls=True).over(
            endpoint_window.rowsBetween(*cumulative_frame)
        )

    return (
        stock_status.withColumn("gives", col("stock_status") == inventory.OVERSTOCK)
        .withColumn(
            "amount",
            when(is_source, surplus).when(_is_low_stock(), min_stock - on_hand),
        )
        .where(amount > 0)
        .withColumn(
            "ends_at",
            when(is_source, running_total(is_source)).otherwise(
                running_total(~is_source)
            ),
        )
        .select(
            "product_id",
            get_segment_store(is_source).alias("from_store"),
            get_segment_store(~is_source).alias("to_store"),
            (col("ends_at") - lead("ends_at", 1, 0).over(endpoint_window)).alias(
                "units"
            ),
        )
        .where("units > 0 AND from_store IS NOT NULL AND to_store IS NOT NULL")
    )


def find_dead_stock(
    snapshots: DataFrame, sales: DataFrame, products: DataFrame, as_of: date
) -> DataFrame:
    last_sales = sales.groupBy(*STORE_PRODUCT_KEY).agg(
        F.max("sale_date").alias("last_sale_date")
    )
    idle_stock = (
        get_latest_snapshots(snapshots)
        .where("quantity_on_hand > 0")
        .join(last_sales, STORE_PRODUCT_KEY, "left")
        .select(*STORE_PRODUCT_KEY, "quantity_on_hand", "last_sale_date")
        .withColumn("idle_days", datediff(lit(as_of), "last_sale_date"))
        .where(isnull("idle_days") | (col("idle_days") > DEAD_STOCK_DAYS))
    )
    stock_value = to_money(col("quantity_on_hand") * col("cost_price"))
    return with_product_attributes(idle_stock, products, "cost_price").select(
        *idle_stock.columns, stock_value.alias("tied_up_cost")
    )


def compute_store_availability(stock_status: DataFrame) -> DataFrame:
    status_counts = (
        count_if(col("stock_status") == status).alias(status.lower())
        for status in inventory.STATUSES
    )
    store_counts = stock_status.groupBy("store_id").agg(
        count("*").alias("shelves"), *status_counts
    )
    return store_counts.withColumn(
        "in_stock_pct", percent(col("shelves") - col("out_of_stock"), "shelves")
    )


def reorder_list(
    spark: SparkSession, data_dir: str, as_of: date = PERIOD_CLOSE_DATE
) -> DataFrame:
    """List order quantities and costs. Per store, ``priority`` ranks stockouts first, then the fastest sellers."""
    return compute_reorder_quantities(
        _load_stock_status(spark, data_dir, as_of),
        *read_tables(spark, data_dir, DIM_PRODUCTS),
    )


def stock_transfer_plan(
    spark: SparkSession, data_dir: str, as_of: date = PERIOD_CLOSE_DATE
) -> DataFrame:
    """Plan transfers from overstocked stores to bring low stock above its reorder level before placing orders.

    Returns one row per product, source store and destination store. A source store keeps 90 days of cover and stays
    above its own reorder level.
    """
    return plan_transfers(_load_stock_status(spark, data_dir, as_of))


def dead_stock(
    spark: SparkSession, data_dir: str, as_of: date = PERIOD_CLOSE_DATE
) -> DataFrame:
    """List stock that has not sold in its store for over 90 days, with its value at cost.

    The inventory mart reports this stock as OPTIMAL. Stock that has never sold is included, with null ``idle_days``.
    """
    return find_dead_stock(
        *read_tables(spark, data_dir, FCT_SNAPSHOTS, FCT_SALES, DIM_PRODUCTS), as_of
    )


def store_availability(
    spark: SparkSession, data_dir: str, as_of: date = PERIOD_CLOSE_DATE
) -> DataFrame:
    """Count each store's products by stock status and compute its in-stock percentage."""
    return compute_store_availability(_load_stock_status(spark, data_dir, as_of))


def _load_stock_status(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    sales_table, snapshots_table = open_tables(
        spark, data_dir, FCT_SALES, FCT_SNAPSHOTS
    )
    return compute_stock_status(
        read_since(sales_table, get_rate_window_start(as_of)),
        snapshots_table.read(),
        as_of,
    )
