"""Inventory shrinkage: stock lost to theft, breakage, or sales missing from the data warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lag, lit

from tillhouse.functions.columns import is_true, or_default, sum_where
from tillhouse.functions.money import total
from tillhouse.functions.times import month_of
from tillhouse.marts.inventory import STORE_PRODUCT_KEY
from tillhouse.operators.latest import latest_per_key
from tillhouse.storage.tables import read_tables
from tillhouse.warehouse.labels import with_product_attributes
from tillhouse.warehouse.schema import DIM_PRODUCTS, FCT_SALES, FCT_SNAPSHOTS


def build_snapshot_intervals(snapshots: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute ``missing_units`` between consecutive snapshots of each store and product.

    ``is_exact`` is true if there was no restock in between. If there was one, or the restock date is unknown,
    ``missing_units`` is a lower bound.

    Snapshots represent end-of-day stock. Sales and snapshots are unioned and aggregated to one row per store, product
    and day, which avoids a range join.
    """
    snapshot_events = snapshots.select(
        *STORE_PRODUCT_KEY,
        col("snapshot_date").alias("day"),
        "snapshot_key",
        "quantity_on_hand",
        "last_restock_date",
    )
    sale_events = sales.select(
        *STORE_PRODUCT_KEY, col("sale_date").alias("day"), "quantity"
    )
    events = snapshot_events.unionByName(sale_events, allowMissingColumns=True)
    store_product_window = Window.partitionBy(*STORE_PRODUCT_KEY).orderBy("day")
    # Stock on hand plus cumulative units sold is constant unless stock is delivered or lost.
    accounted_units = col("quantity_on_hand") + col("sold_so_far")
    return (
        latest_per_key(
            events,
            [*STORE_PRODUCT_KEY, "day"],
            ["snapshot_key"],
            sold=or_default(F.sum("quantity"), 0),
        )
        .withColumn("sold_so_far", F.sum("sold").over(store_product_window))
        .where("snapshot_key IS NOT NULL")
        .withColumn("counted_before", lag("day").over(store_product_window))
        .withColumn(
            "missing_units",
            lag(accounted_units).over(store_product_window) - accounted_units,
        )
        .where("counted_before IS NOT NULL")
        .withColumn(
            "is_exact", is_true(col("last_restock_date") <= col("counted_before"))
        )
        .select(
            *STORE_PRODUCT_KEY, "counted_before", "day", "missing_units", "is_exact"
        )
    )


def compute_monthly_shrinkage(
    snapshots: DataFrame, sales: DataFrame, products: DataFrame
) -> DataFrame:
    lost_units, found_units = (
        greatest(col("missing_units") * sign, lit(0)) for sign in (1, -1)
    )
    is_conclusive = col("is_exact") | (lost_units > 0)
    return (
        with_product_attributes(
            build_snapshot_intervals(snapshots, sales), products, "cost_price"
        )
        .groupBy("store_id", month_of("day").alias("month"))
        .agg(
            count_if(is_conclusive).alias("counts_compared"),
            count_if(~is_conclusive).alias("counts_skipped"),
            F.sum(lost_units).alias("lost_units"),
            sum_where(col("is_exact"), found_units).alias("found_units"),
            total(lost_units * col("cost_price")).alias("lost_cost"),
        )
    )


def stock_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stock changes with sales per store and month, reporting shortages (lost) and overages (found).

    A shortage counts as a loss regardless of restocks. ``counts_skipped`` is the number of intervals that show no
    shortage but where a restock may have masked one.
    """
    return compute_monthly_shrinkage(
        *read_tables(spark, data_dir, FCT_SNAPSHOTS, FCT_SALES, DIM_PRODUCTS)
    )
