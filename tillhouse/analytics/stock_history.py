"""Inventory history: month-end valuation, stockouts and lost sales.

Snapshots are first deduplicated to one per store, product and day or month, which bounds window partition sizes.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    isnull,
    lag,
    last,
    lead,
    lit,
    sequence,
    try_divide,
    when,
)

from tillhouse.dates import PERIOD_CLOSE_DATE
from tillhouse.functions.columns import (
    ColumnOrName,
    as_column,
    alias_columns,
    or_default,
    sum_where,
)
from tillhouse.functions.money import to_money, total
from tillhouse.functions.times import month_end, epoch_month
from tillhouse.marts.inventory import STORE_PRODUCT_KEY, SNAPSHOT_ORDER
from tillhouse.operators.latest import latest_per_key
from tillhouse.storage.tables import read_tables
from tillhouse.warehouse.labels import with_product_attributes
from tillhouse.warehouse.schema import DIM_PRODUCTS, FCT_SALES, FCT_SNAPSHOTS

CHAIN_PRIOR_WEIGHT_DAYS = 30  # in-stock days at which a product's store and chain-wide sales rates have equal weight


def _store_product_window() -> WindowSpec:
    return Window.partitionBy(*STORE_PRODUCT_KEY).orderBy("period")


def get_closing_stock(
    snapshots: DataFrame, period: ColumnOrName = "snapshot_date"
) -> DataFrame:
    """Return the latest snapshot per store, product and ``period``. Periods without a snapshot are omitted."""
    stock_levels = snapshots.select(
        *STORE_PRODUCT_KEY,
        as_column(period).alias("period"),
        *SNAPSHOT_ORDER,
        "quantity_on_hand",
    )
    return latest_per_key(
        stock_levels, [*STORE_PRODUCT_KEY, "period"], SNAPSHOT_ORDER
    ).drop(*SNAPSHOT_ORDER)


def compute_month_end_stock(snapshots: DataFrame, products: DataFrame) -> DataFrame:
    """Compute closing stock per store and month (``period``), forward-filled through the latest snapshot month.

    To avoid exploding every store and product to one row per month, deltas are computed only for months with a
    snapshot and then accumulated per store with a running sum.
    """
    monthly_stock = get_closing_stock(snapshots, epoch_month("snapshot_date"))
    with_previous = monthly_stock.withColumn(
        "before", lag("quantity_on_hand").over(_store_product_window())
    )
    is_first = isnull("before")
    quantity_delta = col("quantity_on_hand").cast("bigint") - or_default("before", 0)
    deltas = {
        "products": count_if(is_first),
        "units": F.sum(quantity_delta),
        "stock_value": total(quantity_delta * col("cost_price")),
        "unpriced_products": count_if(is_first & isnull("cost_price")),
    }
    store_window = Window.partitionBy("store_id").orderBy("period")
    valid_through = coalesce(lead("period").over(store_window) - 1, "last_period")
    return (
        with_product_attributes(with_previous, products, "cost_price")
        .groupBy("store_id", "period")
        .agg(*alias_columns(deltas))
        .withColumn(
            "last_period", snapshots.agg(epoch_month(F.max("snapshot_date"))).scalar()
        )
        .withColumns(
            {name: F.sum(name).over(store_window) for name in deltas}
            | {"last_period": valid_through}
        )
        .select(
            "store_id",
            explode(sequence("period", "last_period")).alias("period"),
            *deltas,
        )
    )


def compute_stock_valuation(
    snapshots: DataFrame, products: DataFrame, sales: DataFrame
) -> DataFrame:
    monthly_cogs = sales.groupBy(
        "store_id", epoch_month("sale_date").alias("period")
    ).agg(total("cost_amount").alias("cost"))
    stock_value = col("stock_value")
    cogs = or_default("cost", 0)
    return (
        compute_month_end_stock(snapshots, products)
        .join(monthly_cogs, ["store_id", "period"], "left")
        .select(
            "store_id",
            month_end("period").alias("month_end"),
            "products",
            "units",
            to_money(stock_value).alias("stock_value"),
            "unpriced_products",
            cogs.alias("cost_of_sales"),
            when(stock_value > 0, cogs.cast("double") / stock_value).alias("turnover"),
        )
    )


def find_stockout_intervals(snapshots: DataFrame) -> DataFrame:
    """Find runs of consecutive out-of-stock snapshots per store and product, with the restock date, if any."""
    is_in_stock = col("quantity_on_hand") > 0
    # Gaps and islands: a stockout and the snapshot that ends it have the same number of prior in-stock snapshots.
    prior_in_stock_count = count_if(is_in_stock).over(
        _store_product_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        get_closing_stock(snapshots)
        .withColumn("spell", prior_in_stock_count)
        .groupBy(*STORE_PRODUCT_KEY, "spell")
        .agg(
            F.min("period").alias("start_date"),
            count_if(~is_in_stock).alias("snapshots"),
            F.max(when(is_in_stock, col("period"))).alias("restocked_date"),
        )
        .where("snapshots > 0")
        .withColumn("days_out", datediff("restocked_date", "start_date"))
        .drop("spell")
    )


def compute_shelf_availability(
    snapshots: DataFrame, sales: DataFrame, as_of: date
) -> DataFrame:
    """Sum in-stock and out-of-stock days and sales per store and product, from its first snapshot to ``as_of``."""
    snapshot_events = get_closing_stock(snapshots).select(
        *STORE_PRODUCT_KEY,
        "period",
        (col("quantity_on_hand") <= 0).alias("counted_empty"),
    )
    sale_events = sales.select(
        *STORE_PRODUCT_KEY,
        col("sale_date").alias("period"),
        "quantity",
        col("total_amount").cast("double"),
    )
    cumulative_window = _store_product_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    next_event_date = or_default(
        lead("period").over(_store_product_window()), as_of + timedelta(1)
    )
    is_out_of_stock = col("is_out")
    return (
        snapshot_events.unionByName(sale_events, allowMissingColumns=True)
        .where(col("period") <= as_of)
        .groupBy(*STORE_PRODUCT_KEY, "period")
        .agg(
            F.max("counted_empty").alias("counted_empty"),
            F.sum("quantity").alias("units"),
            F.sum("total_amount").alias("revenue"),
        )
        .withColumn(
            "is_out", last("counted_empty", ignorenulls=True).over(cumulative_window)
        )
        .withColumn("days", datediff(next_event_date, "period"))
        .where(is_out_of_stock.isNotNull())
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(
            *(
                sum_where(~is_out_of_stock, name).alias(f"{name}_in")
                for name in ("days", "units", "revenue")
            ),
            *(
                sum_where(is_out_of_stock, name).alias(f"{name}_out")
                for name in ("days", "units")
            ),
        )
    )


def compute_lost_sales(
    snapshots: DataFrame, sales: DataFrame, products: DataFrame, as_of: date
) -> DataFrame:
    """Estimate lost sales for each store with a stockout, as expected demand minus actual sales while out of stock.

    Demand is the product's in-stock sales rate in that store, smoothed towards its chain-wide rate when there are few
    in-stock days. Units are valued at the product's average selling price, falling back to its list price.
    """
    chain_days, chain_units, chain_revenue = (
        F.sum(name).over(Window.partitionBy("product_id"))
        for name in ("days_in", "units_in", "revenue_in")
    )
    chain_rate = or_default(try_divide(chain_units, chain_days), 0)
    smoothed_rate = (col("units_in") + chain_rate * CHAIN_PRIOR_WEIGHT_DAYS) / (
        col("days_in") + CHAIN_PRIOR_WEIGHT_DAYS
    )
    availability = compute_shelf_availability(snapshots, sales, as_of).withColumns(
        {
            "lost_units": greatest(
                smoothed_rate * col("days_out") - col("units_out"), lit(0)
            ),
            "price_fetched": try_divide(chain_revenue, chain_units),
        }
    )
    price = greatest(coalesce("price_fetched", "retail_price"), lit(0))
    return (
        with_product_attributes(
            availability.where("days_out > 0"), products, "retail_price"
        )
        .groupBy("store_id")
        .agg(
            count("*").alias("products_out"),
            F.sum("days_out").alias("days_out"),
            F.round(F.sum("lost_units"), 2).alias("lost_units"),
            total(col("lost_units") * price).alias("lost_revenue"),
        )
    )


def month_end_stock_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each store's month-end stock at cost and compute turnover from that month's cost of goods sold.

    Products missing from the product dimension add no value and are counted in ``unpriced_products``.
    """
    return compute_stock_valuation(
        *read_tables(spark, data_dir, FCT_SNAPSHOTS, DIM_PRODUCTS, FCT_SALES)
    )


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stockout intervals per store and product, with their restock dates.

    Days without a snapshot don't end an interval. ``restocked_date`` and ``days_out`` are null for ongoing stockouts.
    """
    return find_stockout_intervals(*read_tables(spark, data_dir, FCT_SNAPSHOTS))


def estimate_lost_sales(
    spark: SparkSession, data_dir: str, as_of: date = PERIOD_CLOSE_DATE
) -> DataFrame:
    """Estimate the units and revenue that each store lost while products were out of stock.

    A stockout runs from a zero-quantity snapshot until the next positive one, or until ``as_of``. ``days_out`` sums
    those days across the store's products.
    """
    return compute_lost_sales(
        *read_tables(spark, data_dir, FCT_SNAPSHOTS, FCT_SALES, DIM_PRODUCTS), as_of
    )
