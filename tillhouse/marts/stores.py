"""Sales by store. The fact is aggregated first, so joins and windows see one row per store, or per store and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dense_rank, desc, lit

from tillhouse.functions.money import to_money, percent, ratio, total
from tillhouse.warehouse.labels import with_store_attributes


def to_sale_metrics(sales: DataFrame) -> DataFrame:
    """Add per-sale metrics matching ``aggregate_daily_store_metrics``, so the store marts accept either grain."""
    amount = col("total_amount")
    return sales.withColumns(
        {"orders": lit(1), "least_amount": amount, "greatest_amount": amount}
    )


def aggregate_daily_store_metrics(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy("store_id", "sale_date").agg(
        *(F.sum(name).alias(name) for name in ("orders", "quantity")),
        *(total(name).alias(name) for name in ("total_amount", "profit_amount")),
        F.min("least_amount").alias("least_amount"),
        F.max("greatest_amount").alias("greatest_amount"),
    )


def build_store_sales(metrics: DataFrame, stores: DataFrame) -> DataFrame:
    """Return each store's totals, dense rank by revenue and share of overall revenue."""
    store_totals = metrics.groupBy("store_id").agg(
        total("total_amount").alias("total_revenue"),
        total("profit_amount").alias("total_profit"),
        F.sum("orders").alias("orders_count"),
        F.sum("quantity").alias("items_sold"),
    )
    global_window = Window.partitionBy()
    return with_store_attributes(store_totals, stores, "store_name", "city").select(
        "store_id",
        "store_name",
        "city",
        "total_revenue",
        "total_profit",
        "orders_count",
        "items_sold",
        ratio("total_revenue", "orders_count").alias("avg_order_value"),
        dense_rank()
        .over(global_window.orderBy(desc("total_revenue")))
        .cast("bigint")
        .alias("revenue_rank"),
        percent("total_revenue", F.sum("total_revenue").over(global_window)).alias(
            "store_revenue_share_pct"
        ),
    )


def build_average_check(metrics: DataFrame) -> DataFrame:
    """Return check amounts per store and day (one check per sale) and the deviation from the store's overall average.

    The overall average is the unweighted mean of the rounded daily averages, so every day counts equally.
    """
    daily_checks = aggregate_daily_store_metrics(metrics).select(
        "store_id",
        "sale_date",
        col("orders").alias("orders_count"),
        ratio("total_amount", "orders").alias("avg_check_amount"),
        to_money("least_amount").alias("min_check_amount"),
        to_money("greatest_amount").alias("max_check_amount"),
    )
    store_window = Window.partitionBy("store_id")
    with_totals = daily_checks.withColumns(
        {
            "summed": F.sum("avg_check_amount").over(store_window),
            "days": count("*").over(store_window),
        }
    )
    scaled_deviation = col("avg_check_amount") * col("days") - col("summed")
    return with_totals.select(
        *daily_checks.columns,
        ratio("summed", "days").alias("store_overall_avg_check"),
        ratio(scaled_deviation, "days").alias("check_deviation_from_avg"),
    )
