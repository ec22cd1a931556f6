"""Daily sales mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lag

from tillhouse.functions.columns import or_default
from tillhouse.functions.money import growth_percent, to_money, ratio, total
from tillhouse.functions.times import month_of


def aggregate_daily_totals(sales: DataFrame) -> DataFrame:
    """Aggregate the metrics that depend only on a single day's sales. Each fact row counts as one order."""
    return sales.groupBy("sale_date").agg(
        total("total_amount").alias("total_revenue"),
        count("*").alias("total_orders"),
        F.sum("quantity").alias("total_items_sold"),
        count_distinct("customer_id").alias("unique_customers"),
    )


def with_trend_metrics(daily_totals: DataFrame) -> DataFrame:
    """Add average order value, month-to-date revenue and growth over the previous day with sales.

    The window functions process only one row per day.
    """
    month_to_date = Window.partitionBy(month_of("sale_date")).orderBy("sale_date")
    return daily_totals.withColumn(
        "prev_day_revenue", lag("total_revenue").over(Window.orderBy("sale_date"))
    ).select(
        *daily_totals.columns,
        ratio("total_revenue", "total_orders").alias("avg_order_value"),
        to_money(F.sum("total_revenue").over(month_to_date)).alias(
            "running_monthly_revenue"
        ),
        "prev_day_revenue",
        or_default(growth_percent("total_revenue", "prev_day_revenue"), 0).alias(
            "dod_growth_pct"
        ),
    )


def build_daily_sales(sales: DataFrame) -> DataFrame:
    return with_trend_metrics(aggregate_daily_totals(sales))
