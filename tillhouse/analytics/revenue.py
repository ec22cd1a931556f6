"""Revenue and profit analytics: rollups, payment mix, discount margins and ABC classification."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    grouping_id,
    lit,
    when,
)

from tillhouse.cleaning.rules import PAYMENT_METHODS
from tillhouse.functions.columns import alias_columns, or_default, sum_where
from tillhouse.functions.money import margin_percent, to_money, percent, total
from tillhouse.functions.times import format_month, month_of
from tillhouse.operators.ordered import OrderedRows
from tillhouse.storage.tables import read_tables
from tillhouse.warehouse.labels import with_product_attributes, with_store_attributes
from tillhouse.warehouse.schema import DIM_PRODUCTS, DIM_STORES, FCT_SALES

# Inclusive upper bound of each discount band
LOW_DISCOUNT = Decimal("0.10")
MEDIUM_DISCOUNT = Decimal("0.20")
# A product qualifies for a class if higher-ranked products account for less than this share of total revenue.
CLASS_A_SHARE = Decimal("0.80")
CLASS_B_SHARE = Decimal("0.95")


def _sales_aggregations() -> dict[str, Column]:
    return {
        "orders": count("*"),
        "units": F.sum("quantity"),
        "revenue": total("total_amount"),
        "profit": total("profit_amount"),
    }


def compute_revenue_rollup(
    sales: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Roll up sales from region, category and month (level 3) to a grand total (level 0). Rolled-up columns show ALL.

    Sales are pre-aggregated to one row per customer in each group, since the rollup expands each input row per level.
    """
    metrics = {
        **{name: F.sum(name) for name in ("orders", "units")},
        **{name: total(name) for name in ("revenue", "profit")},
        "customers": count_distinct("customer_id"),
    }
    return (
        with_product_attributes(
            with_store_attributes(sales, stores, "region"), products, "category"
        )
        .groupBy(
            "region", "category", month_of("sale_date").alias("month"), "customer_id"
        )
        .agg(*alias_columns(_sales_aggregations()))
        .rollup("region", "category", "month")
        .agg((3 - bit_count(grouping_id())).alias("level"), *alias_columns(metrics))
        .select(
            "level",
            or_default("region", "ALL").alias("region"),
            or_default("category", "ALL").alias("category"),
            or_default(format_month("month"), "ALL").alias("month"),
            *metrics,
        )
    )


def compute_payment_mix(sales: DataFrame) -> DataFrame:
    method = col("payment_method")
    conditions = {f"{name.lower()}_amount": method == name for name in PAYMENT_METHODS}
    conditions["other_amount"] = ~method.isin(*PAYMENT_METHODS)
    method_totals = {
        name: to_money(sum_where(condition, "total_amount"))
        for name, condition in conditions.items()
    }
    cashless_amount = col("card_amount") + col("qr_amount") + col("online_amount")
    return (
        sales.groupBy("store_id", "sale_date")
        .agg(*alias_columns(method_totals), total("total_amount").alias("revenue"))
        .withColumn("cashless_pct", percent(cashless_amount, "revenue"))
    )


def compute_margins_by_discount(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute margins per category and discount band, pre-aggregating by product to shrink the category join."""
    discount = col("discount")
    band = (
        when(discount > MEDIUM_DISCOUNT, "high")
        .when(discount > LOW_DISCOUNT, "medium")
        .when(discount > 0, "low")
        .otherwise("none")
    )
    product_totals = sales.groupBy("product_id", band.alias("band")).agg(
        *alias_columns(_sales_aggregations()),
        F.sum(col("quantity") * col("unit_price")).alias("list_value"),
        count_if(col("profit_amount") < 0).alias("loss_orders"),
    )
    return (
        with_product_attributes(product_totals, products, "category")
        .groupBy("category", "band")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("units").alias("units"),
            total("revenue").alias("revenue"),
            total("profit").alias("profit"),
            total(col("list_value") - col("revenue")).alias("markdown"),
            F.sum("loss_orders").alias("loss_orders"),
        )
        .withColumn("margin_pct", margin_percent("profit", "revenue"))
    )


def assign_abc_classes(sales: DataFrame) -> DataFrame:
    """Rank products by descending revenue and classify them by cumulative share, counting negative revenue as 0."""
    product_revenue = sales.groupBy("product_id").agg(
        total("total_amount").alias("revenue")
    )
    ordered = OrderedRows.of(product_revenue, [desc("revenue"), "product_id"])
    clamped_revenue = greatest("revenue", lit(0))
    grand_total = col("chain")
    preceding_total = col("reached") - clamped_revenue
    abc_class = (
        when(preceding_total < grand_total * CLASS_A_SHARE, "A")
        .when(preceding_total < grand_total * CLASS_B_SHARE, "B")
        .otherwise("C")
    )
    return (
        ordered.with_running_sums(position=lit(1), reached=clamped_revenue)
        .rows.withColumn("chain", ordered.rows.agg(F.sum(clamped_revenue)).scalar())
        .withColumns(
            {"cumulative_pct": percent("reached", grand_total), "abc_class": abc_class}
        )
        .select("product_id", "revenue", "position", "cumulative_pct", "abc_class")
    )


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue, profit and distinct customers by region, category and month, with subtotals and a grand total.

    All metrics except ``customers`` are additive across levels.
    """
    return compute_revenue_rollup(
        *read_tables(spark, data_dir, FCT_SALES, DIM_STORES, DIM_PRODUCTS)
    )


def payment_mix_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each store's daily revenue by payment method, for bank and cash settlement.

    The five amounts sum to the revenue. Card, QR and online payments count as cashless.
    """
    return compute_payment_mix(*read_tables(spark, data_dir, FCT_SALES))


def discount_band_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the markdown from list price and the resulting margin per category and discount band.

    ``markdown`` is quantity times unit price minus the amount paid, so it includes vouchers.
    """
    return compute_margins_by_discount(
        *read_tables(spark, data_dir, FCT_SALES, DIM_PRODUCTS)
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by cumulative revenue: A for the top 80 percent, B for the next 15, and C for the rest."""
    return assign_abc_classes(*read_tables(spark, data_dir, FCT_SALES))
