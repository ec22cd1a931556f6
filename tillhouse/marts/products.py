"""Product sales marts. Categories can be heavily skewed, so a whole category is never sorted in a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, row_number

from tillhouse.functions.columns import or_default
from tillhouse.functions.money import margin_percent, percent, total
from tillhouse.operators.ranking import compute_value_ranks, with_ranks
from tillhouse.storage.scratch import materialize
from tillhouse.warehouse.labels import placeholder_product_name, with_product_attributes

TOP_PER_CATEGORY = 5


def product_totals(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales by product and add product attributes.

    The result is materialized so that both product marts and their rankings share one scan of the fact table.
    """
    totals = sales.groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold"),
        total("total_amount").alias("total_revenue"),
        total("cost_amount").alias("total_cost"),
        total("profit_amount").alias("total_profit"),
    )
    product_dim = products.withColumnRenamed("product_name", "listed_name")
    return materialize(
        with_product_attributes(totals, product_dim, "listed_name", "category", "brand")
    )


def build_product_sales(totals: DataFrame) -> DataFrame:
    """Compute each product's margin, plus its dense rank and revenue share within its category."""
    return with_ranks(totals, "total_revenue", ["category"]).select(
        "product_id",
        or_default("listed_name", "Unknown Product").alias("product_name"),
        "category",
        "brand",
        "units_sold",
        "total_revenue",
        "total_cost",
        "total_profit",
        margin_percent("total_profit", "total_revenue").alias("profit_margin_pct"),
        col("dense_rank").alias("category_rank"),
        percent("total_revenue", "group_total").alias("category_revenue_share_pct"),
    )


def build_top_products(totals: DataFrame, top_n: int = TOP_PER_CATEGORY) -> DataFrame:
    """Return the ``top_n`` products by revenue in each category, with their overall rank.

    Spark applies the limit within each task before the shuffle, so only a few rows per task and category are sorted.
    """
    category_rank = row_number().over(
        Window.partitionBy("category").orderBy(desc("total_revenue"), "product_id")
    )
    top_products = totals.withColumn("rank_in_category", category_rank).where(
        col("rank_in_category") <= top_n
    )
    return top_products.join(
        compute_value_ranks(totals, "total_revenue"), "total_revenue"
    ).select(
        "product_id",
        "category",
        coalesce("listed_name", placeholder_product_name()).alias("product_name"),
        "units_sold",
        "total_revenue",
        "rank_in_category",
        col("dense_rank").alias("overall_rank"),
    )
