"""Year-over-year revenue bridge: volume, price and product range effects."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import add_months, bool_or, col, explode, lit

from tillhouse.dates import PERIOD_CLOSE_DATE
from tillhouse.functions.columns import alias_columns, sum_where
from tillhouse.functions.money import to_money, ratio, total
from tillhouse.functions.times import month_of
from tillhouse.storage.tables import read_tables
from tillhouse.warehouse.labels import with_product_attributes
from tillhouse.warehouse.schema import DIM_PRODUCTS, FCT_SALES


def aggregate_product_sales_yoy(sales: DataFrame, as_of: date) -> DataFrame:
    """Aggregate units and revenue by product and month up to ``as_of``, alongside the same period of the prior year.

    Each sale is exploded into two rows, one on its own date and one a year later, so the fact table is scanned once.
    """
    is_prior = col("months_on") > 0
    return (
        sales.withColumn("months_on", explode(lit([0, 12])))
        .withColumn("day", add_months("sale_date", "months_on"))
        .where(col("day") <= as_of)
        .groupBy("product_id", month_of("day").alias("month"))
        .agg(
            sum_where(~is_prior, "quantity").alias("units"),
            to_money(sum_where(~is_prior, "total_amount")).alias("revenue"),
            sum_where(is_prior, "quantity").alias("prior_units"),
            to_money(sum_where(is_prior, "total_amount")).alias("prior_revenue"),
        )
    )


def compute_revenue_bridge(
    sales: DataFrame, products: DataFrame, as_of: date
) -> DataFrame:
    """Decompose the year-over-year revenue change per category and month into three additive effects.

    For products with units sold in both years, ``volume_effect`` is the change in units at the prior-year average
    price, and ``price_effect`` is the remainder. ``range_effect`` is the change from all other products. Only months
    in which the chain had sales in both years are included.
    """
    units = col("units")
    prior_units = col("prior_units")
    revenue_change = col("revenue") - col("prior_revenue")
    is_comparable = (units > 0) & (prior_units > 0)
    volume_effect = ratio((units - prior_units) * col("prior_revenue"), prior_units)
    amounts = {
        "prior_revenue": total("prior_revenue"),
        "volume_effect": to_money(sum_where(is_comparable, volume_effect)),
        "price_effect": to_money(
            sum_where(is_comparable, revenue_change - volume_effect)
        ),
        "range_effect": to_money(sum_where(~is_comparable, revenue_change)),
        "revenue": total("revenue"),
    }
    month_window = Window.partitionBy("month")
    return (
        with_product_attributes(
            aggregate_product_sales_yoy(sales, as_of), products, "category"
        )
        .groupBy("category", "month")
        .agg(
            *alias_columns(amounts),
            bool_or(units > 0).alias("sold"),
            bool_or(prior_units > 0).alias("sold_before"),
        )
        .withColumn(
            "is_shown",
            bool_or("sold").over(month_window)
            & bool_or("sold_before").over(month_window),
        )
        .where("is_shown")
        .select("category", "month", *amounts)
    )


def price_volume_bridge(
    spark: SparkSession, data_dir: str, as_of: date = PERIOD_CLOSE_DATE
) -> DataFrame:
    """Break down each category's year-over-year revenue change into volume, price and product range effects."""
    return compute_revenue_bridge(
        *read_tables(spark, data_dir, FCT_SALES, DIM_PRODUCTS), as_of
    )
