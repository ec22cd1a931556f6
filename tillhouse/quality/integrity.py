"""Referential integrity and amount reconciliation checks for the warehouse."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tillhouse.frames import union_all
from tillhouse.functions.columns import or_default
from tillhouse.functions.money import to_money, total
from tillhouse.functions.times import month_of
from tillhouse.storage.tables import read_tables
from tillhouse.warehouse.schema import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    DIM_STORES,
    FCT_SALES,
    FCT_SNAPSHOTS,
)

ROUNDING_TOLERANCE = Decimal("0.01")


def find_orphan_keys(
    sales: DataFrame,
    snapshots: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Return foreign keys with no dimension row. Each fact table is scanned once and aggregated before the join."""
    fact_keys = _aggregate_foreign_keys(
        sales, FCT_SALES.name, "sale_date", ["store_id", "product_id", "customer_id"]
    ).union(
        _aggregate_foreign_keys(
            snapshots, FCT_SNAPSHOTS.name, "snapshot_date", ["store_id", "product_id"]
        )
    )
    dimensions = {"store_id": stores, "product_id": products, "customer_id": customers}
    join_keys = ["column_name", "missing_id"]
    dimension_keys = union_all(
        df.select(lit(name), name).toDF(*join_keys) for name, df in dimensions.items()
    )
    return fact_keys.join(dimension_keys, join_keys, "left_anti").select(
        *fact_keys.columns
    )


def _aggregate_foreign_keys(
    fact: DataFrame, fact_name: str, date_column: str, key_columns: list[str]
) -> DataFrame:
    return (
        fact.unpivot(date_column, key_columns, "column_name", "missing_id")
        .where("missing_id IS NOT NULL")
        .groupBy("column_name", "missing_id")
        .agg(
            count("*").alias("fact_rows"),
            F.min(date_column).alias("first_date"),
            F.max(date_column).alias("last_date"),
        )
        .select(lit(fact_name).alias("fact_table"), "*")
    )


def summarize_amount_mismatches(sales: DataFrame) -> DataFrame:
    """Count sales per store and month whose total differs from quantity times discounted price or cost plus profit."""
    actual = col("total_amount")
    difference = col("gap")
    expected = to_money(
        col("quantity") * col("unit_price") * (1 - or_default("discount", Decimal(0)))
    )
    return (
        sales.withColumn("gap", actual - expected)
        .groupBy("store_id", month_of("sale_date").alias("month"))
        .agg(
            count("*").alias("sales"),
            count_if(difference < -ROUNDING_TOLERANCE).alias("undercharged"),
            count_if(difference > ROUNDING_TOLERANCE).alias("overcharged"),
            total(difference).alias("net_gap"),
            count_if(col("cost_amount") + col("profit_amount") != actual).alias(
                "unbalanced"
            ),
        )
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report store, product and customer IDs missing from their dimensions. Anonymous sales are not orphans.

    Returns one row per fact table, column and missing ID, with the count and date range of the referencing rows.
    """
    return find_orphan_keys(
        *read_tables(
            spark,
            data_dir,
            FCT_SALES,
            FCT_SNAPSHOTS,
            DIM_STORES,
            DIM_PRODUCTS,
            DIM_CUSTOMERS,
        )
    )


def reconcile_sale_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile POS totals against quantity, price and discount, and against cost plus profit.

    Returns one row per store and month. One-cent differences are treated as rounding but still add to ``net_gap``.
    """
    return summarize_amount_mismatches(*read_tables(spark, data_dir, FCT_SALES))
