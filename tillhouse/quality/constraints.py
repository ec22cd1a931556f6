"""Audit relational constraints that file-based tables don't enforce: NOT NULL, unique keys and column size limits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)

from tillhouse.concurrency import concurrent_jobs
from tillhouse.dates import FEED_RUN_DATE
from tillhouse.frames import union_all
from tillhouse.functions.columns import or_default
from tillhouse.storage.tables import Table, Warehouse
from tillhouse.warehouse.loads import merge_customer_feed, merge_retail_feeds
from tillhouse.warehouse.schema import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FCT_SALES,
    FCT_SNAPSHOTS,
    STAR_SCHEMA,
)

NULLABLE_COLUMNS = {
    DIM_PRODUCTS.name: {"brand", "is_active"},
    DIM_CUSTOMERS.name: {"email", "phone", "city", "loyalty_tier"},
    FCT_SALES.name: {"customer_id", "discount"},
    FCT_SNAPSHOTS.name: {"last_restock_date", "snapshot_date"},
}
# Maximum string lengths, in characters
ID_LENGTH, USUAL_LENGTH = 64, 100
MAX_STRING_LENGTHS = {
    "product_name": 255,
    "email": 255,
    "full_name": 200,
    "phone": 50,
    "loyalty_tier": 50,
    "payment_method": 50,
}
# Exclusive upper bounds on the absolute value of decimal columns
DEFAULT_NUMERIC_LIMIT = 10**10
NUMERIC_LIMITS = {"discount": 1000, "margin_pct": 1000}


def audit_table(df: DataFrame, table: Table) -> DataFrame:
    """Count nulls per column, plus duplicates for key columns and oversize values for columns with a size limit."""
    key_columns = [*table.key, table.surrogate_key]

    def build_column_stats(name: str) -> Column:
        is_oversize = _is_oversize(name, table.schema[name])
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("table_rows"),
            lit(name not in NULLABLE_COLUMNS.get(table.name, ())).alias("required"),
            count_if(isnull(name)).alias("null_rows"),
            (lit(None) if is_oversize is None else count_if(is_oversize))
            .cast("bigint")
            .alias("oversize_rows"),
        )

    column_stats = df.agg(
        array(*map(build_column_stats, table.schema)).alias("columns")
    ).select(inline("columns"))
    keys = df.select(*(col(name).cast("string") for name in key_columns)).unpivot(
        [], key_columns, "column_name", "value"
    )
    duplicates = (
        keys.dropna()
        .groupBy("column_name")
        .agg((count("*") - count_distinct("value")).alias("repeats"))
    )
    null_violations = when(col("required"), col("null_rows")).otherwise(0)
    total_violations = (
        null_violations + or_default("repeats", 0) + or_default("oversize_rows", 0)
    )
    return column_stats.join(duplicates, "column_name", "left").select(
        lit(table.name).alias("table_name"),
        *column_stats.drop("oversize_rows").columns,
        when(col("column_name").isin(key_columns), or_default("repeats", 0)).alias(
            "repeated_rows"
        ),
        "oversize_rows",
        (total_violations == 0).alias("passed"),
    )


def audit_warehouse(warehouse: Warehouse) -> DataFrame:
    """Run ``audit_table`` on the five star schema tables. No values are truncated, modified or dropped."""
    return union_all(audit_table(warehouse.read(table), table) for table in STAR_SCHEMA)


def audit_warehouse_constraints(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = FEED_RUN_DATE,
) -> DataFrame:
    """Load all four feeds, then audit the resulting star schema."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    with concurrent_jobs(spark) as submit:
        customers_future = submit(merge_customer_feed, warehouse, data_dir)
        merge_retail_feeds(warehouse, data_dir, snapshot_date=run_date)
        customers_future.result()
    return audit_warehouse(warehouse)


def _is_oversize(name: str, sql_type: str) -> Column | None:
    if sql_type == "string":
        return length(name) > (
            ID_LENGTH
            if name.endswith("_id")
            else MAX_STRING_LENGTHS.get(name, USUAL_LENGTH)
        )
    if sql_type.startswith("decimal"):
        return F.abs(name) >= NUMERIC_LIMITS.get(name, DEFAULT_NUMERIC_LIMIT)
    return None
