"""Physical layout of the sales fact table: monthly partitions, with files sorted by date and store for data skipping."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, input_file_name

from tillhouse.functions.columns import or_default
from tillhouse.functions.money import total
from tillhouse.functions.times import month_of
from tillhouse.storage.monthly import read_since
from tillhouse.storage.scratch import materialize_with_metrics
from tillhouse.storage.tables import StoredTable, Warehouse
from tillhouse.warehouse.loads import merge_sales_feed
from tillhouse.warehouse.schema import FCT_SALES

ONLINE_STORE_ID = "SH001"


def read_sales(
    fact: StoredTable, first_day: date, last_day: date, store_id: str | None = None
) -> DataFrame:
    """Read the stored sales for an inclusive date range, optionally filtered to one store."""
    sales = read_since(fact, first_day, last_day).drop(FCT_SALES.surrogate_key)
    return sales if store_id is None else sales.where(col("store_id") == store_id)


def describe_monthly_partitions(stored_sales: DataFrame) -> DataFrame:
    """Return sales statistics and the file count for each month."""
    return (
        stored_sales.withColumn("file", input_file_name())
        .groupBy(month_of("sale_date").alias("month"), "file", "store_id")
        .agg(
            count("*").alias("sales"),
            F.sum("total_amount").alias("revenue"),
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
        )
        .groupBy("month")
        .agg(
            F.sum("sales").alias("sales"),
            count_distinct("store_id").alias("stores"),
            total("revenue").alias("revenue"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            count_distinct("file").alias("files"),
        )
    )


def write_fact_by_month(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rewrite the entire sales fact table into monthly partitions, compacting the small files added by loads.

    Files are sorted by date and store so that filters on those columns skip most of a file. The rewritten table is
    read back and published only if its row count matches the original.
    """
    fact = Warehouse(spark, data_dir, warehouse_dir).table(FCT_SALES)
    original = fact.read()
    draft = fact.draft(original)
    partition_stats, metrics = materialize_with_metrics(
        describe_monthly_partitions(draft.read()), sales=or_default(F.sum("sales"), 0)
    )
    if metrics["sales"] != (expected := original.count()):
        raise RuntimeError(
            f"The copy of {FCT_SALES.name} has {metrics['sales']} rows instead of {expected}."
        )
    draft.publish()
    return partition_stats


def serve_store_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_day: date = date(2025, 3, 15),
    last_day: date = date(2025, 4, 15),
    store_id: str | None = ONLINE_STORE_ID,
) -> DataFrame:
    """Load the sales feed, then query the fact table. A corrected sale appears only under its current date and store."""
    result = merge_sales_feed(Warehouse(spark, data_dir, warehouse_dir), data_dir)
    return read_sales(result.draft, first_day, last_day, store_id)
