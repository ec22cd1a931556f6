"""Sales completeness checks. These detect missing deliveries, which row-level validation cannot catch."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, date_sub, datediff, lead

from tillhouse.dates import PERIOD_CLOSE_DATE
from tillhouse.functions.columns import or_default
from tillhouse.functions.money import ratio
from tillhouse.storage.tables import read_tables
from tillhouse.warehouse.schema import FCT_SALES


def find_sales_gaps(sales: DataFrame, as_of: date, suspicious_sales: int) -> DataFrame:
    """Return the date ranges with no sales between each store's first sale and ``as_of``. Later sales are ignored."""
    store_window = Window.partitionBy("store_id")
    days_open = (
        datediff(
            F.max("sale_date").over(store_window), F.min("sale_date").over(store_window)
        )
        + 1
    )
    next_sale_date = lead("sale_date").over(store_window.orderBy("sale_date"))
    return (
        sales.where(col("sale_date") <= as_of)
        .groupBy("store_id", "sale_date")
        .agg(count("*").alias("sales"))
        .select(
            "store_id",
            date_add("sale_date", 1).alias("first_day"),
            or_default(date_sub(next_sale_date, 1), as_of).alias("last_day"),
            F.sum("sales").over(store_window).alias("all_sales"),
            days_open.alias("days_open"),
        )
        .withColumn("days", datediff("last_day", "first_day") + 1)
        .where("days > 0")
        .withColumn(
            "expected_sales", ratio(col("all_sales") * col("days"), "days_open")
        )
        .withColumn("is_suspicious", col("expected_sales") >= suspicious_sales)
        .withColumn("is_ongoing", col("last_day") == as_of)
        .drop("all_sales", "days_open")
    )


def missing_store_days(
    spark: SparkSession,
    data_dir: str,
    as_of: date = PERIOD_CLOSE_DATE,
    suspicious_sales: int = 10,
) -> DataFrame:
    """Report days with potentially missing sales, to check against store closures before requesting redelivery.

    ``expected_sales`` is the store's average daily sales count times the gap length. With ten expected, the chance of
    seeing none is about 1 in 20,000. ``is_ongoing`` marks gaps that extend through ``as_of``.
    """
    return find_sales_gaps(
        *read_tables(spark, data_dir, FCT_SALES), as_of, suspicious_sales
    )
