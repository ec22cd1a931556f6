"""Till quality checks per store: sale correction rates and compliance with catalogue prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct, when, xxhash64

from tillhouse.cleaning.rules import SALES
from tillhouse.cleaning.steps import IS_VALID, validate_each
from tillhouse.functions.columns import sum_where
from tillhouse.functions.money import to_money, percent
from tillhouse.functions.times import month_of
from tillhouse.operators.latest import latest_per_key
from tillhouse.sources.feeds import read_feed
from tillhouse.storage.tables import Warehouse
from tillhouse.warehouse.prices import join_sales_to_historical_prices
from tillhouse.warehouse.schema import FCT_SALES


def summarize_corrections_by_store(
    records: DataFrame, existing_sales: DataFrame
) -> DataFrame:
    """Count sales and corrections by the store of each sale's latest version and the month of its first version.

    A row in ``existing_sales`` also counts as a version. A sale is ``corrected`` if its versions differ in timestamp
    or cleaned values, so a resent record is not a correction. It is ``voided`` if a correction left it invalid.
    """
    feed_versions = (
        validate_each(records, SALES, ["seq"])
        .where("is_version")
        .select(*SALES.schema, "seq", "flaw")
    )
    cleaned_values = when(expr(IS_VALID), struct(*SALES.schema))
    versions = feed_versions.unionByName(
        existing_sales.select(*SALES.schema), allowMissingColumns=True
    ).select(
        "sale_id",
        "updated_at",
        "seq",
        "store_id",
        "flaw",
        xxhash64("updated_at", cleaned_values).alias("content"),
    )
    is_corrected = col("is_corrected")
    history_aggs = {
        "first_recorded_at": F.min("updated_at"),
        "is_corrected": F.min("content") != F.max("content"),
    }
    return (
        latest_per_key(versions, SALES.key, ["updated_at", "seq"], **history_aggs)
        .groupBy("store_id", month_of("first_recorded_at").alias("month"))
        .agg(
            count("*").alias("sales"),
            count_if(is_corrected).alias("corrected"),
            count_if(is_corrected & ~expr(IS_VALID)).alias("voided"),
        )
        .withColumn("corrected_pct", percent("corrected", "sales"))
    )


def summarize_price_deviations(priced_sales: DataFrame) -> DataFrame:
    """Count sales priced below or above ``retail_price`` and total the differences, per store and month."""
    price_diff = col("unit_price") - col("retail_price")
    deviation_amount = F.abs(price_diff) * col("quantity")
    return priced_sales.groupBy("store_id", month_of("sale_date").alias("month")).agg(
        count("*").alias("sales"),
        count_if(price_diff.isNull()).alias("unlisted"),
        count_if(price_diff < 0).alias("below_list"),
        count_if(price_diff > 0).alias("above_list"),
        to_money(sum_where(price_diff < 0, deviation_amount)).alias(
            "below_list_amount"
        ),
        to_money(sum_where(price_diff > 0, deviation_amount)).alias(
            "above_list_amount"
        ),
    )


def sale_correction_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many sales each store later corrects or voids. Outliers suggest a faulty till or fraud."""
    return summarize_corrections_by_store(
        read_feed(spark, data_dir, SALES.feed),
        Warehouse(spark, data_dir).read(FCT_SALES),
    )


def price_compliance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare each cleaned sale with the list price on its sale date to find stores whose tills miss price changes."""
    return summarize_price_deviations(
        join_sales_to_historical_prices(
            Warehouse(spark, data_dir, warehouse_dir), data_dir
        )
    )
