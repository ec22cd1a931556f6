"""Approximate aggregations using fixed-size sketches, built per task and merged without shuffling sales rows."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    call_function,
    col,
    count,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    xxhash64,
)

from tillhouse.functions.columns import or_default
from tillhouse.functions.money import PRICE_TYPE
from tillhouse.functions.text import strip
from tillhouse.functions.times import format_month, month_of
from tillhouse.sources.feeds import SALES_FEED, read_feed
from tillhouse.storage.tables import Table, Warehouse, read_tables
from tillhouse.warehouse.schema import FCT_SALES

CUSTOMER_SKETCHES = Table("customer_sketches")
HLL_LG_CONFIG_K = (
    14  # 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8 percent
)
GROUPING_LEVELS = ["store_month", "store", "month", "total"]  # indexed by grouping id
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 2000  # relative rank error is at most 1 / accuracy
BEST_SELLER_SHARE = 0.0015  # minimum share of all raw POS records
SKETCH_MERGE_PARTITIONS = (
    256  # parallelism of the partial sketch merge, before the final single-task merge
)


def build_customer_sketches(sales: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of customers per store and month. Ids are hashed, as sketches skip empty strings."""
    return (
        sales.where("customer_id IS NOT NULL")
        .select(
            "store_id",
            month_of("sale_date").alias("month"),
            xxhash64("customer_id").alias("buyer"),
        )
        .groupBy("store_id", "month")
        .agg(
            count("*").alias("sales"),
            hll_sketch_agg("buyer", HLL_LG_CONFIG_K).alias("buyers"),
        )
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers per store and month, per store, per month and overall."""
    merged = sketches.cube("store_id", "month").agg(
        get(lit(GROUPING_LEVELS), grouping_id().cast("int")).alias("level"),
        F.sum("sales").alias("sales"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("customers"),
    )
    labels = {
        "store_id": or_default("store_id", "ALL"),
        "month": or_default(format_month("month"), "ALL"),
    }
    return merged.withColumns(labels).select("level", *labels, "sales", "customers")


def estimate_sale_amount_quantiles(sales: DataFrame) -> DataFrame:
    store_quantiles = sales.groupBy("store_id").agg(
        count("*").alias("checks"),
        approx_percentile(
            "total_amount", list(QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    quantile_columns = (
        get("quantiles", index).cast(PRICE_TYPE).alias(name)
        for index, name in enumerate(QUANTILES)
    )
    return store_quantiles.select("store_id", "checks", *quantile_columns)


def find_frequent_products(
    records: DataFrame, min_share: float = BEST_SELLER_SHARE
) -> DataFrame:
    """Find products that appear in at least ``min_share`` of the raw records, using a frequent-items sketch.

    The sketch tracks ten times as many products as can reach that share, which keeps the count error below a third
    of the threshold.
    """
    top_k = lit(ceil(2 / min_share))
    max_items_tracked = lit(ceil(10 / min_share))
    return (
        records.select(
            strip("product_id").alias("product_id"),
            (spark_partition_id() % SKETCH_MERGE_PARTITIONS).alias("lot"),
        )
        .where("product_id <> ''")
        .groupBy("lot")
        .agg(
            count("*").alias("total_rows"),
            call_function(
                "approx_top_k_accumulate", "product_id", max_items_tracked
            ).alias("sketch"),
        )
        .groupBy(
            lit(True)
        )  # a global aggregate would fail on empty input, as combining zero sketches is an error
        .agg(
            F.sum("total_rows").alias("total_rows"),
            call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
                "sketch"
            ),
        )
        .select(
            inline(call_function("approx_top_k_estimate", "sketch", top_k)),
            "total_rows",
        )
        .toDF("product_id", "estimated_rows", "total_rows")
        .where(col("estimated_rows") >= col("total_rows") * min_share)
    )


def approx_unique_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a customer sketch per store and month, then estimate distinct customers at every grouping level.

    Estimates are typically within one percent. Customers are deduplicated across stores and months in rolled-up rows.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return merge_sketches(
        warehouse.replace(
            CUSTOMER_SKETCHES, build_customer_sketches(warehouse.read(FCT_SALES))
        )
    )


def approx_check_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of sale amounts per store.

    Each estimate is an actual sale amount from that store, with a rank error of at most 0.05 percent.
    """
    return estimate_sale_amount_quantiles(*read_tables(spark, data_dir, FCT_SALES))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequently sold products from raw POS records, before cleaning or merging.

    Records are not deduplicated, so every version and redelivered copy of a sale is counted.
    """
    return find_frequent_products(read_feed(spark, data_dir, SALES_FEED))
