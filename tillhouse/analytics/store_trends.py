"""Store revenue trends. Sales are pre-aggregated per store and day or month, which bounds window partition sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    lit,
    month,
    row_number,
    sequence,
    weekday,
    when,
    year,
)

from tillhouse.functions.columns import or_default
from tillhouse.functions.money import growth_percent, to_money, total
from tillhouse.functions.times import month_of
from tillhouse.storage.tables import read_tables
from tillhouse.warehouse.labels import with_store_attributes
from tillhouse.warehouse.schema import DIM_STORES, FCT_SALES

OUTLIER_MAD_THRESHOLD = 5  # median absolute deviations from the median


def aggregate_daily_store_revenue(sales: DataFrame) -> DataFrame:
    return sales.groupBy("store_id", "sale_date").agg(
        total("total_amount").alias("revenue")
    )


def compute_rolling_revenue(sales: DataFrame) -> DataFrame:
    """Compute daily and rolling revenue per store from its first to its last sale, zero-filling days without sales."""
    store_window = Window.partitionBy("store_id")
    day_offset = col("days_on")
    gap_days = or_default(
        datediff(lead("sale_date").over(store_window.orderBy("sale_date")), "sale_date")
        - 1,
        0,
    )

    def rolling_revenue(days: int) -> Column:
        return to_money(
            F.sum("revenue").over(
                store_window.orderBy("day").rowsBetween(1 - days, Window.currentRow)
            )
        )

    return (
        aggregate_daily_store_revenue(sales)
        .withColumn("quiet_days", gap_days)
        .withColumn("days_on", explode(sequence(lit(0), "quiet_days")))
        .select(
            "store_id",
            date_add("sale_date", day_offset).alias("day"),
            when(day_offset == 0, col("revenue")).otherwise(0).alias("revenue"),
        )
        .withColumns(
            {"revenue_7d": rolling_revenue(7), "revenue_28d": rolling_revenue(28)}
        )
        .withColumn(
            "week_before", lag("revenue_7d", 7).over(store_window.orderBy("day"))
        )
        .withColumn("wow_growth_pct", growth_percent("revenue_7d", "week_before"))
        .drop("week_before")
    )


def compute_like_for_like_growth(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute year-over-year growth per region and month, for stores with sales in that month of both years."""
    prior_year_window = (
        Window.partitionBy("store_id", month("month"))
        .orderBy(year("month"))
        .rangeBetween(-1, -1)
    )
    comparable_revenue = (
        sales.groupBy("store_id", month_of("sale_date").alias("month"))
        .agg(total("total_amount").alias("revenue"))
        .withColumn("prior_revenue", F.max("revenue").over(prior_year_window))
        .where("prior_revenue IS NOT NULL")
    )
    return (
        with_store_attributes(comparable_revenue, stores, "region")
        .groupBy("region", "month")
        .agg(
            count("*").alias("stores"),
            total("revenue").alias("revenue"),
            total("prior_revenue").alias("prior_revenue"),
        )
        .withColumn("growth_pct", growth_percent("revenue", "prior_revenue"))
    )


def detect_revenue_outliers(sales: DataFrame) -> DataFrame:
    """Find daily revenue outliers relative to the median per store and weekday. Groups with zero MAD are skipped."""
    revenue = col("revenue")
    median = col("median_revenue")
    mad = col("mad")
    daily_revenue = aggregate_daily_store_revenue(sales).withColumn(
        "weekday", weekday("sale_date")
    )
    deviations = _with_median(daily_revenue, "revenue", "median_revenue").withColumn(
        "distance", F.abs(revenue - median)
    )
    return (
        _with_median(deviations, "distance", "mad")
        .where((mad > 0) & (col("distance") > mad * OUTLIER_MAD_THRESHOLD))
        .select("store_id", "sale_date", revenue, median, mad)
        .withColumn("direction", when(revenue > median, "high").otherwise("low"))
    )


def _with_median(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add the median per store and weekday as an exact decimal; Spark's built-in ``median`` uses doubles."""
    window = Window.partitionBy("store_id", "weekday")
    is_middle = (
        row_number().over(window.orderBy(input_col)) * 2 - count("*").over(window)
    ).between(0, 2)
    median = avg(when(col("is_middle"), col(input_col))).over(window)
    return df.withColumn("is_middle", is_middle).select(
        *df.columns, median.cast("decimal(24,4)").alias(output_col)
    )


def store_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily revenue series per store, with rolling 7- and 28-day totals and week-over-week growth.

    Growth compares the 7-day total with the previous week's, and is null unless the previous total is positive.
    """
    return compute_rolling_revenue(*read_tables(spark, data_dir, FCT_SALES))


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report year-over-year growth per region, excluding the effect of store openings and closures.

    Returns one row per region and month. Partial months are included without adjustment.
    """
    return compute_like_for_like_growth(
        *read_tables(spark, data_dir, FCT_SALES, DIM_STORES)
    )


def unusual_store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List days when a store's revenue is an outlier for the weekday, which may indicate bad loads or real events.

    A day is an outlier if it is more than five median absolute deviations (``mad``) from the median. Days without
    sales are not evaluated; see ``missing_store_days`` for those.
    """
    return detect_revenue_outliers(*read_tables(spark, data_dir, FCT_SALES))
