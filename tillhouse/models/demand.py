"""Demand forecasting and discount elasticity."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    lit,
    map_from_entries,
    median,
    struct,
    try_divide,
    try_element_at,
    weekday,
    when,
)

from tillhouse.dates import FORECAST_START
from tillhouse.functions.columns import or_default, sum_where
from tillhouse.storage.tables import Table, Warehouse, read_tables
from tillhouse.warehouse.labels import with_product_attributes
from tillhouse.warehouse.schema import DIM_PRODUCTS, FCT_SALES

log = logging.getLogger(__name__)

DEMAND_FORECAST = Table("demand_forecast")
HORIZON_DAYS = 28
LEVEL_WINDOW_WEEKS = (
    4  # lookback window that sets the level of the forecast and the baseline
)
WEEKDAY_PRIOR_SALES = 5  # pseudo-count per weekday, so sparse categories get nearly flat weekly seasonality


def forecast_demand(sales: DataFrame, products: DataFrame, start: date) -> DataFrame:
    """Forecast daily units per category for four weeks from ``start`` using earlier sales, alongside the actuals.

    The forecast is the recent weekly sales count, distributed by the category's weekday seasonality, times the median
    units per sale, which is robust to bulk orders. The baseline is the daily mean over the lookback window.
    """
    sale_date = col("sale_date")
    is_past = sale_date < start
    is_recent = is_past & (sale_date >= start - timedelta(weeks=LEVEL_WINDOW_WEEKS))
    weekday_sales = (
        sum_where(is_past & (weekday(sale_date) == day), "sales") + WEEKDAY_PRIOR_SALES
        for day in range(7)
    )
    daily_product_sales = (
        sales.where(sale_date < start + timedelta(HORIZON_DAYS))
        .groupBy("product_id", "sale_date")
        .agg(count("*").alias("sales"), F.sum("quantity").alias("units"))
    )
    category_stats = (
        with_product_attributes(daily_product_sales, products, "category")
        .groupBy("category", "sale_date")
        .agg(F.sum("sales").alias("sales"), F.sum("units").alias("units"))
        .groupBy("category")
        .agg(
            sum_where(is_past, "sales").alias("past_sales"),
            array(*weekday_sales).alias("by_weekday"),
            (sum_where(is_recent, "sales") / LEVEL_WINDOW_WEEKS).alias("weekly_sales"),
            median(when(is_past, col("units") / col("sales"))).alias("units_per_sale"),
            (sum_where(is_recent, "units") / (7 * LEVEL_WINDOW_WEEKS)).alias(
                "baseline_units"
            ),
            map_from_entries(
                collect_list(when(~is_past, struct("sale_date", "units")))
            ).alias("actual"),
        )
    )
    weekday_share = get("by_weekday", weekday("day")) / (
        col("past_sales") + 7 * WEEKDAY_PRIOR_SALES
    )
    forecast = col("weekly_sales") * weekday_share * col("units_per_sale")
    return (
        category_stats.where("past_sales > 0")
        .withColumn(
            "day",
            explode(lit([start + timedelta(offset) for offset in range(HORIZON_DAYS)])),
        )
        .select(
            "category",
            "day",
            or_default(try_element_at("actual", "day"), 0).alias("actual_units"),
            "baseline_units",
            greatest(forecast, lit(0)).alias("forecast_units"),
        )
    )


def fit_elasticity(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Fit a least-squares regression of ``log(quantity)`` on ``log(1 - discount)`` for each category."""
    discount = or_default("discount", 0)
    # Products have few distinct discounts, so pre-aggregate the sales to the sums the regression needs.
    sufficient_stats = (
        sales.where((col("quantity") > 0) & (discount >= 0) & (discount < 1))
        .groupBy("product_id", F.log(1 - discount.cast("double")).alias("x"))
        .agg(count("*").alias("n"), F.sum(F.log("quantity")).alias("y"))
    )
    n, x, y = map(col, "nxy")
    mean_x = F.sum(n * x) / F.sum(n)
    mean_y = F.sum(y) / F.sum(n)
    ss_xy = F.sum(x * y) - mean_x * F.sum(y)
    ss_xx = F.sum(n * x * x) - mean_x * F.sum(n * x)
    slope = when(F.min(x) < F.max(x), try_divide(ss_xy, ss_xx))
    return (
        with_product_attributes(sufficient_stats, products, "category")
        .groupBy("category")
        .agg(
            F.sum(n).alias("sales"),
            slope.alias("elasticity"),
            (mean_y - slope * mean_x).alias("intercept"),
        )
    )


def forecast_category_demand(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    start: date = FORECAST_START,
) -> DataFrame:
    """Publish a four-week forecast per category.

    The total absolute errors of the forecast and the baseline are logged and saved in the table metadata.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    forecast = forecast_demand(
        warehouse.read(FCT_SALES), warehouse.read(DIM_PRODUCTS), start
    )
    metrics = {
        f"{method}_error": or_default(
            F.sum(F.abs(col(f"{method}_units") - col("actual_units"))), 0
        )
        for method in ("forecast", "baseline")
    }
    draft = warehouse.table(DEMAND_FORECAST).draft(forecast, **metrics)
    errors = {name: draft.measures[name] for name in metrics}
    log.info("Demand forecast from %s: %s", start, errors)
    return draft.publish(**errors).read()


def discount_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price elasticity per category from discounts; -2 means 2 percent more units per percent off."""
    return fit_elasticity(*read_tables(spark, data_dir, FCT_SALES, DIM_PRODUCTS))
