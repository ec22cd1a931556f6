"""Customer analytics: loyalty tier sales, cohort retention and RFM scores."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    floor,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillhouse.cleaning.rules import DEFAULT_TIER
from tillhouse.dates import PERIOD_CLOSE_DATE
from tillhouse.functions.columns import alias_columns, or_default
from tillhouse.functions.money import to_money, percent, ratio, total
from tillhouse.functions.times import epoch_month, month_of
from tillhouse.operators.ranking import compute_value_ranks
from tillhouse.storage.scratch import materialize
from tillhouse.storage.tables import read_tables
from tillhouse.warehouse.schema import DIM_CUSTOMERS, FCT_SALES

RFM_SCORE_BINS = 5


def aggregate_by_customer_month(sales: DataFrame) -> DataFrame:
    """Pre-aggregate sales by customer and month, avoiding join skew from anonymous sales and shared house cards."""
    grouped = sales.groupBy("customer_id", month_of("sale_date").alias("month"))
    return grouped.agg(
        count("*").alias("orders"), total("total_amount").alias("revenue")
    )


def aggregate_sales_by_tier(sales: DataFrame, customers: DataFrame) -> DataFrame:
    tiers = customers.select(
        "customer_id", or_default("loyalty_tier", DEFAULT_TIER).alias("known_tier")
    )
    tier = when(isnull("customer_id"), "Anonymous").otherwise(
        or_default("known_tier", "Unknown")
    )
    return (
        aggregate_by_customer_month(sales)
        .join(tiers, "customer_id", "left")
        .groupBy(tier.alias("tier"), "month")
        .agg(
            F.sum("orders").alias("orders"),
            count("customer_id").alias("buyers"),
            total("revenue").alias("revenue"),
        )
        .withColumn("revenue_per_buyer", ratio("revenue", "buyers"))
        .withColumn(
            "revenue_share_pct",
            percent("revenue", F.sum("revenue").over(Window.partitionBy("month"))),
        )
    )


def compute_cohorts(sales: DataFrame) -> DataFrame:
    """Compute active customers, revenue and retention by first-purchase month and months since first purchase."""
    cohort_size = F.max("active_customers").over(
        Window.partitionBy("cohort_month")
    )  # all members are active in month 0
    return (
        aggregate_by_customer_month(sales.where("customer_id IS NOT NULL"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            (epoch_month("month") - epoch_month("cohort_month")).alias("months_since"),
        )
        .agg(count("*").alias("active_customers"), total("revenue").alias("revenue"))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            "revenue",
        )
        .withColumn("retention_pct", percent("active_customers", "cohort_size"))
    )


def compute_rfm_metrics(sales: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's days since last purchase, distinct purchase days and total spend up to ``as_of``."""
    return (
        sales.where(isnotnull("customer_id") & (col("sale_date") <= as_of))
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), F.max("sale_date")).alias("recency_days"),
            count_distinct("sale_date").alias("frequency"),
            total("total_amount").alias("monetary"),
        )
    )


def compute_rfm_scores(sales: DataFrame, as_of: date) -> DataFrame:
    """Score each ``compute_rfm_metrics`` metric from 1 to 5 by the fraction of customers who rank strictly lower.

    Exact ranks determine the minimum value for each score. These thresholds (at most 15) are collected to the driver
    and applied as literals, so scoring customers needs no join or shuffle.
    """
    rfm_metrics = materialize(compute_rfm_metrics(sales, as_of))
    metric_exprs = {
        "r_score": to_money(-col("recency_days")),
        "f_score": to_money("frequency"),
        "m_score": col("monetary"),
    }
    num_ranked_lower = col("group_rows") - (col("rank") - 1) - col("ties")
    thresholds = (
        compute_value_ranks(
            rfm_metrics.select(*alias_columns(metric_exprs)).unpivot(
                [], list(metric_exprs), "name", "merit"
            ),
            "merit",
            ["name"],
        )
        .groupBy(
            "name",
            (floor(num_ranked_lower * RFM_SCORE_BINS / col("group_rows")) + 1).alias(
                "score"
            ),
        )
        .agg(F.min("merit").alias("least_merit"))
        .collect()
    )

    def build_score_expr(name: str) -> Column:
        score_expr = lit(1)
        for threshold in sorted(row for row in thresholds if row["name"] == name):
            score_expr = when(
                metric_exprs[name] >= threshold.least_merit, threshold.score
            ).otherwise(score_expr)
        return score_expr

    return rfm_metrics.withColumns(
        {name: build_score_expr(name) for name in metric_exprs}
    )


def loyalty_tier_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue, buyers and spend per buyer by loyalty tier, including anonymous and unknown customers.

    All sales are attributed to the customer's current tier because the dimension keeps no history (SCD Type 1).
    """
    return aggregate_sales_by_tier(
        *read_tables(spark, data_dir, FCT_SALES, DIM_CUSTOMERS)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention and revenue over time for each monthly cohort of first-time buyers."""
    return compute_cohorts(*read_tables(spark, data_dir, FCT_SALES))


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = PERIOD_CLOSE_DATE
) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value. Ties receive the same score.

    Scores are quintiles, with 5 being the best. Sales after ``as_of`` and anonymous sales are excluded.
    """
    return compute_rfm_scores(*read_tables(spark, data_dir, FCT_SALES), as_of)
