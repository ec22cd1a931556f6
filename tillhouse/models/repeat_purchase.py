"""Repeat purchase propensity model."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    datediff,
    exp,
    explode,
    lit,
    log1p,
    when,
)

from tillhouse.dates import HOLDOUT_START
from tillhouse.storage.scratch import materialize_with_metrics
from tillhouse.storage.tables import read_tables
from tillhouse.warehouse.schema import FCT_SALES

HORIZON_DAYS = 90
NEW_CUSTOMER_DAYS = (
    30  # added to every tenure to avoid overestimating the visit rate of new customers
)


def build_customer_features(sales: DataFrame, cutoffs: list[date]) -> DataFrame:
    """Build point-in-time visit features for each cutoff and each customer who bought before it.

    The ``bought_again`` label flags a purchase in the 90 days starting at the cutoff.
    """
    days_before_cutoff = datediff("cutoff", "sale_date")
    return (
        sales.where("customer_id IS NOT NULL")
        .select("customer_id", "sale_date")
        .distinct()
        .withColumn("cutoff", explode(lit(cutoffs)))
        .groupBy("customer_id", "cutoff")
        .agg(
            F.min(when(days_before_cutoff > 0, days_before_cutoff)).alias(
                "recency_days"
            ),
            F.max(days_before_cutoff).alias("tenure_days"),
            count_if(days_before_cutoff > 0).alias("visits"),
            count_if(days_before_cutoff.between(1, HORIZON_DAYS)).alias(
                "recent_visits"
            ),
            bool_or(days_before_cutoff.between(1 - HORIZON_DAYS, 0)).alias(
                "bought_again"
            ),
        )
        .where("visits > 0")
    )


def fit_logistic_regression(examples: DataFrame) -> Column:
    """Fit a logistic regression to the output of ``build_customer_features``.

    The predicted probability is returned as a column expression, so scoring needs no feature vectors.
    """
    visits_overdue = (
        col("recency_days") * col("visits") / (col("tenure_days") + NEW_CUSTOMER_DAYS)
    )
    features = [
        log1p(value)
        for value in (
            "recency_days",
            "tenure_days",
            "visits",
            "recent_visits",
            visits_overdue,
        )
    ]
    training_data = examples.select(
        array_to_vector(array(*features)), col("bought_again").cast("double")
    )
    model = LogisticRegression(regParam=0.005, tol=1e-4).fit(
        training_data.toDF("features", "label")
    )
    terms = (
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients, strict=True)
    )
    return 1 / (1 + exp(-sum(terms, model.intercept)))


def score_repeat_purchase(sales: DataFrame, cutoff: date) -> DataFrame:
    """Predict repeat purchases in the 90 days from ``cutoff``, training on labels from the preceding 90 days."""
    is_training = col("cutoff") < cutoff
    label = col("bought_again")
    customers, metrics = materialize_with_metrics(
        build_customer_features(sales, [cutoff - timedelta(HORIZON_DAYS), cutoff]),
        examples=count_if(is_training),
        returned=count_if(is_training & label),
    )
    if 0 < metrics["returned"] < metrics["examples"]:
        probability = fit_logistic_regression(customers.where(is_training))
    else:  # fewer than two classes to train on, so use the Laplace-smoothed base rate
        probability = lit((metrics["returned"] + 1) / (metrics["examples"] + 2))
    return customers.where(~is_training).select(
        "customer_id", "recency_days", label, probability.alias("probability")
    )


def repeat_purchase_scores(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Return each customer's 90-day repeat purchase probability, to identify churn risk, with the actual outcome."""
    return score_repeat_purchase(*read_tables(spark, data_dir, FCT_SALES), cutoff)
