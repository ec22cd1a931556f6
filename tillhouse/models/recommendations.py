"""Recommend products that a customer has not bought yet.

Customers with the same most-purchased product form a cohort. A product's score for a cohort is its buyer count in
the cohort plus a global popularity prior, which dominates in small cohorts. The cost is linear in the number of
purchases: there are no product-product or customer-customer joins, and no cross join with the catalogue.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    stack,
    struct,
    when,
)

from tillhouse.dates import HOLDOUT_START
from tillhouse.frames import spread
from tillhouse.functions.columns import is_true, or_default
from tillhouse.operators.ordered import OrderedRows
from tillhouse.storage.scratch import materialize, materialize_with_metrics
from tillhouse.storage.tables import Table, Warehouse
from tillhouse.warehouse.schema import FCT_SALES

log = logging.getLogger(__name__)

RECOMMENDATIONS = Table("product_recommendations")
RECOMMENDATIONS_PER_CUSTOMER = 10
GLOBAL_POPULARITY_WEIGHT = (
    300  # the global popularity prior counts as this many purchases in every cohort
)
RANK_BUCKET_SIZE = 1000  # ranks per bucket of a ranked list
GLOBAL_SALT_BUCKETS = 128
METHODS = ["taste", "baseline"]
RANKED_LIST_KEY = [
    "is_chain_list",
    "favourite",
]  # identifies a ranked product list, either per cohort or global


def recommend(
    sales: DataFrame, cutoff: date, top_k: int = RECOMMENDATIONS_PER_CUSTOMER
) -> DataFrame:
    """Return each customer's top unpurchased products from sales before ``cutoff``; ``hit`` flags a later purchase.

    ``method`` is ``taste`` for the cohort model, or ``baseline`` for global popularity.
    """
    is_past = col("sale_date") < cutoff
    was_bought = or_default("times", 0) > 0
    purchases, metrics = materialize_with_metrics(
        sales.where("customer_id IS NOT NULL")
        .groupBy("customer_id", "product_id")
        .agg(count_if(is_past).alias("times"), bool_or(~is_past).alias("bought_later")),
        past=count_if(was_bought),
    )
    past_purchases = purchases.where(was_bought)
    prior = count("*") * GLOBAL_POPULARITY_WEIGHT / max(metrics["past"], 1)
    popularity = materialize(
        past_purchases.groupBy("product_id").agg(prior.alias("prior"))
    )
    top_product = F.max(struct("times", "prior", "product_id"))["product_id"]
    customers = materialize(
        past_purchases.join(popularity, "product_id")
        .groupBy("customer_id")
        .agg(top_product.alias("favourite"), count("*").alias("owned"))
    )
    rank_window = Window.partitionBy("customer_id", "method").orderBy(
        desc("score"), "product_id"
    )
    return (
        _select_top_candidates(
            customers, _build_ranked_lists(past_purchases, customers, popularity), top_k
        )
        .join(purchases.hint("merge"), ["customer_id", "product_id"], "left")
        .where(~was_bought)
        .unpivot(
            ["customer_id", "product_id", "bought_later"], METHODS, "method", "score"
        )
        .where("score IS NOT NULL")
        .withColumns(
            {"rank": row_number().over(rank_window), "hit": is_true("bought_later")}
        )
        .where(col("rank") <= top_k)
        .select("method", "customer_id", "rank", "product_id", "hit")
    )


def _build_ranked_lists(
    past_purchases: DataFrame, customers: DataFrame, popularity: DataFrame
) -> DataFrame:
    cohort_scores = (
        past_purchases.join(customers, "customer_id")
        .groupBy("favourite", "product_id")
        .agg(count("*").alias("buyers"))
        .join(popularity, "product_id")
        .select(lit(False), "favourite", "product_id", col("buyers") + col("prior"))
    )
    global_scores = popularity.select(lit(True), lit(""), "product_id", "prior")
    scores = cohort_scores.union(global_scores).toDF(
        *RANKED_LIST_KEY, "product_id", "score"
    )
    return (
        OrderedRows.of(scores, [desc("score"), "product_id"], RANKED_LIST_KEY)
        .with_row_number("place")
        .rows
    )


def _select_top_candidates(
    customers: DataFrame, ranked_lists: DataFrame, top_k: int
) -> DataFrame:
    """Select candidates for an exact top k: a customer who bought n products needs only each list's first n + k ranks.

    Ranks are distributed across tasks in buckets, since a shared store card may have bought most of the catalogue.
    Every customer needs the first bucket of the global list, so that bucket is replicated and salted to avoid skew.
    """
    max_rank = col("owned") + top_k
    bucket_ranks = sequence(
        "first_place", least(col("first_place") + (RANK_BUCKET_SIZE - 1), max_rank)
    )
    list_keys = stack(lit(2), lit(False), "favourite", lit(True), lit("")).alias(
        *RANKED_LIST_KEY
    )
    buckets = customers.withColumn(
        "first_place", explode(sequence(lit(1), max_rank, lit(RANK_BUCKET_SIZE)))
    )
    num_salts = when(
        col("is_chain_list") & (col("place") <= RANK_BUCKET_SIZE), GLOBAL_SALT_BUCKETS
    ).otherwise(1)
    # Force a sort-merge join: Spark would underestimate the exploded customers and broadcast them.
    salted_lists = ranked_lists.withColumn(
        "lane", explode(sequence(lit(0), num_salts - 1))
    ).hint("merge")
    return (
        spread(buckets, "customer_id", "first_place")
        .withColumn("place", explode(bucket_ranks))
        .select("customer_id", "place", list_keys)
        .withColumn("lane", pmod(F.hash("customer_id"), num_salts))
        .join(salted_lists, [*RANKED_LIST_KEY, "place", "lane"])
        .groupBy("customer_id", "product_id")
        .agg(
            F.max("score").alias("taste"),
            F.max(when(col("is_chain_list"), col("score"))).alias("baseline"),
        )
    )


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = HOLDOUT_START,
) -> DataFrame:
    """Publish ten recommendations per customer. Model and baseline hits are logged and saved in the table metadata.

    Training uses only sales before ``cutoff``, so ``hit`` backtests the recommendations.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    metrics = {
        f"{method}_hits": count_if(col("hit") & (col("method") == method))
        for method in METHODS
    }
    draft = warehouse.table(RECOMMENDATIONS).draft(
        recommend(warehouse.read(FCT_SALES), cutoff), **metrics
    )
    hits = {name: draft.measures[name] for name in metrics}
    log.info("Recommendations from the sales before %s: %s", cutoff, hits)
    return draft.publish(**hits).read().where("method = 'taste'").drop("method")
