"""Market basket analysis: products that customers buy on the same visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tillhouse.operators.pairs import count_frequent_pairs
from tillhouse.storage.tables import read_tables
from tillhouse.warehouse.schema import FCT_SALES

BASKET_KEY = ("customer_id", "store_id", "sale_date")


def compute_product_affinities(sales: DataFrame, min_baskets: int) -> DataFrame:
    """Return product pairs that occur in at least ``min_baskets`` baskets.

    A basket is an identified customer's purchases in one store on one day. ``lift`` is the ratio of a pair's observed
    co-occurrence to that expected if the two products were independent.
    """
    basket_items = (
        sales.where("customer_id IS NOT NULL")
        .select(struct(*BASKET_KEY), "product_id")
        .toDF("basket", "item")
    )
    counts = count_frequent_pairs(basket_items, min_baskets)
    count_both, count_a, count_b = (
        col(name).cast("double") for name in ("baskets_both", "baskets_a", "baskets_b")
    )
    return (
        counts.pairs.toDF("product_a", "product_b", "baskets_both")
        .join(counts.items.toDF("product_a", "baskets_a"), "product_a")
        .join(counts.items.toDF("product_b", "baskets_b"), "product_b")
        .select("product_a", "product_b", "baskets_both", "baskets_a", "baskets_b")
        .withColumn("lift", count_both * counts.baskets / (count_a * count_b))
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Report support and lift for product pairs bought on the same visit, to inform placement and bundling."""
    return compute_product_affinities(
        *read_tables(spark, data_dir, FCT_SALES), min_baskets
    )
