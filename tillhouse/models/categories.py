"""Predict categories from product names and brands with a decision list (Yarowsky, 1994).

Each word and brand yields one rule that predicts its most common category, and the most reliable matching rule
classifies the product. Rules are stored as a table, so they scale to any number of words and categories, and each
prediction is easy to explain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    concat,
    count,
    explode,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    struct,
    when,
)

from tillhouse.cleaning.rules import DEFAULT_CATEGORY
from tillhouse.functions.columns import or_default
from tillhouse.operators.latest import latest_per_key
from tillhouse.storage.scratch import materialize
from tillhouse.storage.tables import read_tables
from tillhouse.warehouse.schema import DIM_PRODUCTS

HOLDOUT_MODULUS = (
    5  # one in this many categorised products is held out, by key, to measure accuracy
)
SMOOTHING = 3  # pseudo-count of counter-examples per rule, which lowers the reliability of rare words
FALLBACK_FEATURE = ""  # matches every product and provides the fallback rule
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def _explode_features(*extra_features: str) -> Column:
    """Explode a product into one row per distinct feature: name tokens, brand and any ``extra_features``."""
    tokens = regexp_extract_all(lower("product_name"), lit(WORD_PATTERN), 0)
    brand = concat(lit("brand:"), lower(or_default("brand", "")))
    return explode(array_union(tokens, array(brand, *map(lit, extra_features)))).alias(
        "clue"
    )


def fit_category_rules(training_data: DataFrame) -> DataFrame:
    """Fit one rule per feature (``clue``), with its ``predicted_category`` and ``reliability``."""
    counts = (
        training_data.select(
            col("category").alias("predicted_category"),
            _explode_features(FALLBACK_FEATURE),
        )
        .groupBy("clue", "predicted_category")
        .agg(count("*").alias("agreeing"))
    )
    rules = latest_per_key(counts, ["clue"], ["agreeing"], seen=F.sum("agreeing"))
    reliability = col("agreeing") / (col("seen") + SMOOTHING)
    return rules.select("clue", "predicted_category", reliability.alias("reliability"))


def apply_category_rules(
    products: DataFrame, rules: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Predict each product's category from its most reliable matching rule.

    The fallback rule is compared after the join, because its join key would match every product and cause skew.
    """
    best_rule = F.max(struct("reliability", "predicted_category"))
    fallback_rule = rules.where(col("clue") == FALLBACK_FEATURE).agg(best_rule).scalar()
    return (
        products.select("product_id", *passthrough_cols, _explode_features())
        .join(rules, "clue", "left")
        .groupBy("product_id", *passthrough_cols)
        .agg(best_rule.alias("rule"))
        .withColumn("rule", greatest("rule", fallback_rule))
        .select("product_id", *passthrough_cols, "rule.predicted_category")
    )


def predict_categories(products: DataFrame) -> DataFrame:
    """Predict categories for uncategorised products (role ``predict``) and holdout products (role ``test``)."""
    is_holdout = col("product_key") % HOLDOUT_MODULUS == 0
    role = (
        when(col("category") == DEFAULT_CATEGORY, "predict")
        .when(is_holdout, "test")
        .otherwise("train")
    )
    products = products.withColumn("role", role)
    rules = materialize(fit_category_rules(products.where("role = 'train'")))
    return apply_category_rules(
        products.where("role <> 'train'"), rules, "role", "category"
    )


def predict_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for products loaded without one. Holdout products are included to measure accuracy."""
    return predict_categories(*read_tables(spark, data_dir, DIM_PRODUCTS))
