"""Product price history (SCD Type 2), point-in-time sales costing and restatement of fallback costs.

The product dimension is overwritten in place, so a regular load can only use the cost known at load time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, isnull, lit, struct

from tillhouse.cleaning.rules import PRODUCTS, SALES
from tillhouse.cleaning.steps import clean_latest, clean_each
from tillhouse.concurrency import concurrent_jobs
from tillhouse.functions.money import to_money
from tillhouse.operators.asof import join_as_of_day
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.ordered import OrderedRows
from tillhouse.sources.feeds import read_feed
from tillhouse.storage.scratch import materialize, materialize_with_metrics
from tillhouse.storage.tables import StoredTable, Table, Warehouse
from tillhouse.warehouse.costing import fallback_unit_cost, with_cost_and_profit
from tillhouse.warehouse.loads import merge_product_feed
from tillhouse.warehouse.schema import DIM_PRODUCTS, FCT_SALES

PRICE_HISTORY = Table("product_price_history")
PRICE_COLUMNS = ("cost_price", "retail_price")


def price_changes(product_records: DataFrame, products: DataFrame) -> OrderedRows:
    """Return each product's first version and every cost or retail price change, effective from ``valid_from``.

    Versions come from the stored dimension row and every valid feed record. On timestamp ties, the feed takes
    precedence over the dimension, and the record with the highest ``seq`` is kept.
    """
    columns = ("product_id", col("updated_at").alias("valid_from"), *PRICE_COLUMNS)
    feed_versions = clean_each(product_records, PRODUCTS, ["seq"]).select(
        *columns, "seq"
    )
    stored_versions = products.select(
        *columns, lit(None)
    )  # A null seq sorts before any feed record
    versions = latest_per_key(
        feed_versions.union(stored_versions), ["product_id", "valid_from"], ["seq"]
    ).drop("seq")
    prices = struct(*PRICE_COLUMNS)
    return (
        OrderedRows.of(versions, ["valid_from"], ["product_id"])
        .with_previous("prices_before", prices)
        .where(~prices.eqNullSafe(col("prices_before")))
    )


def build_price_history(product_records: DataFrame, products: DataFrame) -> DataFrame:
    periods = (
        price_changes(product_records, products)
        .with_next("valid_to", "valid_from")
        .rows
    )
    return periods.select(
        "product_id",
        "valid_from",
        "valid_to",
        *PRICE_COLUMNS,
        isnull("valid_to").alias("is_current"),
    )


def join_sales_to_historical_prices(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Join cleaned sales to product prices as of the end of the sale date. Unmatched sales get null prices."""
    spark = warehouse.spark
    with concurrent_jobs(spark) as submit:
        changes_future = submit(
            price_changes,
            read_feed(spark, data_dir, PRODUCTS.feed),
            warehouse.read(DIM_PRODUCTS),
        )
        cleaned_sales = clean_latest(read_feed(spark, data_dir, SALES.feed), SALES)
        sales = materialize(
            cleaned_sales.drop(
                "customer_id", "discount", "payment_method", "updated_at"
            )
        )
    prices = changes_future.result().rows.select(
        "product_id", "valid_from", *PRICE_COLUMNS
    )
    return join_as_of_day(sales, prices, "product_id", "sale_date", "valid_from")


def restate_costs(sales_snapshot: StoredTable, products: DataFrame) -> DataFrame:
    """Replace fallback costs in the sales fact table with actual product costs and return the corrections."""
    old_cost = col("cost_amount")
    new_cost = to_money(col("quantity") * col("cost_price"))
    corrections, metrics = materialize_with_metrics(
        sales_snapshot.read_located()
        .where(old_cost == to_money(col("quantity") * fallback_unit_cost()))
        .join(products.select("product_id", "cost_price"), "product_id")
        .where(new_cost != old_cost)
        .select(
            "sale_id",
            "product_id",
            old_cost.alias("old_cost"),
            new_cost.alias("new_cost"),
            col("profit_amount").alias("old_profit"),
            to_money(col("total_amount") - new_cost).alias("new_profit"),
            "file",
        ),
        files=collect_set("file"),
    )
    if metrics["files"]:
        joined = sales_snapshot.read(metrics["files"]).join(
            corrections.drop("product_id"), "sale_id", "left"
        )
        restated_columns = {
            "cost_amount": coalesce("new_cost", "cost_amount"),
            "profit_amount": coalesce("new_profit", "profit_amount"),
        }
        sales_snapshot.draft(
            joined.withColumns(restated_columns), replacing=metrics["files"]
        ).publish()
    return corrections.drop("file")


def product_price_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the price history table, with one row per product and period of unchanged cost and retail prices.

    ``valid_to`` is exclusive, and null for the current period. A product's periods have no gaps or overlaps, and
    reverting to an earlier price starts a new period.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    periods = build_price_history(
        read_feed(spark, data_dir, PRODUCTS.feed), warehouse.read(DIM_PRODUCTS)
    )
    return warehouse.replace(PRICE_HISTORY, periods)


def cost_sales_as_of(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cost each cleaned sale at the product cost effective on its sale date, instead of the cost at load time.

    A price change applies to the whole day on which it was made. Without an earlier price, the fallback cost applies
    and ``cost_valid_from`` is null.
    """
    costed = with_cost_and_profit(
        join_sales_to_historical_prices(
            Warehouse(spark, data_dir, warehouse_dir), data_dir
        )
    )
    cost_valid_from = col("valid_from").alias("cost_valid_from")
    return costed.select(
        "sale_id",
        "sale_date",
        "product_id",
        cost_valid_from,
        "cost_amount",
        "profit_amount",
    )


def restate_fallback_costs(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the product feed, then restate sales that used the fallback cost because their product arrived late.

    These sales are identified by a cost exactly equal to the fallback. Returns one row per updated sale.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return restate_costs(
        warehouse.table(FCT_SALES), merge_product_feed(warehouse, data_dir).read()
    )
