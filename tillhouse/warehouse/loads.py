"""Load each cleaned source into its warehouse table.

The ``draft_`` functions write a table's next version and leave publishing to the caller. Each ``load_`` job runs a
standalone load of the full feed, ignoring checkpoints, and returns the resulting table.
By default, an incoming row overwrites the stored row even if it is older. Rows are never deleted.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit

from tillhouse.cleaning.rules import CUSTOMERS, INVENTORY, PRODUCTS, SALES
from tillhouse.cleaning.staging import Staged, stage_feed
from tillhouse.cleaning.steps import clean_latest
from tillhouse.concurrency import concurrent_jobs
from tillhouse.dates import FEED_RUN_DATE
from tillhouse.frames import union_all
from tillhouse.operators.key_sets import KeySet
from tillhouse.sources.feeds import read_feed
from tillhouse.storage.tables import StoredTable, Warehouse
from tillhouse.warehouse.costing import with_current_costs, with_margins
from tillhouse.warehouse.labels import placeholder_store_name
from tillhouse.warehouse.merge import (
    UpdateCondition,
    MergeResult,
    draft_insert,
    draft_upsert,
)
from tillhouse.warehouse.schema import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    DIM_STORES,
    FCT_SALES,
    FCT_SNAPSHOTS,
)

# Placeholder location for a new store until its address is entered
DEFAULT_STORE_CITY = "Central City"
DEFAULT_STORE_REGION = "Central Region"

MOST_BROADCAST_COSTS = 1_000_000  # max (id, price) rows to broadcast; a larger catalogue uses a shuffle join


def draft_products(
    warehouse: Warehouse,
    products: DataFrame,
    size: int,
    guard: UpdateCondition | None = None,
) -> MergeResult:
    return draft_upsert(
        warehouse.table(DIM_PRODUCTS), with_margins(products), size, guard=guard
    )


def draft_customers(
    warehouse: Warehouse,
    customers: DataFrame,
    size: int,
    guard: UpdateCondition | None = None,
) -> MergeResult:
    incoming = customers.withColumnRenamed("id", "customer_id")
    return draft_upsert(
        warehouse.table(DIM_CUSTOMERS),
        incoming,
        size,
        insert_only=["created_at"],
        guard=guard,
    )


def draft_sales(
    warehouse: Warehouse,
    sales: DataFrame,
    size: int,
    products: DataFrame | None = None,
    guard: UpdateCondition | None = None,
    volatile: KeySet | None = None,
) -> MergeResult:
    """Add costs from ``products`` (default: the published product dimension) to the sales and upsert them."""
    costs = (warehouse.read(DIM_PRODUCTS) if products is None else products).select(
        "product_id", "cost_price"
    )
    if costs.count() <= min(size, MOST_BROADCAST_COSTS):
        costs = broadcast(costs)
    sales_with_costs = with_current_costs(sales, costs)
    return draft_upsert(
        warehouse.table(FCT_SALES),
        sales_with_costs,
        size,
        guard=guard,
        volatile=volatile,
    )


def only_if_newer(stored: Column, incoming: Column) -> Column:
    return incoming["updated_at"] > stored["updated_at"]


def draft_snapshots(
    warehouse: Warehouse, counts: DataFrame, size: int, run_date: date
) -> MergeResult:
    snapshots = counts.withColumn("snapshot_date", lit(run_date))
    return draft_insert(warehouse.table(FCT_SNAPSHOTS), snapshots, size, INVENTORY.key)


def new_stores(stores: DataFrame, *cleaned_dfs: DataFrame) -> DataFrame:
    """Return the stores present in the cleaned data but missing from the dimension, with placeholder labels."""
    store_ids = union_all(df.select("store_id") for df in cleaned_dfs).distinct()
    return store_ids.join(stores, "store_id", "left_anti").withColumns(
        {
            "store_name": placeholder_store_name(),
            "city": lit(DEFAULT_STORE_CITY),
            "region": lit(DEFAULT_STORE_REGION),
        }
    )


def draft_stores(dimension: StoredTable, *cleaned_dfs: DataFrame) -> MergeResult:
    return draft_insert(
        dimension,
        new_stores(dimension.read(), *cleaned_dfs),
        size=0,
        unique_by=DIM_STORES.key,
    )


def merge_product_feed(warehouse: Warehouse, data_dir: str) -> MergeResult:
    staged = stage_feed(warehouse, data_dir, PRODUCTS)
    return draft_products(warehouse, staged.read(), staged.size).publish()


def merge_customer_feed(warehouse: Warehouse, data_dir: str) -> MergeResult:
    staged = stage_feed(warehouse, data_dir, CUSTOMERS)
    return draft_customers(warehouse, staged.read(), staged.size).publish()


def merge_sales_feed(
    warehouse: Warehouse, data_dir: str, guard: UpdateCondition | None = None
) -> MergeResult:
    with concurrent_jobs(warehouse.spark) as submit:
        products_future = submit(merge_product_feed, warehouse, data_dir)
        staged = stage_feed(warehouse, data_dir, SALES)
    return draft_sales(
        warehouse, staged.read(), staged.size, products_future.result().read(), guard
    ).publish()


def merge_retail_feeds(
    warehouse: Warehouse, data_dir: str, snapshot_date: date | None = None
) -> None:
    """Merge the full feeds into products, sales and stores. Given ``snapshot_date``, also append inventory snapshots."""

    def load_stores_and_snapshots(counts: Staged, sales: Staged) -> None:
        draft_stores(warehouse.table(DIM_STORES), sales.read(), counts.read()).publish()
        if snapshot_date:
            draft_snapshots(
                warehouse, counts.read(), counts.size, snapshot_date
            ).publish()

    with concurrent_jobs(warehouse.spark) as submit:
        products_future = submit(merge_product_feed, warehouse, data_dir)
        counts_future = submit(stage_feed, warehouse, data_dir, INVENTORY)
        sales = stage_feed(warehouse, data_dir, SALES)
        stock_future = submit(load_stores_and_snapshots, counts_future, sales)
        draft_sales(
            warehouse, sales.read(), sales.size, products_future.result().read()
        ).publish()
        stock_future.result()


def load_products_dim(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the cleaned catalogue into the product dimension, with margins derived from the prices.

    Existing products are overwritten but keep their surrogate keys. Those whose latest record is invalid are unchanged.
    """
    return merge_product_feed(
        Warehouse(spark, data_dir, warehouse_dir), data_dir
    ).read()


def load_customers_dim(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the cleaned CRM rows into the customer dimension, preserving ``created_at`` for existing customers."""
    return merge_customer_feed(
        Warehouse(spark, data_dir, warehouse_dir), data_dir
    ).read()


def load_sales_fact(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the catalogue, then apply its costs to the cleaned sales and upsert them into the sales fact table.

    A corrected sale is overwritten, moves to the partition for its new date, and keeps its surrogate key. All other
    sales keep the costs they were loaded with.
    """
    return merge_sales_feed(Warehouse(spark, data_dir, warehouse_dir), data_dir).read()


def guarded_sales_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Like ``load_sales_fact``, but only a strictly newer record replaces a sale. ``action`` is each row's outcome."""
    return merge_sales_feed(
        Warehouse(spark, data_dir, warehouse_dir), data_dir, only_if_newer
    ).read_with_actions()


def load_inventory_snapshots(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = FEED_RUN_DATE,
) -> DataFrame:
    """Append the cleaned stock counts to the snapshot history for the run date. ``is_new`` flags the appended rows.

    The load is append-only: a store-product pair is added even if it is unchanged or already has a snapshot that day.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    staged = stage_feed(warehouse, data_dir, INVENTORY)
    return (
        draft_snapshots(warehouse, staged.read(), staged.size, run_date)
        .publish()
        .read_with_is_new()
    )


def load_stores_dim(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert new stores from cleaned sales or stock counts, flagged by ``is_new``. Existing stores are unchanged."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    cleaned_dfs = (
        clean_latest(read_feed(spark, data_dir, rules.feed), rules)
        for rules in (SALES, INVENTORY)
    )
    return (
        draft_stores(warehouse.table(DIM_STORES), *cleaned_dfs)
        .publish()
        .read_with_is_new()
    )
