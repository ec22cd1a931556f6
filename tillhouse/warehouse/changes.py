"""Change detection and dry runs for feed loads, without modifying the fact or dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from tillhouse.cleaning.rules import (
    CUSTOMERS,
    INVENTORY,
    PRODUCTS,
    SALES,
    CleaningRules,
)
from tillhouse.cleaning.steps import clean_latest
from tillhouse.concurrency import map_concurrently
from tillhouse.frames import union_all
from tillhouse.functions.columns import failed_rule_names, is_true
from tillhouse.functions.times import timestamp_literal
from tillhouse.sources.checkpoints import read_checkpoints
from tillhouse.sources.feeds import read_feed
from tillhouse.storage.scratch import materialize
from tillhouse.storage.tables import StoredTable, Table, Warehouse
from tillhouse.warehouse.schema import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    DIM_STORES,
    FCT_SALES,
    FCT_SNAPSHOTS,
)

SALES_CHANGE_LOG = Table("sales_change_log")
COMPARED_COLUMNS = [
    name for name in SALES.schema if name not in ("sale_id", "updated_at")
]


def detect_sales_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming sales that are new or differ from the stored row, with the names of the changed columns."""
    changed_columns = failed_rule_names(
        {name: incoming[name].eqNullSafe(stored[name]) for name in COMPARED_COLUMNS}
    )
    is_matched = stored["updated_at"].isNotNull()
    return (
        incoming.join(stored, "sale_id", "left")
        .select(
            "sale_id",
            when(is_matched, "update").otherwise("insert").alias("change"),
            when(is_matched, changed_columns).alias("changed_columns"),
            stored["total_amount"].alias("old_total"),
            incoming["total_amount"].alias("new_total"),
            is_true(incoming["updated_at"] < stored["updated_at"]).alias("is_stale"),
        )
        .where("change = 'insert' OR changed_columns IS NOT NULL")
    )


def count_changes(
    target: StoredTable, incoming: DataFrame, updates: bool = True
) -> DataFrame:
    """Return a one-row summary of what merging ``incoming`` would change. No rows match if the table has no key."""
    key_columns = list(target.table.key)
    stored = target.read().select(*key_columns, lit(True).alias("is_stored"))
    staged = incoming.select(*key_columns, lit(True).alias("is_staged"))
    combined = (
        staged.join(stored, key_columns, "full")
        if key_columns
        else staged.unionByName(stored, allowMissingColumns=True)
    )
    inserted = count_if(isnull("is_stored"))
    updated = count_if(col("is_staged") & col("is_stored") & updates)
    return combined.agg(
        lit(target.table.name).alias("table_name"),
        count("is_staged").alias("staged"),
        inserted.alias("inserted"),
        updated.alias("updated"),
        (inserted + updated).alias("merged"),
        (count("is_stored") - updated).alias("untouched"),
    )


def sales_change_log(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the change log for a sales feed load. New totals minus old totals give the load's revenue delta.

    The log has one row per new or changed sale. ``is_stale`` flags an incoming record that is older than the stored
    row it would overwrite.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    cleaned = clean_latest(read_feed(spark, data_dir, SALES.feed), SALES)
    return warehouse.replace(
        SALES_CHANGE_LOG, detect_sales_changes(warehouse.read(FCT_SALES), cleaned)
    )


def missed_late_sales(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the changes that only a full load would apply, as their records are not newer than the sales checkpoint.

    Incremental loads are sufficient as long as the result is empty.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    checkpoint = timestamp_literal(read_checkpoints(warehouse).get(SALES.feed.name))
    late_sales = clean_latest(read_feed(spark, data_dir, SALES.feed), SALES).where(
        col("updated_at") <= checkpoint
    )
    return detect_sales_changes(warehouse.read(FCT_SALES), late_sales)


def merge_row_counts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Dry-run a full load, counting staged, inserted, updated and untouched rows per table. Only keys are joined.

    A matched row counts as updated whether or not a value differs. Snapshots and stores are never updated.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)

    def read_cleaned(rules: CleaningRules, *columns: str) -> DataFrame:
        return clean_latest(read_feed(spark, data_dir, rules.feed), rules).select(
            *columns
        )

    reused_dfs = [
        read_cleaned(SALES, "sale_id", "store_id"),
        read_cleaned(INVENTORY, "store_id"),
    ]
    sales, counts = map_concurrently(spark, materialize, reused_dfs)
    stores = sales.select("store_id").union(counts).distinct()
    return union_all(
        [
            count_changes(
                warehouse.table(DIM_PRODUCTS), read_cleaned(PRODUCTS, "product_id")
            ),
            count_changes(
                warehouse.table(DIM_CUSTOMERS),
                read_cleaned(CUSTOMERS, "id").toDF("customer_id"),
            ),
            count_changes(warehouse.table(FCT_SALES), sales),
            count_changes(warehouse.table(FCT_SNAPSHOTS), counts),
            count_changes(warehouse.table(DIM_STORES), stores, updates=False),
        ]
    )
