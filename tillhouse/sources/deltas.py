"""Incremental extraction from each source's checkpoint, with an audit of extracted and skipped rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lit

from tillhouse.dates import STOCK_CHECKPOINT, utc_now
from tillhouse.frames import union_all
from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.ordered import OrderedRows
from tillhouse.sources.checkpoints import read_checkpoints
from tillhouse.sources.feeds import (
    CUSTOMER_FEED,
    FEEDS,
    INVENTORY_FEED,
    SALES_FEED,
    Feed,
    filter_changed_since,
    read_feed,
)
from tillhouse.sources.till_csv import read_export_folder
from tillhouse.storage.tables import Warehouse

MAX_PAGE_SIZE = 2000


def read_sales_export_delta(warehouse: Warehouse, folder: str) -> DataFrame:
    """Read the records newer than the sales checkpoint from a folder of till exports, keeping their raw values."""
    checkpoint = read_checkpoints(warehouse).get(SALES_FEED.name)
    return filter_changed_since(
        read_export_folder(warehouse.spark, folder), SALES_FEED, checkpoint
    )


def audit_delta(
    records: DataFrame, feed: Feed, checkpoint: datetime | None, extracted_at: datetime
) -> DataFrame:
    """Return one audit row for this checkpoint, counting the rows extracted, too old or without a timestamp."""
    version_ts = col("time")
    checkpoint_ts = timestamp_literal(checkpoint)
    return records.select(feed.version_time.alias("time")).agg(
        lit(feed.name).alias("source_name"),
        checkpoint_ts.alias("checkpoint"),
        count("*").alias("rows_available"),
        count_if(checkpoint_ts.isNull() | (version_ts > checkpoint_ts)).alias(
            "rows_extracted"
        ),
        count_if(version_ts <= checkpoint_ts).alias("rows_too_old"),
        count_if(version_ts.isNull()).alias("rows_without_time"),
        F.max(version_ts).alias("newest_updated_at"),
        timestamp_literal(extracted_at).alias("extracted_at"),
    )


def paginate_changes(
    records: DataFrame,
    feed: Feed,
    updated_after: datetime | None,
    limit: int,
    offset: int,
) -> DataFrame:
    """Return one page of changed records, paginated by ``seq``, with ``position`` and the ``total`` match count."""
    if not 1 <= limit <= MAX_PAGE_SIZE or offset < 0:
        raise ValueError(
            f"The limit must be from 1 to {MAX_PAGE_SIZE} and the offset at least 0."
        )
    changed_ids = (
        filter_changed_since(records, feed, updated_after).select("seq").distinct()
    )
    ordered = OrderedRows.of(changed_ids, ["seq"])
    page = ordered.with_row_number("position").rows.where(
        col("position").between(offset + 1, offset + limit)
    )
    return (
        records.join(broadcast(page), "seq")  # at most MAX_PAGE_SIZE rows
        .select("seq", "position", *feed.cells)
        .distinct()
        .select(
            "seq",
            "position",
            ordered.rows.groupBy().count().scalar().alias("total"),
            *feed.cells,
        )
    )


def extract_customer_delta(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the raw CRM rows that changed since the customer checkpoint."""
    checkpoint = read_checkpoints(Warehouse(spark, data_dir, warehouse_dir)).get(
        CUSTOMER_FEED.name
    )
    return filter_changed_since(
        read_feed(spark, data_dir, CUSTOMER_FEED), CUSTOMER_FEED, checkpoint
    )


def extraction_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report each source's checkpoint and how many rows an incremental run would extract and skip.

    All counts include redelivered duplicates. Without a checkpoint every row is extracted, even if it has no valid
    timestamp.
    """
    checkpoints = read_checkpoints(Warehouse(spark, data_dir, warehouse_dir))
    now = utc_now()
    return union_all(
        audit_delta(
            read_feed(spark, data_dir, feed), feed, checkpoints.get(feed.name), now
        )
        for feed in FEEDS
    )


def page_inventory_feed(
    spark: SparkSession,
    data_dir: str,
    updated_after: datetime | None = STOCK_CHECKPOINT,
    limit: int = 500,
    offset: int = 100,
) -> DataFrame:
    """Return a page of stock records changed after ``updated_after``. Consecutive pages have no overlaps or gaps."""
    return paginate_changes(
        read_feed(spark, data_dir, INVENTORY_FEED),
        INVENTORY_FEED,
        updated_after,
        limit,
        offset,
    )
