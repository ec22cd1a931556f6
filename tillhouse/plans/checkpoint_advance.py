"""Synchronize checkpoints with tables that were loaded individually, outside a load run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillhouse.cleaning.rules import ALL_RULES, CleaningRules
from tillhouse.cleaning.steps import clean_latest
from tillhouse.concurrency import map_concurrently
from tillhouse.frames import union_all
from tillhouse.sources.checkpoints import LOAD_STATE, read_checkpoints, save_checkpoints
from tillhouse.sources.feeds import FEEDS, Feed, filter_changed_since, read_feed
from tillhouse.storage.tables import Warehouse


def advance_checkpoints(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Set the checkpoints to the values a full load would save. Use after the standalone ``load_`` jobs.

    ``rows_pending`` counts rejected rows newer than every valid row, which the next incremental run will reread.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    previous = warehouse.read(LOAD_STATE).select(
        "source_name", col("last_extracted_at").alias("previous_checkpoint")
    )

    def compute_checkpoint(rules: CleaningRules) -> tuple[str, datetime | None]:
        cleaned = clean_latest(read_feed(spark, data_dir, rules.feed), rules)
        return rules.feed.name, cleaned.agg(F.max("updated_at")).first()[0]

    save_checkpoints(
        warehouse, dict(map_concurrently(spark, compute_checkpoint, ALL_RULES))
    )
    checkpoints = read_checkpoints(warehouse)

    def count_pending_rows(feed: Feed) -> DataFrame:
        delta = filter_changed_since(
            read_feed(spark, data_dir, feed), feed, checkpoints.get(feed.name)
        )
        return delta.agg(
            lit(feed.name).alias("source_name"), count("*").alias("rows_pending")
        )

    return (
        warehouse.read(LOAD_STATE)
        .join(previous, "source_name", "left")
        .join(union_all(map(count_pending_rows, FEEDS)), "source_name", "left")
        .select(
            "source_name", "previous_checkpoint", "last_extracted_at", "rows_pending"
        )
    )
