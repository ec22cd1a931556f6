"""Staging tables: the cleaned rows of each source's most recent extraction."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.cleaning.rules import (
    CUSTOMERS,
    INVENTORY,
    PRODUCTS,
    SALES,
    CleaningRules,
)
from tillhouse.cleaning.steps import (
    IS_VALID,
    validate_latest,
    counters,
    parse_key_and_version,
    get_latest_versions,
)
from tillhouse.dates import utc_now
from tillhouse.functions.times import timestamp_literal
from tillhouse.sources.feeds import read_feed
from tillhouse.storage.scratch import observe_metrics
from tillhouse.storage.tables import Draft, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Staged:
    """A written staging table and the metrics collected during the write."""

    rules: CleaningRules
    draft: Draft
    counters: dict[str, int]  # extracted, valid, duplicates and dropped
    metrics: dict[str, int | Decimal]  # source-specific metrics

    def read(self) -> DataFrame:
        return self.draft.read().drop("loaded_at")

    @property
    def size(self) -> int:
        return self.draft.measures["rows"]

    @property
    def newest(self) -> datetime | None:
        """The maximum ``updated_at`` of the cleaned rows, used as the source's next checkpoint."""
        return self.draft.measures["newest"]

    def publish(self) -> Staged:
        metrics = {name: str(value) for name, value in self.metrics.items()}
        self.draft.publish(counters=self.counters, metrics=metrics)
        log.info("Staged %s: %s", self.rules.feed.name, self.counters | metrics)
        return self


def stage_records(
    warehouse: Warehouse, raw_df: DataFrame, rules: CleaningRules
) -> Staged:
    """Clean records and write a draft version of their staging table, collecting all counters in the same pass."""
    validated_df, observation = observe_metrics(
        validate_latest(raw_df, rules), **counters()
    )
    cleaned_df = validated_df.where(IS_VALID).withColumn(
        "loaded_at", timestamp_literal(utc_now())
    )
    metrics = rules.metrics()
    draft = warehouse.table(rules.staging).draft(
        cleaned_df, newest=F.max("updated_at"), **metrics
    )
    return Staged(
        rules, draft, observation.get, {name: draft.measures[name] for name in metrics}
    )


def stage_feed(warehouse: Warehouse, data_dir: str, rules: CleaningRules) -> Staged:
    """Overwrite a staging table with the full cleaned feed."""
    return stage_records(
        warehouse, read_feed(warehouse.spark, data_dir, rules.feed), rules
    ).publish()


def clean_sales(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Clean and stage POS records, returning one row per sale whose latest version is valid.

    Quantities and prices must be positive, and discounts between 0 and 1. Missing totals are derived. Quantities are
    truncated to integers after validation, so 0.5 is kept as 0. Unknown payment methods become OTHER.
    """
    return stage_feed(Warehouse(spark, data_dir, warehouse_dir), data_dir, SALES).read()


def clean_products(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage products: validate prices, normalize names, and fill defaults for category, brand and the active flag.

    Returns one row per product whose latest version has a positive retail price and a non-negative cost. A missing
    cost defaults to 0.
    """
    return stage_feed(
        Warehouse(spark, data_dir, warehouse_dir), data_dir, PRODUCTS
    ).read()


def clean_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage CRM records: normalize names, validate emails and phone numbers, and fill defaults for city and tier.

    Deduplicates by trimmed ID, since the CRM repeats some customers under a whitespace-padded ID. Rows without a
    timestamp are dropped.
    """
    return stage_feed(
        Warehouse(spark, data_dir, warehouse_dir), data_dir, CUSTOMERS
    ).read()


def clean_inventory(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the latest stock count for each store and product, unless it is negative or unparseable.

    A missing reorder level takes the default, and an unparseable restock date becomes null.
    """
    return stage_feed(
        Warehouse(spark, data_dir, warehouse_dir), data_dir, INVENTORY
    ).read()


def latest_sale_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's latest version, valid or not, with the number of corrections and resends it supersedes."""
    versions_df = parse_key_and_version(
        read_feed(spark, data_dir, SALES.feed), SALES
    ).select("sale_id", "updated_at", "record_id")
    return (
        get_latest_versions(versions_df, SALES)
        .where("sale_id IS NOT NULL")
        .select(
            "sale_id",
            col("record_id").alias("seq"),
            "updated_at",
            (col("versions") - 1).alias("superseded"),
        )
    )
