"""Validate records against their source's data contract.

This is stricter than cleaning: every version is checked, and no value is clamped or defaulted to make it pass.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    find_in_set,
    isnull,
    lit,
    lower,
    upper,
    when,
)

from tillhouse.cleaning.rules import (
    DEFAULT_BRAND,
    DEFAULT_CITY,
    DEFAULT_TIER,
    normalize_payment_method,
)
from tillhouse.frames import union_all
from tillhouse.functions.columns import failed_rule_names, alias_columns, or_default
from tillhouse.functions.money import percent
from tillhouse.functions.parsing import is_whole_number, read_date, read_number
from tillhouse.functions.text import strip, normalize_name
from tillhouse.sources import feeds
from tillhouse.storage.outcomes import outcome_table
from tillhouse.storage.tables import Draft, Table, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RecordSpec:
    feed: feeds.Feed
    rules: Mapping[str, Column]  # field name -> condition it must satisfy
    parsed: Mapping[str, Column] = field(
        default_factory=dict
    )  # temporary columns, parsed once and reused
    normalised: Mapping[str, Column] = field(
        default_factory=dict
    )  # columns that are normalised in the output

    @property
    def table(self) -> Table:
        return outcome_table(f"validated_{self.feed.name}")

    @property
    def violations(self) -> dict[str, Column]:
        """Aggregate expressions that count validation failures, keyed by field name."""
        return {
            name: count_if(find_in_set(lit(name), "failed_fields") > 0)
            for name in self.rules
        }


def sales_spec() -> RecordSpec:
    feed, units = feeds.SALES_FEED, col("units")
    return RecordSpec(
        feed,
        parsed={
            "units": read_number("quantity"),
            "share_off": read_number("discount"),
            "method": upper(strip("payment_method")),
        },
        rules={
            "sale_id": feed.has("sale_id"),
            "sale_date": read_date("sale_date").isNotNull(),
            "store_id": feed.has("store_id"),
            "product_id": feed.has("product_id"),
            "quantity": (units > 0) & is_whole_number(units),
            "unit_price": read_number("unit_price") > 0,
            "discount": ~feed.has("discount") | col("share_off").between(0, 1),
            "total_amount": read_number("total_amount") >= 0,
            "payment_method": feed.has("payment_method"),
            "updated_at": feed.version_time.isNotNull(),
        },
        normalised={
            "payment_method": when(
                feed.has("payment_method"), normalize_payment_method(col("method"))
            )
        },
    )


def product_spec() -> RecordSpec:
    feed = feeds.PRODUCT_FEED
    return RecordSpec(
        feed,
        rules={
            "product_id": feed.has("product_id"),
            "product_name": feed.has("product_name"),
            "category": feed.has("category"),
            "cost_price": read_number("cost_price") >= 0,
            "retail_price": read_number("retail_price") > 0,
            "updated_at": feed.version_time.isNotNull(),
        },
        normalised={
            "product_name": normalize_name("product_name"),
            "category": normalize_name("category"),
            "brand": or_default("brand", DEFAULT_BRAND),
            "is_active": or_default("is_active", True),
        },
    )


def customer_spec() -> RecordSpec:
    feed = feeds.CUSTOMER_FEED
    return RecordSpec(
        feed,
        rules={
            name: feed.has(name)
            for name in ("id", "first_name", "last_name", "created_at", "updated_at")
        },
        normalised={
            "email": when(col("email").contains("@"), lower(strip("email"))),
            "city": or_default("city", DEFAULT_CITY),
            "loyalty_tier": or_default("loyalty_tier", DEFAULT_TIER),
        },
    )


def inventory_spec() -> RecordSpec:
    feed = feeds.INVENTORY_FEED
    on_hand = col("on_hand")
    reorder_level = col("minimum")
    return RecordSpec(
        feed,
        parsed={
            "on_hand": read_number("quantity_on_hand"),
            "minimum": read_number("reorder_level"),
        },
        rules={
            "store_id": feed.has("store_id"),
            "product_id": feed.has("product_id"),
            "quantity_on_hand": (on_hand >= 0) & is_whole_number(on_hand),
            "reorder_level": (reorder_level >= 0) & is_whole_number(reorder_level),
            "last_restock_date": ~feed.has("last_restock_date")
            | read_date("last_restock_date").isNotNull(),
            "updated_at": feed.version_time.isNotNull(),
        },
    )


def validate_records(records: DataFrame, spec: RecordSpec) -> DataFrame:
    """Deduplicate records and add ``accepted``, ``failed_fields`` and ``raw_<name>`` for each normalised column."""
    deduplicated_df = feeds.deduplicate_deliveries(
        feeds.conform_to_schema(records, spec.feed), spec.feed
    )
    raw_columns = {f"raw_{name}": col(name) for name in spec.normalised}
    return (
        deduplicated_df.select("*", *alias_columns(spec.parsed))
        .withColumns(
            {
                **spec.normalised,
                **raw_columns,
                "failed_fields": failed_rule_names(spec.rules),
            }
        )
        .drop(*spec.parsed)
        .withColumn("accepted", isnull("failed_fields"))
    )


def write_validated_records(
    warehouse: Warehouse, records: DataFrame, spec: RecordSpec
) -> Draft:
    """Overwrite the spec's table, partitioned into accepted and rejected, with per-field violations as metadata."""
    draft = warehouse.table(spec.table).draft(
        validate_records(records, spec), gather=False, **spec.violations
    )
    violations = {name: draft.measures[name] for name in spec.rules}
    log.info(
        "Violations in %s of %d records: %s",
        spec.feed.name,
        draft.measures["rows"],
        violations,
    )
    return draft.publish(violations=violations)


def count_violations(records: DataFrame, spec: RecordSpec) -> DataFrame:
    """Return one row per validated field with the number of distinct records that fail its rule."""
    return (
        validate_records(records, spec)
        .agg(count("*").alias("records"), *alias_columns(spec.violations))
        .unpivot("records", list(spec.rules), "field", "violations")
        .select(
            lit(spec.feed.name).alias("source_name"), "field", "violations", "records"
        )
        .withColumn("violation_pct", percent("violations", "records"))
    )


def validate_sales_records(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Split till records into accepted and rejected. Quantities must be integers and a total is required."""
    return _validate_feed(
        Warehouse(spark, data_dir, warehouse_dir), data_dir, sales_spec()
    )


def validate_product_records(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Split catalogue records into accepted and rejected. Category and cost are required and never defaulted."""
    return _validate_feed(
        Warehouse(spark, data_dir, warehouse_dir), data_dir, product_spec()
    )


def validate_customer_records(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Split CRM rows into accepted and rejected. Both timestamps are required; an invalid email is only nulled."""
    return _validate_feed(
        Warehouse(spark, data_dir, warehouse_dir), data_dir, customer_spec()
    )


def validate_inventory_records(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Split stock records into accepted and rejected. Both counts must be integers and any restock date must parse."""
    return _validate_feed(
        Warehouse(spark, data_dir, warehouse_dir), data_dir, inventory_spec()
    )


def field_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data contract violations per source and field, to prioritise the issues to raise with each supplier."""
    specs = (product_spec(), customer_spec(), sales_spec(), inventory_spec())
    return union_all(
        count_violations(feeds.read_feed(spark, data_dir, spec.feed), spec)
        for spec in specs
    )


def _validate_feed(warehouse: Warehouse, data_dir: str, spec: RecordSpec) -> DataFrame:
    published = write_validated_records(
        warehouse, feeds.read_feed(warehouse.spark, data_dir, spec.feed), spec
    )
    return published.read().select(
        spec.feed.record_id, "accepted", "failed_fields", *spec.normalised
    )
