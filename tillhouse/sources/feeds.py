"""Source feed definitions and readers.

The tills, the catalogue and the stock API deliver fields as strings. Each record has a ``received_at`` and a ``seq``,
its sequence number in the source's output, which is unchanged on redelivery. The CRM is a typed table with one row
per ``id``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from tillhouse.frames import Schema
from tillhouse.functions.columns import is_true
from tillhouse.functions.parsing import read_time
from tillhouse.functions.times import TIMESTAMP_TYPE, timestamp_literal
from tillhouse.storage.files import find_missing_columns, read_parquet_or_empty


class InvalidDeliveryError(RuntimeError):
    """Raised when a delivery is readable but indicates a broken source rather than ordinary dirty data."""


@dataclass(frozen=True)
class Feed:
    name: str  # key for the source's checkpoint and metrics
    table: str
    cells: Schema
    required_columns: tuple[str, ...]  # a delivery missing any of these is invalid
    record_id: str = (
        "seq"  # identifies a record and breaks ties between versions with the same timestamp
    )
    defaults: Mapping[str, str] = field(
        default_factory=dict
    )  # for columns missing entirely from a delivery
    empty_is_null: bool = (
        False  # for formats that can't distinguish empty strings from nulls
    )

    @property
    def schema(self) -> Schema:
        if self.record_id in self.cells:
            return self.cells
        return {self.record_id: "bigint", **self.cells, "received_at": TIMESTAMP_TYPE}

    @property
    def version_time(self) -> Column:
        """The record's ``updated_at`` as a timestamp, or null if it can't be parsed."""
        return (
            read_time("updated_at")
            if self.cells["updated_at"] == "string"
            else col("updated_at")
        )

    def missing_columns(self, records: DataFrame) -> list[str]:
        return sorted({*self.required_columns} - {*records.columns})

    def has(self, column_name: str) -> Column:
        """Return a condition that is true where the raw column is populated."""
        return (
            is_true(col(column_name) != "")
            if self.empty_is_null
            else isnotnull(column_name)
        )


PRODUCT_FEED = Feed(
    "products_json",
    "product_feed",
    {
        "product_id": "string",
        "product_name": "string",
        "category": "string",
        "brand": "string",
        "cost_price": "string",
        "retail_price": "string",
        "is_active": "boolean",
        "updated_at": "string",
    },
    required_columns=("product_id", "product_name"),
)
CUSTOMER_FEED = Feed(
    "customers_postgres",
    "crm_customers",
    {
        "id": "string",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "phone": "string",
        "city": "string",
        "loyalty_tier": "string",
        "created_at": TIMESTAMP_TYPE,
        "updated_at": TIMESTAMP_TYPE,
    },
    required_columns=("id", "first_name", "last_name"),
    record_id="id",
)
SALES_FEED = Feed(
    "sales_csv",
    "sales_feed",
    {
        "sale_id": "string",
        "sale_date": "string",
        "store_id": "string",
        "product_id": "string",
        "customer_id": "string",
        "quantity": "string",
        "unit_price": "string",
        "discount": "string",
        "total_amount": "string",
        "payment_method": "string",
        "updated_at": "string",
    },
    required_columns=(
        "sale_id",
        "sale_date",
        "store_id",
        "product_id",
        "quantity",
        "unit_price",
    ),
    defaults={"payment_method": "CARD"},
    empty_is_null=True,
)
INVENTORY_FEED = Feed(
    "inventory_api",
    "inventory_feed",
    {
        "store_id": "string",
        "product_id": "string",
        "quantity_on_hand": "string",
        "reorder_level": "string",
        "last_restock_date": "string",
        "updated_at": "string",
    },
    required_columns=("store_id", "product_id", "quantity_on_hand"),
)
FEEDS = (PRODUCT_FEED, CUSTOMER_FEED, SALES_FEED, INVENTORY_FEED)


def feed_path(data_dir: str, feed: Feed) -> str:
    return f"{data_dir}/{feed.table}.parquet"


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the feed with all declared columns. Return an empty DataFrame if nothing has been delivered."""
    return read_parquet_or_empty(spark, feed_path(data_dir, feed), feed.schema)


def read_raw_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Like ``read_feed``, but omit columns missing from the files instead of filling them with nulls."""
    return read_feed(spark, data_dir, feed).drop(
        *find_missing_columns(spark, feed_path(data_dir, feed), feed.cells)
    )


def conform_to_schema(records: DataFrame, feed: Feed) -> DataFrame:
    """Cast the feed's columns to their declared types, adding any missing ones with their default or null."""
    actual_types = dict(records.dtypes)
    column_exprs = {}
    for name, declared_type in feed.cells.items():
        if name not in actual_types:
            column_exprs[name] = lit(feed.defaults.get(name)).cast(declared_type)
        elif actual_types[name] != declared_type:
            column_exprs[name] = _cast_to_declared_type(
                col(name), actual_types[name], declared_type
            )
    if feed.record_id not in {*actual_types, *feed.cells}:
        column_exprs[feed.record_id] = lit(None).cast("bigint")
    return records.withColumns(column_exprs) if column_exprs else records


def _cast_to_declared_type(
    column: Column, actual_type: str, declared_type: str
) -> Column:
    if (actual_type, declared_type) == ("string", "boolean"):
        return column != ""  # any non-empty string is true, even "false"
    if (actual_type, declared_type) == ("string", TIMESTAMP_TYPE):
        return read_time(column)
    return column.cast(declared_type)


def filter_changed_since(
    records: DataFrame, feed: Feed, checkpoint: datetime | None
) -> DataFrame:
    """Keep records with a valid ``updated_at`` strictly after the checkpoint; all if column or checkpoint is absent."""
    if checkpoint is None or "updated_at" not in records.columns:
        return records
    return conform_to_schema(records, feed).where(
        feed.version_time > timestamp_literal(checkpoint)
    )


def extract_validated_delta(
    records: DataFrame, feed: Feed, checkpoint: datetime | None, run_time: datetime
) -> DataFrame:
    """Return the delta to load. Without an ``updated_at`` column, return all records stamped with ``run_time``.

    Raises ``InvalidDeliveryError`` if the delta is not empty and a required column is missing.
    """
    delta = filter_changed_since(records, feed, checkpoint)
    if (missing := feed.missing_columns(records)) and not delta.isEmpty():
        raise InvalidDeliveryError(
            f"Source {feed.name} lacks the required columns {', '.join(missing)}."
        )
    return (
        delta
        if "updated_at" in records.columns
        else delta.withColumn("updated_at", timestamp_literal(run_time))
    )


def deduplicate_deliveries(records: DataFrame, feed: Feed) -> DataFrame:
    """Drop redelivered duplicates. A table with its own primary key has none and is returned unchanged."""
    return records if feed.record_id in feed.cells else records.distinct()
