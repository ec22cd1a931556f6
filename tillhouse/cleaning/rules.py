"""Cleaning rules for each source. ``cleaning.steps`` applies them in both batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    lower,
    upper,
    when,
)

from tillhouse.frames import Schema
from tillhouse.functions.columns import is_true, or_default
from tillhouse.functions.money import MONEY_TYPE, PRICE_TYPE, round_like_pos, total
from tillhouse.functions.parsing import parse_exact_decimal, read_date, read_number
from tillhouse.functions.text import null_if_empty, strip, normalize_name
from tillhouse.functions.times import TIMESTAMP_TYPE
from tillhouse.sources.feeds import (
    CUSTOMER_FEED,
    INVENTORY_FEED,
    PRODUCT_FEED,
    SALES_FEED,
    Feed,
)
from tillhouse.storage.tables import Table

PAYMENT_METHODS = ("CARD", "CASH", "QR", "ONLINE")  # anything else maps to OTHER
PHONE_NULL_VALUES = (
    "nan",
    "None",
    "",
)  # placeholders that exports use for a missing phone number
# Defaults for null source values
DEFAULT_CATEGORY = "Uncategorized"
DEFAULT_BRAND = "Generic"
DEFAULT_CITY = "Unknown"
DEFAULT_TIER = "Standard"
DEFAULT_REORDER_LEVEL = 10


@dataclass(frozen=True)
class CleaningRules:
    feed: Feed
    staging_name: str
    key: tuple[str, ...]  # business key, compared after trimming
    required: tuple[
        str, ...
    ]  # columns that must be populated for a record to count as a version of its key
    schema: Schema  # schema of the cleaned rows
    # Cleans the raw columns, except the key and updated_at, and adds ``flaw``: the rejection reason, or null for a
    # valid row.
    clean_values: Callable[[DataFrame], DataFrame]
    metrics: Callable[
        [], dict[str, Column]
    ]  # aggregates over the cleaned rows; the first is the primary metric

    @property
    def staging(self) -> Table:
        return Table(
            self.staging_name,
            {**self.schema, "loaded_at": TIMESTAMP_TYPE},
            key=self.key,
        )


def normalize_payment_method(method: Column) -> Column:
    """Map unknown payment methods to OTHER. Expects upper-case input."""
    return when(method.isin(*PAYMENT_METHODS), method).otherwise("OTHER")


def _flag_bad_value_unless(is_valid: Column) -> Column:
    return when(~is_true(is_valid), "bad_value")


def _clean_sale_columns(records: DataFrame) -> DataFrame:
    parsed = records.withColumns(
        {
            "sale_date": read_date("sale_date"),
            "units": read_number("quantity"),
            "price": read_number("unit_price"),
            "share_off": least(
                greatest(read_number("discount"), lit(0.0)), lit(1.0)
            ),  # null becomes 0
            "charged": read_number("total_amount"),
            "method": upper(strip("payment_method")),
        }
    )
    units, price, discount_rate, charged_total = map(
        col, ("units", "price", "share_off", "charged")
    )
    quantity = units.cast("int")
    computed_total = (quantity * price) * (1 - discount_rate)
    return parsed.withColumns(
        {
            "store_id": strip("store_id"),
            "product_id": strip("product_id"),
            "customer_id": null_if_empty("customer_id"),
            "quantity": quantity,
            "unit_price": parse_exact_decimal("unit_price", price),
            "discount": least(
                parse_exact_decimal("discount", discount_rate), lit(1)
            ).cast("decimal(5,2)"),
            "total_amount": round_like_pos(
                when(charged_total > 0, charged_total).otherwise(computed_total)
            ),
            "payment_method": normalize_payment_method(col("method")),
            "flaw": when(isnull("sale_date"), "bad_date").otherwise(
                _flag_bad_value_unless((units > 0) & (price > 0))
            ),
        }
    )


def _clean_product_columns(records: DataFrame) -> DataFrame:
    parsed = records.withColumns(
        {
            "cost": or_default(read_number("cost_price"), 0.0),
            "retail": read_number("retail_price"),
        }
    )
    cost, retail = col("cost"), col("retail")
    return parsed.withColumns(
        {
            "product_name": normalize_name("product_name"),
            "category": or_default(normalize_name("category"), DEFAULT_CATEGORY),
            "brand": or_default(strip("brand"), DEFAULT_BRAND),
            "cost_price": parse_exact_decimal("cost_price", cost),
            "retail_price": parse_exact_decimal("retail_price", retail),
            "is_active": or_default("is_active", True),
            "flaw": _flag_bad_value_unless((retail > 0) & (cost >= 0)),
        }
    )


def _clean_customer_columns(records: DataFrame) -> DataFrame:
    normalized = records.withColumns(
        {
            "first_name": normalize_name("first_name"),
            "last_name": normalize_name("last_name"),
            "email": lower(strip("email")),
            "phone": strip("phone"),
            "city": or_default(normalize_name("city"), DEFAULT_CITY),
            "loyalty_tier": or_default(normalize_name("loyalty_tier"), DEFAULT_TIER),
            "created_at": coalesce("created_at", "updated_at"),
        }
    )
    email, phone = col("email"), col("phone")
    return normalized.withColumns(
        {
            "full_name": concat("first_name", lit(" "), "last_name"),
            "email": when(email.contains("@") & email.contains("."), email),
            "phone": when(~phone.isin(*PHONE_NULL_VALUES), phone),
            "flaw": lit(None).cast(
                "string"
            ),  # invalid contact details are nulled without rejecting the record
        }
    )


def _clean_inventory_columns(records: DataFrame) -> DataFrame:
    parsed = records.withColumns(
        {
            "on_hand": read_number("quantity_on_hand"),
            "minimum": or_default(read_number("reorder_level"), DEFAULT_REORDER_LEVEL),
        }
    )
    on_hand = col("on_hand")
    reorder_level = col("minimum")
    return parsed.withColumns(
        {
            "quantity_on_hand": on_hand.cast("int"),
            "reorder_level": reorder_level.cast("int"),
            "last_restock_date": read_date("last_restock_date"),
            "flaw": _flag_bad_value_unless((on_hand >= 0) & (reorder_level >= 0)),
        }
    )


SALES = CleaningRules(
    SALES_FEED,
    "stg_sales",
    key=("sale_id",),
    required=("sale_id", "sale_date", "store_id", "product_id"),
    schema={
        "sale_id": "string",
        "sale_date": "date",
        "store_id": "string",
        "product_id": "string",
        "customer_id": "string",
        "quantity": "int",
        "unit_price": PRICE_TYPE,
        "discount": "decimal(5,2)",
        "total_amount": MONEY_TYPE,
        "payment_method": "string",
        "updated_at": TIMESTAMP_TYPE,
    },
    clean_values=_clean_sale_columns,
    metrics=lambda: {
        "total_items_sold": or_default(F.sum("quantity"), 0),
        "total_sales_volume": total("total_amount"),
    },
)

PRODUCTS = CleaningRules(
    PRODUCT_FEED,
    "stg_products",
    key=("product_id",),
    required=("product_id", "product_name"),
    schema={
        "product_id": "string",
        "product_name": "string",
        "category": "string",
        "brand": "string",
        "cost_price": PRICE_TYPE,
        "retail_price": PRICE_TYPE,
        "is_active": "boolean",
        "updated_at": TIMESTAMP_TYPE,
    },
    clean_values=_clean_product_columns,
    metrics=lambda: {"active_products_count": count_if("is_active")},
)

CUSTOMERS = CleaningRules(
    CUSTOMER_FEED,
    "stg_customers",
    key=("id",),
    required=("id", "first_name", "last_name"),
    schema={
        "id": "string",
        "first_name": "string",
        "last_name": "string",
        "full_name": "string",
        "email": "string",
        "phone": "string",
        "city": "string",
        "loyalty_tier": "string",
        "created_at": TIMESTAMP_TYPE,
        "updated_at": TIMESTAMP_TYPE,
    },
    clean_values=_clean_customer_columns,
    metrics=lambda: {"valid_emails_count": count("email")},
)

INVENTORY = CleaningRules(
    INVENTORY_FEED,
    "stg_inventory",
    key=("store_id", "product_id"),
    required=("store_id", "product_id"),
    schema={
        "store_id": "string",
        "product_id": "string",
        "quantity_on_hand": "int",
        "reorder_level": "int",
        "last_restock_date": "date",
        "updated_at": TIMESTAMP_TYPE,
    },
    clean_values=_clean_inventory_columns,
    metrics=lambda: {"total_stock_units": or_default(F.sum("quantity_on_hand"), 0)},
)

ALL_RULES = (
    PRODUCTS,
    CUSTOMERS,
    SALES,
    INVENTORY,
)  # in load order: sales need product costs, so products load first
