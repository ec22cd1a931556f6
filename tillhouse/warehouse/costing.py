"""Calculations for product margins and for the cost and profit of sales."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from tillhouse.functions.money import margin_percent, to_money
from tillhouse.warehouse.labels import with_product_attributes

FALLBACK_COST_RATIO = Decimal(
    "0.7"
)  # fraction of the unit price, used for products missing from the catalogue


def with_margins(products: DataFrame) -> DataFrame:
    margin = col("retail_price") - col("cost_price")
    return products.withColumns(
        {
            "margin_amount": to_money(margin),
            "margin_pct": margin_percent(margin, "retail_price"),
        }
    )


def fallback_unit_cost() -> Column:
    return col("unit_price") * FALLBACK_COST_RATIO


def with_cost_and_profit(sales: DataFrame) -> DataFrame:
    """Replace each sale's ``cost_price`` (null if unknown) with ``cost_amount`` and ``profit_amount``.

    Both are derived from the exact cost and rounded independently, so their sum can differ from the total by a cent.
    """
    exact_cost = col("quantity") * coalesce("cost_price", fallback_unit_cost())
    amounts = {
        "cost_amount": to_money(exact_cost),
        "profit_amount": to_money(col("total_amount") - exact_cost),
    }
    return sales.withColumns(amounts).drop("cost_price")


def with_current_costs(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Add cost and profit to sales using current product costs. Later price changes don't restate them."""
    return with_cost_and_profit(with_product_attributes(sales, products, "cost_price"))
