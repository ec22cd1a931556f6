"""Enrich facts with dimension attributes. Rows with an unknown store or product are kept and get placeholder labels.

These joins use no broadcast hints. Spark broadcasts a dimension automatically while its files are small, and otherwise
uses a shuffle join and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit

from tillhouse.functions.columns import or_default


def placeholder_store_name() -> Column:
    return concat(lit("Store "), "store_id")


def placeholder_product_name() -> Column:
    return concat(lit("Product "), "product_id")


def with_store_attributes(df: DataFrame, stores: DataFrame, *columns: str) -> DataFrame:
    defaults = {
        "store_name": placeholder_store_name(),
        "city": "Unknown",
        "region": "Unknown",
    }
    return _join_dimension(df, stores, "store_id", columns, defaults)


def with_product_attributes(
    df: DataFrame, products: DataFrame, *columns: str
) -> DataFrame:
    """Add the given product columns. Those without a default, such as prices, are null for unknown products."""
    defaults = {
        "product_name": placeholder_product_name(),
        "category": "General",
        "brand": "Generic",
    }
    return _join_dimension(df, products, "product_id", columns, defaults)


def _join_dimension(
    df: DataFrame,
    dimension: DataFrame,
    join_key: str,
    columns: Sequence[str],
    defaults: Mapping[str, Column | str],
) -> DataFrame:
    joined = df.join(dimension.select(join_key, *columns), join_key, "left")
    fill_exprs = {
        name: or_default(name, defaults[name]) for name in columns if name in defaults
    }
    return joined.withColumns(fill_exprs) if fill_exprs else joined
