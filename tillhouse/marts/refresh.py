"""Write and serve the marts. A refresh overwrites a mart atomically; readers see the old rows until it completes."""

from __future__ import annotations

import threading
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc, monotonically_increasing_id

from tillhouse.concurrency import map_concurrently
from tillhouse.dates import PERIOD_CLOSE_DATE, utc_now
from tillhouse.frames import union_all
from tillhouse.functions.times import timestamp_literal
from tillhouse.marts.daily import build_daily_sales
from tillhouse.marts.inventory import build_inventory_balance, get_rate_window_start
from tillhouse.marts.products import (
    build_product_sales,
    product_totals,
    build_top_products,
)
from tillhouse.marts.stores import (
    build_average_check,
    aggregate_daily_store_metrics,
    build_store_sales,
    to_sale_metrics,
)
from tillhouse.operators.ordered import top_n_rows
from tillhouse.storage.monthly import read_since
from tillhouse.storage.scratch import materialize
from tillhouse.storage.tables import Draft, StoredTable, Table, Warehouse
from tillhouse.warehouse.control_totals import control_total
from tillhouse.warehouse.schema import (
    DIM_PRODUCTS,
    DIM_STORES,
    FCT_SALES,
    FCT_SNAPSHOTS,
)

# Row limits for a single read
DEFAULT_READ_LIMIT = 100
MAX_READ_LIMIT = 500


class MartInputs:
    """Inputs shared across one refresh, so that all marts are built from the same version of the sales fact table."""

    def __init__(
        self, warehouse: Warehouse, as_of: date, marts: Collection[Mart]
    ) -> None:
        self.read, self.as_of = warehouse.read, as_of
        self.fact = warehouse.table(FCT_SALES)
        self.sales = self.fact.read()
        self.product_totals = _memoize(
            lambda: product_totals(self.sales, self.read(DIM_PRODUCTS))
        )
        if STORE_SALES in marts and AVERAGE_CHECK in marts:
            self.tallies = _memoize(
                lambda: materialize(
                    aggregate_daily_store_metrics(to_sale_metrics(self.sales))
                )
            )
        else:
            self.tallies = lambda: to_sale_metrics(self.sales)


def _memoize(build: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
    """Memoize ``build`` behind a lock: the first caller builds the DataFrame while concurrent callers wait."""
    lock = threading.Lock()
    cached_build = cache(build)

    def get_or_build() -> DataFrame:
        with lock:
            return cached_build()

    return get_or_build


@dataclass(frozen=True)
class Mart:
    name: str
    build: Callable[[MartInputs], DataFrame]
    order_by: tuple[str, ...]  # sort order applied on read
    descending: tuple[str, ...] = ()
    control_column: str = "total_revenue"  # summed to validate a refresh
    has_row_id: bool = False

    @property
    def table(self) -> Table:
        return Table(self.name)


def _build_inventory_mart(inputs: MartInputs) -> DataFrame:
    recent_sales = read_since(inputs.fact, get_rate_window_start(inputs.as_of))
    snapshots, products, stores = map(
        inputs.read, (FCT_SNAPSHOTS, DIM_PRODUCTS, DIM_STORES)
    )
    return build_inventory_balance(
        recent_sales, snapshots, products, stores, inputs.as_of
    )


DAILY_SALES = Mart(
    "dm_daily_sales",
    lambda inputs: build_daily_sales(inputs.sales),
    order_by=("sale_date",),
)
STORE_SALES = Mart(
    "dm_store_sales",
    lambda inputs: build_store_sales(inputs.tallies(), inputs.read(DIM_STORES)),
    order_by=("total_revenue", "store_id"),
    descending=("total_revenue",),
)
PRODUCT_SALES = Mart(
    "dm_product_sales",
    lambda inputs: build_product_sales(inputs.product_totals()),
    order_by=("category", "total_revenue", "product_id"),
    descending=("total_revenue",),
)
AVERAGE_CHECK = Mart(
    "dm_average_check",
    lambda inputs: build_average_check(inputs.tallies()),
    order_by=("store_id", "sale_date"),
    control_column="avg_check_amount",
    has_row_id=True,
)
TOP_PRODUCTS = Mart(
    "dm_top_products",
    lambda inputs: build_top_products(inputs.product_totals()),
    order_by=("category", "rank_in_category"),
    has_row_id=True,
)
INVENTORY_BALANCE = Mart(
    "dm_inventory_balance",
    _build_inventory_mart,
    order_by=("category", "quantity_on_hand", "store_id", "product_id"),
    control_column="avg_daily_sales_30d",
)
MARTS = {
    mart.name: mart
    for mart in (
        DAILY_SALES,
        STORE_SALES,
        PRODUCT_SALES,
        AVERAGE_CHECK,
        TOP_PRODUCTS,
        INVENTORY_BALANCE,
    )
}


def get_mart(name: str) -> Mart:
    if name not in MARTS:
        raise ValueError(f"There is no mart {name!r}; choose from {', '.join(MARTS)}.")
    return MARTS[name]


def write_mart(
    warehouse: Warehouse, mart: Mart, df: DataFrame, fact: StoredTable | None = None
) -> Draft:
    """Overwrite a mart, adding a ``refreshed_at`` timestamp. ``fact`` is the sales fact snapshot it was built from."""
    if mart.has_row_id:
        # Ids stay unique across task retries, since no shuffle follows and only one attempt's file is committed.
        df = df.select((monotonically_increasing_id() + 1).alias("id"), "*")
    timestamped = df.withColumn("refreshed_at", timestamp_literal(utc_now()))
    return (
        warehouse.table(mart.table)
        .draft(timestamped)
        .publish(sales_version=fact.version.number if fact else None)
    )


def refresh_marts(
    warehouse: Warehouse, as_of: date, names: Iterable[str] = MARTS
) -> dict[str, Draft]:
    """Rebuild the named marts (all six by default) concurrently. Each result's ``rows`` metric holds its row count."""
    marts = [get_mart(name) for name in dict.fromkeys(names)]
    inputs = MartInputs(warehouse, as_of, marts)

    def refresh(mart: Mart) -> tuple[str, Draft]:
        return mart.name, write_mart(warehouse, mart, mart.build(inputs), inputs.fact)

    return dict(map_concurrently(warehouse.spark, refresh, marts))


def refresh_mart(
    warehouse: Warehouse, mart: Mart, as_of: date = PERIOD_CLOSE_DATE
) -> DataFrame:
    """Rebuild one mart and return the written rows."""
    return read_mart_rows(refresh_marts(warehouse, as_of, [mart.name])[mart.name])


def compute_mart_totals(snapshots: Mapping[str, StoredTable]) -> DataFrame:
    """Compute each mart's row count and control total from its written files."""
    return union_all(
        control_total(name, mart.read(), MARTS[name].control_column)
        for name, mart in snapshots.items()
    )


def read_mart_rows(snapshot: StoredTable) -> DataFrame:
    """Read a mart snapshot without its metadata columns."""
    return snapshot.read().drop("id", "refreshed_at")


def read_mart(
    warehouse: Warehouse, name: str, limit: int = DEFAULT_READ_LIMIT
) -> DataFrame:
    """Return the first ``limit`` rows of a mart in its configured sort order, numbered by ``position``."""
    mart = get_mart(name)
    if not 1 <= limit <= MAX_READ_LIMIT:
        raise ValueError(f"The limit must be from 1 to {MAX_READ_LIMIT}.")
    sort_order = [
        desc(column) if column in mart.descending else asc(column)
        for column in mart.order_by
    ]
    return top_n_rows(read_mart_rows(warehouse.table(mart.table)), sort_order, limit)
