"""Star schema tables. Facts reference dimensions by business key; surrogate keys are for external consumers."""

from tillhouse.functions.money import MONEY_TYPE, PRICE_TYPE
from tillhouse.functions.times import TIMESTAMP_TYPE
from tillhouse.storage.monthly import partition_by_month
from tillhouse.storage.tables import Partitioning, Table
from tillhouse.warehouse.costing import with_margins

_PRODUCT_COLUMNS = {
    "product_id": "string",
    "product_key": "bigint",
    "product_name": "string",
    "category": "string",
    "brand": "string",
    "cost_price": PRICE_TYPE,
    "retail_price": PRICE_TYPE,
    "margin_amount": MONEY_TYPE,
    "margin_pct": MONEY_TYPE,
    "is_active": "boolean",
    "updated_at": TIMESTAMP_TYPE,
}
DIM_PRODUCTS = Table(
    "dim_products",
    _PRODUCT_COLUMNS,
    key=("product_id",),
    surrogate_key="product_key",
    sort_by=("product_id",),
    opening_schema={
        name: sql_type
        for name, sql_type in _PRODUCT_COLUMNS.items()
        if not name.startswith("margin_")
    },
    upgrade=with_margins,
)

DIM_CUSTOMERS = Table(
    "dim_customers",
    {
        "customer_id": "string",
        "customer_key": "bigint",
        "full_name": "string",
        "email": "string",
        "phone": "string",
        "city": "string",
        "loyalty_tier": "string",
        "created_at": TIMESTAMP_TYPE,
        "updated_at": TIMESTAMP_TYPE,
    },
    key=("customer_id",),
    surrogate_key="customer_key",
    sort_by=("customer_id",),
)

DIM_STORES = Table(
    "dim_stores",
    {
        "store_id": "string",
        "store_key": "bigint",
        "store_name": "string",
        "city": "string",
        "region": "string",
    },
    key=("store_id",),
    surrogate_key="store_key",
)

_SALE_COLUMNS = {
    "sale_id": "string",
    "sale_key": "bigint",
    "sale_date": "date",
    "store_id": "string",
    "product_id": "string",
    "customer_id": "string",
    "quantity": "int",
    "unit_price": PRICE_TYPE,
    "discount": "decimal(5,2)",
    "total_amount": MONEY_TYPE,
    "cost_amount": MONEY_TYPE,
    "profit_amount": MONEY_TYPE,
    "payment_method": "string",
    "updated_at": TIMESTAMP_TYPE,
}
FCT_SALES = Table(
    "fct_sales",
    _SALE_COLUMNS,
    key=("sale_id",),
    surrogate_key="sale_key",
    partitioning=partition_by_month("sale_month", "sale_date"),
    sort_by=("sale_date", "store_id", "sale_id"),
    opening_schema=_SALE_COLUMNS
    | {
        "total_amount": PRICE_TYPE,
        "cost_amount": PRICE_TYPE,
        "profit_amount": PRICE_TYPE,
    },
)

FCT_SNAPSHOTS = Table(
    "fct_inventory_snapshots",
    {
        "snapshot_key": "bigint",
        "store_id": "string",
        "product_id": "string",
        "quantity_on_hand": "int",
        "reorder_level": "int",
        "last_restock_date": "date",
        "snapshot_date": "date",
        "updated_at": TIMESTAMP_TYPE,
    },
    surrogate_key="snapshot_key",
    partitioning=Partitioning("run_date", "snapshot_date"),
)

STAR_SCHEMA = (DIM_PRODUCTS, DIM_CUSTOMERS, DIM_STORES, FCT_SALES, FCT_SNAPSHOTS)
