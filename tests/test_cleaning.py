"""Tests for cleaning and staging. All names and contact details are synthetic."""

from datetime import datetime
from decimal import Decimal

from tests.comparing import rows_of
from tillhouse.cleaning.rules import CUSTOMERS, INVENTORY, PRODUCTS, SALES
from tillhouse.cleaning.staging import stage_records
from tillhouse.cleaning.steps import clean_latest
from tillhouse.frames import create_local_df
from tillhouse.quality.rejects import get_rejected_records
from tillhouse.quality.validation import sales_spec, write_validated_records
from tillhouse.storage.outcomes import ACCEPTED, REJECTED
from tillhouse.warehouse.costing import with_margins

SALE = {
    "sale_date": "2025-05-02",
    "store_id": "S1",
    "product_id": "P1",
    "quantity": "1",
    "unit_price": "8",
    "total_amount": "0",
    "payment_method": "card",
    "updated_at": "2025-05-02T09:00:00",
}


def make_raw_sales_df(spark):
    corrected = {
        "seq": 2,
        "sale_id": " T1",
        "quantity": "4",
        "discount": "0.25",
        "updated_at": "2025-05-03",
    }
    records = [
        {"seq": 1, "sale_id": "T1"},
        corrected,
        corrected,
        {"seq": 3, "sale_id": "T2"},
        {"seq": 4, "sale_id": "T2", "quantity": "0", "updated_at": "2025-06-01"},
        {"seq": 5, "sale_id": ""},
        {"seq": 6, "sale_id": "T3", "updated_at": "pending"},
        {"seq": 7, "sale_id": "T4", "sale_date": "2025-02-30"},
    ]
    return create_local_df(
        spark, [SALE | record for record in records], SALES.feed.schema
    )


def test_staging_keeps_latest_version_and_drops_cancelled_sales(spark, warehouse):
    staged = stage_records(warehouse, make_raw_sales_df(spark), SALES).publish()

    assert rows_of(
        staged.read(), "sale_id", "quantity", "total_amount", "payment_method"
    ) == [("T1", 4, 24, "CARD")]
    assert staged.counters == {
        "extracted": 8,
        "valid": 1,
        "duplicates": 3,
        "dropped": 4,
    }
    assert staged.metrics == {"total_items_sold": 4, "total_sales_volume": 24}
    assert staged.newest == datetime(2025, 5, 3)
    staging_df = warehouse.read(SALES.staging)
    assert (
        dict(staging_df.dtypes) == SALES.staging.schema
        and staging_df.where("loaded_at IS NOT NULL").count() == 1
    )


def test_empty_delta_clears_staging_table(spark, warehouse):
    stage_records(warehouse, make_raw_sales_df(spark), SALES).publish()
    staged = stage_records(
        warehouse, make_raw_sales_df(spark).where("seq > 99"), SALES
    ).publish()
    assert set(staged.counters.values()) == {0} and staged.newest is None
    assert warehouse.read(SALES.staging).isEmpty()


def test_rejected_records_preserve_raw_values(spark):
    assert rows_of(
        get_rejected_records(make_raw_sales_df(spark), SALES),
        "seq",
        "sale_id",
        "reason",
        "copies",
    ) == [
        (1, "T1", "superseded", 1),
        (2, " T1", "superseded", 1),
        (3, "T2", "superseded", 1),
        (4, "T2", "bad_value", 1),
        (5, "", "missing_field", 1),
        (6, "T3", "bad_updated_at", 1),
        (7, "T4", "bad_date", 1),
    ]


def test_validation_writes_accepted_and_rejected_rows_and_counts_violations(
    spark, warehouse
):
    write_validated_records(warehouse, make_raw_sales_df(spark), sales_spec())
    table = warehouse.table(sales_spec().table)

    assert rows_of(table.read([ACCEPTED]), "seq") == [(1,), (2,), (3,)]
    failures = [(4, "quantity"), (5, "sale_id"), (6, "updated_at"), (7, "sale_date")]
    assert rows_of(table.read([REJECTED]), "seq", "failed_fields") == failures
    assert table.notes["violations"] == dict.fromkeys(sales_spec().rules, 0) | {
        name: 1 for _, name in failures
    }


def test_missing_optional_columns_use_defaults(spark):
    sales = (
        make_raw_sales_df(spark)
        .where("seq = 1")
        .drop("seq", "discount", "total_amount", "payment_method")
    )
    assert rows_of(
        clean_latest(sales, SALES), "discount", "total_amount", "payment_method"
    ) == [(0, 8, "CARD")]

    inventory = spark.sql(
        "SELECT 7 store_id, 'P1' product_id, 3.9 quantity_on_hand, '2025-05-02' updated_at"
    )
    assert rows_of(clean_latest(inventory, INVENTORY)) == [
        ("7", "P1", 3, 10, None, datetime(2025, 5, 2))
    ]


def test_normalizes_product_name_fills_defaults_and_computes_margins(spark):
    record = {
        "product_id": "P1",
        "product_name": "\tgreen TEA-2go ",
        "cost_price": "1.005",
        "retail_price": "4",
        "is_active": "false",
        "updated_at": "2025-05-02",
    }
    product = with_margins(
        clean_latest(
            create_local_df(spark, [record], dict.fromkeys(record, "string")), PRODUCTS
        )
    ).first()

    assert (product.product_name, product.category, product.brand) == (
        "Green Tea-2Go",
        "Uncategorized",
        "Generic",
    )
    assert (product.margin_amount, product.margin_pct) == (
        Decimal("2.99"),
        Decimal("74.75"),
    )
    assert product.is_active


def test_invalid_contact_details_are_nulled_without_dropping_customer(spark):
    customer = {
        "first_name": " mira",
        "last_name": "d'arvo-lin",
        "updated_at": datetime(2025, 5, 2),
    }
    records = [
        customer | {"id": "C1", "email": " Mira@Shop.EXAMPLE", "phone": " +000 "},
        customer | {"id": "C2", "email": "mira@shop", "phone": "nan"},
    ]
    cleaned = clean_latest(
        create_local_df(spark, records, CUSTOMERS.feed.schema), CUSTOMERS
    )

    assert rows_of(cleaned, "id", "email", "phone") == [
        ("C1", "mira@shop.example", "+000"),
        ("C2", None, None),
    ]
    assert set(rows_of(cleaned, "full_name", "city", "loyalty_tier", "created_at")) == {
        ("Mira D'Arvo-Lin", "Unknown", "Standard", datetime(2025, 5, 2))
    }
