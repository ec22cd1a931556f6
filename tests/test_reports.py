"""Report tests that compare results on small synthetic datasets with hand-calculated values."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count

import pytest

from tests.awkward_data import write_tables
from tests.comparing import rows_of
from tillhouse.analytics import (
    bridge,
    customers,
    replenishment,
    revenue,
    shrinkage,
    stock_history,
    store_trends,
)
from tillhouse.marts.maintenance import maintain_daily_mart
from tillhouse.quality import completeness, constraints, integrity, tills

ID_COUNTER = count(1)
STORES = [{"store_id": "S1", "region": "North"}, {"store_id": "S2", "region": "North"}]
PRODUCTS = [
    {"product_id": "P1", "category": "Tea", "cost_price": Decimal(2)},
    {
        "product_id": "P2",
        "category": "Tea",
        "cost_price": Decimal(5),
        "is_active": False,
    },
]


def sale(day, total=10, store="S1", product="P1", **overrides):
    sale_key = next(ID_COUNTER)
    amounts = {
        "total_amount": total,
        "unit_price": total,
        "cost_amount": 4,
        "profit_amount": total - 4,
    }
    amounts |= {
        name: overrides.pop(name)
        for name in [*amounts, "discount"]
        if name in overrides
    }
    ids = {
        "sale_id": f"T{sale_key}",
        "sale_key": sale_key,
        "store_id": store,
        "product_id": product,
    }
    decimal_amounts = {name: Decimal(str(amount)) for name, amount in amounts.items()}
    return (
        ids
        | decimal_amounts
        | {"sale_date": date.fromisoformat(day), "quantity": 1}
        | overrides
    )


def make_snapshot(day, on_hand, store="S1", product="P1", restocked=None):
    fields = {
        "snapshot_key": next(ID_COUNTER),
        "store_id": store,
        "product_id": product,
        "reorder_level": 10,
    }
    dates = {
        "snapshot_date": date.fromisoformat(day),
        "last_restock_date": restocked and date.fromisoformat(restocked),
    }
    return fields | dates | {"quantity_on_hand": on_hand}


def record(sale_id, changed, day="2025-03-01", quantity="1"):
    defaults = {
        "store_id": "S1",
        "product_id": "P1",
        "unit_price": "10",
        "payment_method": "cash",
    }
    version = {"seq": next(ID_COUNTER), "updated_at": changed}
    return (
        defaults
        | version
        | {"sale_id": sale_id, "sale_date": day, "quantity": quantity}
    )


@pytest.fixture
def lines(spark, tmp_path):
    """Run a report on the given tables and return each row as a space-separated string, with a dash for null."""

    def run_report(report, *columns, **tables):
        data_dir = write_tables(
            tmp_path, **{"dim_stores": STORES, "dim_products": PRODUCTS} | tables
        )
        rows = rows_of(report(spark, data_dir), *columns)
        return [
            " ".join("-" if value is None else str(value) for value in row)
            for row in rows
        ]

    return run_report


def test_missing_store_days_lists_all_gaps_including_trailing_gap(lines):
    inactive_store_sales = [sale("2025-03-20")] * 3 + [
        sale("2025-03-21"),
        sale("2025-04-09"),
    ]
    low_volume_sales = [
        sale(day, store="S2")
        for day in ("2025-03-28", "2025-03-30", "2025-03-31", "2025-04-14")
    ]
    assert lines(
        completeness.missing_store_days,
        fct_sales=inactive_store_sales + low_volume_sales,
    ) == [
        "S1 2025-03-22 2025-03-31 10 20.00 True True",
        "S2 2025-03-29 2025-03-29 1 0.75 False False",
    ]


def test_correction_rates_count_changes_to_stored_sales_and_same_timestamp_updates(
    lines,
):
    defaults = {
        "updated_at": datetime(2025, 3, 1),
        "discount": 0,
        "payment_method": "CASH",
    }
    stored = [
        sale("2025-03-01", sale_id=name, **defaults)
        for name in ("corrected", "resent", "voided", "quiet")
    ]
    feed = [record("corrected", "2025-04-02"), record("resent", "2025-03-01")]
    feed += [
        record("voided", "2025-04-02", quantity="0"),
        record("new", "2025-04-03"),
        record("new", "2025-04-03"),
    ]
    feed += [
        record("same time", "2025-04-03"),
        record("same time", "2025-04-03", quantity="2"),
    ]
    assert lines(tills.sale_correction_rates, fct_sales=stored, sales_feed=feed) == [
        "S1 2025-03-01 4 2 1 50.00",
        "S1 2025-04-01 2 1 0 50.00",
    ]


def test_bridge_compares_equal_periods_and_ignores_future_dated_sales(lines):
    last_year = [
        sale("2024-03-05", 100, quantity=10),
        sale("2024-03-06", 30, product="P2"),
        sale("2024-03-20", 999),
    ]
    this_year = [
        sale("2025-03-09", 180, quantity=15),
        sale("2024-04-02", 5000),
        sale("2025-04-02", 7),
    ]

    def run_bridge_as_of_march_10(spark, data_dir):
        return bridge.price_volume_bridge(spark, data_dir, as_of=date(2025, 3, 10))

    result = lines(run_bridge_as_of_march_10, fct_sales=last_year + this_year)
    assert result == ["Tea 2025-03-01 130.00 50.00 30.00 -30.00 180.00"]


def test_unexplained_stock_decrease_is_shrinkage_regardless_of_restocking(lines):
    restock_unknown = [
        make_snapshot("2025-03-01", 50),
        make_snapshot("2025-03-08", 10),
        make_snapshot("2025-03-15", 12),
    ]
    levels = {"2025-03-10": 20, "2025-03-12": 16, "2025-03-14": 17}
    restock_known = [
        make_snapshot(day, units, "S2", restocked="2025-02-01")
        for day, units in levels.items()
    ]
    sales = [sale("2025-03-11", store="S2", quantity=3)]
    assert lines(
        shrinkage.stock_shrinkage,
        fct_inventory_snapshots=restock_unknown + restock_known,
        fct_sales=sales,
    ) == [
        "S1 2025-03-01 1 1 40 0 80.00",
        "S2 2025-03-01 2 0 1 1 2.00",
    ]


def test_rollup_counts_distinct_customers_at_each_level(lines):
    sales = [
        sale("2025-01-05", customer_id="K"),
        sale("2025-02-05", store="S2", customer_id="K"),
        sale("2025-02-06"),
    ]
    assert lines(
        revenue.sales_rollup,
        fct_sales=[*sales, sale("2025-02-07", 20, "S9", "P9", customer_id="L")],
    ) == [
        "0 ALL ALL ALL 4 4 50.00 34.00 2",
        "1 North ALL ALL 3 3 30.00 18.00 1",
        "1 Unknown ALL ALL 1 1 20.00 16.00 1",
        "2 North Tea ALL 3 3 30.00 18.00 1",
        "2 Unknown General ALL 1 1 20.00 16.00 1",
        "3 North Tea 2025-01 1 1 10.00 6.00 1",
        "3 North Tea 2025-02 2 2 20.00 12.00 1",
        "3 Unknown General 2025-02 1 1 20.00 16.00 1",
    ]


def test_payment_mix(lines):
    revenue_by_method = {"CARD": 10, "CASH": 15, "card": 5}
    sales = [
        sale("2025-01-05", total, payment_method=method)
        for method, total in revenue_by_method.items()
    ]
    mix = lines(revenue.payment_mix_by_store, fct_sales=sales)
    assert mix == ["S1 2025-01-05 10.00 15.00 0.00 0.00 5.00 30.00 33.33"]


def test_discount_bands_include_their_upper_bounds(lines):
    cases = [(10, 0), (9, 0.1), (8, 0.2), (3, 0.7)]
    sales = [
        sale("2025-01-05", total, unit_price=10, discount=discount)
        for total, discount in cases
    ]
    assert lines(
        revenue.discount_band_margins,
        "band",
        "markdown",
        "loss_orders",
        "margin_pct",
        fct_sales=sales,
    ) == [
        "high 7.00 1 -33.33",
        "low 1.00 0 55.56",
        "medium 2.00 0 50.00",
        "none 0.00 0 60.00",
    ]


def test_abc_class_uses_cumulative_revenue_of_higher_ranked_products(lines):
    totals = {"P1": 70, "P2": 10, "P3": 10, "P4": 5, "P5": 5, "P6": -9}
    sales = [
        sale("2025-01-05", total, product=product) for product, total in totals.items()
    ]
    columns = ("product_id", "position", "cumulative_pct", "abc_class")
    assert lines(revenue.product_abc_classes, *columns, fct_sales=sales) == [
        "P1 1 70.00 A",
        "P2 2 80.00 A",
        "P3 3 90.00 B",
        "P4 4 95.00 B",
        "P5 5 100.00 C",
        "P6 6 100.00 C",
    ]


def test_rolling_revenue_fills_days_without_sales(lines):
    series = lines(
        store_trends.store_rolling_revenue,
        fct_sales=[sale("2025-01-01", 10), sale("2025-01-08", 25)],
    )
    assert len(series) == 8
    assert series[-2:] == [
        "S1 2025-01-07 0.00 10.00 10.00 -",
        "S1 2025-01-08 25.00 25.00 35.00 150.00",
    ]


def test_like_for_like_growth_excludes_new_stores(lines):
    sales = [
        sale("2024-02-29", 40),
        sale("2025-02-01", 50),
        sale("2025-02-01", 900, "S2"),
    ]
    assert lines(store_trends.like_for_like_growth, fct_sales=sales) == [
        "North 2025-02-01 1 50.00 40.00 25.00"
    ]


def test_flags_days_over_five_deviations_from_weekday_baseline(lines):
    mondays = [str(date(2025, 1, 6) + timedelta(weeks=week)) for week in range(7)]
    sales = [
        sale(day, total)
        for day, total in zip(mondays, [98, 100, 102, 110, 111, 99, 10], strict=True)
    ]
    assert lines(
        store_trends.unusual_store_days, fct_sales=[*sales, sale("2025-01-07", 9000)]
    ) == [
        "S1 2025-02-03 111.00 100.0000 2.0000 high",
        "S1 2025-02-17 10.00 100.0000 2.0000 low",
    ]


def test_orphan_check_matches_keys_exactly_and_ignores_null_customers(lines):
    sales = [
        sale("2025-01-05", store="s1"),
        sale("2025-02-05", store="s1", customer_id="K"),
    ]
    snapshots = [make_snapshot("2025-03-01", 1, product="P9")]
    assert lines(
        integrity.orphan_references, fct_sales=sales, fct_inventory_snapshots=snapshots
    ) == [
        "fct_inventory_snapshots product_id P9 1 2025-03-01 2025-03-01",
        "fct_sales customer_id K 1 2025-02-05 2025-02-05",
        "fct_sales store_id s1 2 2025-01-05 2025-02-05",
    ]


def test_reconciliation_tolerates_one_cent_rounding_difference(lines):
    sales = [sale("2025-01-05", 10, unit_price=price) for price in (10.01, 10.02, 9.5)]
    sales.append(
        sale("2025-01-06", 9, unit_price=5, quantity=2, discount=0.1, cost_amount=4.01)
    )
    assert lines(integrity.reconcile_sale_amounts, fct_sales=sales) == [
        "S1 2025-01-01 4 1 1 0.47 1"
    ]


def test_transfer_plan_fills_largest_shortage_from_largest_surplus(lines):
    snapshots = [
        make_snapshot("2025-03-30", units, store)
        for store, units in {"A": 104, "B": 95, "C": 0, "D": 4}.items()
    ]
    sales = [sale("2025-03-20", store=store, quantity=30) for store in "AB"]
    assert lines(
        replenishment.stock_transfer_plan,
        fct_sales=sales,
        fct_inventory_snapshots=snapshots,
    ) == [
        "P1 A C 11",
        "P1 A D 3",
        "P1 B D 4",
    ]


def test_reorder_list_prioritizes_stockouts_and_excludes_inactive_products(lines):
    snapshots = [
        make_snapshot("2025-03-30", units, product=product)
        for product, units in {"P1": 4, "P2": 0, "P9": 0}.items()
    ]
    sales = [sale("2025-03-20", quantity=15)]
    assert lines(
        replenishment.reorder_list, fct_sales=sales, fct_inventory_snapshots=snapshots
    ) == [
        "S1 P1 CRITICAL_LOW 21 42.00 2",
        "S1 P9 OUT_OF_STOCK 10 - 1",
    ]


def test_dead_stock_requires_over_90_days_without_sales(lines):
    snapshots = [
        make_snapshot("2025-03-30", 7, store) for store in ("S1", "S2", "S3")
    ] + [make_snapshot("2025-03-30", 0, "S4")]
    sales = [sale("2024-12-31"), sale("2024-12-30", store="S2")]
    assert lines(
        replenishment.dead_stock, fct_sales=sales, fct_inventory_snapshots=snapshots
    ) == [
        "S2 P1 7 2024-12-30 91 14.00",
        "S3 P1 7 - - 14.00",
    ]


def test_stockout_ends_at_next_in_stock_snapshot(lines):
    snapshots = [
        make_snapshot(f"2025-03-{day}", units)
        for day, units in [(10, 5), (11, 9), (11, 0), (15, 0), (18, 3), (20, 0)]
    ]
    assert lines(stock_history.stockout_spells, fct_inventory_snapshots=snapshots) == [
        "S1 P1 2025-03-11 2 2025-03-18 7",
        "S1 P1 2025-03-20 1 - -",
    ]


def test_stock_is_forward_filled_for_months_without_snapshots(lines):
    snapshots = [
        make_snapshot("2025-01-10", 9),
        make_snapshot("2025-01-31", 4),
        make_snapshot("2025-03-01", 6, product="P9"),
    ]
    sales = [sale("2025-02-05")]
    assert lines(
        stock_history.month_end_stock_value,
        fct_inventory_snapshots=snapshots,
        fct_sales=sales,
    ) == [
        "S1 2025-01-31 1 4 8.00 0 0.00 0.0",
        "S1 2025-02-28 1 4 8.00 0 4.00 0.5",
        "S1 2025-03-31 2 10 8.00 1 0.00 0.0",
    ]


def test_cohort_retention(lines):
    visits = [
        ("K", "2024-12-31"),
        ("K", "2025-02-01"),
        ("K", "2025-02-02"),
        ("L", "2024-12-01"),
        ("M", "2025-02-09"),
    ]
    assert lines(
        customers.cohort_retention,
        fct_sales=[sale(day, customer_id=customer) for customer, day in visits],
    ) == [
        "2024-12-01 0 2 2 20.00 100.00",
        "2024-12-01 2 2 1 20.00 50.00",
        "2025-02-01 0 1 1 10.00 100.00",
    ]


def test_sale_date_change_updates_old_new_and_subsequent_days_in_mart(lines):
    stored = [
        sale("2025-01-31"),
        sale("2025-03-01", sale_id="moved"),
        sale("2025-03-02", 30),
    ]
    feed = [record("moved", "2025-04-01", day="2025-03-05")]
    columns = ("sale_date", "running_monthly_revenue", "change")
    assert lines(maintain_daily_mart, *columns, fct_sales=stored, sales_feed=feed) == [
        "2025-01-31 10.00 same",
        "2025-03-02 30.00 changed",
        "2025-03-05 40.00 new",
    ]


def test_constraint_audit_detects_null_duplicate_and_oversized_values(lines):
    store = {"store_key": 1, "store_name": "😀" * 100, "city": "Ely", "region": "East"}
    stores = [store | {"store_id": "S" * 65}, store | {"store_id": "S2", "city": None}]
    product = {
        "seq": 1,
        "product_id": "P1",
        "product_name": "tea",
        "updated_at": "2025-04-01",
    }
    feed = [product | {"cost_price": "11", "retail_price": "1"}]
    audit = lines(
        constraints.audit_warehouse_constraints,
        dim_stores=stores,
        dim_products=[],
        product_feed=feed,
    )
    assert len(audit) == 47
    assert {
        "fct_sales sale_id 0 True 0 0 0 True",
        "dim_products is_active 1 False 0 - - True",
    } < {*audit}
    assert [line for line in audit if line.endswith("False")] == [
        "dim_products margin_pct 1 True 0 - 1 False",
        "dim_stores city 2 True 1 - 0 False",
        "dim_stores store_id 2 True 0 0 1 False",
        "dim_stores store_key 2 True 0 1 - False",
    ]
