from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.awkward_data import write_tables
from tests.comparing import rows_of
from tillhouse.marts.refresh import MARTS, read_mart, refresh_marts
from tillhouse.storage.tables import Warehouse

AS_OF = date(2025, 3, 2)
SALES = [
    # store_id, product_id, sale_date, quantity, total_amount
    ("S1", "P1", date(2025, 1, 30), 50, "10.00"),
    ("S1", "P1", date(2025, 1, 31), 3, "0.01"),
    ("S1", "P2", date(2025, 1, 31), 1, "5.00"),
    ("S2", "P2", date(2025, 2, 3), 1, "5.01"),
    ("S2", "P3", date(2025, 2, 3), 1, "10.00"),
]
STOCK_LEVELS = [("S1", "P1", 10), ("S1", "P2", 0), ("S2", "P2", 2), ("S2", "P9", 5000)]


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    sales = [
        {
            "sale_id": f"T{i}",
            "store_id": store_id,
            "product_id": product_id,
            "sale_date": sale_date,
            "quantity": quantity,
        }
        | {
            "total_amount": Decimal(total),
            "cost_amount": Decimal(1),
            "profit_amount": Decimal(total) - 1,
        }
        for i, (store_id, product_id, sale_date, quantity, total) in enumerate(SALES)
    ]
    snapshots = [
        {
            "snapshot_key": i,
            "store_id": store_id,
            "product_id": product_id,
            "quantity_on_hand": on_hand,
        }
        | {"reorder_level": 2, "snapshot_date": AS_OF}
        for i, (store_id, product_id, on_hand) in enumerate(
            [("S1", "P1", 0), *STOCK_LEVELS]
        )
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("marts"),
        fct_sales=sales,
        fct_inventory_snapshots=snapshots,
    )
    warehouse = Warehouse(spark, data_dir)
    refresh_marts(warehouse, AS_OF)
    return warehouse


def collect_mart_rows(warehouse, mart_name, *columns):
    """Return the selected columns as tuples of strings, ordered by the mart's ``position`` column."""
    return [
        tuple(map(str, row[1:]))
        for row in rows_of(read_mart(warehouse, mart_name), "position", *columns)
    ]


def test_growth_uses_previous_trading_day_and_running_total_resets_monthly(refreshed):
    assert collect_mart_rows(
        refreshed,
        "dm_daily_sales",
        "running_monthly_revenue",
        "prev_day_revenue",
        "dod_growth_pct",
    ) == [
        ("10.00", "None", "0.00"),
        ("15.01", "10.00", "-49.90"),
        ("15.01", "5.01", "199.60"),
    ]


def test_stores_with_equal_revenue_share_a_rank(refreshed):
    assert collect_mart_rows(
        refreshed,
        "dm_store_sales",
        "store_name",
        "revenue_rank",
        "store_revenue_share_pct",
    ) == [
        ("Store S1", "1", "50.00"),
        ("Store S2", "1", "50.00"),
    ]


def test_overall_average_check_is_unweighted_mean_of_rounded_daily_averages(refreshed):
    columns = (
        "avg_check_amount",
        "store_overall_avg_check",
        "check_deviation_from_avg",
    )
    assert collect_mart_rows(refreshed, "dm_average_check", *columns) == [
        ("10.00", "6.26", "3.75"),
        ("2.51", "6.26", "-3.75"),
        ("7.51", "7.51", "0.00"),
    ]


def test_tied_products_share_overall_rank_but_not_category_rank(refreshed):
    assert collect_mart_rows(
        refreshed, "dm_top_products", "product_name", "rank_in_category", "overall_rank"
    ) == [
        ("Product P1", "1", "1"),
        ("Product P2", "2", "1"),
        ("Product P3", "3", "2"),
    ]


def test_stock_status_uses_latest_snapshot_and_trailing_30_day_sales(refreshed):
    assert collect_mart_rows(
        refreshed,
        "dm_inventory_balance",
        "quantity_on_hand",
        "days_of_stock_remaining",
        "stock_status",
    ) == [
        ("0", "0.0", "OUT_OF_STOCK"),
        ("2", "66.7", "CRITICAL_LOW"),
        ("10", "100.0", "OVERSTOCK"),
        ("5000", "999.0", "OPTIMAL"),
    ]


@pytest.mark.parametrize("name", MARTS)
def test_mart_rows_have_refresh_timestamps_and_unique_ids(refreshed, name):
    rows = refreshed.read(MARTS[name].table).collect()
    assert rows and all(isinstance(row.refreshed_at, datetime) for row in rows)
    if MARTS[name].has_row_id:
        assert len({row.id for row in rows}) == len(rows)


def test_rejects_unknown_marts_and_out_of_range_limits(refreshed):
    with pytest.raises(ValueError, match="no mart"):
        refresh_marts(refreshed, AS_OF, ["dm_weather"])
    with pytest.raises(ValueError, match="no mart"):
        read_mart(refreshed, "dm_weather")
    for limit in (0, 501):
        with pytest.raises(ValueError, match="limit"):
            read_mart(refreshed, "dm_daily_sales", limit)
