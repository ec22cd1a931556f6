"""Check sketches against exact results, and the lost-sales estimate against a reference implementation."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, when

from tests.awkward_data import write_tables
from tests.comparing import connect, get_sql_definitions, rows_of
from tillhouse.analytics import sketches
from tillhouse.analytics.stock_history import (
    CHAIN_PRIOR_WEIGHT_DAYS,
    estimate_lost_sales,
)
from tillhouse.dates import PERIOD_CLOSE_DATE


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_unique_customers_are_within_tolerance_at_every_grouping_level(
    spark, data_dir
):
    with connect(data_dir) as connection:
        exact_counts = connection.sql("""
            SELECT ['store_month', 'store', 'month', 'total'][grouping(store_id, period) + 1],
                   coalesce(store_id, 'ALL'), coalesce(period, 'ALL'), count(*), count(DISTINCT customer_id)
            FROM (SELECT *, strftime(sale_date, '%Y-%m') AS period FROM fct_sales WHERE customer_id IS NOT NULL)
            GROUP BY CUBE (store_id, period)""").fetchall()
    estimated = rows_of(sketches.approx_unique_customers(spark, data_dir))
    for (*labels, estimate), (*expected_labels, exact_count) in zip(
        estimated, sorted(exact_counts), strict=True
    ):
        assert labels == expected_labels
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_quantiles_are_observed_amounts_within_rank_error(spark, data_dir):
    with connect(data_dir) as connection:
        store_amounts = dict(
            connection.sql(
                "SELECT store_id, list(total_amount) FROM fct_sales GROUP BY 1"
            ).fetchall()
        )
    stores = sketches.approx_check_quantiles(spark, data_dir).collect()
    assert len(stores) == len(store_amounts)
    for store in stores:
        amounts = store_amounts[store.store_id]
        assert store.checks == len(amounts)
        for name, probability in sketches.QUANTILES.items():
            assert store[name] in amounts
            assert (
                sum(amount < store[name] for amount in amounts)
                <= (probability + 0.002) * len(amounts) + 1
            )
            assert (
                sum(amount <= store[name] for amount in amounts)
                >= (probability - 0.002) * len(amounts) - 1
            )


def test_finds_frequent_products_when_cardinality_exceeds_sketch_capacity(
    spark, many_partitions
):
    num_rows, row_id = 500_000, col("id")
    product = (
        when(row_id % 2 == 0, " half\t")
        .when(row_id % 500 == 1, "frequent")
        .when(row_id % 2000 == 3, "rare")
        .otherwise(row_id.cast("string"))
    )
    records = spark.range(0, num_rows, numPartitions=5).select(
        product.alias("product_id")
    )
    blanks = spark.sql("SELECT explode(array(NULL, '', ' '))")
    result = rows_of(sketches.find_frequent_products(records.union(blanks)))
    assert result == [
        ("frequent", pytest.approx(num_rows / 500, abs=num_rows / 1000), num_rows),
        ("half", pytest.approx(num_rows / 2, abs=num_rows / 1000), num_rows),
    ]


def test_lost_sales_equal_expected_stockout_demand_minus_actual_sales(spark, tmp_path):
    start = date(2025, 1, 1)
    stock_levels = [("S1", 0, 50), ("S1", 20, 0), ("S1", 25, 50), ("S2", 0, 50)]
    snapshots = [
        {
            "snapshot_key": key,
            "store_id": store,
            "snapshot_date": start + timedelta(day),
            "quantity_on_hand": on_hand,
        }
        for key, (store, day, on_hand) in enumerate(stock_levels)
    ]
    sales = [
        {
            "store_id": store,
            "sale_date": start + timedelta(day),
            "quantity": 2,
            "total_amount": Decimal(6),
        }
        for store in ("S1", "S2")
        for day in range(30)
        if store == "S2" or not 21 <= day < 25
    ]
    input_dir = write_tables(
        tmp_path,
        fct_inventory_snapshots=[row | {"product_id": "P1"} for row in snapshots],
        fct_sales=[row | {"product_id": "P1"} for row in sales],
    )
    lost_sales = estimate_lost_sales(spark, input_dir, as_of=start + timedelta(29))
    assert rows_of(lost_sales) == [("S1", 1, 5, 8, 24)]


def reference_lost_sales(data_dir):
    """Compute lost sales per store by iterating over the daily stock and sales of each store-product pair."""
    with connect(data_dir) as connection:
        stock_levels = {
            row[:3]: row[3]
            for row in connection.sql(get_sql_definitions()["daily_stock"]).fetchall()
        }
        query = "SELECT store_id, product_id, sale_date, sum(quantity), sum(total_amount) FROM fct_sales GROUP BY ALL"
        daily_sales = {row[:3]: row[3:] for row in connection.sql(query).fetchall()}
        list_prices = dict(
            connection.sql(
                "SELECT product_id, retail_price FROM dim_products"
            ).fetchall()
        )

    store_product_stats = defaultdict(Counter)
    product_totals = defaultdict(Counter)
    first_day = min(day for _, _, day in stock_levels)
    for store, product in {key[:2] for key in stock_levels}:
        on_hand = None
        for day in (
            first_day + timedelta(offset)
            for offset in range((PERIOD_CLOSE_DATE - first_day).days + 1)
        ):
            on_hand = stock_levels.get((store, product, day), on_hand)
            units, revenue = daily_sales.get((store, product, day), (0, 0))
            if on_hand is not None and on_hand <= 0:
                store_product_stats[store, product].update(days_out=1, units_out=units)
            elif on_hand is not None:
                store_product_stats[store, product].update(days=1, units=units)
                product_totals[product].update(
                    days=1, units=units, revenue=float(revenue)
                )

    stores = defaultdict(Counter)
    for (store, product), stats in store_product_stats.items():
        totals = product_totals[product]
        prior_units = CHAIN_PRIOR_WEIGHT_DAYS * totals["units"] / max(totals["days"], 1)
        daily_rate = (stats["units"] + prior_units) / (
            stats["days"] + CHAIN_PRIOR_WEIGHT_DAYS
        )
        lost_units = max(daily_rate * stats["days_out"] - stats["units_out"], 0)
        price = (
            totals["revenue"] / totals["units"]
            if totals["units"]
            else list_prices.get(product, 0)
        )
        if stats["days_out"]:
            stores[store].update(
                products=1,
                days=stats["days_out"],
                units=lost_units,
                revenue=lost_units * max(float(price), 0),
            )
    return {store: tuple(metrics.values()) for store, metrics in stores.items()}


def test_lost_sales_match_reference(spark, awkward_dir):
    expected = {
        store: pytest.approx(row, abs=0.01)
        for store, row in reference_lost_sales(awkward_dir).items()
    }
    estimated = estimate_lost_sales(spark, awkward_dir).collect()
    assert {
        store: tuple(map(float, metrics)) for store, *metrics in estimated
    } == expected
