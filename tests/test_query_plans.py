"""Query plan checks for properties that matter at scale but don't affect results on small datasets."""

import re
from pathlib import Path

import pytest

from tillhouse.analytics import (
    bridge,
    customers,
    replenishment,
    revenue,
    stock_history,
    store_trends,
)
from tillhouse.cleaning.rules import ALL_RULES
from tillhouse.cleaning.steps import clean_latest
from tillhouse.dates import HOLDOUT_START
from tillhouse.marts.jobs import sales_velocity
from tillhouse.models.categories import predict_missing_categories
from tillhouse.models.recommendations import recommend
from tillhouse.quality import integrity, profiling
from tillhouse.sources.feeds import read_feed
from tillhouse.storage.tables import Warehouse, read_tables
from tillhouse.warehouse.schema import DIM_PRODUCTS, FCT_SALES, FCT_SNAPSHOTS


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("rules", ALL_RULES, ids=lambda rules: rules.feed.name)
def test_cleaning_shuffles_once_after_partial_aggregation(
    spark, typical_dir, plan_of, rules
):
    plan = plan_of(clean_latest(read_feed(spark, typical_dir, rules.feed), rules))
    assert re.findall("Exchange|partial_max|Window|Python", plan) == [
        "Exchange",
        "partial_max",
    ]


def test_sales_velocity_pushes_down_date_filter_and_prunes_columns(
    spark, typical_dir, plan_of
):
    plan = plan_of(sales_velocity(spark, typical_dir), "formatted")
    assert "GreaterThanOrEqual(sale_date,2025-03-01)" in plan
    assert (
        "ReadSchema: struct<sale_date:date,store_id:string,product_id:string,quantity:int>"
        in plan
    )


def test_exploded_candidates_are_not_broadcast_even_with_few_customers(
    spark, typical_dir, plan_of
):
    plan = plan_of(
        recommend(*read_tables(spark, typical_dir, FCT_SALES), HOLDOUT_START)
    )
    assert re.findall(r"\w+Join", plan[: plan.index("Generate")]) == [
        "SortMergeJoin",
        "SortMergeJoin",
    ]
    assert re.search(r"SortMergeJoin \[is_chain_list.*, lane#", plan)


def test_category_prediction_does_not_join_on_feature_shared_by_all_products(
    spark, typical_dir, plan_of
):
    [explode_node] = re.findall(
        "Generate explode.*", plan_of(predict_missing_categories(spark, typical_dir))
    )
    assert re.search(
        r"array\(concat\(brand:, lower\(coalesce\(brand#\d+, \)\)\)\)", explode_node
    )


def test_30_day_reports_prune_old_partitions(spark, typical_dir):
    warehouse = Warehouse(spark, typical_dir)
    for table in (FCT_SALES, DIM_PRODUCTS):
        warehouse.replace(table, warehouse.read(table))
    warehouse.replace(FCT_SNAPSHOTS, warehouse.read(FCT_SNAPSHOTS).limit(1))
    fact = warehouse.table(FCT_SALES)
    assert len(fact.partitions) > 12
    # Corrupt the other partitions so that any report that reads them fails
    for file in {*fact.read().inputFiles()} - {
        *fact.read(["2025-03-01", "2025-04-01"]).inputFiles()
    }:
        Path.from_uri(file).write_text("unreadable")
    stock_reports = (
        replenishment.reorder_list,
        replenishment.stock_transfer_plan,
        replenishment.store_availability,
    )
    for report in (sales_velocity, *stock_reports):
        report(spark, warehouse.folder).collect()


def test_rollup_pre_aggregates_before_expand(spark, typical_dir, plan_of):
    plan = plan_of(revenue.sales_rollup(spark, typical_dir))
    assert "HashAggregate" in plan[plan.index("Expand") :]


def test_bridge_scans_fact_table_once(spark, typical_dir, plan_of):
    assert (
        len(
            re.findall(
                "FileScan.*total_amount",
                plan_of(bridge.price_volume_bridge(spark, typical_dir)),
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "report",
    [
        customers.loyalty_tier_sales,
        customers.cohort_retention,
        integrity.orphan_references,
        profiling.profile_sales_feed,
        replenishment.dead_stock,
        replenishment.stock_transfer_plan,
        revenue.sales_rollup,
        revenue.discount_band_margins,
        stock_history.stockout_spells,
        stock_history.estimate_lost_sales,
        store_trends.store_rolling_revenue,
        store_trends.unusual_store_days,
    ],
)
def test_reports_avoid_unscalable_operators(
    spark, typical_dir, many_partitions, plan_of, report
):
    assert not re.findall(
        "Broadcast|Cartesian|SinglePartition|Python",
        plan_of(report(spark, typical_dir)),
    )
