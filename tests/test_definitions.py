"""Check every job that has an exact expected result against its SQL definition."""

import pytest

from tests.comparing import assert_matches_definition, assert_merge_matches_definition
from tillhouse.analytics import (
    baskets,
    bridge,
    customers,
    identity,
    replenishment,
    revenue,
    shrinkage,
    stock_history,
    store_trends,
)
from tillhouse.cleaning import staging
from tillhouse.concurrency import map_concurrently
from tillhouse.marts import jobs as marts
from tillhouse.marts import maintenance
from tillhouse.plans import (
    checkpoint_advance,
    load_run,
    recovery_drills,
    source_to_mart,
)
from tillhouse.quality import (
    completeness,
    integrity,
    profiling,
    rejects,
    tills,
    validation,
)
from tillhouse.sources import deltas, json_documents, till_csv
from tillhouse.warehouse import changes, layout, loads, prices, run_log, schema

# Jobs whose SQL definition has the same name as the job function
JOBS = [
    till_csv.read_sales_csv_files,
    till_csv.csv_header_drift,
    json_documents.read_product_json_files,
    json_documents.read_inventory_api_pages,
    json_documents.audit_api_page_gaps,
    deltas.extract_customer_delta,
    deltas.page_inventory_feed,
    staging.latest_sale_versions,
    staging.clean_sales,
    staging.clean_products,
    staging.clean_customers,
    staging.clean_inventory,
    profiling.parse_sales_feed,
    profiling.profile_sales_feed,
    profiling.late_arrival_report,
    rejects.source_quality_counters,
    rejects.quarantine_rejected_rows,
    validation.validate_sales_records,
    validation.validate_product_records,
    validation.validate_customer_records,
    validation.validate_inventory_records,
    validation.field_violation_counts,
    integrity.orphan_references,
    integrity.reconcile_sale_amounts,
    completeness.missing_store_days,
    tills.sale_correction_rates,
    tills.price_compliance,
    changes.merge_row_counts,
    changes.sales_change_log,
    changes.missed_late_sales,
    checkpoint_advance.advance_checkpoints,
    prices.product_price_history,
    prices.cost_sales_as_of,
    prices.restate_fallback_costs,
    layout.serve_store_sales,
    run_log.run_history,
    run_log.run_quality_trend,
    marts.mart_daily_sales,
    marts.mart_store_sales,
    marts.mart_product_sales,
    marts.mart_average_check,
    marts.mart_top_products,
    marts.mart_inventory_balance,
    marts.latest_stock_levels,
    marts.sales_velocity,
    marts.refresh_all_marts,
    marts.read_mart_rows,
    maintenance.maintain_daily_mart,
    load_run.run_incremental_load,
    load_run.run_full_load,
    load_run.run_with_look_back,
    load_run.run_from_landed_files,
    recovery_drills.resume_interrupted_run,
    recovery_drills.rerun_full_load,
    recovery_drills.reset_checkpoints_and_reload,
    source_to_mart.sources_to_store_mart,
    source_to_mart.sources_to_inventory_mart,
    revenue.sales_rollup,
    revenue.payment_mix_by_store,
    revenue.discount_band_margins,
    revenue.product_abc_classes,
    bridge.price_volume_bridge,
    store_trends.store_rolling_revenue,
    store_trends.like_for_like_growth,
    store_trends.unusual_store_days,
    customers.loyalty_tier_sales,
    customers.cohort_retention,
    customers.customer_rfm_scores,
    identity.customer_identity_clusters,
    baskets.products_bought_together,
    stock_history.month_end_stock_value,
    stock_history.stockout_spells,
    shrinkage.stock_shrinkage,
    replenishment.reorder_list,
    replenishment.dead_stock,
    replenishment.stock_transfer_plan,
    replenishment.store_availability,
]
LOADS = [
    (loads.load_products_dim, "loaded_products", schema.DIM_PRODUCTS),
    (loads.load_customers_dim, "loaded_customers", schema.DIM_CUSTOMERS),
    (loads.load_stores_dim, "loaded_stores", schema.DIM_STORES),
    (loads.load_sales_fact, "loaded_sales", schema.FCT_SALES),
    (loads.guarded_sales_upsert, "guarded_sales", schema.FCT_SALES),
    (loads.load_inventory_snapshots, "loaded_snapshots", schema.FCT_SNAPSHOTS),
]


@pytest.fixture
def on_both_data_sets(spark, awkward_dir, typical_dir):
    return lambda check: map_concurrently(spark, check, [awkward_dir, typical_dir])


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql_definition(spark, on_both_data_sets, job):
    on_both_data_sets(
        lambda data_dir: assert_matches_definition(
            job(spark, data_dir), data_dir, job.__name__
        )
    )


@pytest.mark.parametrize(("job", "definition", "table"), LOADS)
def test_load_matches_sql_definition(spark, on_both_data_sets, job, definition, table):
    on_both_data_sets(
        lambda data_dir: assert_merge_matches_definition(
            job(spark, data_dir), data_dir, definition, table
        )
    )


def test_extraction_audit_matches_sql_definition(spark, on_both_data_sets):
    def check(data_dir):
        audit = deltas.extraction_audit(spark, data_dir).where(
            "extracted_at IS NOT NULL"
        )
        assert_matches_definition(
            audit.drop("extracted_at"), data_dir, "extraction_counts"
        )

    on_both_data_sets(check)


def test_monthly_partitions_match_sql_definition(spark, on_both_data_sets):
    def check(data_dir):
        partitions = layout.write_fact_by_month(spark, data_dir).where("files >= 1")
        assert_matches_definition(partitions.drop("files"), data_dir, "sales_by_month")

    on_both_data_sets(check)
