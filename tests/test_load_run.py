"""The source files in these tests contain synthetic data."""

import json
import re
from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.awkward_data import CHECKPOINT, write_table, write_tables
from tests.comparing import assert_equals_sql, get_sql_definitions, rows_of
from tillhouse import cli
from tillhouse.analytics.replenishment import reorder_list
from tillhouse.cleaning.gate import QualityGate
from tillhouse.dates import FEED_RUN_DATE
from tillhouse.marts.refresh import INVENTORY_BALANCE, MARTS, STORE_SALES, refresh_mart
from tillhouse.plans.load_run import feed_loader
from tillhouse.plans.recovery_drills import record_run_audit
from tillhouse.plans.source_to_mart import (
    sources_to_inventory_mart,
    sources_to_store_mart,
)
from tillhouse.plans.upkeep import expire_replaced_data, record_source_history
from tillhouse.sources.checkpoints import read_checkpoints
from tillhouse.sources.feeds import FEEDS, INVENTORY_FEED, InvalidDeliveryError
from tillhouse.storage.tables import Warehouse
from tillhouse.streaming.stock import ALERTS
from tillhouse.warehouse.run_log import LOAD_RUNS
from tillhouse.warehouse.schema import DIM_STORES, FCT_SALES, FCT_SNAPSHOTS

SALE = {
    "store_id": "S1",
    "product_id": "P1",
    "sale_date": "2025-03-31",
    "quantity": "1",
    "unit_price": "10",
}
ALL_CHECKPOINTS = [
    {"source_name": feed.name, "last_extracted_at": CHECKPOINT} for feed in FEEDS
]


def test_audit_log_records_failed_run_and_retry(spark, awkward_dir):
    failed_run, retry_run = (
        record_run_audit(spark, awkward_dir).orderBy("attempt").collect()
    )

    assert (
        failed_run.status,
        failed_run.rows_extracted,
        failed_run.rows_loaded,
        failed_run.source_metrics,
    ) == ("FAILED", 0, 0, None)
    assert "inventory_api at attempt 3" in failed_run.error_message
    assert (retry_run.status, retry_run.error_message) == ("SUCCESS", None)
    assert failed_run.run_id != retry_run.run_id
    for run in (failed_run, retry_run):
        assert run.run_type == "INCREMENTAL" and re.fullmatch(
            "RUN_[0-9A-F]{12}", run.run_id
        )
        elapsed = (run.finished_at - run.started_at).total_seconds()
        assert float(run.duration_seconds) == pytest.approx(elapsed, abs=0.006)

    metrics = json.loads(retry_run.source_metrics)
    assert list(metrics["marts"]) == list(MARTS) and list(metrics["sources"]) == [
        feed.name for feed in FEEDS
    ]
    sources = metrics["sources"].values()
    assert retry_run.rows_extracted == sum(source["extracted"] for source in sources)
    assert retry_run.rows_loaded == sum(source["valid"] for source in sources) > 0
    for source in sources:
        assert (
            source["input"]
            == source["extracted"]
            == source["valid"] + source["duplicates"] + source["dropped"]
        )
        assert source["valid"] == source["staged"] == source["merged"]
    assert metrics["sources"]["sales_csv"]["merged"] == 0


def test_rerun_after_crash_does_not_duplicate_snapshots(spark, awkward_dir):
    def crash_after_inventory_merge(source_name):
        if source_name == INVENTORY_FEED.name:
            raise SystemExit

    loader = feed_loader(spark, awkward_dir)
    previous_runs_df = loader.warehouse.read(LOAD_RUNS)
    with pytest.raises(SystemExit):
        replace(loader, after_merge=crash_after_inventory_merge).run(FEED_RUN_DATE)
    sales_after_crash = rows_of(loader.warehouse.read(FCT_SALES))
    summary_df = loader.run(FEED_RUN_DATE).summary()

    columns = ["name", "checkpoint", "table_rows", "control_total"]
    expected_sql = f"SELECT {', '.join(columns)} FROM ({get_sql_definitions()['run_incremental_load']})"
    assert_equals_sql(summary_df.select(*columns), awkward_dir, expected_sql)
    assert rows_of(loader.warehouse.read(FCT_SALES)) == sales_after_crash
    assert rows_of(
        loader.warehouse.read(LOAD_RUNS).exceptAll(previous_runs_df), "status"
    ) == [("RUNNING",), ("SUCCESS",)]


def test_rejects_unknown_run_types_and_sources(spark, awkward_dir):
    loader = feed_loader(spark, awkward_dir)
    with pytest.raises(ValueError, match="FULL or INCREMENTAL"):
        loader.run(FEED_RUN_DATE, "weekly")
    with pytest.raises(ValueError, match="exactly these sources"):
        replace(
            loader,
            providers={**loader.providers, "returns": loader.providers["sales_csv"]},
        )


def test_missing_required_column_fails_run(spark, awkward_dir):
    loader = feed_loader(spark, awkward_dir)
    missing_price_df = loader.providers["sales_csv"](None).drop("unit_price")
    with pytest.raises(
        InvalidDeliveryError, match="sales_csv lacks the required columns unit_price"
    ):
        replace(
            loader,
            providers={**loader.providers, "sales_csv": lambda _: missing_price_df},
        ).run(FEED_RUN_DATE)

    assert loader.warehouse.table(FCT_SALES).version.number == 0
    assert read_checkpoints(loader.warehouse)["sales_csv"] == CHECKPOINT
    assert (
        loader.warehouse.read(LOAD_RUNS)
        .where("error_message LIKE 'BadDelivery%'")
        .count()
        == 1
    )


def test_quality_gate_checks_small_batches_and_ignores_previously_rejected_records(
    spark, tmp_path
):
    def make_sale(seq, day, quantity):
        return SALE | {
            "seq": seq,
            "sale_id": f"T{seq}",
            "updated_at": f"2025-05-{day}",
            "quantity": quantity,
        }

    records = [*(make_sale(seq, 10, "1") for seq in range(9)), make_sale(9, 30, "none")]
    loader = replace(
        feed_loader(spark, write_tables(tmp_path, sales_feed=records)),
        gate=QualityGate(0.2),
    )
    loader.run(FEED_RUN_DATE)
    assert loader.run(FEED_RUN_DATE).record.rows_extracted == 1

    write_table(
        tmp_path / "sales_feed.parquet",
        "sales_feed",
        [*records, make_sale(10, 20, "-1"), make_sale(11, 20, "x")],
    )
    with pytest.raises(
        InvalidDeliveryError, match="2 of the 2 new records of sales_csv"
    ):
        loader.run(FEED_RUN_DATE)


def test_source_without_timestamps_is_fully_loaded_and_deduplicated_by_sequence(
    spark, tmp_path
):
    records = [
        SALE | {"seq": seq, "sale_id": "T1", "quantity": str(9 - seq)}
        for seq in (1, 3, 2)
    ]
    loader = feed_loader(
        spark, write_tables(tmp_path, sales_feed=records, load_state=ALL_CHECKPOINTS)
    )
    pq.write_table(
        pq.read_table(feed_path := tmp_path / "sales_feed.parquet").drop_columns(
            "updated_at"
        ),
        feed_path,
    )
    loader.run(FEED_RUN_DATE, run_time=datetime(2026, 1, 1, 6))
    assert rows_of(loader.warehouse.read(FCT_SALES), "quantity", "updated_at") == [
        (6, datetime(2026, 1, 1, 6))
    ]
    assert read_checkpoints(loader.warehouse)["sales_csv"] == CHECKPOINT


def test_lookback_does_not_recompute_costs_or_apply_stale_updates(spark, tmp_path):
    def make_sale(sale_id, hours_before):
        updated_at = str(CHECKPOINT - timedelta(hours=hours_before))
        return SALE | {
            "seq": hours_before,
            "sale_id": sale_id,
            "updated_at": updated_at,
        }

    def make_product(cost, updated_at):
        prices = {"cost_price": str(cost), "retail_price": "10"}
        return prices | {
            "seq": cost,
            "product_id": "P1",
            "product_name": "tea",
            "updated_at": updated_at,
        }

    sales = [make_sale("again", 1), make_sale("corrected", 2) | {"quantity": "5"}]
    data_dir = write_tables(
        tmp_path,
        sales_feed=[*sales, make_sale("last", 0)],
        product_feed=[make_product(4, "2025-03-01")],
    )
    loader = replace(feed_loader(spark, data_dir), look_back=timedelta(days=7))
    loader.run(FEED_RUN_DATE)
    next_sales = [sales[0], make_sale("corrected", 3), make_sale("late", 4)]
    write_tables(
        tmp_path, sales_feed=next_sales, product_feed=[make_product(9, "2025-04-01")]
    )
    loader.run(FEED_RUN_DATE)

    expected = [("again", 1, 4), ("corrected", 5, 20), ("last", 1, 4), ("late", 1, 9)]
    assert (
        rows_of(loader.warehouse.read(FCT_SALES), "sale_id", "quantity", "cost_amount")
        == expected
    )
    assert read_checkpoints(loader.warehouse)["sales_csv"] == CHECKPOINT


@pytest.mark.parametrize(
    ("job", "mart"),
    [
        (sources_to_store_mart, STORE_SALES),
        (sources_to_inventory_mart, INVENTORY_BALANCE),
    ],
)
def test_mart_built_from_sources_matches_warehouse_refresh(
    spark, awkward_dir, job, mart
):
    warehouse = Warehouse(spark, awkward_dir)
    assert rows_of(job(spark, awkward_dir, warehouse.folder)) == rows_of(
        refresh_mart(warehouse, mart, FEED_RUN_DATE)
    )


def test_each_run_records_source_metrics(spark, awkward_dir):
    history_df = record_source_history(spark, awkward_dir)
    counters_sql = get_sql_definitions()["source_quality_counters"]
    metrics_df = history_df.select(
        "run_number", "source_name", *history_df.columns[-6:]
    )
    for run_number, sql in enumerate(
        [get_sql_definitions()["on_deltas"].replace("$1", counters_sql), counters_sql],
        1,
    ):
        assert_equals_sql(
            metrics_df.where(f"run_number = {run_number}").drop("run_number"),
            awkward_dir,
            sql,
        )
    for row in history_df.collect():
        started_at, finished_at = map(
            datetime.fromisoformat, (row.started_at, row.finished_at)
        )
        assert (started_at.isoformat(), finished_at.isoformat()) == (
            row.started_at,
            row.finished_at,
        )
        assert started_at <= row.extracted_at <= finished_at and row.origin.startswith(
            awkward_dir
        )
    assert rows_of(
        history_df.where("source_name = 'sales_csv'"),
        "run_number",
        "run_type",
        "checkpoint_used",
    ) == [
        (1, "INCREMENTAL", CHECKPOINT),
        (2, "FULL", None),
    ]


def test_expiry_retains_only_current_rows(spark, awkward_dir, warehouse):
    table_stats = {
        row.table_name: row
        for row in expire_replaced_data(spark, awkward_dir, warehouse.folder).collect()
    }
    assert len(table_stats) == 11 and all(
        row.rows_kept == row.table_rows > 0 for row in table_stats.values()
    )
    assert all(
        table_stats[name].files_removed and table_stats[name].bytes_freed
        for name in [FCT_SALES.name, *MARTS]
    )

    mart_summary_df = (
        feed_loader(spark, awkward_dir, warehouse.folder)
        .run(FEED_RUN_DATE)
        .summary()
        .where("name LIKE 'dm_%'")
    )
    assert rows_of(mart_summary_df, "name", "table_rows", "control_total") == sorted(
        table_stats[name][:3] for name in MARTS
    )


def test_lookback_loads_late_arriving_sales_but_not_old_inventory_snapshots(
    spark, tmp_path
):
    store_product_key = {"store_id": "S1", "product_id": "P1"}
    late_records = [
        store_product_key
        | {"seq": age, "updated_at": str(CHECKPOINT - timedelta(hours=age))}
        for age in (1, 3)
    ]
    sale = {"sale_date": "2025-03-31", "quantity": "1", "unit_price": "2"}
    data_dir = write_tables(
        tmp_path,
        sales_feed=[
            record | sale | {"sale_id": f"T{record['seq']}"} for record in late_records
        ],
        inventory_feed=[record | {"quantity_on_hand": "5"} for record in late_records],
        load_state=ALL_CHECKPOINTS,
    )
    loader = replace(feed_loader(spark, data_dir), look_back=timedelta(hours=2))
    loader.run(FEED_RUN_DATE)
    assert rows_of(loader.warehouse.read(FCT_SALES), "sale_id") == [("T1",)]
    assert loader.warehouse.read(FCT_SNAPSHOTS).isEmpty()


def test_cli_loads_new_warehouse_from_files(warehouse, tmp_path, capsys):
    source_dir = tmp_path / "sources"
    source_dir.mkdir()
    base_record = {"product_id": "P1", "updated_at": "2025-05-01"}
    file_contents = {
        "sales": "sale_id,sale_date,store_id,product_id,quantity,unit_price,updated_at\n"
        "T1,2025-05-02,S1,P1,3,2.50,2025-05-02\n",
        "product": json.dumps(
            [
                base_record
                | {"product_name": "tea", "cost_price": 1, "retail_price": 2.5}
            ]
        ),
        "inventory": json.dumps(
            {"items": [base_record | {"store_id": "D1", "quantity_on_hand": 4}]}
        ),
    }
    options = []
    for name, text in file_contents.items():
        (source_dir / name).write_text(text)
        options += [f"--{name}-files", str(source_dir / name)]

    def run_cli(*args):
        cli.main([*args, "--warehouse", warehouse.folder])
        return capsys.readouterr().out

    run_record = json.loads(
        run_cli("run", "--data-dir", str(source_dir), "--date", "2025-05-03", *options)
    )
    assert (
        run_record["status"],
        run_record["rows_loaded"],
        run_record["total_sales_volume"],
    ) == ("SUCCESS", 3, "7.50")
    assert rows_of(
        warehouse.read(FCT_SALES), "sale_key", "total_amount", "cost_amount"
    ) == [(1, 7.5, 3)]
    assert rows_of(warehouse.read(DIM_STORES), "store_key", "store_name") == [
        (1, "Store S1"),
        (2, "Store D1"),
    ]
    assert rows_of(warehouse.read(FCT_SNAPSHOTS), "snapshot_date") == [
        (date(2025, 5, 3),)
    ]

    assert rows_of(
        reorder_list(warehouse.spark, warehouse.folder), "store_id", "order_quantity"
    ) == [("D1", 6)]

    inventory_record = base_record | {
        "seq": 1,
        "store_id": "D1",
        "quantity_on_hand": "0",
        "received_at": CHECKPOINT,
    }
    write_table(
        source_dir / "inventory_feed.parquet", "inventory_feed", [inventory_record]
    )
    run_cli("stream", "stock-alerts", "--data-dir", str(source_dir))
    assert rows_of(warehouse.read(ALERTS), "store_id", "stock_status") == [
        ("D1", "OUT_OF_STOCK")
    ]

    assert (
        datetime.fromisoformat(run_record["started_at"]).isoformat()
        == run_record["started_at"]
    )
    assert run_record["run_id"] in run_cli("history")
    assert str(source_dir / "sales") in run_cli("sources", run_record["run_id"])
    assert run_cli("audit") == ""
    run_cli(
        "export-sales",
        "2025-05-02",
        "2025-05-02",
        str(tmp_path / "export"),
        "--store",
        "S1",
    )
    assert pq.read_table(tmp_path / "export")["total_amount"].to_pylist() == [
        Decimal("7.50")
    ]
    assert "CRITICAL_LOW" in run_cli("show-mart", "dm_inventory_balance")
    assert "7.50" in run_cli("refresh-marts", "--mart", "dm_daily_sales")
    assert "dm_daily_sales" in run_cli("unused-data")
    assert len(read_checkpoints(warehouse)) == 3
    run_cli("reset-checkpoints")
    assert read_checkpoints(warehouse) == {}
