from datetime import datetime

import pytest

from tests.comparing import connect, get_sql_definitions, rows_of
from tillhouse.frames import create_local_df
from tillhouse.plans import backfill
from tillhouse.sources.checkpoints import read_checkpoints
from tillhouse.sources.feeds import SALES_FEED
from tillhouse.storage.tables import Warehouse
from tillhouse.warehouse.schema import FCT_SALES


def reference_backfill(data_dir):
    """Simulate the monthly loads in plain Python and return the expected report rows."""
    with connect(data_dir) as connection:
        validated = connection.sql(get_sql_definitions()["judged_sales"])
        records = [
            dict(zip(validated.columns, row, strict=True))
            for row in validated.fetchall()
        ]
        fact = dict(
            connection.sql("SELECT sale_id, total_amount FROM fct_sales").fetchall()
        )
        checkpoint = dict(
            connection.sql(get_sql_definitions()["source_checkpoints"]).fetchall()
        )["sales_csv"]
    for record in records:
        record["month"] = record["received_at"].date().replace(day=1)

    reports = []
    for month in sorted({record["month"] for record in records}):
        received = [record for record in records if record["month"] <= month]
        delta = [
            record
            for record in received
            if (record["updated_at"] or datetime.min) > checkpoint
        ]
        update_times = [
            record["updated_at"] for record in received if record["month"] == month
        ]
        missed_count = sum(time <= checkpoint for time in update_times if time)
        versions = sorted(
            (record for record in delta if record["place"]),
            key=lambda record: -record["place"],
        )
        cleaned = [
            sale
            for sale in {record["sale_id"]: record for record in versions}.values()
            if not sale["flaw"]
        ]
        updated_count = sum(sale["sale_id"] in fact for sale in cleaned)
        fact |= {sale["sale_id"]: sale["total_amount"] for sale in cleaned}
        checkpoint = max((sale["updated_at"] for sale in cleaned), default=checkpoint)
        counts = (len(delta), len(cleaned) - updated_count, updated_count, missed_count)
        reports.append((month, *counts, checkpoint, len(fact), sum(fact.values())))
    return reports


def test_monthly_loads_match_reference(spark, typical_dir):
    assert rows_of(
        backfill.replay_monthly_loads(spark, typical_dir)
    ) == reference_backfill(typical_dir)


def test_backfill_interrupted_before_checkpoint_resumes_from_next_month(
    spark, awkward_dir, monkeypatch
):
    def simulate_crash(*args):
        raise SystemExit

    warehouse = Warehouse(spark, awkward_dir)
    expected = reference_backfill(awkward_dir)
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(backfill, "save_checkpoints", simulate_crash)
        backfill.replay_monthly_loads(spark, awkward_dir, warehouse.folder)
    assert rows_of(backfill.build_backfill_report(warehouse)) == expected[:1]

    report = backfill.replay_monthly_loads(spark, awkward_dir, warehouse.folder)
    assert rows_of(report) == expected
    assert [(read_checkpoints(warehouse)["sales_csv"],)] == rows_of(
        report, "checkpoint"
    )[-1:]


def test_corrections_across_all_dates_avoid_rewriting_most_rows(
    spark, warehouse, many_partitions
):
    def make_record(i, month):
        sale = {
            "sale_id": f"T{i}",
            "sale_date": f"2025-01-{1 + i // 20:02}",
            "quantity": str(month),
        }
        timestamps = {
            "updated_at": f"2025-{month:02}-25",
            "received_at": datetime(2025, month, 26),
        }
        return {
            "seq": 1000 * month + i,
            "store_id": "S1",
            "product_id": "P1",
            "unit_price": "1",
            **sale,
            **timestamps,
        }

    records = [make_record(i, 1) for i in range(400)] + [
        make_record(i, 2) for i in range(0, 400, 10)
    ]
    months = backfill.backfill_sales(
        warehouse, create_local_df(spark, records, SALES_FEED.schema)
    )
    january_files, february_files = (
        {*warehouse.read(FCT_SALES).inputFiles()} for _ in months
    )
    assert (
        january_files & february_files
        and spark.read.parquet(*january_files & february_files).count() >= 300
    )
    assert rows_of(
        backfill.build_backfill_report(warehouse), "fact_rows", "fact_revenue"
    ) == [(400, 400), (400, 440)]
