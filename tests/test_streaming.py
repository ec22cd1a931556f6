"""Tests that streaming results are independent of micro-batch boundaries, record order and restarts."""

import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_data import CHECKPOINT, write_table
from tests.comparing import assert_matches_definition, assert_merge_matches_definition
from tillhouse.storage.tables import Draft, StoredTable
from tillhouse.streaming import empty_shelves, live_totals, stock, upserts
from tillhouse.streaming.batches import Trigger
from tillhouse.streaming.live_totals import COUNTED_SALES, STORE_DAY_REVENUE
from tillhouse.warehouse.schema import DIM_PRODUCTS, FCT_SALES

STREAMS = [
    upserts.stream_sales_upsert,
    upserts.stream_products_upsert,
    stock.stream_inventory_snapshots,
    stock.stream_stock_alerts,
    live_totals.stream_store_day_revenue,
    live_totals.stream_feed_quality,
    empty_shelves.stream_sales_of_empty_shelves,
]
UPSERT_TARGETS = {
    upserts.stream_sales_upsert: ("streamed_sales", FCT_SALES),
    upserts.stream_products_upsert: ("streamed_products", DIM_PRODUCTS),
}
NUM_BATCHES = 3


def assert_final_result(stream, result, data_dir):
    if stream in UPSERT_TARGETS:
        assert_merge_matches_definition(result, data_dir, *UPSERT_TARGETS[stream])
    else:
        assert_matches_definition(result, data_dir, stream.__name__)


def write_feed_batch(source_dir: str, input_dir: Path, batch_index: int) -> None:
    """Write one batch of each feed to its streaming input directory."""
    for feed in Path(source_dir).glob("*_feed.parquet"):
        records = pq.read_table(feed)
        (input_dir / feed.name).mkdir(exist_ok=True)
        pq.write_table(
            records[batch_index::NUM_BATCHES],
            input_dir / feed.name / f"part-{batch_index}.parquet",
        )


@pytest.mark.parametrize("stream", STREAMS)
def test_single_batch_matches_expected_result(spark, typical_dir, stream):
    assert_final_result(stream, stream(spark, typical_dir), typical_dir)


@pytest.mark.parametrize("stream", STREAMS)
def test_recovers_from_mid_batch_failure_with_out_of_order_records(
    spark, awkward_dir, tmp_path, monkeypatch, stream
):
    input_dir = shutil.copytree(
        awkward_dir, tmp_path / "live", ignore=shutil.ignore_patterns("*_feed.parquet")
    )
    original_publish = Draft.publish

    def fail_after_first_commit_of_second_batch(draft, **metadata):
        published = original_publish(draft, **metadata)
        if published.version.number == 2:
            raise OSError("made-up loss of the application")
        return published

    def run_stream():
        trigger = Trigger(files_per_batch=1, retention=timedelta())
        return stream(spark, str(input_dir), str(tmp_path / "warehouse"), trigger)

    write_feed_batch(awkward_dir, input_dir, 0)
    write_feed_batch(awkward_dir, input_dir, 1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up loss"
    ):
        patch.setattr(Draft, "publish", fail_after_first_commit_of_second_batch)
        run_stream()
    write_feed_batch(awkward_dir, input_dir, 2)
    monkeypatch.setattr(
        "tillhouse.streaming.batches.MOST_SMALL_FOLDERS", 2
    )  # triggers compaction after the last batch
    assert_final_result(stream, run_stream(), awkward_dir)


@pytest.mark.parametrize(
    ("stream", "feed", "tables"),
    [
        (upserts.stream_sales_upsert, "sales_feed", [FCT_SALES]),
        (upserts.stream_products_upsert, "product_feed", [DIM_PRODUCTS]),
        (
            live_totals.stream_store_day_revenue,
            "sales_feed",
            [COUNTED_SALES, STORE_DAY_REVENUE],
        ),
        (
            stock.stream_stock_alerts,
            "inventory_feed",
            [stock.RECENT_COUNTS, stock.ALERTS],
        ),
    ],
)
def test_incremental_batch_avoids_full_scans_and_rewrites_one_file_per_table(
    warehouse, tmp_path, many_partitions, monkeypatch, stream, feed, tables
):
    amounts = dict.fromkeys(
        ["quantity", "unit_price", "retail_price", "quantity_on_hand"], "1"
    )
    history = [
        {
            "seq": seq,
            "sale_id": f"T{seq}",
            "store_id": f"S{seq % 20}",
            "product_id": f"P{seq}",
            "product_name": "tea",
        }
        | {
            "sale_date": f"2025-{1 + seq % 12:02}-01",
            "updated_at": "2025-12-30",
            "received_at": CHECKPOINT,
            **amounts,
        }
        for seq in range(480)
    ]
    correction = (
        history[0]
        | dict.fromkeys(amounts, "2")
        | {"seq": 999, "updated_at": "2025-12-31"}
    )
    feed_dir = tmp_path / "live" / f"{feed}.parquet"
    scratch_dir = Path(warehouse.spark.conf.get("spark.checkpoint.dir"))
    feed_dir.mkdir(parents=True)
    write_table(feed_dir / "history.parquet", feed, history)
    stream(warehouse.spark, str(feed_dir.parent), warehouse.folder)
    files_before = [{*warehouse.read(table).inputFiles()} for table in tables]
    scratch_before = {*scratch_dir.iterdir()}

    original_read = StoredTable.read
    fully_scanned_tables = []

    def spy_read(snapshot, parts=None):
        if parts is None and snapshot.partitions:
            fully_scanned_tables.append(snapshot.table)
        return original_read(snapshot, parts)

    write_table(feed_dir / "correction.parquet", feed, [correction])
    with monkeypatch.context() as patch:
        patch.setattr(StoredTable, "read", spy_read)
        stream(warehouse.spark, str(feed_dir.parent), warehouse.folder)

    assert (
        fully_scanned_tables == tables[-1:]
    )  # only the table the job returns is read in full
    assert {*scratch_dir.iterdir()} == scratch_before
    for table, files in zip(tables, files_before, strict=True):
        assert (
            len(files) >= 8 and len(files - {*warehouse.read(table).inputFiles()}) == 1
        )
