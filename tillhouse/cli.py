"""The command line for schedulers and operators: ``python -m tillhouse --help``."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from tillhouse.cleaning.gate import QualityGate
from tillhouse.dates import utc_now
from tillhouse.marts import refresh
from tillhouse.plans.load_run import INCREMENTAL, RUN_TYPES, Loader
from tillhouse.quality.constraints import audit_warehouse
from tillhouse.session import build_session
from tillhouse.sources import checkpoints, providers
from tillhouse.sources.feeds import (
    CUSTOMER_FEED,
    FEEDS,
    INVENTORY_FEED,
    PRODUCT_FEED,
    SALES_FEED,
)
from tillhouse.storage.tables import Warehouse
from tillhouse.streaming import empty_shelves, live_totals, stock, upserts
from tillhouse.streaming.batches import Trigger
from tillhouse.warehouse import run_log
from tillhouse.warehouse.layout import read_sales
from tillhouse.warehouse.schema import FCT_SALES
from tillhouse.warehouse.source_history import get_source_history

FILE_OPTIONS = {
    "sales_files": SALES_FEED,
    "product_files": PRODUCT_FEED,
    "inventory_files": INVENTORY_FEED,
}
STREAMS = {
    "sales": upserts.stream_sales_upsert,
    "products": upserts.stream_products_upsert,
    "stock-counts": stock.stream_inventory_snapshots,
    "stock-alerts": stock.stream_stock_alerts,
    "store-revenue": live_totals.stream_store_day_revenue,
    "feed-quality": live_totals.stream_feed_quality,
    "empty-shelves": empty_shelves.stream_sales_of_empty_shelves,
}


def resolve_providers(
    warehouse: Warehouse, options: Namespace
) -> dict[str, providers.Provider]:
    if options.landed:
        chosen = providers.landed_providers(warehouse, options.data_dir)
    else:
        chosen = providers.table_providers(warehouse.spark, options.data_dir)
    for option, feed in FILE_OPTIONS.items():
        if path := getattr(options, option):
            chosen[feed.name] = providers.file_provider(warehouse, path, feed)
    if options.bulk_sales:
        chosen[SALES_FEED.name] = providers.bulk_sales_provider(
            warehouse.spark, options.bulk_sales
        )
    if options.crm:
        chosen[CUSTOMER_FEED.name] = providers.crm_provider(
            warehouse.spark, *options.crm
        )
    return chosen


def run(warehouse: Warehouse, options: Namespace) -> None:
    """Load the four sources, rebuild the marts, and print the run's record and the sources' figures as JSON."""
    loader = Loader(
        warehouse,
        resolve_providers(warehouse, options),
        gate=QualityGate(options.max_dropped_share),
        look_back=timedelta(hours=options.look_back_hours),
    )
    report = loader.run(options.date, options.type)
    figures = {
        name: value
        for load in report.sources
        for name, value in load.staged.metrics.items()
    }
    print(json.dumps(asdict(report.record) | figures, default=_as_text))


def history(warehouse: Warehouse, options: Namespace) -> None:
    """Show the most recent runs."""
    runs = run_log.get_recent_runs(warehouse.read(run_log.LOAD_RUNS), options.limit)
    _show(runs.drop("error_message", "source_metrics"), options.limit)


def sources(warehouse: Warehouse, options: Namespace) -> None:
    """Show where and when a run read each source, and the source's figures."""
    _show(get_source_history(warehouse, options.run_id), len(FEEDS))


def audit(warehouse: Warehouse, options: Namespace) -> None:
    """List the columns of the star schema with missing, repeated or oversize values, and fail if there are any."""
    if failed := audit_warehouse(warehouse).where("NOT passed").collect():
        raise SystemExit("\n".join(json.dumps(row.asDict()) for row in failed))


def export_sales(warehouse: Warehouse, options: Namespace) -> None:
    """Write the sales of a range of days, of one store or of all, to a new Parquet folder."""
    sales = read_sales(
        warehouse.table(FCT_SALES), options.first_day, options.last_day, options.store
    )
    sales.write.parquet(options.output)


def reset_checkpoints(warehouse: Warehouse, options: Namespace) -> None:
    """Clear all checkpoints, so that the next incremental run reads everything."""
    checkpoints.reset_checkpoints(warehouse)


def refresh_marts(warehouse: Warehouse, options: Namespace) -> None:
    """Rebuild the named marts, or all of them, and show their control totals."""
    stored = refresh.refresh_marts(
        warehouse, options.date, options.mart or refresh.MARTS
    )
    _show(refresh.compute_mart_totals(stored), len(stored))


def show_mart(warehouse: Warehouse, options: Namespace) -> None:
    """Show the first rows of a stored mart."""
    _show(refresh.read_mart(warehouse, options.mart, options.limit), options.limit)


def stream(warehouse: Warehouse, options: Namespace) -> None:
    """Follow a feed from where this stream last stopped."""
    trigger = Trigger(options.files_per_batch, options.interval)
    STREAMS[options.name](warehouse.spark, options.data_dir, warehouse.folder, trigger)


def unused_data(warehouse: Warehouse, options: Namespace) -> None:
    """List the folders and files that no table has read within the retention. Remove them while no job is writing."""
    for path in warehouse.unused_paths(timedelta(hours=options.retention_hours)):
        print(path)


def _as_text(value: object) -> str:
    return value.isoformat() if isinstance(value, datetime) else str(value)


def _show(rows: DataFrame, limit: int) -> None:
    rows.show(limit, truncate=False)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillhouse", description="Load and inspect a retail warehouse."
    )
    commands = parser.add_subparsers(required=True)
    today = utc_now().date()

    def add(
        handler: Callable[[Warehouse, Namespace], None], reads_sources: bool = False
    ) -> ArgumentParser:
        command = commands.add_parser(
            handler.__name__.replace("_", "-"), help=handler.__doc__
        )
        command.add_argument(
            "--warehouse", required=True, help="folder of the warehouse"
        )
        command.add_argument(
            "--data-dir",
            required=reads_sources,
            help="folder of the sources and opening tables",
        )
        command.set_defaults(handler=handler)
        return command

    command = add(run, reads_sources=True)
    command.add_argument(
        "--type", type=str.upper, choices=RUN_TYPES, default=INCREMENTAL
    )
    command.add_argument(
        "--date",
        type=date.fromisoformat,
        default=today,
        help="run date (default: today)",
    )
    command.add_argument(
        "--landed",
        action="store_true",
        help="read the table of landed files instead of the feeds",
    )
    for option, feed in FILE_OPTIONS.items():
        command.add_argument(
            f"--{option.replace('_', '-')}",
            metavar="PATH",
            help=f"read {feed.name} from these files",
        )
    command.add_argument(
        "--bulk-sales",
        metavar="PATH",
        help="read sales from large CSV files with the usual header",
    )
    command.add_argument(
        "--crm",
        nargs=2,
        metavar=("JDBC_URL", "TABLE"),
        help="read customers from a database",
    )
    command.add_argument(
        "--look-back-hours", type=float, default=0, help="also take records this late"
    )
    command.add_argument(
        "--max-dropped-share",
        type=float,
        default=1,
        help="fail if more of a source is invalid",
    )

    add(history).add_argument(
        "--limit", type=int, default=run_log.DEFAULT_HISTORY_LIMIT
    )
    add(sources).add_argument("run_id")
    add(audit)
    add(reset_checkpoints)

    command = add(export_sales)
    command.add_argument("first_day", type=date.fromisoformat)
    command.add_argument("last_day", type=date.fromisoformat)
    command.add_argument("output")
    command.add_argument("--store")

    command = add(refresh_marts)
    command.add_argument("--mart", action="append", choices=refresh.MARTS)
    command.add_argument(
        "--date",
        type=date.fromisoformat,
        default=today,
        help="as-of date (default: today)",
    )

    command = add(show_mart)
    command.add_argument("mart", choices=refresh.MARTS)
    command.add_argument("--limit", type=int, default=refresh.DEFAULT_READ_LIMIT)

    command = add(stream, reads_sources=True)
    command.add_argument("name", choices=STREAMS)
    command.add_argument("--files-per-batch", type=int)
    command.add_argument(
        "--interval", help="such as '5 minutes' (default: stop once all files are done)"
    )

    add(unused_data).add_argument("--retention-hours", type=float, default=0)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    options.handler(
        Warehouse(build_session(), options.data_dir, options.warehouse), options
    )
