"""Orchestrate a load run: stage the four sources, merge them into the star schema and refresh the marts.

All sources are processed concurrently, but only write drafts. The drafts are published one source at a time, in load
order, and each source's checkpoint is saved after its merge. An interrupted run therefore leaves the earlier sources
loaded, and the next run can resume from the stored tables alone.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import Future
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.cleaning.gate import QualityGate
from tillhouse.cleaning.rules import ALL_RULES, INVENTORY, CleaningRules
from tillhouse.cleaning.staging import Staged, stage_records
from tillhouse.cleaning.steps import COUNTERS
from tillhouse.concurrency import Submit, concurrent_jobs
from tillhouse.dates import FEED_RUN_DATE, LANDED_RUN_DATE, utc_now
from tillhouse.frames import create_local_df, union_all
from tillhouse.functions.times import TIMESTAMP_TYPE
from tillhouse.marts.refresh import STORE_SALES, compute_mart_totals, refresh_marts
from tillhouse.sources.checkpoints import LOAD_STATE, read_checkpoints, save_checkpoints
from tillhouse.sources.feeds import extract_validated_delta
from tillhouse.sources.providers import (
    Provider,
    RetryPolicy,
    landed_providers,
    describe_provider,
    table_providers,
)
from tillhouse.storage.control import upsert_control_rows
from tillhouse.storage.tables import Draft, Warehouse
from tillhouse.warehouse import loads
from tillhouse.warehouse.control_totals import control_total
from tillhouse.warehouse.merge import UpdateCondition, MergeResult
from tillhouse.warehouse.run_log import RunRecord, recorded_run
from tillhouse.warehouse.schema import (
    DIM_PRODUCTS,
    DIM_STORES,
    FCT_SALES,
    FCT_SNAPSHOTS,
)
from tillhouse.warehouse.source_history import SOURCE_HISTORY

FULL, INCREMENTAL = RUN_TYPES = ("FULL", "INCREMENTAL")
CONTROL_COLUMNS = {
    DIM_PRODUCTS.name: "retail_price",
    FCT_SALES.name: "profit_amount",
    FCT_SNAPSHOTS.name: "quantity_on_hand",
}


@dataclass(frozen=True)
class Extraction(Staged):
    """A staged source with its extraction metadata: origin, extraction time and incremental lower bound."""

    origin: str
    extracted_at: datetime
    since: datetime | None
    next_checkpoint: datetime | None  # None leaves the stored checkpoint unchanged

    def history_row(self, run_id: str) -> dict[str, object]:
        metrics = dict(
            zip(("metric", "sales_volume"), self.metrics.values(), strict=False)
        )
        metadata = {
            "origin": self.origin,
            "extracted_at": self.extracted_at,
            "checkpoint_used": self.since,
        }
        return {
            "run_id": run_id,
            "source_name": self.rules.feed.name,
            **metadata,
            **self.counters,
            **metrics,
        }


@dataclass(frozen=True)
class PendingLoad:
    """Futures for the jobs that write one source's drafts."""

    staged: Future[Extraction]
    merge: Future[MergeResult]
    new_stores: Future[MergeResult] | None = None


@dataclass(frozen=True)
class SourceLoad:
    """The result of loading one source."""

    staged: Staged
    merge: MergeResult
    checkpoint: datetime | None  # value after the run

    @property
    def name(self) -> str:
        return self.staged.rules.feed.name

    @property
    def row_counts(self) -> dict[str, int]:
        counters = self.staged.counters
        merged_count = self.merge.inserted + self.merge.updated
        return counters | {
            "input": counters["extracted"],
            "staged": self.staged.size,
            "merged": merged_count,
        }

    def control_total(self, store_mart: DataFrame) -> DataFrame:
        """Return the target table's control total. Sales reuse the fresh store mart to avoid a second fact scan."""
        table = self.merge.draft.table
        if table is FCT_SALES:
            return control_total(
                self.name, store_mart, "total_profit", rows_each=col("orders_count")
            )
        return control_total(
            self.name, self.merge.read(), CONTROL_COLUMNS.get(table.name)
        )


@dataclass(frozen=True)
class RunReport:
    spark: SparkSession
    record: RunRecord
    sources: list[SourceLoad]
    marts: dict[str, Draft]

    def summary(self) -> DataFrame:
        """Return the row count and control total per source and mart, plus each source's counters and checkpoint."""
        store_mart = self.marts[STORE_SALES.name].read()
        totals = union_all(
            [
                *(load.control_total(store_mart) for load in self.sources),
                compute_mart_totals(self.marts),
            ]
        )
        schema = {
            "name": "string",
            **dict.fromkeys(COUNTERS, "bigint"),
            "checkpoint": TIMESTAMP_TYPE,
        }
        counters = [
            {"name": load.name, "checkpoint": load.checkpoint, **load.staged.counters}
            for load in self.sources
        ]
        joined = totals.join(
            create_local_df(self.spark, counters, schema), "name", "left"
        )
        return joined.select(*schema, "table_rows", "control_total")


@dataclass(frozen=True)
class Loader:
    """Loads a warehouse from providers keyed by source name."""

    warehouse: Warehouse
    providers: Mapping[str, Provider]
    retry: RetryPolicy = RetryPolicy()
    gate: QualityGate = QualityGate()
    look_back: timedelta = (
        timedelta()
    )  # window before the checkpoint to reread for late records; upserted sources only
    after_merge: Callable[[str], None] | None = (
        None  # called with the source name; raising skips the checkpoint update
    )

    def __post_init__(self) -> None:
        source_names = [rules.feed.name for rules in ALL_RULES]
        if set(self.providers) != set(source_names):
            raise ValueError(
                f"A load needs providers for exactly these sources: {', '.join(source_names)}."
            )

    def run(
        self,
        run_date: date,
        run_type: str = INCREMENTAL,
        run_time: datetime | None = None,
    ) -> RunReport:
        """Load changes since each checkpoint, or all records if ``run_type`` is FULL, and rebuild the marts.

        ``run_date`` is the date of new inventory snapshots and the marts' as-of date. A source without an
        ``updated_at`` column is read in full and timestamped with ``run_time`` (default: the run's start time). Its
        last record per key is kept and its checkpoint is unchanged. A missing required column fails the run.
        """
        run_type = run_type.upper()
        if run_type not in RUN_TYPES:
            raise ValueError(f"The run type must be {' or '.join(RUN_TYPES)}.")
        with recorded_run(self.warehouse, run_type) as record:
            self._recover_snapshot_checkpoint()
            checkpoints = read_checkpoints(self.warehouse)
            start_checkpoints = checkpoints if run_type == INCREMENTAL else {}
            with concurrent_jobs(self.warehouse.spark) as submit:
                extractions = [
                    submit(
                        self._extract,
                        rules,
                        start_checkpoints.get(rules.feed.name),
                        run_time or record.started_at,
                    )
                    for rules in ALL_RULES
                ]
                # Reread records must keep their original costs, and late records must not overwrite newer ones.
                update_condition = (
                    loads.only_if_newer
                    if self.look_back and run_type == INCREMENTAL
                    else None
                )
                pending_loads = self._start_merges(
                    submit, extractions, run_date, update_condition
                )
                sources = self._publish_in_order(
                    pending_loads, checkpoints, record.run_id
                )
            marts = refresh_marts(self.warehouse, run_date)
            record.set_metrics(
                {load.name: load.row_counts for load in sources},
                {name: mart.measures["rows"] for name, mart in marts.items()},
            )
        return RunReport(self.warehouse.spark, record, sources, marts)

    def _extract(
        self, rules: CleaningRules, checkpoint: datetime | None, run_time: datetime
    ) -> Extraction:
        """Extract and stage one source with retries. Inventory skips the look-back to avoid appending duplicates."""
        feed = rules.feed
        provider = self.providers[rules.feed.name]
        look_back = timedelta() if rules is INVENTORY else self.look_back
        since = checkpoint and checkpoint - look_back

        def extract_and_stage() -> Extraction:
            extracted_at, records = utc_now(), provider(since)
            delta = extract_validated_delta(records, feed, since, run_time)
            staged = stage_records(self.warehouse, delta, rules)
            has_updated_at = "updated_at" in records.columns
            should_advance = has_updated_at and (staged.newest or datetime.min) > (
                checkpoint or datetime.min
            )
            next_checkpoint = staged.newest if should_advance else checkpoint
            self.gate.check(
                self.warehouse,
                delta,
                rules,
                next_start=next_checkpoint and next_checkpoint - look_back,
            )
            metadata = {
                "origin": describe_provider(provider),
                "extracted_at": extracted_at,
                "since": since,
            }
            return Extraction(
                **vars(staged),
                **metadata,
                next_checkpoint=next_checkpoint if should_advance else None,
            )

        return self.retry.read(feed.name, extract_and_stage)

    def _start_merges(
        self,
        submit: Submit,
        extractions: list[Future[Extraction]],
        run_date: date,
        condition: UpdateCondition | None,
    ) -> list[PendingLoad]:
        """Submit all merge jobs and return them in load order. Each job waits for any futures in its arguments."""

        def merge_staged(
            draft_fn: Callable[..., MergeResult], staged: Staged, *args: object
        ) -> MergeResult:
            return draft_fn(self.warehouse, staged.read(), staged.size, *args)

        def add_stores(
            staged: Staged, previous: MergeResult | None = None
        ) -> MergeResult:
            return loads.draft_stores(
                previous.draft if previous else self.warehouse.table(DIM_STORES),
                staged.read(),
            )

        products, customers, sales, inventory = extractions
        product_merge = submit(merge_staged, loads.draft_products, products, condition)
        sales_merge = submit(
            merge_staged,
            loads.draft_sales,
            sales,
            submit(MergeResult.read, product_merge),
            condition,
        )
        sales_stores = submit(add_stores, sales)
        inventory_stores = submit(add_stores, inventory, sales_stores)
        return [
            PendingLoad(products, product_merge),
            PendingLoad(
                customers,
                submit(merge_staged, loads.draft_customers, customers, condition),
            ),
            PendingLoad(sales, sales_merge, sales_stores),
            PendingLoad(
                inventory,
                submit(merge_staged, loads.draft_snapshots, inventory, run_date),
                inventory_stores,
            ),
        ]

    def _publish_in_order(
        self,
        pending_loads: list[PendingLoad],
        checkpoints: Mapping[str, datetime | None],
        run_id: str,
    ) -> list[SourceLoad]:
        """Publish sources in load order, recording history for the completed ones even if a later source fails."""
        completed_loads, history_rows = [], []
        try:
            for load in pending_loads:
                completed_loads.append(self._publish(load, checkpoints))
                history_rows.append(load.staged.result().history_row(run_id))
        finally:
            upsert_control_rows(self.warehouse.table(SOURCE_HISTORY), history_rows)
        return completed_loads

    def _publish(
        self, pending_load: PendingLoad, checkpoints: Mapping[str, datetime | None]
    ) -> SourceLoad:
        staged = pending_load.staged.result().publish()
        source_name = staged.rules.feed.name
        next_checkpoint = pending_load.staged.result().next_checkpoint
        if pending_load.new_stores:
            pending_load.new_stores.result().publish()
        merge = pending_load.merge.result().publish(
            next_checkpoint=next_checkpoint.isoformat() if next_checkpoint else None,
            checkpoints_version=self.warehouse.table(LOAD_STATE).version.number,
        )
        if self.after_merge:
            self.after_merge(source_name)
        save_checkpoints(self.warehouse, {source_name: next_checkpoint})
        return SourceLoad(
            staged, merge, next_checkpoint or checkpoints.get(source_name)
        )

    def _recover_snapshot_checkpoint(self) -> None:
        """Save the inventory checkpoint if the last run appended snapshots but stopped before saving it.

        Upserts are idempotent, but repeating the append would duplicate the snapshots.
        """
        notes = self.warehouse.table(FCT_SNAPSHOTS).notes
        next_checkpoint = notes.get("next_checkpoint")
        if (
            next_checkpoint
            and notes["checkpoints_version"]
            == self.warehouse.table(LOAD_STATE).version.number
        ):
            save_checkpoints(
                self.warehouse,
                {INVENTORY.feed.name: datetime.fromisoformat(next_checkpoint)},
            )


def feed_loader(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> Loader:
    """Create a loader for the four source tables in ``data_dir``."""
    return Loader(
        Warehouse(spark, data_dir, warehouse_dir), table_providers(spark, data_dir)
    )


def run_full_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = FEED_RUN_DATE,
) -> DataFrame:
    """Load all records from the four sources, ignoring checkpoints, and return the run summary.

    The summary has one row per source and per mart. A source's ``control_total`` is the sum of the column configured
    for its table in ``CONTROL_COLUMNS``.
    """
    return feed_loader(spark, data_dir, warehouse_dir).run(run_date, FULL).summary()


def run_incremental_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = FEED_RUN_DATE,
) -> DataFrame:
    """Run the scheduled load of records changed since each source's checkpoint and return the run summary.

    Records at or before the checkpoint, or without a parseable timestamp, are neither extracted nor counted. A source
    with no checkpoint is read in full; a source with no valid records keeps its checkpoint.
    """
    return feed_loader(spark, data_dir, warehouse_dir).run(run_date).summary()


def run_with_look_back(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = FEED_RUN_DATE,
    look_back: timedelta = timedelta(days=7),
) -> DataFrame:
    """Run an incremental load that rereads the ``look_back`` window before each checkpoint for late-arriving records.

    Only strictly newer records overwrite existing rows, so reread sales keep their costs. Checkpoints never regress.
    """
    return (
        replace(feed_loader(spark, data_dir, warehouse_dir), look_back=look_back)
        .run(run_date)
        .summary()
    )


def run_from_landed_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = LANDED_RUN_DATE,
    run_type: str = FULL,
) -> DataFrame:
    """Load from the raw landed files (POS CSVs, product catalogue documents and API pages) and the CRM table.

    Each source is cleaned as one batch across all its files. Missing or unreadable files are skipped and don't fail
    the run.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return (
        Loader(warehouse, landed_providers(warehouse, data_dir))
        .run(run_date, run_type)
        .summary()
    )
