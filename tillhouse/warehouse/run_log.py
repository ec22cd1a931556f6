"""Audit log of load runs, with one record holding the latest state of each run."""

from __future__ import annotations

import json
import logging
import secrets
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, inline

from tillhouse.dates import utc_now
from tillhouse.functions.columns import or_default
from tillhouse.functions.documents import (
    parse_json_document,
    json_fields,
    json_integer,
    json_members,
)
from tillhouse.functions.money import percent
from tillhouse.functions.times import TIMESTAMP_TYPE, month_of
from tillhouse.operators.ordered import top_n_rows
from tillhouse.storage.control import upsert_control_rows
from tillhouse.storage.tables import Table, Warehouse, read_tables

log = logging.getLogger(__name__)

LOAD_RUNS = Table(
    "load_runs",
    {
        "run_id": "string",
        "run_type": "string",
        "status": "string",
        "started_at": TIMESTAMP_TYPE,
        "finished_at": TIMESTAMP_TYPE,
        "duration_seconds": "decimal(8,2)",
        "rows_extracted": "bigint",
        "rows_loaded": "bigint",
        "error_message": "string",
        "source_metrics": "string",
    },
    key=("run_id",),
)
DEFAULT_HISTORY_LIMIT = 20
MAX_HISTORY_LIMIT = 10_000
TRACKED_COUNTERS = ("extracted", "dropped", "duplicates")


@dataclass
class RunRecord:
    """One row of the run log."""

    run_type: str
    run_id: str = field(default_factory=lambda: "RUN_" + secrets.token_hex(6).upper())
    status: str = "RUNNING"
    started_at: datetime = field(default_factory=utc_now)
    finished_at: datetime | None = None
    duration_seconds: Decimal | None = None
    rows_extracted: int = 0
    rows_loaded: int = 0
    error_message: str | None = None
    source_metrics: str | None = None

    def set_metrics(
        self, sources: dict[str, dict[str, int]], marts: dict[str, int]
    ) -> None:
        self.rows_extracted = sum(
            counters["extracted"] for counters in sources.values()
        )
        self.rows_loaded = sum(counters["staged"] for counters in sources.values())
        self.source_metrics = json.dumps(
            {"sources": sources, "marts": marts}, default=float
        )

    def finish(self, status: str, error_message: str | None = None) -> None:
        self.status, self.error_message = status, error_message
        centisecond = timedelta(milliseconds=10)
        elapsed = max(
            (utc_now() - self.started_at) // centisecond, 0
        )  # Clamp to 0 in case the clock moved backwards
        self.finished_at = self.started_at + elapsed * centisecond
        self.duration_seconds = Decimal(elapsed).scaleb(-2)


@contextmanager
def recorded_run(warehouse: Warehouse, run_type: str) -> Iterator[RunRecord]:
    """Record a run as RUNNING on entry and as SUCCESS or FAILED on exit.

    Exceptions are recorded and re-raised. If the process is killed, the status stays RUNNING.
    """
    record = RunRecord(run_type)
    _save_run_record(warehouse, record)
    try:
        yield record
    except Exception as error:
        record.finish("FAILED", f"{type(error).__name__}: {error}")
        _save_run_record(warehouse, record)
        raise
    record.finish("SUCCESS")
    _save_run_record(warehouse, record)


def _save_run_record(warehouse: Warehouse, record: RunRecord) -> None:
    upsert_control_rows(warehouse.table(LOAD_RUNS), [asdict(record)])
    log.info("%s run %s: %s", record.run_type, record.run_id, record.status)


def summarize_quality_by_month(runs: DataFrame) -> DataFrame:
    """Aggregate the counters of successful runs by source and month.

    Malformed metrics are skipped, and counters that cannot be parsed default to 0.
    """
    sources = json_members(
        json_fields(parse_json_document("source_metrics"), ["sources"])["sources"]
    )
    return (
        runs.where("status = 'SUCCESS'")
        .select(
            month_of("started_at").alias("month"),
            inline(sources).alias("source_name", "counters"),
        )
        .withColumn("counters", json_fields("counters", TRACKED_COUNTERS))
        .withColumns(
            {
                name: or_default(json_integer(col("counters")[name]), 0)
                for name in TRACKED_COUNTERS
            }
        )
        .groupBy("source_name", "month")
        .agg(
            count("*").alias("runs"),
            count_if(col("extracted") == 0).alias("empty_runs"),
            *(F.sum(name).alias(name) for name in TRACKED_COUNTERS),
        )
        .withColumn("dropped_pct", percent("dropped", "extracted"))
    )


def get_recent_runs(runs: DataFrame, limit: int) -> DataFrame:
    if not 1 <= limit <= MAX_HISTORY_LIMIT:
        raise ValueError(f"The limit must be from 1 to {MAX_HISTORY_LIMIT}.")
    recent_runs = top_n_rows(runs, [desc("started_at"), desc("run_id")], limit)
    return recent_runs.select(
        "run_id", *(name for name in recent_runs.columns if name != "run_id")
    )


def run_history(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_HISTORY_LIMIT
) -> DataFrame:
    """Return the most recently started runs of any type and status; ``position`` 1 is the newest."""
    return get_recent_runs(*read_tables(spark, data_dir, LOAD_RUNS), limit)


def run_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly dropped and duplicate row counts per source, to help detect declining data quality."""
    return summarize_quality_by_month(*read_tables(spark, data_dir, LOAD_RUNS))
