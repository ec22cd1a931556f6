"""Recovery drills for validating failure handling against real data.

Each drill uses a temporary warehouse, so operators can preview an interruption, outage, rerun or checkpoint reset.
"""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.dates import FEED_RUN_DATE
from tillhouse.operators.ordered import top_n_rows
from tillhouse.plans.load_run import FULL, feed_loader
from tillhouse.sources.checkpoints import reset_checkpoints
from tillhouse.sources.feeds import INVENTORY_FEED, SALES_FEED
from tillhouse.sources.providers import RetryPolicy, SourceUnavailableError
from tillhouse.warehouse.run_log import LOAD_RUNS


class InjectedFailure(RuntimeError):
    """Raised to interrupt a run deliberately."""


def resume_interrupted_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = FEED_RUN_DATE,
    stop_after: str = SALES_FEED.name,
) -> DataFrame:
    """Interrupt a run between a source's merge and checkpoint update, rerun, and return the second run's summary."""

    def inject_failure(source_name: str) -> None:
        if source_name == stop_after:
            raise InjectedFailure(
                f"Stopped between the merge and the checkpoint of {source_name}."
            )

    failing_loader = replace(feed_loader(spark, data_dir), after_merge=inject_failure)
    with suppress(InjectedFailure):
        failing_loader.run(run_date)
    return (
        feed_loader(spark, data_dir, failing_loader.warehouse.folder)
        .run(run_date)
        .summary()
    )


def rerun_full_load(
    spark: SparkSession, data_dir: str, run_date: date = FEED_RUN_DATE
) -> DataFrame:
    """Run a full load twice and return the second run's summary. Only the snapshot history grows."""
    loader = feed_loader(spark, data_dir)
    loader.run(run_date, FULL)
    return loader.run(run_date, FULL).summary()


def reset_checkpoints_and_reload(
    spark: SparkSession, data_dir: str, run_date: date = FEED_RUN_DATE
) -> DataFrame:
    """Load, reset the checkpoints and reload to pick up late-arriving rows. Return the second run's summary."""
    loader = feed_loader(spark, data_dir)
    loader.run(run_date)
    reset_checkpoints(loader.warehouse)
    return loader.run(run_date).summary()


def record_run_audit(
    spark: SparkSession, data_dir: str, run_date: date = FEED_RUN_DATE
) -> DataFrame:
    """Run a load during a simulated inventory outage and again after recovery. Return both run log records."""

    def simulate_outage(checkpoint: datetime | None) -> DataFrame:
        raise ConnectionError("The inventory API does not answer.")

    loader = feed_loader(spark, data_dir)
    previous_runs = loader.warehouse.read(LOAD_RUNS)
    providers = {**loader.providers, INVENTORY_FEED.name: simulate_outage}
    with suppress(SourceUnavailableError):
        replace(
            loader, providers=providers, retry=RetryPolicy(first_pause_seconds=0.1)
        ).run(run_date)
    loader.run(run_date)
    new_runs = loader.warehouse.read(LOAD_RUNS).join(
        previous_runs, "run_id", "left_anti"
    )
    return top_n_rows(new_runs, ["started_at"], limit=2).withColumnRenamed(
        "position", "attempt"
    )
