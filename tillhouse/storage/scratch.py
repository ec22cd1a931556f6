"""Materialize reused intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillhouse.functions.columns import alias_columns
from tillhouse.storage.files import HadoopPath

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_pending_cleanup: ContextVar[list[HadoopPath] | None] = ContextVar(
    "to_release", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach: ``spark.checkpoint.dir``. Only a local session may do without."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory on shared storage, deleted when the application or ``released_scratch`` block exits."""
    scratch_dir = f"{get_shared_dir(spark)}/tillhouse-{purpose}-{uuid.uuid4().hex}"
    hadoop_path = HadoopPath(spark, scratch_dir)
    hadoop_path.create_temporary_folder()
    if (cleanup_paths := _pending_cleanup.get()) is not None:
        cleanup_paths.append(hadoop_path)
    return scratch_dir


@contextmanager
def released_scratch() -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created within the block."""
    cleanup_paths: list[HadoopPath] = []
    token = _pending_cleanup.set(cleanup_paths)
    try:
        yield
    finally:
        _pending_cleanup.reset(token)
        for hadoop_path in cleanup_paths:
            hadoop_path.remove()


@contextmanager
def released_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, delete shuffle files as each query finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are computed during a write and available from the observation afterwards.

    Do not shuffle after this call: Spark counts retried tasks exactly once only in the final stage.
    """
    observation = Observation()
    return rows.observe(observation, *alias_columns(metrics)), observation


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to Parquet and read them back to truncate lineage and provide size statistics for join planning."""
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, 'scratch')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    observed_df, observation = observe_metrics(rows, **metrics)
    return materialize(observed_df), observation.get
