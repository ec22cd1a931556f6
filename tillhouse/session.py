"""SparkSession builder and the default configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # One store, product or customer can dominate a fact table, so always split skewed join partitions.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Broadcast a join side whose runtime size is below this. Static file size estimates keep their lower threshold.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    # Keep a sketch per store and month in memory; above this many groups a task falls back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # The JVM doesn't JIT-compile larger methods, so per-expression codegen is faster than whole-stage above this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A load run has more stages than the default codegen cache holds, and streams and backfills rerun their stages.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state holds a version of every key seen, which is too large for the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**DEFAULT_SPARK_CONF, **(conf_overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
