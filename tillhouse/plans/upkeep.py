"""Warehouse maintenance across runs: record source load history and expire superseded data files."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from tillhouse.dates import FEED_RUN_DATE
from tillhouse.frames import union_all
from tillhouse.marts.refresh import MARTS
from tillhouse.plans.load_run import CONTROL_COLUMNS, FULL, INCREMENTAL, feed_loader
from tillhouse.storage.tables import DATA_DIR, SEED_PART, StoredTable, Warehouse
from tillhouse.warehouse.control_totals import control_total
from tillhouse.warehouse.schema import STAR_SCHEMA
from tillhouse.warehouse.source_history import get_source_history


def expire_and_verify(warehouse: Warehouse, retention: timedelta) -> DataFrame:
    """Run ``Warehouse.expire`` on a loaded warehouse, then read back the star schema and the marts.

    Returns one row per table with its row count, control total, rows across all retained files, and the files and
    bytes removed.
    """
    expiry_stats = warehouse.expire(retention)
    control_columns = CONTROL_COLUMNS | {
        name: mart.control_column for name, mart in MARTS.items()
    }

    def summarize_table(snapshot: StoredTable) -> DataFrame:
        name = snapshot.table.name
        return control_total(
            name, snapshot.read(), control_columns.get(name)
        ).withColumns(
            {
                "rows_kept": _read_all_retained_rows(snapshot)
                .groupBy()
                .count()
                .scalar(),
                "files_removed": lit(expiry_stats[name]["files"]).cast("bigint"),
                "bytes_freed": lit(expiry_stats[name]["bytes"]).cast("bigint"),
            }
        )

    tables = [*STAR_SCHEMA, *(mart.table for mart in MARTS.values())]
    return union_all(
        summarize_table(warehouse.table(table)) for table in tables
    ).withColumnRenamed("name", "table_name")


def expire_replaced_data(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    retention: timedelta = timedelta(),
    run_date: date = FEED_RUN_DATE,
) -> DataFrame:
    """Run an incremental and a full load, then delete data files superseded at least ``retention`` ago."""
    loader = feed_loader(spark, data_dir, warehouse_dir)
    for run_type in (INCREMENTAL, FULL):
        loader.run(run_date, run_type)
    return expire_and_verify(loader.warehouse, retention)


def record_source_history(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = FEED_RUN_DATE,
) -> DataFrame:
    """Run an incremental and a full load, and return their source history with ``run_number`` 1 and 2."""
    loader = feed_loader(spark, data_dir, warehouse_dir)
    run_ids = [
        loader.run(run_date, run_type).record.run_id for run_type in (INCREMENTAL, FULL)
    ]
    run_number = array_position(lit(run_ids), col("run_id")).cast("int")
    return get_source_history(loader.warehouse, *run_ids).select(
        run_number.alias("run_number"), "*"
    )


def _read_all_retained_rows(snapshot: StoredTable) -> DataFrame:
    """Read all of the table's data files, current or superseded, plus any seed data it still references."""
    seed_df = snapshot.read([SEED_PART])
    reader = snapshot.spark.read.schema(seed_df.schema).option(
        "recursiveFileLookup", True
    )
    return seed_df.union(reader.parquet(f"{snapshot.folder}/{DATA_DIR}"))
