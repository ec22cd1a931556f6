"""Raw landed files: one row per file, with the full contents in ``body``.

Unpacking yields one row per record with ``file_id``, ``position`` and the feed's columns. Malformed input also yields
a row, with a ``reason`` and the offending ``text``, so a single pass stores the records and quarantines the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    convert_timezone,
    isnull,
    lit,
    make_valid_utf8,
    regexp_replace,
)

from tillhouse.frames import create_empty_df
from tillhouse.functions.times import TIMESTAMP_TYPE
from tillhouse.sources.feeds import Feed
from tillhouse.storage.files import HadoopPath, read_parquet_or_empty
from tillhouse.storage.outcomes import ACCEPTED, outcome_table
from tillhouse.storage.tables import Table, Warehouse

FILE_SCHEMA = {
    "file_id": "bigint",
    "batch_id": "bigint",
    "received_at": TIMESTAMP_TYPE,
    "body": "string",
}


def landed_files(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read one source's files from the ``landed_files`` table."""
    files = read_parquet_or_empty(
        spark,
        f"{data_dir}/landed_files.parquet",
        {"source_name": "string", **FILE_SCHEMA},
    )
    return files.where(col("source_name") == feed.name)


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 files from disk as landed file rows. Return an empty DataFrame if the path doesn't exist.

    ``file_id`` is the file's path, so files are ordered by name, and ``batch_id`` is its parent directory.
    """
    if not HadoopPath(spark, path).exists():
        return create_empty_df(spark, FILE_SCHEMA)
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.select(
        col("path").alias("file_id"),
        regexp_replace("path", "/[^/]*$", "").alias("batch_id"),
        convert_timezone(
            None, lit("UTC"), col("modificationTime").cast(TIMESTAMP_TYPE)
        ).alias("received_at"),
        make_valid_utf8(col("content").cast("string")).alias("body"),
    )


def unpacked_table(feed: Feed) -> Table:
    return outcome_table(f"unpacked_{feed.name}")


def write_unpacked_records(
    warehouse: Warehouse, feed: Feed, parsed_df: DataFrame
) -> DataFrame:
    """Overwrite the source's ``unpacked_table``, with rejects in their own partition, and return the accepted rows."""
    flagged_df = parsed_df.withColumn("accepted", isnull("reason"))
    published = (
        warehouse.table(unpacked_table(feed)).draft(flagged_df, gather=False).publish()
    )
    return published.read([ACCEPTED]).drop("reason", "text", "accepted")
