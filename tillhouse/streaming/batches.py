"""Read a feed as a stream and apply each micro-batch to warehouse tables exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, unix_micros

from tillhouse.frames import to_ddl
from tillhouse.operators.latest import latest_per_key
from tillhouse.sources.feeds import Feed
from tillhouse.storage.files import HadoopPath
from tillhouse.storage.monthly import collect_distinct_days, read_days
from tillhouse.storage.scratch import released_scratch, create_scratch_dir
from tillhouse.storage.tables import Draft, StoredTable, Warehouse

VERSION_ORDER_COLUMNS = ["updated_at", "seq"]
MOST_SMALL_FOLDERS = 100  # per partition
SMALL_FOLDER_BYTES = 16 << 20


@dataclass(frozen=True)
class Trigger:
    """Trigger settings. By default, a job processes all available files in one batch, stops, and resumes next run."""

    files_per_batch: int | None = None
    interval: str | None = (
        None  # e.g. "5 minutes": keep running and poll for new files at this interval
    )
    retention: timedelta = timedelta(
        days=1
    )  # how long a running job retains its own superseded data


AVAILABLE_NOW = Trigger()


@dataclass(frozen=True)
class MicroBatch:
    warehouse: Warehouse
    rows: DataFrame
    stream: str
    token: str  # idempotency token: unique per batch and stable when Spark replays the batch after a restart

    def publish(self, *drafts: Draft) -> None:
        """Publish drafts in order, skipping tables that already committed this batch before a restart.

        Pass output tables before the state tables they were derived from, so that a replayed batch sees unchanged
        state until every output has been committed.
        """
        token_key = f"batch_of_{self.stream}"
        published = [
            draft.publish(**{token_key: self.token})
            for draft in drafts
            if draft.notes.get(token_key) != self.token
        ]
        for snapshot in published:
            _compact(snapshot)


def _compact(snapshot: StoredTable) -> None:
    """Compact a partition's small directories once there are too many. Each batch adds one per partition it writes."""
    dirs_to_compact = []
    for paths in snapshot.version.folders.values():
        dirs = [path for path in paths if not path.endswith(".parquet")]
        if len(dirs) > MOST_SMALL_FOLDERS:
            sizes = {
                path: sum(
                    HadoopPath(
                        snapshot.spark, f"{snapshot.folder}/{path}"
                    ).data_file_sizes()
                )
                for path in dirs
            }
            small_dirs = [
                path for path, size in sizes.items() if size < SMALL_FOLDER_BYTES
            ]
            dirs_to_compact += (
                small_dirs if len(small_dirs) > MOST_SMALL_FOLDERS else []
            )
    if dirs_to_compact:
        snapshot.draft(
            snapshot.read(dirs_to_compact), replacing=dirs_to_compact
        ).publish()


def read_feed_stream(
    spark: SparkSession, data_dir: str, feed: Feed, trigger: Trigger
) -> DataFrame:
    """Stream records from ``<data_dir>/<table>.parquet``, which may be a growing directory or a single file."""
    # By default, Spark skips files modified more than a week before the newest file.
    reader = spark.readStream.schema(to_ddl(feed.schema)).option("maxFileAge", "36500d")
    if trigger.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger.files_per_batch)
    return reader.parquet(
        f"{data_dir}/{{{feed.table}.parquet}}"
    )  # a single file is only accepted as a glob pattern


def run_foreach_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    handler: Callable[[MicroBatch], None],
    trigger: Trigger,
) -> None:
    """Call ``handler`` on each micro-batch. Checkpoints are stored in the warehouse under ``stream_name``.

    Each batch is materialized first so that it is parsed only once. Its intermediate results are deleted afterwards.
    """
    spark = warehouse.spark

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # If the checkpoint is lost, batch IDs restart from 0 but the query ID changes, so tokens stay unique.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with released_scratch():
            path = f"{create_scratch_dir(spark, 'batch')}/rows"
            batch_df.write.parquet(path)
            materialized_df = spark.read.schema(batch_df.schema).parquet(path)
            handler(
                MicroBatch(
                    warehouse, materialized_df, stream_name, f"{query_id}/{batch_id}"
                )
            )
        warehouse.expire(trigger.retention)

    checkpoint_dir = f"{warehouse.folder}/streams/{stream_name}"
    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger_options)
    )
    query = writer.start(checkpointLocation=checkpoint_dir)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def stream_latest_versions(
    stream_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Emit the latest record seen so far for each key, only in the micro-batch where it first arrives.

    The state store emits the latest record for every key in the batch. Each record carries its batch timestamp,
    negated so that the earliest duplicate wins ties. A record is new if that timestamp matches the current batch.
    """
    negated_batch_time = -unix_micros(current_timestamp())
    latest_df = latest_per_key(
        stream_df.withColumn("earliness", negated_batch_time),
        key_columns,
        [*VERSION_ORDER_COLUMNS, "earliness"],
    )
    return latest_df.where(col("earliness") == negated_batch_time).drop("earliness")


def read_matching_days(snapshot: StoredTable, df: DataFrame) -> DataFrame:
    """Read existing rows for the dates in ``df``, the only dates that can contain duplicates of its rows."""
    return read_days(
        snapshot,
        (
            collect_distinct_days(df, snapshot.table.partitioning.column)
            if snapshot.partitions
            else []
        ),
    )


def filter_new_rows(
    df: DataFrame, snapshot: StoredTable, key_columns: list[str]
) -> DataFrame:
    """Deduplicate ``df`` and drop rows whose key already exists in the table."""
    return df.distinct().join(
        read_matching_days(snapshot, df), key_columns, "left_anti"
    )
