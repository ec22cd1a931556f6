"""Shuffle a larger-than-memory corpus and write it as training shards.

The first pass partitions the rows by a seeded hash into buckets that fit in memory. The second shuffles each bucket
with Fisher-Yates. Concatenating the buckets gives a uniformly random permutation of all rows (Rao, 1961; Sandelius,
1962), which is split into shards whose row counts differ by at most one. The permutation is computed on the row keys
alone, so each text is sent over the network only once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    call_function,
    col,
    collect_list,
    count,
    crc32,
    inline,
    lag,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.frames import spread
from tillhouse.llm.corpus import read_table, text_or_empty
from tillhouse.llm.fisher_yates import shuffled_indices
from tillhouse.operators.ordered import OrderedRows
from tillhouse.storage.scratch import materialize, create_scratch_dir


def shuffle_into_shards(
    documents: DataFrame,
    num_shards: int,
    *,
    seed: int = 0,
    key_cols: Sequence[str] = ("doc_id",),
    bucket_bytes: int = 32 << 20,
    bucket_rows: int = 1 << 16,
) -> DataFrame:
    """Randomly assign each row a ``shard`` and a consecutive ``slot`` within that shard, both zero-based.

    On average, a bucket holds at most ``bucket_bytes`` of text and ``bucket_rows`` rows, and no more rows than there
    are buckets, which preserves parallelism on a small corpus. The order depends only on the seed and the rows,
    provided that ``key_cols`` is a unique key. Otherwise, the rows are materialized once with a surrogate id, so that
    duplicates are shuffled independently.

    Null keys and null, empty or long texts get no special treatment. Existing ``shard`` and ``slot`` columns are
    replaced, and all others are preserved. With fewer rows than shards, some shards are empty.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    row_struct = struct(
        *(
            col(f"`{name.replace('`', '``')}`")
            for name in documents.drop("shard", "slot").columns
        )
    )
    keyed_rows = documents.select(
        struct(*key_cols).alias("ticket"), row_struct.alias("row")
    )
    if not keyed_rows.groupBy("ticket").count().where("count > 1").isEmpty():
        keyed_rows = materialize(
            keyed_rows.withColumn(
                "ticket", struct("ticket", monotonically_increasing_id())
            )
        )

    num_rows, text_bytes = documents.select(
        count("*"), F.sum(octet_length("text"))
    ).first()
    num_buckets = math.ceil(
        max(
            1,
            math.sqrt(num_rows),
            num_rows / bucket_rows,
            (text_bytes or 0) / bucket_bytes,
        )
    )
    num_partitions = min(
        num_buckets,
        int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    bucketed = keyed_rows.withColumn(
        "bucket", pmod(xxhash64(lit(seed), "ticket"), lit(num_buckets))
    )

    # To avoid a join, union each position in as an extra row that sorts just before its data row. Consecutive buckets
    # go to the same partition, so each task writes a contiguous range of a shard.
    combined = bucketed.unionByName(
        _assign_shuffled_positions(bucketed.drop("row"), seed), allowMissingColumns=True
    )
    combined = combined.withColumn(
        "task", _integer_divide(col("bucket") * num_partitions, num_buckets).cast("int")
    )
    position = lag("position").over(
        Window.partitionBy("task", "ticket").orderBy(asc_nulls_last("position"))
    )
    shuffled = (
        combined.repartitionById(num_partitions, "task")
        .withColumn("position", position)
        .where("position IS NOT NULL")
    )

    shard = _integer_divide(col("position") * num_shards, max(num_rows, 1))
    slot = col("position") - _integer_divide(
        shard * num_rows + num_shards - 1, num_shards
    )
    return shuffled.select(
        "row.*", shard.cast("int").alias("shard"), slot.alias("slot")
    )


def write_shards(sharded: DataFrame, folder: str) -> DataFrame:
    """Write the rows as Parquet partitioned by ``shard``, and read them back.

    Reading a ``shard=N`` directory in file name order yields its rows in slot order. Fails if ``folder`` exists.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
    return (
        sharded.sparkSession.read.schema(sharded.schema)
        .parquet(folder)
        .to(sharded.schema)
    )


def training_shards(
    spark: SparkSession, data_dir: str, folder: str | None = None, num_shards: int = 8
) -> DataFrame:
    """Write shuffled shards, and return each document's location, size and checksum as read from the output files."""
    sharded = shuffle_into_shards(read_table(spark, data_dir, "documents"), num_shards)
    written = write_shards(
        sharded, folder or f"{create_scratch_dir(spark, 'shards')}/documents"
    )
    return written.select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _assign_shuffled_positions(row_keys: DataFrame, seed: int) -> DataFrame:
    """Assign each row key (``ticket``) its zero-based ``position`` in the concatenation of the shuffled buckets."""
    bucket_sizes = materialize(
        row_keys.groupBy("bucket").agg(count("*").cast("int").alias("size"))
    )
    end_offsets = materialize(
        OrderedRows.of(bucket_sizes, ["bucket"]).with_running_sums(end=col("size")).rows
    )
    buckets = (
        spread(row_keys, "bucket")
        .groupBy("bucket")
        .agg(sort_array(collect_list("ticket")).alias("ticket"))
    )
    permutation = shuffled_indices(col("size"), xxhash64(lit(seed), "bucket")).alias(
        "place"
    )
    start_offset = (col("end") - col("size")).alias("first")
    exploded = buckets.join(end_offsets, "bucket").select(
        "bucket", start_offset, inline(arrays_zip("ticket", permutation))
    )
    return exploded.select(
        "bucket", "ticket", (col("first") + col("place")).alias("position")
    )


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
