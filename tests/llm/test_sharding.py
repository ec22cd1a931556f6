import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, explode, lit, transform, xxhash64

from tests.comparing import rows_of
from tests.llm.samples import (
    make_df,
    uses_python_udf,
    with_conflicting_columns,
    write_tables,
)
from tillhouse.llm.expressions import indices
from tillhouse.llm.fisher_yates import swap_index, shuffled_indices
from tillhouse.llm.sharding import shuffle_into_shards, training_shards, write_shards


def assert_balanced_and_contiguous(assignments, num_shards):
    sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]
    assert (
        max(sizes[shard] for shard in range(num_shards))
        - min(sizes[shard] for shard in range(num_shards))
        <= 1
    )


def test_shuffled_indices_match_in_place_fisher_yates(spark):
    sizes = [*range(70), 127, 128, 129, 200, 70_000]
    size, seed = col("size"), xxhash64("size")
    buckets = spark.range(1).select(explode(lit(sizes)).alias("size"))
    swap_indices = transform(indices(size), lambda step: swap_index(step, seed))
    shuffles = buckets.select(swap_indices, shuffled_indices(size, seed)).collect()
    for count, (swaps, positions) in zip(sizes, shuffles, strict=True):
        items = list(range(count))
        for i, j in enumerate(swaps):
            items[i], items[j] = items[j], items[i]
        assert [items[position] for position in positions] == list(range(count))


def test_permutations_are_uniformly_distributed(spark):
    permutation = shuffled_indices(lit(4), col("id"))
    counts = [
        count for _, count in spark.range(24_000).groupBy(permutation).count().collect()
    ]
    assert len(counts) == 24 and 880 < min(counts) and max(counts) < 1120


def test_shuffle_order_depends_on_seed_not_partitioning(spark, set_conf, tmp_path):
    documents = make_df(
        spark, "documents", [(doc_id, "text") for doc_id in range(1003)]
    )
    sharded = shuffle_into_shards(documents, 8)
    assignments = rows_of(
        write_shards(sharded, str(tmp_path / "shards")), "shard", "slot", "doc_id"
    )
    assert not uses_python_udf(sharded)
    assert_balanced_and_contiguous([row[:2] for row in assignments], 8)
    assert (
        400 < sum(doc_id for shard, _, doc_id in assignments if shard == 0) / 126 < 600
    )
    files = sorted((tmp_path / "shards" / "shard=3").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(125))

    set_conf("spark.sql.shuffle.partitions", "3")
    assert (
        rows_of(
            shuffle_into_shards(documents.repartition(5), 8), "shard", "slot", "doc_id"
        )
        == assignments
    )
    assert (
        rows_of(shuffle_into_shards(documents, 8, seed=1), "shard", "slot", "doc_id")
        != assignments
    )


def test_spreads_duplicate_rows_across_shards_and_preserves_columns(spark):
    rows = (
        [(1, "copy")] * 400
        + [(None, None)] * 3
        + [(doc_id, "") for doc_id in range(2, 800)]
    )
    documents = with_conflicting_columns(make_df(spark, "documents", rows))
    sharded = shuffle_into_shards(documents.withColumn("Shard", lit("old")), 4)
    assert sharded.columns == [*documents.columns, "shard", "slot"]
    assert rows_of(sharded.drop("shard", "slot")) == rows_of(documents)
    assert_balanced_and_contiguous(rows_of(sharded, "shard", "slot"), 4)
    assert all(
        70 < count < 130
        for count in Counter(rows_of(sharded.where("doc_id = 1"), "shard")).values()
    )


@pytest.mark.parametrize("texts", [[], [None, "", "é" * 1_000_000]])
def test_report_matches_written_rows(spark, tmp_path, texts):
    report = training_shards(spark, write_tables(tmp_path, documents=enumerate(texts)))
    encoded = [(text or "").encode() for text in texts]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in enumerate(encoded)
    ]
    assert (
        rows_of(report, "doc_id", "size", "text_crc32", "law", "grown_shard")
        == expected
    )
    assert_balanced_and_contiguous(rows_of(report, "shard", "slot"), 8)
