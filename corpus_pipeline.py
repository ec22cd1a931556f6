"""Build shuffled training shards from raw documents: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.

Each stage is a function of (spark, docs, sf_dir). Its output is written to Parquet and read back as the next stage's
``docs``, so losing an executor recomputes only part of one stage. All but the last preserve the ``documents`` schema.
``sf_dir`` is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables.

Null and empty texts are scored normally and treated as duplicates of each other. They have no tokens, so the mixing
stage drops any that remain. Duplicate rows are removed as near-duplicates. Other nulls and extra columns pass through,
except for ``shard`` and ``slot``, which the last stage overwrites. Empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.corpus import read_table
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.mixing import STANDARD_MIXTURE, mix_documents
from tillhouse.llm.quality import drop_low_quality, fit_quality_model
from tillhouse.llm.sharding import shuffle_into_shards, write_shards
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.session import build_session
from tillhouse.storage.scratch import released_scratch, create_scratch_dir

# Limit to one epoch so that mixing does not reintroduce duplicates after deduplication.
MIXTURE = replace(STANDARD_MIXTURE, max_epochs=1)
SHARDS = 8


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop all documents it predicts as low quality."""
    return drop_low_quality(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 2)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark text."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample each domain, language and source according to its share of the token budget."""
    return mix_documents(docs, MIXTURE, epoch_column=None)


def shuffle_and_shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a ``shard`` and a position (``slot``) within it, in uniformly random order."""
    return shuffle_into_shards(docs, SHARDS).sortWithinPartitions("shard", "slot")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("mixing sources to target weights", mix_to_target_weights),
    ("sharding", shuffle_and_shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the remaining documents with their ``shard`` and ``slot``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = f"{create_scratch_dir(spark, 'stage')}/documents"
        with released_scratch():
            stage_df = stage(spark, docs, sf_dir)
            stage_df.write.parquet(path)
        docs = spark.read.schema(stage_df.schema).parquet(path)
    return docs


def main() -> None:
    parser = ArgumentParser(description="Filter, deduplicate, mix and shard a corpus.")
    parser.add_argument(
        "data_dir", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.data_dir), args.output)


if __name__ == "__main__":
    main()
