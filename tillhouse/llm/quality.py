"""Document quality scoring with an additive model trained on labelled documents.

Spark selects the training sample and computes all features. Only the sample's bounded feature matrix is collected to
the driver, where the model's lookup tables are fitted. They take a few kilobytes, and scoring is a single pass with no
shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    xxhash64,
)

from tillhouse.llm.additive_model import AdditiveModel, BoostingParams
from tillhouse.llm.corpus import sample_by_hash, read_table, text_or_empty
from tillhouse.llm.text_features import TextFeatures, extract_text_features
from tillhouse.storage.scratch import materialize

MIN_SCORE = 0.7
FOLDS, HELD_OUT_FOLD = 4, 2
NUM_FEATURES = len(TextFeatures._fields)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set used for evaluation. Null ids are never held out."""
    return coalesce(
        crc32(col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD, lit(False)
    )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    most_rows: int = 40_000,
    params: BoostingParams = BoostingParams(),
    seed: int = 0,
) -> AdditiveModel:
    """Fit a model that predicts ``labels.quality`` (0 or 1) from text, on at most ``most_rows`` non-holdout documents.

    Null labels and labels with no matching document are ignored. Duplicate ids use the minimum label and the minimum
    feature vector. If there is only one class, every text gets the same score; with no labels, that score is 0.9.
    """
    train_labels = labels.where(col("quality").isin(0, 1) & ~is_held_out())
    train_labels = train_labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    matched_labels = materialize(
        train_labels.join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sample = sample_by_hash(matched_labels, xxhash64(lit(seed), "doc_id"), most_rows)

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(_feature_matrix(texts)), pa.list_(pa.float64()))

    features = arrow_udf(extract_features, "array<double>")(
        text_or_empty().cast("binary")
    )
    featurized = (
        documents.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .withColumn("features", features)
    )
    deduplicated = featurized.groupBy("doc_id", "quality").agg(
        F.min("features").alias("features")
    )
    train_table = deduplicated.toArrow().sort_by("doc_id")
    feature_matrix = (
        pc.list_flatten(train_table["features"]).to_numpy().reshape(-1, NUM_FEATURES)
    )
    return AdditiveModel.fit(feature_matrix, train_table["quality"].to_numpy(), params)


def quality_score(model: AdditiveModel) -> Column:
    """Return the probability that a row's full ``text`` is high quality. Null text is scored as an empty string."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(_feature_matrix(texts)))

    return arrow_udf(score_batch, "double")(text_or_empty().cast("binary"))


def drop_low_quality(
    documents: DataFrame, model: AdditiveModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows that score at least ``min_score``, preserving all columns. Each row is scored independently."""
    return documents.where(quality_score(model) >= min_score)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model and return each document's score, predicted label and holdout flag."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality_model(documents, read_table(spark, data_dir, "labels"))
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), quality_score(model).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))


def _feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.array(
        [extract_text_features(text.as_py()) for text in texts], dtype=float
    ).reshape(-1, NUM_FEATURES)
