"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, get, greatest, lit, log1p, stddev_pop

from tillhouse.analytics.customers import compute_rfm_metrics
from tillhouse.dates import PERIOD_CLOSE_DATE
from tillhouse.storage.scratch import materialize_with_metrics
from tillhouse.storage.tables import read_tables
from tillhouse.warehouse.schema import FCT_SALES

NUM_SEGMENTS = 5
CONVERGENCE_TOLERANCE = 0.02  # training ends when no centroid moves by more than this many standard deviations


def segment_customers(
    rfm: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 1
) -> DataFrame:
    """Add ``segment`` to the output of ``compute_rfm_metrics``, numbered from 0 by ascending centroid spend."""
    # Log-transform the features so that a few outliers don't dominate the clusters.
    features = {
        name: log1p(greatest(name, lit(0)))
        for name in ("recency_days", "frequency", "monetary")
    }
    rfm, stats = materialize_with_metrics(
        rfm,
        **{f"{name}_mean": avg(value) for name, value in features.items()},
        **{f"{name}_spread": stddev_pop(value) for name, value in features.items()},
    )
    standardised = [
        (value - stats[f"{name}_mean"]) / stats[f"{name}_spread"]
        for name, value in features.items()
        if stats[f"{name}_spread"]
    ]
    if not standardised:
        return rfm.withColumn("segment", lit(0))

    training_data = rfm.withColumn("features", array_to_vector(array(*standardised)))
    model = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=CONVERGENCE_TOLERANCE
    ).fit(training_data)
    cluster_spends = [
        (centroid[-1], cluster)
        for cluster, centroid in enumerate(model.clusterCenters())
    ]
    segment_ids = [sorted(cluster_spends).index(spend) for spend in cluster_spends]
    return model.transform(training_data).select(
        *rfm.columns, get(lit(segment_ids), "prediction").alias("segment")
    )


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = PERIOD_CLOSE_DATE
) -> DataFrame:
    """Cluster customers into five RFM segments for targeted marketing, from 0 (lowest spend) to 4."""
    return segment_customers(
        compute_rfm_metrics(*read_tables(spark, data_dir, FCT_SALES), as_of)
    )
