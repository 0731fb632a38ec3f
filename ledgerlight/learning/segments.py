"""Recipient segmentation with k-means."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight.storage.scratch import materialize

log = logging.getLogger(__name__)

# Safety limit only: fitting normally stops when the centroids converge.
MAX_ITERATIONS = 5_000
SEGMENT_FEATURES = (
    "payment_count",
    "manufacturer_count",
    "total_amount",
    "largest_amount",
)


def segment_recipients(
    payments_df: DataFrame, num_segments: int = 6, seed: int = 1
) -> DataFrame:
    """Return each paid recipient's ``SEGMENT_FEATURES`` and ``segment``, numbered from lowest to highest paid.

    Distances use log-transformed, standardised features. Centroids are fitted on a grid with a spacing of 0.1
    standard deviations, weighted by the recipient count per cell, so iteration cost does not grow with data volume.
    """
    profiles_df = materialize(
        payments_df.dropna(subset=["recipient_id"])
        .groupBy("recipient_id")
        .agg(
            F.count("*").alias("payment_count"),
            F.count_distinct("manufacturer_id").alias("manufacturer_count"),
            F.sum("payment_amount").alias("total_amount"),
            F.max("payment_amount").alias("largest_amount"),
        )
    )
    if profiles_df.isEmpty():
        return profiles_df.withColumn("segment", F.lit(1))
    log_features = [F.log1p(name) for name in SEGMENT_FEATURES]
    stats = profiles_df.agg(
        *(F.array(F.avg(value), F.stddev_pop(value)) for value in log_features)
    ).first()
    scaled = [
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, (mean, stddev) in zip(log_features, stats)
    ]

    grid_df = materialize(
        profiles_df.groupBy(
            F.array(*(F.round(value, 1) for value in scaled)).alias("cell")
        ).count()
    )
    centroids = sorted(
        _fit_centroids(grid_df, num_segments, seed),
        key=lambda centroid: centroid[SEGMENT_FEATURES.index("total_amount")],
    )
    distances = F.array(
        *(_squared_distance(F.col("point"), centroid) for centroid in centroids)
    )
    nearest_segment = F.array_position("distances", F.array_min("distances")).cast(
        "int"
    )
    distances_df = profiles_df.withColumn("point", F.array(*scaled)).withColumn(
        "distances", distances
    )
    return distances_df.select(*profiles_df.columns, nearest_segment.alias("segment"))


def _fit_centroids(
    grid_df: DataFrame, num_segments: int, seed: int
) -> list[list[float]]:
    if len(cells := grid_df.take(num_segments + 1)) <= num_segments:
        return [row["cell"] for row in cells]
    kmeans = KMeans(
        k=num_segments, weightCol="count", seed=seed, maxIter=MAX_ITERATIONS, tol=5e-3
    )
    model = kmeans.fit(grid_df.withColumn("features", array_to_vector(F.col("cell"))))
    if model.summary.numIter >= MAX_ITERATIONS:
        log.warning(
            "KMeans was stopped after %d iterations, before it converged",
            MAX_ITERATIONS,
        )
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _squared_distance(point: Column, centroid: list[float]) -> Column:
    return sum(
        F.pow(point[axis] - coordinate, 2) for axis, coordinate in enumerate(centroid)
    )
