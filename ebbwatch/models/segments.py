"""User segmentation with k-means clustering."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, avg, col, count, desc

from ebbwatch.models.vectors import as_vector, fit, fitting_rows
from ebbwatch.operators.sampling import SEED


def assign_segments(users: DataFrame, features: Sequence[str], k: int) -> DataFrame:
    """Add a zero-based ``segment``. No segment is empty unless there are too few distinct points.

    Args:
        features: Non-null double columns on comparable scales.
    """
    with fitting_rows(users, as_vector([col(name) for name in features])) as vectors:
        # The block solver fails when there are fewer distinct points than segments.
        centroids = fit(KMeans(k=k, seed=SEED, solver="row"), vectors).clusterCenters()
        points = vectors.select(vector_to_array("features").alias("point"))
        centroids = _fill_empty_segments(points, np.array(centroids), k)
    return users.withColumn(
        "segment", _nearest_centroid(centroids, array(*features))["segment"]
    )


def _fill_empty_segments(
    points: DataFrame, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Reseed each empty k-means cluster with the point farthest from its nearest centroid."""
    while True:
        assigned = points.select(
            "point", _nearest_centroid(centroids, col("point")).alias("nearest")
        )
        non_empty_segments = assigned.select("nearest.segment").distinct().collect()
        centroids = centroids[sorted(segment for (segment,) in non_empty_segments)]
        if len(centroids) == k:
            return centroids
        farthest = assigned.orderBy(desc("nearest.distance"), "point").first()
        if farthest.nearest.distance == 0:
            return centroids
        centroids = np.vstack([centroids, farthest.point])


def _nearest_centroid(centroids: np.ndarray, point: Column) -> Column:
    """Return the index of the nearest centroid and the squared distance to it."""

    @arrow_udf("segment int, distance double")
    def find_nearest(batch: pa.Array) -> pa.Array:
        points = batch.flatten().to_numpy().reshape(len(batch), centroids.shape[1])
        distances = np.array(
            [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
        )
        columns = [distances.argmin(axis=0).astype(np.int32), distances.min(axis=0)]
        return pa.StructArray.from_arrays(columns, ["segment", "distance"])

    return find_nearest(point)


def segment_profiles(segmented: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each segment's size, churn rate and feature means."""
    return segmented.groupBy("segment").agg(
        count("*").alias("users"),
        avg("churn").alias("segment_churn_rate"),
        *[avg(name).alias(name) for name in features],
    )
