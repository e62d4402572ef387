"""Group co-moving indices into broad clusters using k-means on their return vectors."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.models.vectors import ReturnVectors
from fundmill.operators.tiles import to_list_array, iter_dense_batches
from fundmill.tasks import Batches
from fundmill.workspace import checkpoint, run_concurrently

STARTS = 3
MAX_PASSES = 100

# Squared distances below this tolerance are treated as rounding error.
SAME_VECTOR = 1e-20


def _assign_clusters(vectors: ReturnVectors, centroids: np.ndarray) -> DataFrame:
    """Return each index's dense `vector`, its nearest centroid as `cluster`, and the squared `distance` to it."""
    days = vectors.days

    def assign_batches(batches: Batches) -> Batches:
        for batch, matrix in iter_dense_batches(batches, days, fill=0.0):
            distances = np.array(
                [np.square(matrix - centroid).sum(axis=1) for centroid in centroids]
            )
            yield pa.record_batch(
                {
                    "index_code": batch["key"],
                    "observations": batch["days"].value_lengths().cast(pa.int64()),
                    "vector": to_list_array(matrix),
                    "cluster": distances.argmin(axis=0),
                    "distance": distances.min(axis=0),
                }
            )

    schema = "index_code string, observations bigint, vector array<double>, cluster bigint, distance double"
    return vectors.series.mapInArrow(assign_batches, schema)


def _best_centres(vectors: ReturnVectors, count: int, seed: int) -> np.ndarray:
    """Return the centroids of the lowest-cost `KMeans` run, or just the origin for one cluster or too few vectors."""
    origin = np.zeros((1, len(vectors.days)))
    # `KMeans` fails if initialization finds fewer distinct vectors than clusters. Prevent this by deduplicating
    # vectors, weighting them by count, and running one initialization step per cluster.
    vector_counts = _assign_clusters(vectors, origin).groupBy("vector").count()
    train = checkpoint(
        vector_counts.select(
            array_to_vector(F.col("vector")).alias("features"), "count"
        )
    )
    if not 1 < count < train.count():
        return origin
    kmeans_params = {
        "k": count,
        "initSteps": count,
        "weightCol": "count",
        "maxIter": MAX_PASSES,
    }
    fit_jobs = (
        partial(KMeans(**kmeans_params, seed=seed + run).fit, train)
        for run in range(STARTS)
    )
    best_model = min(
        run_concurrently(train.sparkSession, *fit_jobs),
        key=lambda model: model.summary.trainingCost,
    )
    return np.array(best_model.clusterCenters())


def _refine_clusters(
    vectors: ReturnVectors, centroids: np.ndarray, count: int
) -> DataFrame:
    """Run Lloyd's algorithm until the centroids converge with no empty clusters, and return the assignments.

    `KMeans` may leave a cluster empty. It is then reseeded with the vector farthest from its centroid.
    """
    for _ in range(MAX_PASSES):
        assignments = _assign_clusters(vectors, centroids)
        summary = assignments.groupBy("cluster").agg(
            Summarizer.mean(array_to_vector(F.col("vector"))).alias("mean"),
            F.expr("min(index_code) AS cluster_id"),
            F.expr("max(struct(distance, vector)) AS worst"),
        )
        clusters = sorted(summary.collect(), key=lambda row: row.cluster)
        means = np.array([row["mean"].toArray() for row in clusters])
        farthest = max(row.worst for row in clusters)
        if len(clusters) < count and farthest.distance > SAME_VECTOR:
            means = np.vstack([means, farthest.vector])
        if (
            len(clusters) == len(means) == len(centroids)
            and np.square(means - centroids).sum() <= SAME_VECTOR
        ):
            cluster_id = F.get(
                F.lit([row.cluster_id for row in clusters]),
                F.col("cluster").cast("int"),
            )
            return assignments.select(
                "index_code", "observations", cluster_id.alias("cluster_id"), "distance"
            )
        centroids = means
    raise RuntimeError(f"The clusters did not settle in {MAX_PASSES} passes")


def index_clusters(vectors: ReturnVectors, count: int, seed: int = 0) -> DataFrame:
    """Assign the indices to `count` non-empty clusters, or one per distinct vector if there are fewer.

    `cluster_id` is the smallest index code in the cluster, and `distance` is the squared distance to its centroid.
    """
    if not len(vectors.days):
        schema = (
            "index_code string, observations bigint, cluster_id string, distance double"
        )
        return vectors.series.sparkSession.createDataFrame([], schema)
    return _refine_clusters(vectors, _best_centres(vectors, count, seed), count)
