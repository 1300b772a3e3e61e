"""Listener segmentation using k-means on the recommender's L2-normalized user factors."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from spinlake.recommend.model import RANK, normalize_user_factors
from spinlake.workspace import run_concurrently, materialize


def cluster_users(
    user_factors: DataFrame, num_segments: int = 8, num_runs: int = 3, rank: int = RANK
) -> DataFrame:
    """Return each user's ``segment`` and centroid ``distance`` from the lowest-cost of ``num_runs`` k-means runs."""
    users = materialize(normalize_user_factors(user_factors, rank)).withColumn(
        "features", array_to_vector(col("vector"))
    )
    # k-means requires at least two distinct points.
    if not users.agg(F.min("vector") < F.max("vector")).first()[0]:
        return users.selectExpr("user_id", "0 AS segment", "0D AS distance")

    fit_tasks = [
        partial(KMeans(k=num_segments, seed=seed, predictionCol="segment").fit, users)
        for seed in range(num_runs)
    ]
    models = run_concurrently(users.sparkSession, fit_tasks)
    assignments = min(models, key=lambda model: model.summary.trainingCost).transform(
        users
    )
    # Recompute the centroids, because the model's cluster centers lag its final assignments by one iteration.
    centroid_sql = f"array({', '.join(f'avg(vector[{i}])' for i in range(rank))})"
    centroids = assignments.groupBy("segment").agg(expr(centroid_sql).alias("mean"))
    distance_sql = (
        f"sqrt({' + '.join(f'pow(vector[{i}] - mean[{i}], 2)' for i in range(rank))})"
    )
    return assignments.join(broadcast(centroids), "segment").selectExpr(
        "user_id", "segment", f"{distance_sql} AS distance"
    )
