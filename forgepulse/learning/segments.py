"""Cluster users by their mix of event types."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse import schemas
from forgepulse.operators import measures
from forgepulse.operators.rows import filter_not_null
from forgepulse.storage import materialize

# Maps each share feature to the event types it counts.
SHARE_EVENT_TYPES = {
    "push_share": (schemas.PUSH,),
    "pull_share": (schemas.PULL_REQUEST,),
    "issue_share": (schemas.ISSUE, schemas.ISSUE_COMMENT),
    "interest_share": (schemas.STAR, schemas.FORK),
}


def segment_users(activity: DataFrame, segments: int = 5, starts: int = 3) -> DataFrame:
    """Return each user's event shares and k-means `segment`, numbered by descending push share."""
    users = materialize(
        filter_not_null(activity, "user_name")
        .groupBy("user_name")
        .agg(
            *(
                measures.type_share(*types).alias(name)
                for name, types in SHARE_EVENT_TYPES.items()
            )
        )
    )
    distances = F.array(
        *map(_squared_distance, _fit_centroids(users, segments, starts))
    )
    distances = distances.cast("array<double>")
    nearest_index = F.array_position(distances, F.array_min(distances)) - 1
    return users.withColumn("segment", nearest_index.cast("int"))


def _fit_centroids(users: DataFrame, k: int, starts: int) -> list[list[float]]:
    """Return the lowest-cost centroids from `starts` k-means runs, to avoid poor local minima.

    Most users have few events and therefore share a small set of feature vectors, so the distinct
    vectors are clustered, weighted by user count.
    """
    profiles = materialize(
        users.groupBy(F.array(*SHARE_EVENT_TYPES).alias("shares")).count()
    )
    first_profiles = profiles.take(k + 1)
    if len(first_profiles) <= k:
        return sorted((profile.shares for profile in first_profiles), reverse=True)
    points = profiles.withColumn("features", array_to_vector(F.col("shares")))
    kmeans = KMeans(k=k, weightCol="count", maxIter=50, tol=1e-3)
    models = (kmeans.setSeed(seed).fit(points) for seed in range(starts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(
        (centre.tolist() for centre in best_model.clusterCenters()), reverse=True
    )


def _squared_distance(centre: list[float]) -> Column:
    return sum(
        (F.col(name) - value) ** 2 for name, value in zip(SHARE_EVENT_TYPES, centre)
    )
