"""Cluster users by their distribution of catalog actions."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardlens.operators import events
from stewardlens.operators.events import ACCESS_ACTIONS
from stewardlens.sources.scratch import materialize

MAX_ITERATIONS = 200
MAX_ATTEMPTS = 20

# K-means has converged once no centroid moves further than this.
TOLERANCE = 1e-5


def compute_action_distribution(audit: DataFrame, min_events: int) -> DataFrame:
    """Compute the action distribution (`mix`) of each user with at least `min_events` access events."""
    user_events = events.get_access_events(audit).filter(
        F.col("user_email").isNotNull()
    )
    action_shares = (
        F.count_if(F.col("action_name") == action) / F.count("*")
        for action in ACCESS_ACTIONS
    )
    return (
        events.once(user_events, "user_email", "action_name")
        .groupBy("user_email")
        .agg(F.count("*").alias("event_count"), F.array(*action_shares).alias("mix"))
        .filter(F.col("event_count") >= min_events)
    )


def _euclidean_distance(left: Column, right: Column) -> Column:
    squared_diffs = F.zip_with(left, right, lambda x, y: F.pow(x - y, 2))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def user_access_profiles(
    audit: DataFrame, num_profiles: int = 4, min_events: int = 20
) -> DataFrame:
    """Return each user's k-means profile and distance to its centroid. Larger distances mean less typical users.

    Profiles are numbered from 0, largest first. There are `num_profiles` unless `mix` has fewer distinct values.
    """
    users = materialize(compute_action_distribution(audit, min_events))
    features_df = users.withColumn("features", array_to_vector("mix"))
    num_clusters = users.select("mix").distinct().limit(num_profiles).count()
    centroid = F.array(
        *(F.avg(F.col("mix")[index]) for index in range(len(ACCESS_ACTIONS)))
    )

    # Random initialization can leave a cluster empty; each retry samples more initial centroids.
    for attempt in range(MAX_ATTEMPTS):
        if num_clusters < 2:
            predictions = features_df.withColumn("prediction", F.lit(0))
        else:
            kmeans = KMeans(
                k=num_clusters,
                seed=attempt,
                initSteps=2 + attempt,
                maxIter=MAX_ITERATIONS,
                tol=TOLERANCE,
            )
            predictions = kmeans.fit(features_df).transform(features_df)
        clusters = (
            predictions.groupBy("prediction")
            .agg(F.count("*").alias("users"), centroid.alias("mean"))
            .collect()
        )
        if len(clusters) == num_clusters:
            break
    else:
        raise RuntimeError(
            f"k-means left one of {num_clusters} profiles empty in each of {MAX_ATTEMPTS} attempts"
        )

    clusters.sort(key=lambda cluster: (-cluster.users, cluster.mean))
    labels = F.lit([cluster.prediction for cluster in clusters]).cast("array<int>")
    centroids = F.lit([cluster.mean for cluster in clusters]).cast(
        "array<array<double>>"
    )
    return (
        predictions.withColumn(
            "profile", (F.array_position(labels, F.col("prediction")) - 1).cast("int")
        )
        .withColumn(
            "distance", _euclidean_distance(F.col("mix"), F.get(centroids, "profile"))
        )
        .select("user_email", "event_count", "profile", "distance")
    )
