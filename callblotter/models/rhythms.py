"""Clustering of addresses by their hour-of-day call distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
)

from callblotter.functions.conditions import is_non_empty
from callblotter.functions.times import utc_hour
from callblotter.operators.codec import filter_timed_calls
from callblotter.plans.workspace import checkpoint

_MAX_STARTS = 10
_MAX_ITERATIONS = 200


def build_hourly_profiles(calls: DataFrame, min_calls: int) -> DataFrame:
    """Compute the `profile` of 24 hourly call shares and the peak hour for addresses with at least `min_calls`."""
    addresses = (
        filter_timed_calls(calls.filter(is_non_empty("address")))
        .groupBy("address", utc_hour("event_time").alias("hour"))
        .count()
        .groupBy("address")
        .agg(
            F.sum("count").alias("calls"),
            map_from_entries(collect_list(struct("hour", "count"))).alias("day"),
        )
        .filter(col("calls") >= min_calls)
    )
    hours = sequence(lit(0), lit(23))
    profile = transform(
        hours, lambda hour: coalesce(try_element_at("day", hour), lit(0)) / col("calls")
    )
    peak_hour = (array_position("profile", array_max("profile")) - 1).cast("int")
    return addresses.select("address", "calls", profile.alias("profile")).withColumn(
        "peak_hour", peak_hour
    )


def with_cluster(profiles: DataFrame, n_clusters: int) -> DataFrame:
    """Add a k-means `cluster_id`. No cluster is empty if there are at least `n_clusters` distinct profiles.

    A run that does not converge, or ends with an empty cluster, is retried with a different seed.
    """
    points = checkpoint(profiles).withColumn("features", array_to_vector("profile"))
    k = points.select("profile").distinct().limit(n_clusters).count()
    if k < 2:
        return points.drop("features").withColumn("cluster_id", lit(0))
    for seed in range(_MAX_STARTS):
        model = KMeans(
            k=k,
            seed=seed,
            maxIter=_MAX_ITERATIONS,
            tol=1e-3,
            predictionCol="cluster_id",
        ).fit(points)
        if (
            model.summary.numIter < _MAX_ITERATIONS
            and sum(size > 0 for size in model.summary.clusterSizes) == k
        ):
            return model.transform(points).drop("features")
    raise RuntimeError(
        f"K-means did not settle on {k} clusters in any of {_MAX_STARTS} starts."
    )


def compute_cluster_centroids(clustered: DataFrame) -> DataFrame:
    """Return each cluster's address count and centroid (`centre`), the unweighted mean of its profiles."""
    centroid = array(*(avg(col("profile")[hour]) for hour in range(24)))
    return clustered.groupBy("cluster_id").agg(
        count("*").alias("addresses"), centroid.alias("centre")
    )
