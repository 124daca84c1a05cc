"""Cluster sections by their daily occupancy profiles."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotpulse.functions.times import utc_hour
from lotpulse.functions.values import LOCATION_FIELDS, all_not_null
from lotpulse.models.fitting import fit_to_convergence
from lotpulse.operators.monitor import filter_occupancy_readings
from lotpulse.operators.readings import deduplicate_readings
from lotpulse.plans.reuse import checkpointed
from lotpulse.schemas import SECTION_KEY

_HOURS_PER_DAY = 24
_MICROCLUSTERS_PER_CLUSTER = 25
_KMEANS_RESTARTS = 100
_SEED = 7


def section_usage_clusters(
    readings: DataFrame, n_clusters: int = 4, min_hours: int = 18
) -> DataFrame:
    """Assign each section to one of `n_clusters` clusters by its daily occupancy profile.

    A single k-means run often converges to a poor local optimum, and every restart would rescan all
    sections. Instead, Spark computes microclusters once (about 100 by default), and their centroids
    are merged on the driver using many restarts. `centre_distance` is the Euclidean distance to the
    final cluster's centroid.
    """
    profiles = checkpointed(daily_profiles(readings, min_hours))
    columns = [*SECTION_KEY, "hour_count", "level"]
    if profiles.isEmpty():
        placeholder_columns = {"cluster": F.lit(0), "centre_distance": F.lit(0.0)}
        return profiles.select(*columns).withColumns(placeholder_columns)

    vectors = profiles.withColumn("features", array_to_vector("profile"))
    # Only the row solver handles having fewer distinct profiles than clusters.
    k_means = KMeans(
        k=n_clusters * _MICROCLUSTERS_PER_CLUSTER,
        initSteps=n_clusters,
        seed=_SEED,
        solver="row",
    )
    model = fit_to_convergence(k_means, vectors, lambda summary: summary.numIter)
    assigned = model.transform(vectors)
    mean_profile = F.array(
        *(F.avg(F.col("profile")[hour]) for hour in range(_HOURS_PER_DAY))
    )
    microclusters = sorted(
        assigned.groupBy("prediction").agg(F.count("*"), mean_profile).collect()
    )
    micro_ids, sizes, micro_centroids = map(np.array, zip(*microclusters))

    labels, centroids = _merge_clusters(micro_centroids, sizes, n_clusters)
    cluster_by_micro_id = F.map_from_arrays(
        F.lit(micro_ids.tolist()), F.lit(labels.tolist())
    )
    cluster = cluster_by_micro_id[F.col("prediction")]
    distance = _euclidean_distance(F.col("profile"), F.lit(centroids.tolist())[cluster])
    return assigned.select(
        *columns, cluster.alias("cluster"), distance.alias("centre_distance")
    )


def daily_profiles(readings: DataFrame, min_hours: int) -> DataFrame:
    """Compute each section's mean occupancy by UTC hour of day.

    Missing hours are imputed with `level`, the average of the section's hourly means.
    """
    located_readings = filter_occupancy_readings(readings).where(
        all_not_null(*LOCATION_FIELDS)
    )
    profile = F.transform(
        F.sequence(F.lit(0), F.lit(_HOURS_PER_DAY - 1)),
        lambda hour: F.coalesce(F.try_element_at("by_hour", hour), "level"),
    )
    return (
        deduplicate_readings(
            located_readings,
            *LOCATION_FIELDS,
            utc_hour("event_time").alias("hour"),
            "value",
        )
        .groupBy(*SECTION_KEY, "hour")
        .agg(F.avg("value").alias("mean"))
        .groupBy(*SECTION_KEY)
        .agg(
            F.count("*").cast("int").alias("hour_count"),
            F.avg("mean").alias("level"),
            F.map_from_entries(F.collect_list(F.struct("hour", "mean"))).alias(
                "by_hour"
            ),
        )
        .where(F.col("hour_count") >= min_hours)
        .select(*SECTION_KEY, "hour_count", "level", profile.alias("profile"))
    )


def _euclidean_distance(left: Column, right: Column) -> Column:
    squared_diffs = F.zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def _merge_clusters(
    points: np.ndarray, weights: np.ndarray, n_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run weighted k-means in memory with restarts, and return the best run's labels and centroids."""
    if len(points) <= n_clusters:
        return np.arange(len(points)), points

    def run_kmeans(rng: np.random.Generator) -> tuple[float, np.ndarray, np.ndarray]:
        centroids = rng.choice(points, n_clusters, replace=False)
        best = (np.inf, None, None)
        while True:
            labels = np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1)
            membership = (labels == np.arange(n_clusters)[:, None]) * weights
            if not membership.any(axis=1).all():
                return best
            centroids = membership @ points / membership.sum(axis=1, keepdims=True)
            cost = weights @ np.square(points - centroids[labels]).sum(axis=1)
            if cost >= best[0]:
                return best
            best = (cost, labels, centroids)

    rng = np.random.default_rng(_SEED)
    results = (run_kmeans(rng) for _ in range(_KMEANS_RESTARTS))
    _, labels, centroids = min(results, key=lambda result: result[0])
    return labels, centroids
