"""Cluster wikis by the hourly activity profiles of their human editors."""

import logging

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewell.functions.changes import event_hour, is_human
from changewell.functions.times import HOURS_PER_DAY
from changewell.functions.vectors import distance, scattered
from changewell.scratch import checkpointed

log = logging.getLogger(__name__)

# Clustering runs until the centroids stop changing. A warning is logged if it reaches this limit first.
_MAX_ITERATIONS = 1000


def cluster_activity_profiles(
    changes: DataFrame, num_clusters: int = 4, min_events: int = 10, seed: int = 1
) -> DataFrame:
    """Return each wiki's k-means cluster and centroid distance, based on its hourly distribution of human changes.

    Clusters are never empty. There are fewer than ``num_clusters`` only if there are too few distinct profiles.
    """
    profiles = checkpointed(
        changes.filter(is_human())
        .groupBy("wiki", event_hour())
        .count()
        .groupBy("wiki")
        .agg(
            F.sum("count").alias("human_events"),
            scattered("event_hour", "count", HOURS_PER_DAY).alias("counts"),
        )
        .filter(F.col("human_events") >= min_events)
        .select(
            "wiki",
            "human_events",
            F.transform("counts", lambda n: n / F.col("human_events")).alias("profile"),
        )
        .withColumn("features", array_to_vector("profile"))
    )
    num_clusters = min(num_clusters, profiles.select("profile").distinct().count())
    centroids = [np.zeros(HOURS_PER_DAY)]
    if num_clusters > 1:
        centroids = (
            KMeans(k=num_clusters, maxIter=_MAX_ITERATIONS, tol=0.0, seed=seed)
            .fit(profiles)
            .clusterCenters()
        )
    if num_clusters:
        centroids = refine_centroids(profiles, centroids, num_clusters)
    return _assign_clusters(profiles, centroids).select(
        "wiki", "human_events", "cluster_no", "centre_distance"
    )


def refine_centroids(
    profiles: DataFrame, centroids: list[np.ndarray], num_clusters: int
) -> list[np.ndarray]:
    """Return exactly ``num_clusters`` centroids, each the mean of the profiles assigned to it.

    Spark's k-means may return too few centroids or an empty cluster. In that case, the farthest profile seeds
    a new cluster and iteration continues. An already valid result is confirmed in a single iteration.
    """
    for _ in range(_MAX_ITERATIONS):
        assigned = _assign_clusters(profiles, centroids)
        by_cluster = assigned.groupBy("cluster_no").agg(
            Summarizer.mean(F.col("features")).alias("mean")
        )
        means = [
            row.mean.toArray()
            for row in sorted(by_cluster.collect(), key=lambda row: row.cluster_no)
        ]
        if len(means) < num_clusters:
            farthest_profile = (
                _assign_clusters(profiles, means)
                .agg(F.max_by("profile", "centre_distance"))
                .first()[0]
            )
            means.append(np.array(farthest_profile))
        elif np.allclose(means, centroids, rtol=0, atol=1e-12):
            return centroids
        centroids = means
    log.warning("The clusters have not settled after %d passes", _MAX_ITERATIONS)
    return centroids


def _assign_clusters(profiles: DataFrame, centroids: list[np.ndarray]) -> DataFrame:
    def build_candidate(centroid: Column, index: Column) -> Column:
        return F.struct(
            distance("profile", centroid).alias("centre_distance"),
            index.alias("cluster_no"),
        )

    candidates = F.transform(F.array(*map(F.lit, centroids)), build_candidate)
    return profiles.select("*", F.inline(F.array(F.array_min(candidates))))
