"""K-means clustering of stations into climate types by their twelve-month temperature profiles.

Clusters are initialized as equal-sized quantile bins of mean temperature. Unlike random
initialization, this gives the same clusters regardless of partitioning, and each iteration can only
improve on the initial bins.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.numbers import floor_div
from isotherm.operators.ordered import MergeableAggregate, with_totals
from isotherm.operators.readings import filter_plausible_readings
from isotherm.operators.skew import build_range_chunks
from isotherm.sources.tables import create_local_df
from isotherm.workspace import materialize

# Iteration stops once no centroid moves further than this, in degrees. A station's distance to its
# assigned centroid then exceeds its distance to the nearest one by at most twice this value.
CONVERGENCE_THRESHOLD = 0.004


def station_profiles(readings: DataFrame) -> DataFrame:
    """Compute a ``profile`` of twelve calendar-month means for each station that has all twelve."""
    monthly_means = F.sort_array(F.collect_list(F.struct("month", "mean")))
    return (
        filter_plausible_readings(readings)
        .groupBy("station_id", F.month("month").alias("month"))
        .agg(F.avg("temperature").alias("mean"))
        .groupBy("station_id")
        .agg(monthly_means["mean"].alias("profile"))
        .filter(F.array_size("profile") == 12)
        .withColumn("profile_mean", _sum(F.col("profile")) / 12)
    )


def climate_clusters(
    readings: DataFrame, clusters: int = 4
) -> tuple[DataFrame, DataFrame]:
    """Return each station's ``cluster`` and centroid ``distance``, and the centroid profiles."""
    profiles_df = materialize(station_profiles(readings))
    k = len(profiles_df.select("profile").distinct().take(clusters))
    centroids = _mean_profiles(_initialize_clusters(profiles_df, k), k)
    assigned_df = profiles_df.withColumn("cluster", F.lit(0))
    max_shift = np.inf if k else 0
    while max_shift > CONVERGENCE_THRESHOLD:
        assigned_df = _assign_nearest_centroid(profiles_df, centroids)
        means = _mean_profiles(assigned_df, k)
        is_empty = np.isnan(means[:, 0])
        if is_empty.any():
            farthest_station = assigned_df.orderBy(
                F.desc("distance"), "station_id"
            ).first()
            centroids[is_empty.argmax()] = farthest_station["profile"]
        else:
            max_shift = np.linalg.norm(means - centroids, axis=1).max()
            centroids = means

    distance = _distance(F.get(_literal(centroids), "cluster")).alias("distance")
    schema = "cluster int, profile array<double>"
    return (
        assigned_df.select("station_id", "profile_mean", "cluster", distance),
        create_local_df(readings.sparkSession, schema, range(k), centroids.tolist()),
    )


def _initialize_clusters(profiles_df: DataFrame, k: int) -> DataFrame:
    order_cols = ["profile_mean", "station_id"]
    num_stations = profiles_df.count()
    chunks = build_range_chunks(profiles_df, order_cols, F.lit(True), num_stations)
    ranked_df = with_totals(
        profiles_df,
        [],
        order_cols,
        chunks,
        {"rank": MergeableAggregate(F.sum, F.lit(1))},
    )
    return ranked_df.withColumn(
        "cluster", floor_div((F.col("rank") - 1) * k, num_stations)
    )


def _assign_nearest_centroid(
    profiles_df: DataFrame, centroids: np.ndarray
) -> DataFrame:
    nearest_cluster = F.array_position("distances", F.col("distance")).cast("int") - 1
    return (
        profiles_df.withColumn("distances", F.transform(_literal(centroids), _distance))
        .withColumn("distance", F.array_min("distances"))
        .withColumn("cluster", nearest_cluster)
    )


def _mean_profiles(assigned_df: DataFrame, k: int) -> np.ndarray:
    """Return a ``(k, 12)`` matrix of monthly means per cluster, with NaN for empty clusters."""
    means_df = (
        assigned_df.select("cluster", F.posexplode("profile"))
        .groupBy("cluster", "pos")
        .avg("col")
    )
    means = np.full((k, 12), np.nan)
    for cluster, month, mean in means_df.collect():
        means[cluster, month] = mean
    return means


def _literal(centroids: np.ndarray) -> Column:
    return F.array(*map(F.lit, centroids)).cast("array<array<double>>")


def _distance(centre: Column) -> Column:
    return F.sqrt(_sum(F.zip_with("profile", centre, lambda x, y: (x - y) ** 2)))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
