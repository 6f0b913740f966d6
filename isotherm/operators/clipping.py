"""Monthly means that are robust to spikes and sentinel values, using iterative sigma clipping."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.operators.histogram import find_hot_groups
from isotherm.operators.statistics import with_month_labels, build_monthly_histogram
from isotherm.schemas import STATION_MONTH_KEY
from isotherm.workspace import materialize

# Prevents floating-point error from clipping values when the standard deviation is zero.
CLIP_TOLERANCE = 1e-6

_SCHEMA = (
    "station_id bigint, month date, readings bigint, kept bigint, rounds int, "
    "clipped_mean double, clipped_range float"
)


def compute_clipped_monthly_means(
    readings: DataFrame, deviations: float = 3.0
) -> DataFrame:
    """Compute the sigma-clipped mean of each station-month.

    Values more than ``deviations`` standard deviations from the mean are dropped until none remain.
    Clipping operates on value counts. All iterations for a month run in a single task, unless it
    has too many distinct values, in which case each iteration is a distributed aggregation.
    """
    histogram = build_monthly_histogram(readings)
    hot_keys = find_hot_groups(histogram, STATION_MONTH_KEY)
    clipped = (
        histogram.filter(~hot_keys.test)
        .groupBy(*STATION_MONTH_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("temperature", "readings"))).alias(
                "counts"
            )
        )
        .mapInArrow(partial(_clip_in_task, deviations), _SCHEMA)
    )
    if hot_keys:
        clipped = clipped.unionByName(
            _clip_distributed(histogram.filter(hot_keys.test), deviations)
        )
    return with_month_labels(clipped, with_year=False)


def _clip_in_task(
    deviations: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply sigma clipping, vectorized across all station-months in each Arrow batch."""
    for batch in batches:
        group_ids = batch["counts"].value_parent_indices().to_numpy()
        values, counts = (
            field.to_numpy() for field in batch["counts"].flatten().flatten()
        )
        sum_by_group = partial(np.bincount, minlength=len(batch))
        total_counts = sum_by_group(group_ids, counts)
        iterations = np.zeros(len(batch), np.int32)
        while True:
            inlier_counts = sum_by_group(group_ids, counts)
            mean = (
                sum_by_group(group_ids, counts * values.astype(float)) / inlier_counts
            )
            distance = np.abs(values - mean[group_ids])
            stddev = np.sqrt(
                sum_by_group(group_ids, counts * distance**2) / inlier_counts
            )
            is_inlier = distance <= deviations * stddev[group_ids] + CLIP_TOLERANCE
            if is_inlier.all():
                break
            iterations[np.unique(group_ids[~is_inlier])] += 1
            group_ids = group_ids[is_inlier]
            values = values[is_inlier]
            counts = counts[is_inlier]
        min_values, max_values = np.full(
            (2, len(batch)), [[np.inf], [-np.inf]], np.float32
        )
        np.minimum.at(min_values, group_ids, values)
        np.maximum.at(max_values, group_ids, values)
        yield pa.record_batch(
            {
                "station_id": batch["station_id"],
                "month": batch["month"],
                "readings": total_counts.astype(np.int64),
                "kept": inlier_counts.astype(np.int64),
                "rounds": iterations,
                "clipped_mean": mean,
                "clipped_range": max_values - min_values,
            }
        )


def _clip_distributed(histogram: DataFrame, deviations: float) -> DataFrame:
    """Clip by aggregating each month's mean and stddev and joining them back, until convergence.

    The number of hot keys is bounded, so their aggregates are small enough to broadcast.
    """
    keys = list(STATION_MONTH_KEY)
    value = F.col("temperature").cast("double")
    count = F.col("readings")
    distance = F.abs(value - F.col("clipped_mean"))
    values = materialize(histogram.withColumn("removed_in", F.lit(None).cast("int")))
    iteration = 0
    while True:
        iteration += 1
        inliers = values.filter(F.col("removed_in").isNull())
        means = inliers.groupBy(*keys).agg(
            (F.sum(value * count) / F.sum(count)).alias("clipped_mean")
        )
        stddev = F.sqrt(F.sum(distance * distance * count) / F.sum(count))
        thresholds = (
            inliers.join(F.broadcast(means), keys)
            .groupBy(*keys, "clipped_mean")
            .agg((deviations * stddev + CLIP_TOLERANCE).alias("limit"))
        )
        removed_in = F.coalesce(
            "removed_in", F.when(distance > F.col("limit"), iteration)
        )
        flagged = values.join(F.broadcast(thresholds), keys).withColumn(
            "removed_in", removed_in
        )
        values = materialize(flagged.select(values.columns))
        if values.filter(F.col("removed_in") == iteration).isEmpty():
            break
    is_inlier = F.col("removed_in").isNull()
    inlier_count = F.when(is_inlier, count)
    inlier_value = F.when(is_inlier, F.col("temperature"))
    return values.groupBy(*keys).agg(
        F.sum(count).alias("readings"),
        F.sum(inlier_count).alias("kept"),
        F.coalesce(F.max("removed_in"), F.lit(0)).alias("rounds"),
        (F.sum(value * inlier_count) / F.sum(inlier_count)).alias("clipped_mean"),
        (F.max(inlier_value) - F.min(inlier_value)).alias("clipped_range"),
    )
