"""Impute missing values in a wide table from the stations that did report.

Station temperatures at each timestamp are modelled as a multivariate normal, fitted by expectation
maximisation (EM). A missing value is imputed with its conditional mean given the other stations.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.models.blocks import as_matrix, sum_over_blocks
from isotherm.operators.wide import get_station_columns, build_time_vectors
from isotherm.workspace import materialize

# Prior correlation between stations: the fraction of variance attributed to shared weather.
SHARED_WEATHER = 0.95


class JointNormal(NamedTuple):
    """Multivariate normal defined by station means and a precision (inverse covariance) matrix."""

    means: np.ndarray
    precision: np.ndarray

    def complete(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the imputed rows and the summed conditional covariance of the imputed values."""
        missing = np.isnan(values)
        deviations = np.where(missing, 0, values - self.means)
        weighted_deviations = deviations @ self.precision
        total_covariance = np.zeros_like(self.precision)
        for rows in _group_by_missing_pattern(missing):
            columns = np.flatnonzero(missing[rows[0]])
            covariance = np.linalg.inv(self.precision[columns[:, None], columns])
            deviations[rows[:, None], columns] = (
                -weighted_deviations[rows[:, None], columns] @ covariance
            )
            total_covariance[columns[:, None], columns] += len(rows) * covariance
        return deviations + self.means, total_covariance

    def expected_moments(self, block: pa.RecordBatch) -> np.ndarray:
        """Return the expected cross-product sums of a batch's rows, augmented with a leading 1."""
        imputed, total_covariance = self.complete(as_matrix(block["visible"]))
        augmented = np.column_stack([np.ones(len(imputed)), imputed])
        return augmented.T @ augmented + np.pad(total_covariance, (1, 0))


def impute_missing(
    wide_df: DataFrame, holdout_every: int | None = 10, iterations: int = 3
) -> DataFrame:
    """Return an ``estimate`` for each missing or held-out value where another station is observed.

    To measure accuracy, a value is held out when its day of the month plus its station ID is
    divisible by ``holdout_every``, and is returned as ``actual``. ``baseline`` is a naive estimate
    for comparison: the station's mean plus the mean deviation of the observed stations.
    """
    stations = np.array(list(get_station_columns(wide_df).values()), np.int64)
    visible = F.col("values")
    if holdout_every:
        day = F.dayofmonth("measured_at")
        visible = F.zip_with(
            visible,
            F.lit(stations),
            lambda value, n: F.when((day + n) % holdout_every != 0, value),
        )
    vectors = materialize(build_time_vectors(wide_df)).withColumn("visible", visible)
    vectors = vectors.where(F.array_max("visible").isNotNull())
    train_df = vectors.select("visible")

    counts, sums, squares = sum_over_blocks(train_df, _raw_moments, (3, len(stations)))
    means = sums / counts.clip(1)
    variance = max((squares - sums * means).sum() / max(counts.sum(), 1), 1e-3)
    model = _fit(train_df, means, variance, iterations)

    def impute_blocks(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            observed = as_matrix(block["visible"])
            rows, columns = np.nonzero(np.isnan(observed) & (counts > 0))
            yield pa.record_batch(
                {
                    "measured_at": block["measured_at"].take(rows),
                    "station_id": stations[columns],
                    "actual": pa.array(
                        as_matrix(block["values"])[rows, columns], from_pandas=True
                    ),
                    "estimate": model.complete(observed)[0][rows, columns],
                    "baseline": means[columns]
                    + np.nanmean(observed - means, axis=1)[rows],
                }
            )

    value_fields = "actual double, estimate double, baseline double"
    return vectors.mapInArrow(
        impute_blocks, f"measured_at timestamp_ntz, station_id bigint, {value_fields}"
    )


def _fit(
    train_df: DataFrame, means: np.ndarray, variance: float, iterations: int
) -> JointNormal:
    """Fit by EM, keeping the initial covariance as a weak prior so short tables stay solvable."""
    size = len(means)
    prior = variance * (SHARED_WEATHER + (1 - SHARED_WEATHER) * np.eye(size))
    model = JointNormal(means, np.linalg.inv(prior))
    for _ in range(iterations):
        moments = sum_over_blocks(
            train_df, model.expected_moments, (size + 1, size + 1)
        )
        num_rows = moments[0, 0]
        means = moments[0, 1:] / max(num_rows, 1)
        scatter = moments[1:, 1:] - num_rows * np.outer(means, means)
        model = JointNormal(
            means, np.linalg.inv((scatter + size * prior) / (num_rows + size))
        )
    return model


def _raw_moments(block: pa.RecordBatch) -> np.ndarray:
    values = as_matrix(block["visible"])
    return np.stack(
        [(~np.isnan(values)).sum(0), np.nansum(values, 0), np.nansum(values**2, 0)]
    )


def _group_by_missing_pattern(missing: np.ndarray) -> list[np.ndarray]:
    """Return the row indices for each distinct pattern of missing values."""
    _, pattern_ids, counts = np.unique(
        np.packbits(missing, axis=1), axis=0, return_inverse=True, return_counts=True
    )
    return np.split(pattern_ids.ravel().argsort(kind="stable"), counts.cumsum()[:-1])
