"""Correlation and principal component analysis across the stations of a wide table.

Each station is a column, so all pairwise statistics come from a few array operations per batch of
timestamps. Pairs of readings are never materialized as rows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.models.blocks import as_matrix, sum_over_blocks
from isotherm.operators.wide import get_station_columns, build_time_vectors
from isotherm.sources.tables import create_local_df

# A variance below this fraction of the mean square is rounding error around a constant.
NOISE_FLOOR = 1e-12

# Moments of a station pair over its common timestamps. Squares and products use centred values.
_MOMENTS = ("times", "mean_a", "mean_b", "squares_a", "squares_b", "products")


def station_correlations(wide_df: DataFrame) -> DataFrame:
    """Compute each station pair's mean difference and Pearson correlation over common timestamps.

    Batches are centred separately and then merged. This avoids catastrophic cancellation, so
    results stay accurate even for a nearly constant sensor.
    """
    stations = np.array(list(get_station_columns(wide_df).values()), np.int64)
    pair_keys = ["station_a", "station_b"]
    schema = "station_a bigint, station_b bigint, " + ", ".join(
        f"{n} double" for n in _MOMENTS
    )
    count = F.col("times")
    window = Window.partitionBy(pair_keys)

    def deviation_from_pooled_mean(mean_col: str) -> Column:
        shifted = F.col(mean_col) - F.min(mean_col).over(window)
        return shifted - F.sum(count * shifted).over(window) / F.sum(count).over(window)

    def pool_moment(moment_col: str, left_col: str, right_col: str) -> Column:
        return F.sum(F.col(moment_col) + count * F.col(left_col) * F.col(right_col))

    scale = F.sqrt(pool_moment("squares_a", "a", "a")) * F.sqrt(
        pool_moment("squares_b", "b", "b")
    )
    corr = F.try_divide(pool_moment("products", "a", "b"), scale)
    mean_difference = F.sum(count * (F.col("mean_a") - F.col("mean_b"))) / F.sum(count)
    return (
        build_time_vectors(wide_df)
        .select("values")
        .mapInArrow(partial(_pair_rows, stations), schema)
        .withColumns(
            {
                "a": deviation_from_pooled_mean("mean_a"),
                "b": deviation_from_pooled_mean("mean_b"),
            }
        )
        .groupBy(pair_keys)
        .agg(
            F.sum(count).cast("bigint").alias("times"),
            mean_difference.alias("mean_difference"),
            F.when(F.abs(corr) > 1, F.signum(corr))
            .otherwise(corr)
            .alias("correlation"),
        )
    )


def anomaly_principal_components(
    wide_df: DataFrame, num_components: int = 3
) -> DataFrame:
    """Compute the principal components of station anomalies relative to calendar-month means.

    Missing anomalies are treated as zero. Sums are accumulated per calendar month so that the
    means can be subtracted afterwards, which requires only one pass over the data.
    """
    stations = np.array(list(get_station_columns(wide_df).values()), np.int64)
    vectors = build_time_vectors(wide_df).select(
        F.month("measured_at").alias("month"), "values"
    )
    shape = (12, 4, len(stations), len(stations))
    pair_counts, sums, _, products = sum_over_blocks(
        vectors, _monthly_pair_sums, shape
    ).swapaxes(0, 1)

    counts = pair_counts.diagonal(axis1=1, axis2=2)
    monthly_means = sums.diagonal(axis1=1, axis2=2) / counts.clip(1)
    cross_terms = np.einsum("mab,mb->ab", sums, monthly_means)
    mean_products = np.einsum(
        "mab,ma,mb->ab", pair_counts, monthly_means, monthly_means
    )
    scatter = products.sum(0) - cross_terms - cross_terms.T + mean_products
    has_data = counts.any(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(scatter[np.ix_(has_data, has_data)])
    top_indices = np.flatnonzero(eigenvalues > NOISE_FLOOR * products.sum(0).trace())[
        ::-1
    ][:num_components]

    num_stations = has_data.sum()
    return create_local_df(
        wide_df.sparkSession,
        "component int, station_id bigint, loading double, variance_share double",
        np.arange(1, len(top_indices) + 1).repeat(num_stations),
        np.tile(stations[has_data], len(top_indices)),
        np.ravel([_normalize_sign(eigenvectors[:, index]) for index in top_indices]),
        (eigenvalues[top_indices] / eigenvalues.sum()).repeat(num_stations),
    )


def _pair_sums(values: np.ndarray) -> np.ndarray:
    """Return count, sum(a), sum(a^2) and sum(a*b) at [a, b], over rows where both are present."""
    present = (~np.isnan(values)).astype(float)
    filled = np.nan_to_num(values)
    return np.stack(
        [
            present.T @ present,
            filled.T @ present,
            (filled**2).T @ present,
            filled.T @ filled,
        ]
    )


def _monthly_pair_sums(block: pa.RecordBatch) -> np.ndarray:
    months = block["month"].to_numpy()
    values = as_matrix(block["values"])
    return np.stack([_pair_sums(values[months == month]) for month in range(1, 13)])


def _pair_rows(
    stations: np.ndarray, blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    a, b = np.triu_indices(len(stations), 1)
    total = np.zeros((len(_MOMENTS), len(a)))
    for block in blocks:
        matrix = np.ascontiguousarray(as_matrix(block["values"]).T)
        moments = [
            _moments(series, matrix[index + 1 :]) for index, series in enumerate(matrix)
        ]
        total = _merge_moments(total, np.hstack(moments))
    columns = {
        "station_a": stations[a],
        "station_b": stations[b],
        **dict(zip(_MOMENTS, total)),
    }
    yield pa.record_batch(columns).filter(total[0] > 0)


def _moments(series: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute the moments of ``series`` with each row of ``others``; exact for constant series."""
    is_common = ~np.isnan(series + others)
    counts = is_common.sum(axis=1)

    def centre(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = np.nan_to_num(values[np.arange(len(others)), is_common.argmax(axis=1)])
        shifted = np.where(is_common, values - first[:, None], 0)
        shifted_mean = shifted.sum(axis=1) / counts.clip(1)
        return first + shifted_mean, (shifted - shifted_mean[:, None]) * is_common

    (mean_a, a), (mean_b, b) = centre(np.broadcast_to(series, others.shape)), centre(
        others
    )
    return np.stack(
        [counts, mean_a, mean_b, np.vecdot(a, a), np.vecdot(b, b), np.vecdot(a, b)]
    )


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    counts = left[0] + right[0]
    weight = right[0] / counts.clip(1)
    deltas = right[1:3] - left[1:3]
    correction = left[0] * weight * deltas[[0, 1, 0]] * deltas[[0, 1, 1]]
    return np.vstack(
        [counts, left[1:3] + weight * deltas, left[3:] + right[3:] + correction]
    )


def _normalize_sign(vector: np.ndarray) -> np.ndarray:
    """Orient the vector so that its first entry of largest magnitude is positive."""
    magnitude = np.abs(vector)
    return vector * np.sign(
        vector[np.isclose(magnitude, magnitude.max(), rtol=1e-9).argmax()]
    )
