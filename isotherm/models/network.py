"""Estimate a network-wide temperature series that is unbiased by stations opening and closing.

Each station-month mean is modelled as a station offset plus a monthly level. An offset is the mean
of its station's residuals, so offsets can be eliminated from the equations. The reduced system has
one unknown per month regardless of the number of stations, and is solved by conjugate gradients.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions.times import month_label
from isotherm.models.blocks import sum_over_blocks
from isotherm.operators.readings import compute_monthly_summary
from isotherm.sources.tables import create_local_df
from isotherm.workspace import materialize

# Up to this many months, the full month-by-month matrix is collected in one pass. Above it, each
# solver iteration makes a pass over the stations instead.
MAX_MONTHS_IN_MEMORY = 1200

# The solver stops when no month's mean residual exceeds this, in degrees.
TOLERANCE = 1e-10


def network_index(
    readings: DataFrame, max_months_in_memory: int = MAX_MONTHS_IN_MEMORY
) -> tuple[DataFrame, DataFrame]:
    """Return each month's fitted ``level`` and unadjusted mean, and each station's ``offset``.

    Offsets sum to zero within each connected component of stations linked by shared months.
    """
    stations = materialize(
        compute_monthly_summary(readings)
        .groupBy("station_id")
        .agg(
            F.collect_list(F.struct(F.unix_date("month").alias("month"), "mean")).alias(
                "series"
            ),
            F.avg("mean").alias("station_mean"),
            F.unix_date(F.min("month")).alias("first_month"),
            (1 / F.count("*")).alias("share"),
        )
    )
    station_months = stations.select("*", F.inline("series"))
    monthly_stats = station_months.groupBy("month").agg(
        F.count("*").alias("stations"),
        F.avg("mean").alias("plain_mean"),
        F.sum(F.col("mean") - F.col("station_mean")).alias("departure"),
        F.sum("share").alias("share"),
        F.sum(F.col("share") * F.col("mean")).alias("shared_mean"),
        F.collect_set("first_month").alias("linked"),
    )
    totals = monthly_stats.toArrow().sort_by("month")
    levels = create_local_df(
        readings.sparkSession,
        "month int, stations bigint, plain_mean double, level double",
        *totals.select(["month", "stations", "plain_mean"]).columns,
        _solve_levels(stations.select("series.month"), totals, max_months_in_memory),
    )
    offsets = (
        station_months.join(levels, "month")
        .groupBy("station_id")
        .agg(F.avg(F.col("mean") - F.col("level")).alias("offset"))
    )
    label = month_label(F.date_from_unix_date("month"))
    return levels.select(label, "stations", "plain_mean", "level"), offsets


def _solve_levels(
    station_months: DataFrame, totals: pa.Table, max_in_memory: int
) -> np.ndarray:
    months, counts, deviation_sums, weights, weighted_sums = (
        totals[name].to_numpy()
        for name in ("month", "stations", "departure", "share", "shared_mean")
    )
    size = len(months)
    if size <= max_in_memory:
        matrix = sum_over_blocks(
            station_months, partial(_overlap_matrix, months), (size, size)
        )
        matvec = matrix.dot
    else:

        def matvec(levels: np.ndarray) -> np.ndarray:
            return sum_over_blocks(
                station_months, partial(_overlap_matvec, months, levels), (size,)
            )

    levels = _conjugate_gradients(
        lambda x: counts * x - matvec(x), deviation_sums, counts
    )
    component_ids = _month_groups(months, totals["linked"].to_pylist())
    offset_sums = np.bincount(component_ids, weighted_sums - weights * levels)[
        component_ids
    ]
    return levels + offset_sums / np.bincount(component_ids, weights)[component_ids]


def _overlap_matrix(months: np.ndarray, block: pa.RecordBatch) -> np.ndarray:
    """Count the stations reporting in each pair of months, each weighted by 1 / its month count."""
    matrix = np.zeros((len(months), len(months)))
    for station_months in block["month"]:
        month_idx = np.searchsorted(months, station_months.values.to_numpy())
        matrix[month_idx[:, None], month_idx] += 1 / len(month_idx)
    return matrix


def _overlap_matvec(
    months: np.ndarray, levels: np.ndarray, block: pa.RecordBatch
) -> np.ndarray:
    """Multiply :func:`_overlap_matrix` by ``levels`` without materializing the matrix."""
    station_idx = block["month"].value_parent_indices().to_numpy()
    month_idx = np.searchsorted(months, block["month"].flatten().to_numpy())
    mean_level = np.bincount(station_idx, levels[month_idx]) / np.bincount(station_idx)
    return np.bincount(month_idx, mean_level[station_idx], len(months))


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve a consistent, positive semi-definite system with a ``diagonal`` preconditioner."""
    solution, residual = np.zeros(len(rhs)), rhs
    direction = preconditioned = residual / diagonal
    while np.abs(preconditioned).max(initial=0) > TOLERANCE:
        product = matvec(direction)
        rho = residual @ preconditioned
        step = rho / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        preconditioned = residual / diagonal
        direction = preconditioned + direction * (residual @ preconditioned) / rho
    return solution


def _month_groups(months: np.ndarray, first_months: list[list[int]]) -> np.ndarray:
    """Label each month's connected component, given the first months of its reporting stations."""
    component_ids = np.arange(len(months))
    for index, linked_months in enumerate(first_months):
        ids_to_merge = component_ids[[index, *np.searchsorted(months, linked_months)]]
        component_ids[np.isin(component_ids, ids_to_merge)] = ids_to_merge.min()
    return component_ids
