"""Remove step changes caused by station moves and sensor changes from monthly series.

Real weather cancels out in the difference between a station and a similar one, while an artificial
step remains. A step detected against most of a station's peers is attributed to that station. This
follows the pairwise approach of Menne and Williams, "Homogenization of Temperature Series via
Pairwise Comparisons" (2009).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions.times import month_label
from isotherm.models.peers import find_best_peers
from isotherm.operators.grouped import apply_per_group
from isotherm.operators.readings import compute_monthly_summary
from isotherm.operators.skew import join_facts, without_broadcast, spread
from isotherm.workspace import stored

# Minimums for accepting a change point: months on each side, peers with enough overlap to test it,
# t statistic against most of those peers, and step size in degrees.
MIN_SIDE_MONTHS = 12
MIN_SUPPORTING_PEERS = 2
MIN_SIGNIFICANCE = 4.0
MIN_STEP = 0.3

# A station keeps its adjustments unless new ones differ from them by more than this, in degrees.
CONVERGENCE_THRESHOLD = 0.05

# An update is an improvement if the station's misfit falls below this fraction of its best so far.
_IMPROVEMENT_RATIO = 0.99
_MIN_MISFIT = 1e-6
_CHANGES_WITHOUT_PROGRESS = 4

_KEY = ["station_id", "month_number"]
_MONTH_COLUMNS = ["month_number", "mean", "adjustment"]
_STATION_COLUMNS = ["station_id", "lowest_misfit", "patience"]
_PASS_SCHEMA = (
    "station_id bigint, month_number int, mean double, adjustment double, "
    "lowest_misfit double, patience int, moved boolean"
)


def homogenize(readings: DataFrame) -> DataFrame:
    """Return each station's monthly means, with earlier segments adjusted to match the latest.

    Stations are compared with their peers until convergence; see :func:`iterate_until_converged`.
    The ``adjustment`` is 0 for stations with too few peers.
    """
    month_number = (F.year("month") * 12 + F.month("month")).alias("month_number")
    monthly = stored(
        compute_monthly_summary(readings).select("*", month_number).drop("low", "high")
    )
    peers = stored(find_best_peers(monthly).select("station_id", "peer_id"))
    *_, series = iterate_until_converged(monthly, peers)
    peer_counts = peers.groupBy("station_id").agg(
        F.count("*").cast("int").alias("peers")
    )
    return (
        monthly.join(
            without_broadcast(series.select(*_KEY, "adjustment")), _KEY, "left"
        )
        .join(without_broadcast(peer_counts), "station_id", "left")
        .fillna(0, ["adjustment", "peers"])
        .select(
            "station_id",
            month_label(),
            F.col("mean").alias("average_temperature"),
            "adjustment",
            (F.col("mean") + F.col("adjustment")).alias("homogenized_temperature"),
            "peers",
        )
    )


def iterate_until_converged(
    monthly: DataFrame, peers: DataFrame
) -> Iterator[DataFrame]:
    """Yield all series after each iteration, ending with the first iteration that updates none.

    Each iteration re-evaluates the raw series of stations whose peers were just updated, so an
    adjustment caused by a faulty peer is reverted. Stations could oscillate indefinitely, so each
    is allowed only a few updates that don't improve its best misfit, which guarantees termination.
    """
    series = monthly.select(
        *_KEY,
        "mean",
        F.lit(0.0).alias("adjustment"),
        F.lit(np.inf).alias("lowest_misfit"),
        F.lit(_CHANGES_WITHOUT_PROGRESS).alias("patience"),
    )
    edges, is_active = peers, F.col("is_judged")
    while True:
        flagged = join_facts(
            series, stored(_station_roles(edges)), ["station_id"], "left", stored=True
        )
        evaluated = compare_with_peers(flagged.where(is_active.isNotNull()), edges)
        inactive = flagged.where(~is_active.eqNullSafe(True)).withColumn(
            "moved", F.lit(False)
        )
        series = stored(evaluated.unionByName(inactive.drop("is_judged")))
        yield series
        updated = series.where("moved").select(F.col("station_id").alias("peer_id"))
        if updated.isEmpty():
            return
        affected = peers.join(without_broadcast(updated.distinct()), "peer_id").select(
            "station_id"
        )
        edges = stored(
            peers.join(without_broadcast(affected), "station_id", "left_semi")
        )


def compare_with_peers(series: DataFrame, peers: DataFrame) -> DataFrame:
    """Run one iteration. Each station's group has one row per peer, with both series as arrays."""
    station_arrays = _as_arrays(series, _STATION_COLUMNS, _MONTH_COLUMNS)
    adjusted = series.select(*_KEY, F.col("mean") + F.col("adjustment"))
    peer_arrays = adjusted.toDF("peer_id", "peer_month", "peer_mean").transform(
        _as_arrays, ["peer_id"], ["peer_month", "peer_mean"]
    )
    return (
        peers.select("station_id", "peer_id")
        .distinct()
        .join(without_broadcast(peer_arrays), "peer_id", "left")
        .transform(spread, "station_id")
        .join(without_broadcast(station_arrays), "station_id")
        .transform(
            apply_per_group, ["station_id"], "peer_id", _adjust_station, _PASS_SCHEMA
        )
    )


def find_adjustments(differences: np.ndarray, month_numbers: np.ndarray) -> np.ndarray:
    """Compute a station's additive monthly adjustments from a peers-by-months difference matrix.

    Each entry is the station's mean minus a peer's, or NaN where the peer has no data. Change
    points are detected one at a time, and all step sizes are refitted jointly after each.
    """
    present = ~np.isnan(differences)
    deseasonalize = partial(_seasonal_anomalies, present, month_numbers)
    change_points = []
    adjustments = np.zeros(len(month_numbers))
    while (
        point := _most_significant_change_point(
            deseasonalize(differences + adjustments), present
        )
    ) not in (0, *change_points):
        change_points.append(point)
        is_before = np.arange(len(month_numbers)) < np.array(change_points)[:, None]
        design = np.stack([deseasonalize(step) for step in is_before], axis=2)
        adjustments = (
            _fit_step_sizes(design, -deseasonalize(differences), present) @ is_before
        )
    return adjustments


def _station_roles(edges: DataFrame) -> DataFrame:
    """Return the stations an iteration needs; ``is_judged`` is false if only used as a peer."""
    nodes = edges.select(
        F.posexplode(F.array("station_id", "peer_id")).alias("end", "station_id")
    )
    return nodes.groupBy("station_id").agg(
        F.bool_or(F.col("end") == 0).alias("is_judged")
    )


def _as_arrays(rows: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Group by ``keys`` and collect each of ``columns`` into an array, sorted by the first."""
    sorted_structs = F.sort_array(F.collect_list(F.struct(*columns))).alias("in_order")
    arrays = (F.col("in_order")[name].alias(name) for name in columns)
    return rows.groupBy(*keys).agg(sorted_structs).select(*keys, *arrays)


def _seasonal_anomalies(
    present: np.ndarray, month_numbers: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Subtract each peer's calendar-month mean from the values; 0 where a peer has no data."""
    month_one_hot = (month_numbers[:, None] % 12 == np.arange(12)).astype(float)
    values = np.where(present, values, 0)
    monthly_means = (values @ month_one_hot) / (present @ month_one_hot).clip(1)
    return (values - monthly_means @ month_one_hot.T) * present


def _most_significant_change_point(anomalies: np.ndarray, present: np.ndarray) -> int:
    """Return the number of months before the change point peers support most, or 0 if none."""
    num_months = present.sum(axis=1, keepdims=True)
    num_before = present.cumsum(axis=1)
    weight = 1 / num_before.clip(1) + 1 / (num_months - num_before).clip(1)
    steps = -anomalies.cumsum(axis=1) * weight
    residual_ss = (anomalies**2).sum(axis=1, keepdims=True) - steps**2 / weight
    residual_variance = (residual_ss / (num_months - 13).clip(1)).clip(1e-6)
    is_testable = np.minimum(num_before, num_months - num_before) >= MIN_SIDE_MONTHS
    t_stats = np.where(is_testable, steps / np.sqrt(residual_variance * weight), np.nan)

    peer_counts = is_testable.sum(axis=0)
    sorted_t_stats = np.sort(t_stats, axis=0)
    columns = np.arange(len(peer_counts))
    rise_score = sorted_t_stats[(peer_counts - 1) // 2, columns]
    fall_score = -sorted_t_stats[peer_counts // 2, columns]
    scores = np.where(
        peer_counts >= MIN_SUPPORTING_PEERS, np.maximum(rise_score, fall_score), 0
    )
    best_index = int(scores.argmax())
    if scores[best_index] < MIN_SIGNIFICANCE:
        return 0
    step_size = np.median(steps[is_testable[:, best_index], best_index])
    return best_index + 1 if abs(step_size) >= MIN_STEP else 0


def _fit_step_sizes(
    design: np.ndarray, target: np.ndarray, present: np.ndarray
) -> np.ndarray:
    """Fit step sizes by least squares, then refit with poorly fitting peers down-weighted.

    This limits the influence of peers that have step changes of their own.
    """
    weights = np.ones((len(target), 1))
    for _ in range(2):
        step_sizes = np.linalg.lstsq(
            (design * weights[..., None])[present], (target * weights)[present]
        )[0]
        mse = ((design @ step_sizes - target) ** 2).sum(axis=1) / present.sum(axis=1)
        weights = 1 / np.sqrt(mse.clip(1e-6))[:, None]
    return step_sizes


def _adjust_station(pairs: pd.DataFrame) -> pd.DataFrame:
    station = {
        name: pairs[name].iat[0] for name in (*_STATION_COLUMNS, *_MONTH_COLUMNS)
    }
    month_numbers = station["month_number"]
    differences = np.full((len(pairs), len(month_numbers)), np.nan)
    for row, peer_months, peer_means in zip(
        differences, pairs["peer_month"], pairs["peer_mean"]
    ):
        if peer_months is not None:
            _, station_idx, peer_idx = np.intersect1d(
                month_numbers, peer_months, return_indices=True
            )
            row[station_idx] = station["mean"][station_idx] - peer_means[peer_idx]
    present = ~np.isnan(differences)
    adjustments = find_adjustments(differences, month_numbers)

    def build_result(**overrides: object) -> pd.DataFrame:
        return pd.DataFrame(station | overrides)

    residuals = _seasonal_anomalies(present, month_numbers, differences + adjustments)[
        present
    ]
    misfit = max(np.mean(residuals**2), _MIN_MISFIT)
    if np.abs(adjustments - station["adjustment"]).max() > CONVERGENCE_THRESHOLD:
        if misfit < _IMPROVEMENT_RATIO * station["lowest_misfit"]:
            return build_result(
                adjustment=adjustments, lowest_misfit=misfit, moved=True
            )
        if station["patience"] > 0:
            return build_result(
                adjustment=adjustments, patience=station["patience"] - 1, moved=True
            )
    return build_result(moved=False)
