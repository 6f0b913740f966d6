"""Change point detection by binary segmentation of each station's monthly anomalies.

Tasks receive one row per station and month (a few hundred per station at most), never raw readings.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from isotherm.functions.times import month_label
from isotherm.operators.climate import with_anomalies
from isotherm.operators.grouped import apply_per_group
from isotherm.operators.readings import compute_monthly_summary
from isotherm.operators.skew import spread

# Splits whose squared errors are within this tolerance are tied, and the earliest one is chosen.
TIE_TOLERANCE = 1e-9

_SCHEMA = "station_id bigint, first_month string, last_month string, months int, mean_anomaly double"


def segment_by_mean_shift(
    readings: DataFrame, min_months: int = 12, min_shift: float = 1.0
) -> DataFrame:
    """Segment each station's series where the mean anomaly shifts by more than ``min_shift``."""

    def segment_station(station_pdf: pd.DataFrame) -> pd.DataFrame:
        month_labels = station_pdf["year_month"].to_numpy()
        anomalies = station_pdf["anomaly"].to_numpy()
        boundaries = np.array(
            [0, *find_change_points(anomalies, min_months, min_shift), len(anomalies)]
        )
        return pd.DataFrame(
            {
                "station_id": station_pdf["station_id"].iat[0],
                "first_month": month_labels[boundaries[:-1]],
                "last_month": month_labels[boundaries[1:] - 1],
                "months": np.diff(boundaries),
                "mean_anomaly": np.add.reduceat(anomalies, boundaries[:-1])
                / np.diff(boundaries),
            }
        )

    return (
        with_anomalies(spread(compute_monthly_summary(readings), "station_id"))
        .select("station_id", month_label(), "anomaly")
        .transform(
            apply_per_group, ["station_id"], "year_month", segment_station, _SCHEMA
        )
    )


def find_change_points(
    values: np.ndarray, min_length: int, min_shift: float
) -> list[int]:
    """Return the sorted indices that split a series into segments with different means."""
    left_sizes = np.arange(min_length, len(values) - min_length + 1)
    if len(left_sizes) == 0:
        return []
    right_sizes = len(values) - left_sizes
    cusum = (values - values.mean()).cumsum()[left_sizes - 1]
    mean_shift = cusum / left_sizes + cusum / right_sizes
    # Reduction in the sum of squared errors for each candidate split.
    gain = cusum * mean_shift
    best_idx = np.argmax(gain >= gain.max() - TIE_TOLERANCE)
    if abs(mean_shift[best_idx]) <= min_shift:
        return []
    split = int(left_sizes[best_idx])
    right_points = find_change_points(values[split:], min_length, min_shift)
    return [
        *find_change_points(values[:split], min_length, min_shift),
        split,
        *(split + point for point in right_points),
    ]
