"""Tests for mean, range, median and mode, using examples small enough to check by hand."""

import math
from collections import Counter
from datetime import datetime

from isotherm import schemas
from isotherm.jobs.reports import export_monthly_statistics
from isotherm.operators import statistics
from isotherm.operators.histogram import compute_mode_by
from isotherm.sources.data_folder import read_table
from tests.helpers import count_rows_by_value, frame

SAMPLE_TIME = datetime(2004, 5, 6, 7, 10)


def make_station_readings_df(spark, *series):
    """Build readings for a single month, assigning the n-th list of temperatures to station n."""
    rows = [
        (station_id, SAMPLE_TIME, value)
        for station_id, values in enumerate(series)
        for value in values
    ]
    return frame(spark, schemas.MEASUREMENTS_SCHEMA, rows)


def collect_stats_by_station(stats_df):
    return stats_df.orderBy("station_id").select(*schemas.STATISTIC_COLUMNS).collect()


def test_median_uses_lower_middle_value_and_mode_ties_use_highest_value(spark):
    series = [1, 2, 3, 4], [1, 1, 2, 2], [-0.0, 0.0, 6], [-999, 1, math.inf, None]
    assert collect_stats_by_station(
        statistics.compute_monthly_statistics(make_station_readings_df(spark, *series))
    ) == [
        (2.5, 3, 2, 4),
        (1.5, 1, 1, 2),
        (2, 6, 0, 0),
        (-499, 1000, -999, 1),
    ]


def test_unfiltered_statistics_include_missing_values_in_mode(spark):
    df = make_station_readings_df(spark, [None, math.nan, 5], [None, 3], [None])
    df = df.union(frame(spark, schemas.MEASUREMENTS_SCHEMA, [(None, SAMPLE_TIME, 7.0)]))
    assert collect_stats_by_station(
        statistics.summarize_unfiltered(statistics.build_unfiltered_histogram(df))
    ) == [
        (7, 0, 7, None),
        (5, 0, 5, None),
        (3, 0, 3, 3),
        (None, None, None, None),
    ]


def test_mode_supports_arbitrary_key_and_value_columns(spark):
    rows = [
        ("north", "fog"),
        ("north", "sun"),
        (None, None),
        (None, None),
        (None, "fog"),
    ]
    df = frame(spark, "region string, sky string", rows)
    assert count_rows_by_value(compute_mode_by(df, ["region"], "sky")) == Counter(
        [("north", "sun", 1, 2, 2), (None, None, 2, 1, 3)]
    )
    assert count_rows_by_value(compute_mode_by(df, [], "sky")) == Counter(
        [("fog", 2, 2, 5)]
    )


def test_export_writes_csv_with_header_and_quarantines_invalid_readings(
    spark, tmp_path, caplog
):
    caplog.set_level("INFO", logger="isotherm")
    export_monthly_statistics(
        make_station_readings_df(spark, [1.5, 2.5, None, math.nan]), str(tmp_path)
    )
    (csv_path,) = (tmp_path / "statistics").glob("*.csv")
    assert csv_path.read_text().splitlines() == [
        ",".join([*schemas.STORE_KEY, "readings", *schemas.STATISTIC_COLUMNS]),
        "0,2004,2004-05,2,2.0,1.0,1.5,2.5",
    ]
    assert spark.read.parquet(str(tmp_path / "set_aside")).count() == 2
    assert "Set aside 2 readings" in caplog.text
