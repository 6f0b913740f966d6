"""Boundary tests with hand-computed results, exactly at or just beside each rule's threshold."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from isotherm.models.covariance import station_correlations
from isotherm.plans import climate, progress, quality
from tests.helpers import count_rows_by_value, frame
from tests.odd_tables import ONE_MICROSECOND, write_table

START_TIME = datetime(2015, 12, 30)
HOUR, DAY = timedelta(hours=1), timedelta(days=1)


@pytest.fixture
def result_of(spark, tmp_path):
    """Run a query on stations numbered from 0, each given as (time offset, temperature) pairs."""

    def run_query(query, *station_series):
        readings = [
            (station_id, START_TIME + offset, value)
            for station_id, series in enumerate(station_series)
            for offset, value in series
        ]
        rows = [
            (reading_id, *reading, START_TIME)
            for reading_id, reading in enumerate(readings)
        ]
        return query(spark, write_table(tmp_path, "readings", rows))

    return run_query


def make_evenly_spaced_series(step, *values):
    return [(i * step, value) for i, value in enumerate(values)]


def test_gap_requires_two_full_sampling_intervals(result_of):
    offsets = [0 * HOUR, HOUR, 2 * HOUR, 3 * HOUR, 5 * HOUR, 7 * HOUR - ONE_MICROSECOND]
    gaps_df = result_of(quality.reading_gaps, [(offset, 1.0) for offset in offsets])
    assert count_rows_by_value(gaps_df) == Counter(
        [(0, START_TIME + 3 * HOUR, START_TIME + 5 * HOUR, 3600.0, 1)]
    )


def test_resample_interpolates_gaps_of_at_most_three_hours(result_of):
    resampled_df = result_of(
        quality.hourly_resample,
        [(0 * HOUR, 0.0), (3 * HOUR, 6.0), (6 * HOUR + ONE_MICROSECOND, 9.0)],
    )
    assert count_rows_by_value(resampled_df) == Counter(
        (0, START_TIME + n * HOUR, 2.0 * n, n in (1, 2)) for n in range(4)
    )


def test_spike_differs_by_over_ten_degrees_from_neighbours_within_one_day(result_of):
    at_threshold = make_evenly_spaced_series(HOUR, 0.0, 10.0, 0.0)
    monotonic = make_evenly_spaced_series(HOUR, 0.0, 11.0, 22.0)
    within_window, outside_window = (
        make_evenly_spaced_series(step, 0.0, -10.5, 0.0)
        for step in (DAY, DAY + ONE_MICROSECOND)
    )
    spikes_df = result_of(
        quality.temperature_spikes,
        at_threshold,
        monotonic,
        within_window,
        outside_window,
    )
    assert count_rows_by_value(spikes_df, "station_id", "measured_at") == Counter(
        [(2, START_TIME + DAY)]
    )


def test_stuck_sensor_run_requires_six_equal_readings(result_of):
    values = [4.0] * 5 + [0.0, -0.0, -999.0, 0.0, 0.0, 0.0, 0.0]
    runs_df = result_of(
        quality.stuck_sensor_runs, make_evenly_spaced_series(HOUR, *values)
    )
    assert count_rows_by_value(runs_df) == Counter(
        [(0, START_TIME + 5 * HOUR, START_TIME + 11 * HOUR, 6, 0.0)]
    )


def test_tied_temperature_record_keeps_earliest_year(result_of):
    records_df = result_of(
        climate.record_months, make_evenly_spaced_series(365 * DAY, 5.0, 5.0, 5.5)
    )
    assert count_rows_by_value(records_df) == Counter(
        [(0, "2017-12", "high", 5.5, 5.0, 2015)]
    )


def test_heat_spell_requires_three_consecutive_days_strictly_above_threshold(result_of):
    three_days = make_evenly_spaced_series(DAY, 21.0, 23.0, 22.0, *[20.0] * 27)
    two_days = make_evenly_spaced_series(DAY, 21.0, 23.0, 20.0, 22.0, *[20.0] * 26)
    at_threshold = make_evenly_spaced_series(DAY, 21.0, 23.0, 22.0, *[20.0] * 26)
    spells_df = result_of(climate.heat_spells, three_days, two_days, at_threshold)
    assert count_rows_by_value(spells_df) == Counter(
        [(0, date(2015, 12, 30), date(2016, 1, 1), 3, 23.0, 20.0)]
    )


def test_frost_threshold_is_exclusive_and_heat_thresholds_are_inclusive(result_of):
    day_counts_df = result_of(
        climate.threshold_days,
        make_evenly_spaced_series(-DAY, -0.0, -0.5, 24.5, 25.0, 30.0),
    )
    assert count_rows_by_value(day_counts_df) == Counter([(0, 2015, 5, 1, 1, 2, 1)])


def test_rolling_window_excludes_readings_thirty_days_old(result_of):
    rolling_df = result_of(
        climate.rolling_30_day_stats, [(0 * DAY, 1.0), (29 * DAY, 3.0), (30 * DAY, 9.0)]
    )
    assert count_rows_by_value(
        rolling_df, "days", "rolling_mean", "rolling_median"
    ) == Counter([(1, 1.0, 1.0), (2, 2.0, 1.0), (2, 6.0, 3.0)])


def test_detects_single_offset_gap_and_committed_offset_just_before_log_start(
    spark, tmp_path
):
    partition_offsets = [(0, 62), (0, 63), (0, 65), (0, 129), (1, 5), (1, 6)]
    write_table(
        tmp_path,
        "topic_messages",
        [
            (*partition_offset, START_TIME, None)
            for partition_offset in partition_offsets
        ],
    )
    data_dir = write_table(
        tmp_path, "saved_offsets", [(0, 61, START_TIME), (1, 5, START_TIME)]
    )
    assert count_rows_by_value(progress.offset_holes(spark, data_dir)) == Counter(
        [(0, 61, 61, 1, "expired"), (0, 64, 64, 1, "hole"), (0, 66, 128, 63, "hole")]
    )


def test_correlation_uses_only_shared_timestamps(spark):
    temperatures = [
        (1.0, 6.0, 0.1),
        (2.0, 4.0, 0.1),
        (3.0, 2.0, 0.1),
        (None, None, 9.0),
    ]
    rows = [(str(START_TIME + n * HOUR), *row) for n, row in enumerate(temperatures)]
    wide_df = frame(
        spark, "mess_datum string, st_1 double, st_2 double, st_3 double", rows
    )
    anticorrelated_pair, zero_variance_pair, _ = sorted(
        station_correlations(wide_df).collect()
    )
    assert tuple(anticorrelated_pair) == pytest.approx((1, 2, 3, -2.0, -1.0))
    assert tuple(zero_variance_pair) == (1, 3, 3, pytest.approx(1.9), None)
