"""Test every query that can be expressed in SQL against its reference SQL."""

import random
from datetime import datetime, timedelta

import pytest

from isotherm.plans.catalog import discover_queries
from isotherm.plans.sql import load_expected_sql
from tests.comparison import assert_same_rows, run_sql
from tests.odd_tables import write_table

QUERIES = discover_queries()

# Queries whose plan depends on the row count per key or the size of a join input.
SIZE_DEPENDENT_QUERIES = (
    "arrival_delays",
    "backup_result_store",
    "charts_after_idle",
    "cleaned_monthly_stats",
    "compact_result_store",
    "consumer_backlog",
    "copied_station_groups",
    "hourly_resample",
    "offset_holes",
    "reading_gaps",
    "recover_offset_files",
    "reference_station_bias",
    "reprocess_changed_files",
    "restore_result_store",
    "stream_csv_drops",
    "stream_record_alerts",
    "stuck_sensor_runs",
    "temperature_spikes",
    "upsert_result_store",
    "validate_csv_files",
)

# Queries whose plan depends on the number of distinct temperatures per group.
VALUE_DEPENDENT_QUERIES = (
    "clipped_monthly_mean",
    "daily_stats",
    "late_data_revisions",
    "monthly_quantiles",
    "monthly_stats",
    "stats_rollup",
)


def assert_matches_sql(spark, query_name, folder):
    assert_same_rows(
        QUERIES[query_name](spark, folder).toArrow(),
        run_sql(load_expected_sql(query_name), folder),
    )


@pytest.fixture(scope="module")
def unrounded_dir(tmp_path_factory):
    """Write readings skewed toward one station and day, with almost all temperatures distinct."""
    rng = random.Random(1)
    start = datetime(2016, 3, 31)
    temperatures = [rng.gauss(5, 2) * rng.choice([1] * 30 + [4]) for _ in range(500)]
    temperatures += [0.0, -0.0, 0.0, 2.5, 2.5, 2.5, -999.0]
    station_days = [(164, start)] * 6 + [(164, start + timedelta(days=1)), (7, start)]
    rows = []
    for reading_id, temperature in enumerate(temperatures):
        station, day = rng.choice(station_days) if reading_id > 2 else (8, start)
        measured_at = day + timedelta(seconds=rng.randrange(3600))
        rows.append(
            (
                reading_id,
                station,
                measured_at,
                temperature,
                measured_at + timedelta(days=rng.choice([0, 0, 2])),
            )
        )
    return write_table(tmp_path_factory.mktemp("unrounded"), "readings", rows)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_empty_result(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
