"""Tests for station bias against the best-covered reference station, using synthetic readings."""

import math
import random
import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from isotherm import schemas
from isotherm.operators.quality import compute_reference_bias
from isotherm.operators.readings import latest_deliveries
from isotherm.operators.skew import Chunks
from isotherm.plans.quality import reference_station_bias
from isotherm.settings import MAX_ROWS_PER_KEY
from isotherm.sources.data_folder import read_table
from tests.comparison import assert_same_rows
from tests.helpers import count_rows_by_value, frame
from tests.odd_tables import write_table

START_TIME = datetime(2016, 3, 29)


def make_readings(*series):
    """Build shuffled readings from (station ID, hour offsets) pairs, plus a few invalid rows."""
    rng = random.Random(0)
    station_times = [
        (key, START_TIME + timedelta(hours=hour))
        for key, hours in series
        for hour in hours
    ]
    rows = [(key, time, rng.randrange(-300, 300) / 10) for key, time in station_times]
    rows += [(None, START_TIME, 1.0), (1, None, 1.0)]
    rows += [(*station_times[0], value) for value in (None, math.nan, -999.0)]
    rng.shuffle(rows)
    return [(reading_id, *row, START_TIME) for reading_id, row in enumerate(rows)]


NETWORK_SCENARIOS = {
    "the busiest only repeats": make_readings(
        (1, [0, 1, 2] * 90), (2, range(100)), (3, range(99))
    ),
    "a tie behind repeats": make_readings(
        (5, [*range(60), 7]), (4, range(30, 90)), (6, range(60))
    ),
    "a flood of the reference": make_readings(
        (1, [*range(90), *[9] * 200]), (2, range(0, 99, 3))
    ),
    "crowded instants": make_readings(
        (1, [0, 10, *range(70, 80)]),
        *((key, [-1, 0, 3, 3.1, 12, 82]) for key in range(2, 70)),
    ),
    "one station": make_readings((1, range(5))),
}


def test_duplicate_id_counts_once_and_null_id_contributes_no_temperature(spark):
    rows = [(1, 1, 0, 1.0), (2, 1, 1, 2.0), (3, 2, 0, 4.0), (3, 2, 0, 4.0)]
    rows += [(None, 2, hour, 9.0) for hour in (1, 2, 3)]
    rows = [
        (*row[:2], START_TIME + timedelta(hours=row[2]), row[3], START_TIME)
        for row in rows
    ]
    result_df = compute_reference_bias(frame(spark, schemas.READINGS_SCHEMA, rows))
    assert count_rows_by_value(result_df) == {(2, "2016-03", 1, 4, 1, 3.0): 1}


def test_sort_based_deduplication_matches_group_based_deduplication(spark, odd_dir):
    readings_df = read_table(spark, odd_dir, "readings")
    grouped_df = latest_deliveries(readings_df)
    sorted_df = latest_deliveries(readings_df, ["measured_at"])
    assert_same_rows(
        sorted_df.select(grouped_df.columns).toArrow(), grouped_df.toArrow()
    )


def test_readings_are_shuffled_and_sorted_once_and_never_broadcast(
    spark, sample_dir, capsys
):
    reference_station_bias(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert not re.search(r"Exchange \w+\([^)]*measured_at|Broadcast|Subquery", plan)
    assert len(re.findall(r"Sort \[[^\]]*measured_at", plan)) == 1


@pytest.mark.parametrize("crowded", [["station_id"], ["hour"], ["station_id", "hour"]])
def test_hot_station_or_timestamp_is_split_across_partitions(
    spark, configure, monkeypatch, crowded
):
    configure(MAX_ROWS_PER_KEY.key, 1000)
    partitioned_dfs, original_deal = [], Chunks.deal

    def spy_deal(chunks, df):
        partitioned_dfs.append(original_deal(chunks, df))
        return partitioned_dfs[-1]

    monkeypatch.setattr(Chunks, "deal", spy_deal)
    reading_id = F.col("reading_id")
    readings_df = (
        spark.range(30_000)
        .toDF("reading_id")
        .withColumns(
            {
                "station_id": reading_id % 499,
                "hour": reading_id % 503,
                "temperature": F.lit(1.0),
            }
        )
        .withColumns(
            {
                name: F.when(reading_id % 5 == 0, 7).otherwise(F.col(name))
                for name in crowded
            }
        )
        .withColumn(
            "measured_at",
            F.timestamp_seconds(F.col("hour") * 3600).cast("timestamp_ntz"),
        )
    )
    compute_reference_bias(readings_df)
    partition_sizes_df = partitioned_dfs[0].groupBy(F.spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 2000
