"""Tests for the skew-handling operators that split hot keys across tasks."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import accumulate, groupby

import pandas as pd
import pytest
from pyspark.sql import functions as F

from isotherm.operators.graph import connected_components
from isotherm.operators.grouped import apply_per_group
from isotherm.operators.histogram import find_hot_groups
from isotherm.operators.ordered import (
    PRECEDING_FRAME,
    UNBOUNDED_FRAME,
    KeyedSeries,
    MergeableAggregate,
    with_as_of_totals,
    with_totals,
)
from isotherm.operators.quality import find_stuck_runs
from isotherm.operators.skew import HotKeys, join_facts
from isotherm.settings import MAX_ROWS_PER_KEY, MAX_ROWS_PER_TASK
from tests.helpers import count_rows_by_value, frame

READINGS_SCHEMA = (
    "reading_id bigint, station_id bigint, measured_at timestamp_ntz, temperature float"
)


def compute_largest_group_share(df, group_col):
    sizes = [
        size
        for _, size in df.select(group_col.alias("g")).groupBy("g").count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_only_keys_above_the_limit_are_hot(spark, tight_limits):
    df = frame(spark, "key string", [("big",)] * 9 + [(None,)] * 9 + [("small",)] * 8)
    assert set(count_rows_by_value(df.where(HotKeys(df, ["key"]).test))) == {
        ("big",),
        (None,),
    }
    assert not HotKeys(df.distinct(), ["key"])


def test_chunks_are_balanced_when_order_column_is_skewed(spark, configure):
    configure(MAX_ROWS_PER_KEY.key, 4000)
    time_col = F.when(F.col("id") % 10 == 0, F.col("id") * 10**9).otherwise(F.col("id"))
    df = spark.range(30_000).select(F.lit(164).alias("key"), time_col.alias("time"))
    chunked_df = HotKeys(df, ["key"]).chunks("time").assign(df)
    assert compute_largest_group_share(chunked_df, F.col("chunk")) < 0.1


def test_chunks_split_on_second_order_column_when_first_is_tied(spark, configure):
    configure(MAX_ROWS_PER_KEY.key, 4000)
    df = spark.range(30_000).withColumns({"key": F.lit(164), "loaded_on": F.lit(5)})
    chunked_df = HotKeys(df, ["key"]).chunks("loaded_on", "id").assign(df)
    assert compute_largest_group_share(chunked_df, F.col("chunk")) < 0.1


def test_hot_series_is_split_across_partitions(spark, configure):
    configure(MAX_ROWS_PER_KEY.key, 1000)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(30_000).withColumn("key", F.lit(164))
    neighbours_df = KeyedSeries(df, ["key"], "id").with_neighbours()
    assert compute_largest_group_share(neighbours_df, F.spark_partition_id()) < 0.25


@pytest.mark.parametrize("limit", [1000, 10_000])
def test_sort_partition_count_scales_with_row_count(spark, configure, limit):
    configure(MAX_ROWS_PER_KEY.key, limit)
    configure(MAX_ROWS_PER_TASK.key, 1000)
    key_col = F.when(F.col("id") >= 1100, F.col("id") % 1000).otherwise(-1)
    series = KeyedSeries(spark.range(30_000).withColumn("key", key_col), ["key"], "id")
    assert series.is_cut == (limit == 1000)
    for df in (series.standing(), series.with_neighbours()):
        partition_sizes = count_rows_by_value(df.select(F.spark_partition_id()))
        assert (len(partition_sizes), partition_sizes.total()) == (30, 30_000)
        assert max(partition_sizes.values()) < 3000


def test_stuck_runs_plan_has_one_sort_and_no_aggregate(spark, capsys):
    find_stuck_runs(
        frame(spark, READINGS_SCHEMA, [(1, 164, datetime(2016, 1, 1), 0.5)])
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Sort ") == 1
    assert "Aggregate" not in plan


@pytest.mark.parametrize("limit", [8, 10_000])
@pytest.mark.parametrize("min_readings", [1, 2, 6])
def test_stuck_runs_match_sequential_scan(spark, configure, limit, min_readings):
    configure(MAX_ROWS_PER_KEY.key, limit)
    rng = random.Random(0)
    start = datetime(2016, 1, 1)
    rows, expected = [], Counter()
    for station_id, num_runs in [(164, 120), (7, 2), (8, 1)]:
        run_values = [rng.choice([-0.0, 0.0, 1.5, 2.5]) for _ in range(num_runs)]
        values = [
            run_value
            for run_value in run_values
            for _ in range(rng.choice([1, 1, 1, 2, 5, 6]))
        ]
        series = [
            (start + timedelta(hours=hour), value) for hour, value in enumerate(values)
        ]
        rows += [
            (reading_id, station_id, *reading)
            for reading_id, reading in enumerate(series, len(rows))
        ]
        for value, run in groupby(series, key=lambda reading: reading[1]):
            times = [time for time, _ in run]
            if len(times) >= min_readings:
                expected[station_id, times[0], times[-1], len(times), value] += 1
    assert (
        count_rows_by_value(
            find_stuck_runs(frame(spark, READINGS_SCHEMA, rows), min_readings)
        )
        == expected
    )


@pytest.mark.parametrize("limit", [8, 10_000])
def test_series_keeps_latest_rows_and_adds_lag_and_lead_values(spark, configure, limit):
    configure(MAX_ROWS_PER_KEY.key, limit)
    rng = random.Random(0)
    rows = [
        (rng.choice([1, 1, None]), rng.randrange(-60, 60), version)
        for version in range(300)
    ]
    rows += [(1, 7, version) for version in range(300, 500)] + [
        (2, 0, 500),
        (2, 0, 501),
    ]

    expected = Counter()
    for key in (1, 2, None):
        latest_rows = sorted(
            {time: version for k, time, version in rows if k == key}.items()
        )
        versions = [None, *(version for _, version in latest_rows), None]
        expected.update(
            (key, time, *versions[i : i + 3]) for i, (time, _) in enumerate(latest_rows)
        )

    series = KeyedSeries(
        frame(spark, "key int, time int, number int", rows), ["key"], "time", "number"
    )
    columns = ("key", "time", "previous_number", "number", "next_number")
    assert series.is_cut == (limit == 8)
    assert count_rows_by_value(series.with_neighbours("number"), *columns) == expected


@pytest.mark.parametrize("limit", [8, 10_000])
def test_totals_over_preceding_running_and_unbounded_frames(spark, configure, limit):
    configure(MAX_ROWS_PER_KEY.key, limit)
    rng = random.Random(0)
    expected = []
    for key, size in [(1, 200), (None, 40), (2, 3)]:
        values = [rng.randrange(-50, 50) for _ in range(size)]
        columns = (values, accumulate(values), [None, *accumulate(values, max)])
        expected += [
            (key, position, *row, min(values))
            for position, row in enumerate(zip(*columns))
        ]

    df = frame(spark, "key int, place int, value int", [row[:3] for row in expected])
    value_col = F.col("value")
    aggregates = {
        "sum": MergeableAggregate(F.sum, value_col),
        "record": MergeableAggregate(F.max, value_col, PRECEDING_FRAME),
        "lowest": MergeableAggregate(F.min, value_col, UNBOUNDED_FRAME),
    }
    chunks = HotKeys(df, ["key"]).chunks("place")
    assert count_rows_by_value(
        with_totals(df, ["key"], ["place"], chunks, aggregates)
    ) == Counter(expected)


def test_as_of_totals_match_range_join(spark):
    rng = random.Random(0)
    positions = [rng.randrange(-20, 20) * rng.choice([1, 10_000]) for _ in range(400)]
    events = [(rng.choice([1, 2]), position) for position in positions[:300]]
    probes = [(rng.choice([1, 3]), position) for position in positions[300:]]
    expected = [
        (k, p, sum(key == k and event_pos <= p for key, event_pos in events) or None)
        for k, p in probes
    ]

    input_dfs = (
        frame(spark, "key int, position bigint", rows) for rows in (events, probes)
    )
    result_df = with_as_of_totals(
        *input_dfs, "key", {"events": MergeableAggregate(F.sum, F.lit(1))}, cell_width=4
    )
    assert count_rows_by_value(result_df) == Counter(expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, tight_limits, how):
    key_col = F.when(F.col("id") < 60, 1).when(F.col("id") < 80, F.col("id"))
    df = spark.range(100).withColumn("key", key_col)
    facts_df = frame(
        spark, "key int, fact string", [(1, "hot"), (61, "cold"), (None, "none")]
    )
    expected_df = df.join(facts_df, "key", how)
    assert count_rows_by_value(
        join_facts(df, facts_df, ["key"], how), *expected_df.columns
    ) == count_rows_by_value(expected_df)


def test_salted_join_spreads_duplicate_rows_across_partitions(
    spark, configure, tight_limits
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    duplicates_df = spark.range(0, 800, numPartitions=8).select(
        (F.col("id") * 0).alias("key")
    )
    joined_df = join_facts(
        duplicates_df, frame(spark, "key bigint, fact int", [(0, 1)]), ["key"]
    )
    assert compute_largest_group_share(joined_df, F.spark_partition_id()) <= 0.5


def test_only_unrounded_values_make_a_histogram_group_hot(spark, tight_limits):
    rows = [("rounded", i / 10) for i in range(-10_000, 10_001)]
    rows += [("unrounded", i / 7 + 0.01) for i in range(9)]
    histogram_df = frame(spark, "sensor string, temperature float", rows)
    hot_df = histogram_df.where(find_hot_groups(histogram_df, ["sensor"]).test)
    assert set(count_rows_by_value(hot_df, "sensor")) == {("unrounded",)}


def test_apply_per_group_passes_complete_sorted_groups_across_arrow_batches(
    spark, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 5)

    def concat_positions(group_pdf):
        text = " ".join(map(str, group_pdf["place"]))
        return pd.DataFrame(
            {"key": group_pdf["key"][0], "places": [text] * (len(group_pdf) % 3)}
        )

    rows = [
        (key, position)
        for position in reversed(range(30))
        for key in range(position + 1, 30)
    ]
    df = frame(spark, "key int, place int", rows)
    result_df = apply_per_group(
        df, ["key"], "place", concat_positions, "key int, places string"
    )
    assert count_rows_by_value(result_df) == Counter(
        {(n, " ".join(map(str, range(n)))): n % 3 for n in range(30)}
    )


def test_connected_components_of_long_shuffled_chain(spark):
    chain = random.Random(0).sample(range(10, 50), 40)
    edges = [*zip(chain, chain[1:]), (1, 2), (2, 1), (3, 3)]
    components_df = connected_components(frame(spark, "one int, other int", edges))
    assert count_rows_by_value(components_df) == Counter(
        [(node, 10) for node in chain] + [(1, 1), (2, 1)]
    )
