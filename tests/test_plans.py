"""Tests for physical plan properties that matter at scale but do not show up in query results."""

import re

import pytest
from pyspark.sql import functions as F

from isotherm.jobs.processor import poll_once
from isotherm.jobs.reports import export_monthly_statistics
from isotherm.models import homogenization, peers
from isotherm.operators import offsets, statistics
from isotherm.operators.charts import (
    build_chart_series,
    render_chart_images,
    build_series_csv_files,
)
from isotherm.operators.readings import compute_monthly_summary
from isotherm.operators.skew import semi_join_with_pushdown
from isotherm.operators.store import to_typed_rows
from isotherm.plans.catalog import discover_queries
from isotherm.settings import MAX_BROADCAST_BYTES
from isotherm.sources.data_folder import read_table
from isotherm.sources.progress import ProgressFile
from isotherm.sources.topic import FolderTopic
from isotherm.workspace import stored

QUERIES = discover_queries()

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def explain(configure, capsys):
    configure("spark.sql.maxMetadataStringLength", 10_000)

    def get_plan_text(df):
        df.explain()
        return capsys.readouterr().out

    return get_plan_text


@pytest.fixture
def longest_method(configure, capsys):
    """Return a function that measures a DataFrame's largest codegen method in bytes."""
    configure("spark.sql.adaptive.enabled", False)

    def get_max_method_size(df):
        df.explain("codegen")
        return max(
            map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))
        )

    return get_max_method_size


@pytest.fixture
def stored_plans(explain, monkeypatch):
    """Return a function that patches a module to record the plan of each DataFrame it materializes."""

    def capture_plans(module):
        plans = []

        def record_and_materialize(df):
            plans.append(explain(df))
            return stored(df)

        monkeypatch.setattr(module, "stored", record_and_materialize)
        return plans

    return capture_plans


@pytest.fixture
def similar_stations(spark):
    """Generate six years of shared weather for five stations; station 0 has a step change halfway."""
    station = F.col("id") % 5
    month = (F.col("id") / 5).cast("int")
    weather = F.hash(month) % 1000 / 200 + F.hash("id") % 1000 / 10_000
    step_change = F.when((station == 0) & (month < 36), 2).otherwise(0)
    return spark.range(5 * 72).select(
        station.alias("station_id"),
        F.add_months(F.lit("2000-01-15"), month)
        .cast("timestamp_ntz")
        .alias("measured_at"),
        (weather + step_change).cast("float").alias("temperature"),
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("unpivot_wide", 0),
        ("read_from_offsets", 0),
        ("value_histogram", 1),
        ("dedup_readings", 1),
        ("temperature_spikes", 1),
        ("stuck_sensor_runs", 1),
        ("hourly_resample", 1),
        ("rolling_30_day_stats", 2),
    ],
)
def test_plan_has_single_scan_expected_shuffles_and_no_python_udfs(
    spark, explain, odd_dir, name, shuffles
):
    plan = explain(QUERIES[name](spark, odd_dir))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") == shuffles
    assert not re.search("Python|Pandas|Arrow|SinglePartition|Join", plan)


def test_monthly_histogram_prunes_columns_and_aggregates_before_shuffle(
    spark, explain, odd_dir
):
    plan = explain(
        statistics.build_monthly_histogram(read_table(spark, odd_dir, "readings"))
    )
    first_stage = plan.rpartition("Exchange")[2]
    assert "partial_count" in first_stage
    assert (
        "struct<station_id:bigint,measured_at:timestamp_ntz,temperature:float>"
        in first_stage
    )


def test_homogenization_does_not_broadcast_without_size_check(
    configure, explain, stored_plans, similar_stations
):
    configure(MAX_BROADCAST_BYTES.key, -1)
    plans = stored_plans(homogenization)
    result_df = homogenization.homogenize(similar_stations)
    assert sum("MapInPandas" in plan for plan in plans) > 1
    assert not any("Broadcast" in plan for plan in [*plans, explain(result_df)])
    assert {row.station_id for row in result_df.where("adjustment != 0").collect()} == {
        0
    }


def test_peer_search_broadcasts_only_on_month_join_key(stored_plans, similar_stations):
    plans = stored_plans(peers)
    assert (
        peers.find_best_peers(compute_monthly_summary(similar_stations)).count()
        == 5 * 4
    )
    assert any("covar_pop" in plan for plan in plans)
    assert not any(
        re.search(r"Broadcast\w+Join (?!\[month#\d+\])", plan) for plan in plans
    )


def test_saved_offset_filter_is_pushed_down(spark, explain, odd_dir):
    plan = explain(QUERIES["read_from_offsets"](spark, odd_dir))
    assert "GreaterThanOrEqual(msg_offset,990)" in plan.partition("PushedFilters")[2]


def test_offset_filter_is_pushed_down_with_many_partitions(spark, explain, odd_dir):
    offsets_df = (
        spark.range(200)
        .select("id", F.col("id") + 700)
        .toDF("partition_id", "next_offset")
    )
    plan = explain(
        offsets.unread_messages(
            read_table(spark, odd_dir, "topic_messages"), offsets_df
        )
    )
    assert "GreaterThanOrEqual(msg_offset,702)" in plan.partition("PushedFilters")[2]


@pytest.mark.parametrize("partitions", [50, 120, 128, 1000])
def test_scan_stays_within_jit_limit_with_many_partitions(
    spark, longest_method, odd_dir, partitions
):
    next_offset = (F.col("id") % offsets.MAX_SCAN_BOUNDS * 10**6 + F.col("id")).alias(
        "next_offset"
    )
    offsets_df = spark.range(partitions).select(
        F.col("id").alias("partition_id"), next_offset
    )
    unread_df = offsets.unread_messages(
        read_table(spark, odd_dir, "topic_messages"), offsets_df
    )
    assert longest_method(unread_df) <= JIT_METHOD_SIZE_LIMIT


@pytest.mark.parametrize("partitions", [100, 200])
def test_outlier_offsets_get_separate_scan_bounds(spark, explain, odd_dir, partitions):
    partition_id = F.col("id")
    next_offset = (
        F.when(partition_id.isin(60, 61), 5)
        .when(partition_id.isin(80, 81), 10**9)
        .otherwise(partition_id + 9000)
    )
    offsets_df = (
        spark.range(partitions)
        .select(partition_id, next_offset)
        .toDF("partition_id", "next_offset")
    )
    plan = explain(
        offsets.unread_messages(
            read_table(spark, odd_dir, "topic_messages"), offsets_df
        )
    )
    bounds = set(
        map(int, re.findall(r"GreaterThanOrEqual\(msg_offset,(\d+)\)", plan))
    ) - {0}
    assert {5, 9000, 10**9} <= bounds
    assert len(bounds) <= offsets.MAX_SCAN_BOUNDS


def test_both_poll_scans_stay_within_jit_limit_with_many_partitions(
    spark, longest_method, tmp_path
):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    partition_offsets_df = spark.range(100).select(
        "id", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(49)))
    )
    partition_offsets_df.toDF("partition_id", "msg_offset").write.parquet(
        topic.log.location
    )
    progress = ProgressFile(spark, f"{tmp_path}/offsets.json")
    progress.advance({partition: partition % 40 for partition in range(100)})
    processed_offsets = []

    def process_batch(batch_df, label):
        assert longest_method(batch_df) <= JIT_METHOD_SIZE_LIMIT
        processed_offsets.extend(
            map(tuple, batch_df.select("partition_id", "msg_offset").collect())
        )

    assert (
        longest_method(offsets.get_end_offsets(topic.read(progress.read())))
        <= JIT_METHOD_SIZE_LIMIT
    )
    assert poll_once(topic, progress, process_batch)
    assert poll_once(topic, progress, process_batch) is None
    assert sorted(processed_offsets) == [
        (partition, offset)
        for partition in range(100)
        for offset in range(partition % 40, 50)
    ]


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        pytest.param(export_monthly_statistics, 2, id="monthly"),
        pytest.param(
            lambda df, _: statistics.compute_rollup_statistics(df), 1, id="rollup"
        ),
        pytest.param(
            lambda df, _: statistics.compute_monthly_box_plots(df), 1, id="quantiles"
        ),
    ],
)
def test_input_scan_count_across_all_spark_jobs(
    spark, explain, odd_dir, tmp_path, job, scans
):
    readings_df = read_table(spark, odd_dir, "readings")
    records_read = spark.sparkContext.accumulator(0)

    def count_records(batches):
        for batch in batches:
            records_read.add(batch.num_rows)
            yield batch

    result_df = job(
        readings_df.mapInArrow(count_records, readings_df.schema), str(tmp_path)
    )
    assert not re.search("Python|Pandas|SinglePartition|Join", explain(result_df))
    result_df.collect()
    assert records_read.value == scans * readings_df.count()


def test_semi_join_key_range_is_pushed_down(spark, explain, odd_dir):
    keys_df = spark.range(11, 15).toDF("station_id")
    plan = explain(
        semi_join_with_pushdown(read_table(spark, odd_dir, "readings"), keys_df)
    )
    assert "LessThanOrEqual(station_id,14)" in plan.partition("PushedFilters")[2]


def test_payload_is_parsed_once_when_filtering_on_multiple_fields(
    spark, explain, odd_dir
):
    assert (
        explain(QUERIES["approx_distinct_counts"](spark, odd_dir)).count("from_json")
        == 1
    )


def test_year_filter_prunes_archive_partitions(spark, explain, odd_dir):
    plan = explain(
        QUERIES["archive_by_year"](spark, odd_dir).where(F.col("year") == 2016)
    )
    assert re.search(r"PartitionFilters: \[[^\]]*= 2016", plan)


def test_chart_generation_uses_all_cores_for_small_input(spark, odd_dir):
    results_df = to_typed_rows(read_table(spark, odd_dir, "stored_months"))
    for chart_files_df in (
        render_chart_images(results_df),
        build_series_csv_files(build_chart_series(results_df)),
    ):
        assert chart_files_df.rdd.getNumPartitions() == 8
