"""Tests for batch job idempotency and crash recovery."""

import json
import os
from collections import Counter
from datetime import datetime
from itertools import product

import pandas as pd
import pytest
from pyspark.sql import functions as F

from isotherm import schemas
from isotherm.jobs import end_to_end, maintenance
from isotherm.jobs.archive import merge_into_archive
from isotherm.jobs.corrections import CorrectedStore
from isotherm.jobs.ingest import publish_readings, validate_deliveries
from isotherm.jobs.processor import process_new_messages
from isotherm.operators import offsets
from isotherm.plans.sql import load_expected_sql
from isotherm.sources.csv_files import read_lines
from isotherm.sources.data_folder import read_table
from isotherm.sources.parts import UpsertTable
from isotherm.sources.progress import ProgressFile, positions_to_df
from isotherm.sources.result_store import ResultStore
from isotherm.sources.topic import FolderTopic
from tests.comparison import assert_same_rows, run_sql
from tests.helpers import (
    count_rows_by_value,
    crash,
    read_file_contents,
    frame,
    off_limits,
)

SAMPLE_TIME = datetime(2004, 5, 6, 7, 10)


def make_csv_lines_df(spark, file_id, *lines):
    rows = [(file_id, line_number, text) for line_number, text in enumerate(lines, 1)]
    return frame(spark, schemas.TABLE_SCHEMAS["csv_lines"], rows)


class ProcessorHarness:
    """Test harness with a topic, result store and offset checkpoint in one directory."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.topic = FolderTopic(spark, f"{folder}/topic")
        self.store = ResultStore(spark, f"{folder}/store")
        self.progress = ProgressFile(spark, f"{folder}/offsets.json")

    def send(self, *temperatures):
        rows = [
            (0, 164, SAMPLE_TIME, temperature, SAMPLE_TIME)
            for temperature in temperatures
        ]
        publish_readings(frame(self.spark, schemas.READINGS_SCHEMA, rows), self.topic)

    def poll(self):
        appended_df = process_new_messages(self.topic, self.store, self.progress)
        return [row.average_temperature for row in appended_df.collect()]


def test_poll_processes_only_new_messages(spark, tmp_path):
    processor = ProcessorHarness(spark, tmp_path)
    assert processor.poll() == []
    assert read_file_contents(tmp_path) == {}
    processor.send(1.0, 3.0)
    assert processor.poll() == [2.0]
    files_before = read_file_contents(tmp_path)
    assert processor.poll() == []
    assert read_file_contents(tmp_path) == files_before
    processor.send(10.0)
    assert processor.poll() == [10.0]
    assert processor.store.read().count() == 2


@pytest.mark.parametrize("after", [False, True])
def test_poll_writes_exactly_once_after_crash_around_append(spark, tmp_path, after):
    processor = ProcessorHarness(spark, tmp_path)
    processor.send(1.0, 3.0)
    with crash(processor.store, "append", after):
        processor.poll()
    assert processor.progress.read() == {}
    processor.send(10.0)
    assert [processor.poll() for _ in range(3)] == [[2.0], [10.0], []]
    assert count_rows_by_value(
        processor.store.read(), "average_temperature"
    ) == Counter([("2.0",), ("10.0",)])


def test_joined_offsets_match_inlined_offsets(spark, odd_dir):
    log_df = read_table(spark, odd_dir, "topic_messages")
    offsets_df = offsets.get_max_saved_offsets(
        read_table(spark, odd_dir, "saved_offsets")
    )
    for operator in (offsets.unread_messages, offsets.partition_status):
        assert count_rows_by_value(
            operator(log_df, offsets_df, max_inlined=1)
        ) == count_rows_by_value(operator(log_df, offsets_df))


@pytest.mark.parametrize("partitions", [0, 5, 100, 300])
def test_partitions_sharing_scan_bound_resume_from_own_offsets(spark, partitions):
    saved_offsets = {
        partition: partition * 7 % 45 - 2
        for partition in range(partitions)
        if partition % 11 != 3
    }
    partition_offsets = list(
        product([None, -1, 2**40, *range(partitions + 2)], [None, *range(-3, 40)])
    )
    log_df = frame(
        spark, "partition_id bigint, msg_offset bigint", partition_offsets * 2
    )
    expected = Counter(
        (partition, offset, saved_offsets.get(partition, 0))
        for partition, offset in partition_offsets * 2
        if offset is not None
        and offset >= saved_offsets.get(partition, 0)
        and (partition is not None or not saved_offsets)
    )
    assert (
        count_rows_by_value(
            offsets.unread_messages(log_df, positions_to_df(spark, saved_offsets))
        )
        == expected
    )


@pytest.mark.parametrize(
    ("saves", "expected"),
    [
        pytest.param(
            [(0, 2), (0, 2)], [(0, 2, 2), (1, 1, 0), (2, 1, 0)], id="repeated"
        ),
        pytest.param([(0, 2), (1, None)], [(0, 2, 2), (2, 1, 0)], id="null offset"),
        pytest.param([(0, 2), (None, 1)], [(0, 2, 2)], id="null partition"),
    ],
)
def test_unread_messages_handles_duplicate_and_null_saved_offsets(
    spark, saves, expected
):
    log_df = frame(
        spark,
        "partition_id bigint, msg_offset bigint",
        [(0, 1), (0, 2), (1, 1), (2, 1)],
    )
    offsets_df = frame(spark, "partition_id bigint, next_offset bigint", saves)
    assert count_rows_by_value(offsets.unread_messages(log_df, offsets_df)) == Counter(
        expected
    )


def test_validation_quarantines_bad_lines_and_cells(spark, tmp_path):
    lines_df = make_csv_lines_df(
        spark,
        1,
        "MESS_DATUM,164,7",
        f"{SAMPLE_TIME},err,NA",
        "soon,1,2",
        f"{SAMPLE_TIME},1,2,3",
    )
    lines_df = lines_df.union(
        make_csv_lines_df(spark, 2, "time,164", f"{SAMPLE_TIME},1")
    )
    validate_deliveries(lines_df, str(tmp_path / "bad"))
    assert count_rows_by_value(spark.read.parquet(str(tmp_path / "bad"))) == Counter(
        [
            (1, 2, 2, 164, "bad_cell", "err"),
            (1, 3, None, None, "bad_time", "soon,1,2"),
            (1, 4, None, None, "too_many_cells", f"{SAMPLE_TIME},1,2,3"),
            (2, 2, None, None, "no_time_column", f"{SAMPLE_TIME},1"),
        ]
    )


def test_load_handles_out_of_order_files_replays_and_crashes(spark, odd_dir, tmp_path):
    def reopen_store():
        return CorrectedStore(spark, str(tmp_path), file_id_type="bigint")

    lines_df = read_table(spark, odd_dir, "csv_lines")
    with crash(UpsertTable, "upsert"):
        reopen_store().load(lines_df.where(F.col("file_id") > 1))
    reopen_store().load(lines_df.where(F.col("file_id") <= 1))
    expected = run_sql(load_expected_sql("reprocess_changed_files"), odd_dir)
    assert_same_rows(reopen_store().statistics().toArrow(), expected)

    reopen_store().load(lines_df)
    files_before = read_file_contents(tmp_path)
    reopen_store().load(lines_df)
    assert read_file_contents(tmp_path) == files_before
    assert_same_rows(reopen_store().statistics().toArrow(), expected)


def test_changed_file_rewrites_only_affected_months(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(f"MESS_DATUM,164,7\n{SAMPLE_TIME},1.5,2.5\n")
    os.utime(input_dir / "a.csv", (0, 0))
    store = CorrectedStore(spark, str(tmp_path / "state"))
    store.load(read_lines(spark, str(input_dir)))
    (input_dir / "a.csv").write_text(f"MESS_DATUM,164,7\n{SAMPLE_TIME},4.0,\n")
    store.load(read_lines(spark, str(input_dir)))

    assert count_rows_by_value(
        store.measurements(), "station_id", "temperature"
    ) == Counter([(164, 4), (7, 2.5)])
    assert count_rows_by_value(
        store.statistics(), "station_id", "corrected"
    ) == Counter([(164, 1), (7, 0)])
    second_update_df = spark.read.parquet(str(tmp_path / "state/statistics/update-2"))
    assert count_rows_by_value(second_update_df, "station_id") == Counter([(164,)])


def test_failed_and_repeated_merges_leave_measurements_unchanged(
    spark, odd_dir, tmp_path
):
    log_df, readings_df = (
        read_table(spark, odd_dir, name) for name in ("topic_messages", "readings")
    )
    first_merge_df = merge_into_archive(log_df, str(tmp_path), readings_df)
    unreadable_df = log_df.withColumn(
        "payload", F.raise_error("lost block").cast("binary")
    )
    with pytest.raises(Exception, match="lost block"):
        merge_into_archive(unreadable_df, str(tmp_path), readings_df)
    second_merge_df = merge_into_archive(log_df, str(tmp_path), readings_df.limit(0))
    assert count_rows_by_value(
        second_merge_df, *schemas.MEASUREMENT_COLUMNS
    ) == count_rows_by_value(first_merge_df, *schemas.MEASUREMENT_COLUMNS)
    assert set(count_rows_by_value(second_merge_df, "action")) == {
        ("kept",),
        ("confirmed",),
    }


def test_pipeline_writes_no_duplicates_after_crash_at_any_stage(spark, tmp_path):
    first_file_df = make_csv_lines_df(
        spark,
        1,
        "MESS_DATUM,164,7",
        f"{SAMPLE_TIME},1.0,5.0",
        "2004-02-30 00:00:00,9.9,",
    )
    both_files_df = first_file_df.union(
        make_csv_lines_df(
            spark, 2, "MESS_DATUM,164", f"{SAMPLE_TIME},2.0", f"{SAMPLE_TIME},6.0"
        )
    )
    run = end_to_end.ChartRun(spark, str(tmp_path))
    with crash(run.topic, "publish", after=True):
        run.run(first_file_df)
    with crash(ResultStore, "replace", after=True):
        run.run(first_file_df)
    with crash(run.progress, "advance"):
        run.run(first_file_df)
    with crash(end_to_end, "write_series"):
        run.run(both_files_df)
    points_df = run.run(both_files_df)

    assert count_rows_by_value(
        run.statistics(), "station_id", "readings", *schemas.STATISTIC_COLUMNS
    ) == Counter([(164, 3, 3.0, 5.0, 2.0, 6.0), (7, 1, 5.0, 0.0, 5.0, 5.0)])
    assert count_rows_by_value(run.quarantine.read(), "reason") == Counter(
        [("no_time",)]
    )
    assert count_rows_by_value(points_df, "value") >= Counter(
        {(3.0,): 1, (2.0,): 1, (6.0,): 1, (5.0,): 3}
    )
    chart_values = {
        path.parts[-3]: list(pd.read_csv(path)["value"])
        for path in tmp_path.glob("charts/*/*/*")
    }
    assert chart_values == {"164": [3.0, 2.0, 6.0], "7": [5.0] * 3}
    assert count_rows_by_value(run.backup.read()) == count_rows_by_value(
        run.store.read()
    )


def make_single_message_df(spark, timestamp, temperature):
    payload = json.dumps(
        {"timestamp": timestamp, "station_id": 164, "temperature": temperature}
    ).encode()
    return frame(spark, schemas.MESSAGE_LOG_SCHEMA, [(0, 0, SAMPLE_TIME, payload)])


def make_multi_year_csv_df(spark):
    return make_csv_lines_df(
        spark,
        1,
        "MESS_DATUM,164",
        *(f"{year}-05-06 07:00:00,1" for year in (2002, 2003, 2004)),
    )


def make_incremental_csv_df(spark):
    return make_csv_lines_df(
        spark, 2, "MESS_DATUM,164", "2004-06-01 00:00:00,5", "2004-05-06 08:00:00,3"
    )


def lose_and_restore(run):
    os.rename(f"{run.store.location}/year-2004_0.csv", f"{run.store.location}/.lost")
    maintenance.restore_missing_files(run.store, run.backup)


def upsert_a_month(run):
    quarantine = ResultStore(run.spark, f"{run.store.location}-set-aside")
    maintenance.recompute_months(
        run.store, make_single_message_df(run.spark, "2004-05-09", 9.0), quarantine
    )


def compact_the_store(run):
    maintenance.compact(run.store)


@pytest.mark.parametrize(
    "maintain", [compact_the_store, upsert_a_month, lose_and_restore]
)
def test_maintenance_between_runs_preserves_all_months(spark, tmp_path, maintain):
    run = end_to_end.ChartRun(spark, str(tmp_path))
    run.run(make_multi_year_csv_df(spark))
    maintain(run)
    run.run(make_incremental_csv_df(spark))
    expected = [
        ("2002-05", 1, 1.0),
        ("2003-05", 1, 1.0),
        ("2004-05", 2, 2.0),
        ("2004-06", 1, 5.0),
    ]
    for store in (run.store, run.backup):
        monthly_df = store.results(
            "year_month string, readings bigint, average_temperature double"
        )
        assert count_rows_by_value(monthly_df) == Counter(expected)


def test_incremental_run_processes_only_affected_year(spark, tmp_path):
    run = end_to_end.ChartRun(spark, str(tmp_path))
    run.run(make_multi_year_csv_df(spark))
    with off_limits(
        tmp_path, "of_year=200[23]/part*", "year-200[23]_0.csv", "200[23]/*.csv"
    ):
        points_df = run.run(
            make_multi_year_csv_df(spark).union(make_incremental_csv_df(spark))
        )
    assert set(count_rows_by_value(points_df, "year_month")) == {
        ("2004-05",),
        ("2004-06",),
    }


def test_correction_processes_only_affected_year(spark, tmp_path):
    store = CorrectedStore(spark, str(tmp_path), file_id_type="bigint")
    store.load(make_multi_year_csv_df(spark))
    with off_limits(tmp_path, "of_year=200[23]/part*", "update-1/part*"):
        store.load(make_incremental_csv_df(spark))
    assert count_rows_by_value(store.statistics(), "readings") == Counter(
        {(1,): 3, (2,): 1}
    )


def test_merge_processes_only_affected_year(spark, tmp_path):
    rows = [
        (year, 164, datetime(year, 5, 6), 1.0, SAMPLE_TIME)
        for year in (2002, 2003, 2004)
    ]
    readings_df = frame(spark, schemas.READINGS_SCHEMA, rows)
    merge_into_archive(
        make_single_message_df(spark, "2002-05-06", 2.0), str(tmp_path), readings_df
    )
    with off_limits(tmp_path, "year=200[23]/part*"):
        merged_df = merge_into_archive(
            make_single_message_df(spark, "2004-06-01", 5.0), str(tmp_path), readings_df
        )
    assert count_rows_by_value(
        merged_df, "temperature", "previous_temperature", "action"
    ) == Counter(
        [
            (2.0, 2.0, "kept"),
            (1.0, 1.0, "kept"),
            (1.0, 1.0, "kept"),
            (5.0, None, "inserted"),
        ]
    )
