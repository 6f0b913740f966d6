"""Tests that streaming services produce the same tables regardless of batching and restarts."""

import json
import os
from collections import Counter
from datetime import datetime, timedelta

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from isotherm import schemas
from isotherm.operators.messages import decode
from isotherm.plans.sql import load_expected_sql, with_shared_views
from isotherm.plans.streams import stream_spike_alerts
from isotherm.sources.csv_files import watch_folder
from isotherm.sources.data_folder import read_table, table_path
from isotherm.sources.tables import stream_parquet
from isotherm.sources.topic import FolderTopic
from isotherm.streaming import measurements
from isotherm.streaming.archiving import TopicArchiver
from isotherm.streaming.charts import ChartRefresher
from isotherm.streaming.closing import MonthCloser
from isotherm.streaming.deliveries import DeliveryPublisher
from isotherm.streaming.holding import MAX_TIMESTAMP
from isotherm.streaming.polls import PollProcessor
from isotherm.streaming.service import run_with_retries
from isotherm.streaming.spikes import SpikeAlerts
from tests.comparison import assert_same_rows, run_sql
from tests.helpers import count_rows_by_value, crash, read_file_contents, off_limits
from tests.odd_tables import to_arrow_table

START_TIME = datetime(2024, 3, 1, 12)
ONE_SECOND = timedelta(seconds=1)


class FileStreamFeed:
    """A file stream source that receives a table's rows one Parquet file at a time."""

    def __init__(self, spark, tmp_path, table_name):
        self.table = table_name
        self.folder = tmp_path / "feed"
        self.folder.mkdir()
        self.stream = stream_parquet(
            spark, str(self.folder), schemas.TABLE_SCHEMAS[table_name]
        )

    def thirds(self, data_dir, sort_keys=None):
        rows = pq.read_table(table_path(data_dir, self.table))
        rows = rows.sort_by(sort_keys) if sort_keys else rows
        batch_size = -(-len(rows) // 3)
        return [
            rows.slice(start, batch_size) for start in range(0, len(rows), batch_size)
        ]

    def drop(self, rows):
        rows = rows if isinstance(rows, pa.Table) else to_arrow_table(self.table, rows)
        pq.write_table(rows, self.folder / ".draft")
        (self.folder / ".draft").rename(
            self.folder / f"{len(os.listdir(self.folder))}.parquet"
        )


def make_message(
    elapsed_seconds, station_id, temperature, measured_at="2016-05-06 07:00:00"
):
    fields = {
        "timestamp": measured_at,
        "station_id": station_id,
        "temperature": temperature,
    }
    return (
        0,
        elapsed_seconds,
        START_TIME + elapsed_seconds * ONE_SECOND,
        json.dumps(fields).encode(),
    )


def assert_result_matches_sql(service, query_name, data_dir):
    assert_same_rows(
        service.result().toArrow(), run_sql(load_expected_sql(query_name), data_dir)
    )


def test_chart_refresh_is_debounced_for_two_minutes_and_redraws_only_changed_charts(
    spark, tmp_path
):
    feed = FileStreamFeed(spark, tmp_path, "topic_messages")
    service = ChartRefresher(spark, str(tmp_path), draw=True)
    output_dir = tmp_path / "charts"

    def refresh_and_get_mtimes(elapsed_seconds):
        service.catch_up(feed.stream, START_TIME + elapsed_seconds * ONE_SECOND)
        return {path: path.stat().st_mtime_ns for path in output_dir.glob("*/2016/*")}

    feed.drop([make_message(0, 164, 1.0), make_message(119, 7, 5.0)])
    assert refresh_and_get_mtimes(238) == {}
    initial_mtimes = refresh_and_get_mtimes(239)
    assert {path.suffix for path in initial_mtimes} == {".csv", ".png"}
    assert refresh_and_get_mtimes(5000) == initial_mtimes

    feed.drop([make_message(6000, 164, 2.0), make_message(6001, 164, 6.0)])
    redrawn_paths = [
        path
        for path, mtime in refresh_and_get_mtimes(7000).items()
        if mtime != initial_mtimes[path]
    ]
    assert [path.parts[-3] for path in redrawn_paths] == ["164", "164"]
    assert list(
        pd.read_csv(output_dir / "164/2016/temperature_metrics.csv")["value"]
    ) == [3, 2, 6]


def test_chart_refresh_accesses_only_affected_year_partitions(spark, tmp_path):
    feed = FileStreamFeed(spark, tmp_path, "topic_messages")
    service = ChartRefresher(spark, str(tmp_path))
    feed.drop([make_message(n, 164, 1.0, f"{2014 + n}-05-06") for n in range(3)])
    service.catch_up(feed.stream)
    feed.drop([make_message(500, 164, 2.0, "2016-06-01")])
    with off_limits(
        tmp_path, "of_year=201[45]/part*", "201[45]/*.csv", "release-1/part*"
    ):
        service.catch_up(feed.stream)
    assert count_rows_by_value(service.result(), "year", "months") == Counter(
        [(2014, 1), (2015, 1), (2016, 1), (2016, 2)]
    )


def test_poll_processor_handles_empty_polls_and_appends_csv(spark, tmp_path):
    feed = FileStreamFeed(spark, tmp_path, "topic_messages")
    service = PollProcessor(spark, str(tmp_path))
    service.catch_up(feed.stream, START_TIME)
    assert service.result().isEmpty()

    feed.drop(
        [
            make_message(0, 164, 1.0),
            make_message(9, 164, 3.0),
            make_message(10, 164, 8.0),
        ]
    )
    service.catch_up(feed.stream, START_TIME + 19 * ONE_SECOND)
    assert count_rows_by_value(
        service.result(), "poll_start", "average_temperature"
    ) == Counter([(START_TIME, 2.0)])
    service.catch_up(feed.stream, START_TIME + 20 * ONE_SECOND)
    files_before = read_file_contents(tmp_path / "store")
    service.catch_up(feed.stream, MAX_TIMESTAMP)

    assert read_file_contents(tmp_path / "store") == files_before
    appended_pdf = pd.concat(map(pd.read_csv, (tmp_path / "store").rglob("*.csv")))
    assert sorted(appended_pdf["average_temperature"]) == [2.0, 8.0]


def test_serve_polls_every_ten_seconds_using_wall_clock_time(
    spark, tmp_path, monkeypatch
):
    feed = FileStreamFeed(spark, tmp_path, "topic_messages")
    service = PollProcessor(spark, str(tmp_path))
    sleep_calls = []

    def fake_sleep(seconds):
        sleep_calls.append(seconds)
        if len(sleep_calls) == 2:
            raise InterruptedError
        feed.drop([make_message(0, 164, 1.0)])

    monkeypatch.setattr("isotherm.streaming.service.sleep", fake_sleep)
    with pytest.raises(InterruptedError):
        service.serve(feed.stream)
    assert sleep_calls == [10, 10]
    assert service.result().count() == 1


def test_closed_month_is_immutable_and_late_readings_are_quarantined(spark, tmp_path):
    may = datetime(2016, 5, 6)
    close_time = datetime(2016, 6, 3)
    feed = FileStreamFeed(spark, tmp_path, "readings")
    service = MonthCloser(spark, str(tmp_path))
    feed.drop([(1, 164, may, 1.0, close_time - ONE_SECOND)])
    service.catch_up(feed.stream)
    assert service.result().isEmpty()

    for reading in [(2, 164, may, 50.0, close_time), (3, 164, may, 50.0, may)]:
        feed.drop([reading])
        service.catch_up(feed.stream)
        assert count_rows_by_value(
            service.result(), "readings", "average_temperature"
        ) == Counter([(1, 1.0)])
    assert count_rows_by_value(service.too_late.read(), "reading_id") == Counter(
        [(2,), (3,)]
    )


def test_landing_files_are_published_exactly_once_across_restarts(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    stream = watch_folder(spark, str(landing_dir))
    (landing_dir / "a.csv").write_text("MESS_DATUM,164\n2016-05-06 07:00:00,1.5\n")
    (landing_dir / "notes.csv").write_text("no,header,here\n1,2,3\n")
    with crash(topic, "publish", after=True):
        DeliveryPublisher(spark, str(tmp_path), topic).catch_up(stream)
    (landing_dir / "b.csv").write_text("7,MESS_DATUM,8\n2.5,2016-05-06 07:00:00,\n")
    os.utime(landing_dir / "b.csv", (1e9, 1e9))
    DeliveryPublisher(spark, str(tmp_path), topic).catch_up(stream)

    published = count_rows_by_value(
        decode(topic.read()), "origin", "station_id", "temperature"
    ).elements()
    actual = [
        (origin.rpartition("/")[2], *measurement) for origin, *measurement in published
    ]
    assert sorted(actual) == [("a.csv", 164, 1.5), ("b.csv", 7, 2.5)]


def test_running_service_processes_messages_incrementally(spark, tmp_path):
    feed = FileStreamFeed(spark, tmp_path, "topic_messages")
    service = measurements.LiveStatistics(spark, str(tmp_path))
    query = service.start(feed.stream, processingTime="100 milliseconds")
    try:
        for elapsed_seconds, (temperature, expected_mean) in enumerate(
            [(1.0, 1.0), (4.0, 2.5)]
        ):
            feed.drop([make_message(elapsed_seconds, 164, temperature)])
            query.processAllAvailable()
            assert count_rows_by_value(
                service.result(), "average_temperature"
            ) == Counter([(expected_mean,)])
    finally:
        query.stop()


@pytest.mark.parametrize("create", [PollProcessor, TopicArchiver])
def test_serve_recovers_from_failed_read(spark, tmp_path, monkeypatch, create):
    feed = FileStreamFeed(spark, tmp_path, "topic_messages")
    service = create(spark, str(tmp_path))
    feed.drop([make_message(0, 164, 1.0)])
    (input_path,), original_write_batch = feed.folder.iterdir(), service.write_batch
    original_bytes = input_path.read_bytes()
    input_path.write_bytes(bytes(len(original_bytes)))

    def fake_sleep(seconds):
        if input_path.read_bytes() == original_bytes:
            raise KeyboardInterrupt
        input_path.write_bytes(original_bytes)

    def write_batch_and_stop(batch_df, batch_id):
        original_write_batch(batch_df, batch_id)
        assert create is PollProcessor, "a query that runs on has to be ended"

    monkeypatch.setattr("isotherm.streaming.service.sleep", fake_sleep)
    monkeypatch.setattr(service, "write_batch", write_batch_and_stop)
    with pytest.raises(KeyboardInterrupt):
        service.serve(feed.stream)
    assert service.result().count() == 1


def test_run_with_retries_raises_after_five_consecutive_failures(monkeypatch):
    sleep_calls = []
    monkeypatch.setattr("isotherm.streaming.service.sleep", sleep_calls.append)
    with pytest.raises(FileNotFoundError):
        run_with_retries(lambda: open(""))
    assert sleep_calls == [10] * 4


def test_alert_is_emitted_immediately_and_retracted_after_correction(spark, tmp_path):
    feed = FileStreamFeed(spark, tmp_path, "live_messages")
    service = SpikeAlerts(spark, str(tmp_path))

    def publish_and_get_alerts(elapsed_seconds, *readings):
        records = (
            {"timestamp": time, "station_id": 7, "temperature": v}
            for time, v in readings
        )
        payloads = (json.dumps(record).encode() for record in records)
        feed.drop(
            [
                (n, elapsed_seconds, START_TIME + elapsed_seconds * ONE_SECOND, p)
                for n, p in enumerate(payloads)
            ]
        )
        with crash(service, "write_batch", after=True):
            service.catch_up(feed.stream)
        service.catch_up(feed.stream)
        return list(count_rows_by_value(service.result(), "temperature", "known_at"))

    assert publish_and_get_alerts(0, ("2016-12-30", 1.0), ("2016-12-31", 11.5)) == []
    assert publish_and_get_alerts(1, ("2017-01-01", 0.0)) == [
        (11.5, START_TIME + ONE_SECOND)
    ]
    assert publish_and_get_alerts(2, ("2016-12-30", 1.5)) == []


def test_final_alerts_match_spikes_in_deduplicated_messages(spark, data_dir):
    spikes_sql = """
        SELECT station_id, measured_at, temperature,
               lag(temperature) OVER series AS previous_temperature,
               lead(temperature) OVER series AS next_temperature,
               max(first_sent) OVER (series ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS known_at
        FROM (
            SELECT *, min(appended_at) OVER (PARTITION BY station_id, measured_at, temperature)
                   AS first_sent
            FROM usable_messages WHERE temperature BETWEEN -90 AND 60
            QUALIFY 1 = row_number() OVER (PARTITION BY station_id, measured_at
                                           ORDER BY (appended_at, partition_id, msg_offset) DESC)
        )
        WINDOW series AS (PARTITION BY station_id ORDER BY measured_at)
        QUALIFY measured_at - lag(measured_at) OVER series <= INTERVAL 24 HOUR
            AND lead(measured_at) OVER series - measured_at <= INTERVAL 24 HOUR
            AND (temperature::DOUBLE - greatest(previous_temperature, next_temperature) > 10
                 OR least(previous_temperature, next_temperature) - temperature::DOUBLE > 10)
    """
    expected = run_sql(
        with_shared_views(spikes_sql).replace("topic_messages", "live_messages"),
        data_dir,
    )
    assert len(expected) > 5
    assert_same_rows(stream_spike_alerts(spark, data_dir).toArrow(), expected)
