"""Tests for messages and topics. All payloads, including the malformed ones, are synthetic."""

import json
import math
from collections import Counter
from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from isotherm import schemas
from isotherm.jobs.ingest import publish_readings, quarantine_messages
from isotherm.operators import messages
from isotherm.plans.ingest import encode_messages
from isotherm.sources.data_folder import read_table
from isotherm.sources.topic import (
    FolderTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from tests.helpers import count_rows_by_value, crash, frame

SAMPLE_TIME = datetime(2004, 5, 6, 7, 10)


def make_message_log_df(spark, payloads):
    rows = [
        (0, offset, SAMPLE_TIME, payload) for offset, payload in enumerate(payloads)
    ]
    return frame(spark, schemas.MESSAGE_LOG_SCHEMA, rows)


def test_decode_nulls_only_fields_that_violate_schema(spark):
    expected = {
        b'{"timestamp": "2004-05-06 07:10:00", "station_id": 44, "temperature": 2}': (
            SAMPLE_TIME,
            44,
            2,
        ),
        b'{"timestamp": "2004-05-06T08:10:00+01:00", "station_id": "44"}': (
            SAMPLE_TIME,
            None,
            None,
        ),
        b'{"timestamp": 1083827400, "station_id": 44.0, "temperature": -3.5}': (
            SAMPLE_TIME,
            None,
            -3.5,
        ),
        b'{"timestamp": "2004-05-06", "Station_id": 44}': (
            datetime(2004, 5, 6),
            None,
            None,
        ),
        b'{"timestamp": "2004050607", "station_id": 44, "temperature": "1.5"}': (
            None,
            44,
            None,
        ),
        b'{"timestamp": "2004-02-30 00:00:00", "station_id": 2147483648}': (
            None,
            None,
            None,
        ),
        b'{"timestamp": 999999999999999999, "station_id": 44}': (None, 44, None),
        b'{"station_id": 44, "temperature": 1.5': (None, None, None),
        b'[{"station_id": 44}]': (None, None, None),
        b"not json": (None, None, None),
    }
    decoded_df = messages.decode(make_message_log_df(spark, expected)).orderBy(
        "msg_offset"
    )
    actual = decoded_df.select("measured_at", "station_id", "temperature").collect()
    assert dict(zip(expected, map(tuple, actual))) == expected


def test_messages_are_accepted_or_quarantined_with_raw_payload(spark, tmp_path):
    valid_message = {
        "timestamp": str(SAMPLE_TIME),
        "station_id": 44,
        "temperature": -999,
    }
    invalid_overrides = {
        "no_time": {"timestamp": None},
        "no_station": {"station_id": "44"},
        "no_temperature": {"temperature": None},
        "not_finite": {"temperature": math.nan},
    }
    invalid_payloads = {
        json.dumps(valid_message | override).encode(): reason
        for reason, override in invalid_overrides.items()
    }
    invalid_payloads |= {None: "empty", b"": "empty", b"\xff{": "unreadable"}

    tables = quarantine_messages(
        make_message_log_df(
            spark, [json.dumps(valid_message).encode(), *invalid_payloads]
        ),
        str(tmp_path),
    )
    assert count_rows_by_value(
        tables.accepted, *schemas.MEASUREMENT_COLUMNS
    ) == Counter([(44, SAMPLE_TIME, -999)])
    assert count_rows_by_value(tables.rejected, "payload", "reason") == Counter(
        invalid_payloads.items()
    )
    assert count_rows_by_value(tables.counts) == Counter(
        [(0, 1, len(invalid_payloads))]
    )


def test_folder_topic_assigns_contiguous_offsets_across_publishes(
    spark, odd_dir, tmp_path
):
    topic = FolderTopic(spark, str(tmp_path / "new" / "topic"), partitions=3)
    readings_df = read_table(spark, odd_dir, "readings")
    publish_readings(readings_df.repartition(5), topic)
    first_batch_count = topic.read().count()
    for num_tasks in (2, 3):
        publish_readings(readings_df.repartition(num_tasks), topic)

    offset_counts = count_rows_by_value(topic.read(), "partition_id", "msg_offset")
    partition_sizes = Counter(partition for partition, _ in offset_counts.elements())
    assert partition_sizes.total() == 3 * first_batch_count
    assert offset_counts == Counter(
        (p, offset) for p in range(3) for offset in range(partition_sizes[p])
    )
    assert (
        topic.read({0: partition_sizes[0], 1: partition_sizes[1] - 4}).count()
        == 4 + partition_sizes[2]
    )


def test_publish_uses_one_task_per_split_and_consumes_no_offsets_on_failure(
    spark, tmp_path
):
    topic = FolderTopic(spark, str(tmp_path), partitions=2)
    origin_col = F.spark_partition_id().cast("string").alias("origin")
    messages_df = spark.range(0, 400, 1, 200).select(
        F.lit(b"{}").alias("payload"), origin_col
    )
    with crash(topic.log, "append"):
        topic.publish(messages_df.limit(5))
    topic.publish(messages_df)
    assert len(count_rows_by_value(topic.read(), "origin")) == 200
    assert count_rows_by_value(topic.read(), "msg_offset") == Counter(
        {(offset,): 2 for offset in range(200)}
    )


def test_kafka_partition_count_is_discovered_when_not_configured(spark, monkeypatch):
    topic = open_topic(spark, "kafka://broker.example:9092/air")
    monkeypatch.setattr(topic, "count_partitions", lambda: 2)
    assert json.loads(topic.reader_options({0: 5})["startingOffsets"]) == {
        "air": {"0": 5, "1": -2}
    }


def test_folder_topic_publish_is_idempotent_per_label(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    for _ in range(2):
        topic.publish(
            frame(spark, "payload binary, origin string", [(b"{}", "a")]), "delivery"
        )
    assert topic.read().count() == 1


def test_kafka_starting_offsets_cover_every_partition(spark):
    topic = open_topic(spark, "kafka://broker.example:9092/air?partitions=3")
    options = topic.reader_options({1: 77})
    assert options["kafka.bootstrap.servers"] == "broker.example:9092"
    assert json.loads(options["startingOffsets"]) == {
        "air": {"0": -2, "1": 77, "2": -2}
    }
    assert topic.reader_options()["startingOffsets"] == "earliest"


def test_messages_round_trip_through_kafka_records(spark):
    records_df = to_kafka_records(
        frame(spark, "payload binary, origin string", [(b"{}", "a.csv")])
    )
    sent_at = F.timestamp_seconds(F.lit(1083827400))
    consumed_df = records_df.withColumns(
        {"partition": F.lit(2), "offset": F.lit(9), "timestamp": sent_at}
    )
    assert count_rows_by_value(from_kafka_records(consumed_df)) == Counter(
        [(2, 9, SAMPLE_TIME, b"{}", "a.csv")]
    )
