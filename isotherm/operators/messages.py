"""Encode, decode, validate and profile measurements sent as JSON messages."""

from datetime import datetime
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.documents import (
    pushdown_barrier,
    json_type,
    json_object_as_map,
    with_parsed_json,
)
from isotherm.functions.numbers import is_finite
from isotherm.functions.text import parse_timestamp, decode_utf8
from isotherm.functions.times import to_utc, to_micros
from isotherm.operators.readings import filter_valid_readings
from isotherm.schemas import MEASUREMENT_COLUMNS

# Message fields and their expected JSON types.
EXPECTED_FIELDS = {
    "timestamp": "string",
    "station_id": "number",
    "temperature": "number",
}

_EPOCH = datetime(1970, 1, 1)
_TIMESTAMP_RANGE_MICROS = (
    to_micros(datetime.min - _EPOCH),
    to_micros(datetime.max - _EPOCH),
)


def encode(measurements: DataFrame, time_col: str, origin_col: str) -> DataFrame:
    """Serialize each measurement as a JSON message, ready to publish.

    Timestamps are formatted as ``yyyy-MM-dd HH:mm:ss``, with fractional seconds only if non-zero.
    """
    message = F.struct(
        F.col(time_col).cast("string").alias("timestamp"), "station_id", "temperature"
    )
    return measurements.select(
        F.to_json(message).cast("binary").alias("payload"),
        F.col(origin_col).cast("string").alias("origin"),
    )


def parse_payloads(
    log: DataFrame, time_type: str, station_type: str, temperature_type: str
) -> DataFrame:
    """Add ``timestamp``, ``station_id`` and ``temperature``, parsed as the given SQL types."""
    schema = f"timestamp {time_type}, station_id {station_type}, temperature {temperature_type}"
    message = F.from_json(decode_utf8(F.col("payload")), schema, {"timeZone": "UTC"})
    parsed = log.withColumn("message", pushdown_barrier(message))
    return parsed.select(*log.columns, "message.*")


def decode(log: DataFrame, clock_times_only: bool = False) -> DataFrame:
    """Add ``measured_at``, ``station_id`` and ``temperature`` to every message.

    Missing or mistyped fields are null; all three are null if the payload is not a JSON object. A
    timestamp may be epoch seconds, a date, or a date and time with or without a time zone. With
    ``clock_times_only``, only ``yyyy-MM-dd HH:mm:ss`` is accepted.
    """
    timestamp = F.col("timestamp")
    if clock_times_only:
        time_type = "string"
        measured_at = parse_timestamp(timestamp)
    else:
        is_in_range = F.unix_micros(timestamp).between(*_TIMESTAMP_RANGE_MICROS)
        time_type = "timestamp"
        measured_at = F.when(is_in_range, to_utc(timestamp))
    return parse_payloads(log, time_type, "int", "float").select(
        *log.columns,
        measured_at.alias("measured_at"),
        F.col("station_id").cast("bigint"),
        "temperature",
    )


def decode_valid_messages(log: DataFrame) -> DataFrame:
    """Decode messages, keep those with a station, time and finite temperature, and add ``month``."""
    return filter_valid_readings(decode(log))


def payload_bytes() -> Column:
    """Return the payload size in bytes, or 0 if the payload is null."""
    return F.coalesce(F.octet_length("payload"), F.lit(0)).cast("bigint")


def validate_messages(log: DataFrame, clock_times_only: bool = False) -> DataFrame:
    """Decode messages and add a rejection ``reason``. Only invalid messages keep their payload."""
    no_station, no_time, no_temperature = (
        F.col(name).isNull() for name in MEASUREMENT_COLUMNS
    )
    reason = (
        F.when(payload_bytes() == 0, "empty")
        .when(no_time & no_station & no_temperature, "unreadable")
        .when(no_time, "no_time")
        .when(no_station, "no_station")
        .when(no_temperature, "no_temperature")
        .when(~is_finite(F.col("temperature")), "not_finite")
    )
    return (
        decode(log, clock_times_only)
        .withColumn("reason", reason)
        .withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload")))
    )


def rejected(validated: DataFrame) -> DataFrame:
    """Return the messages to quarantine, with their log position, raw payload and reason."""
    columns = ["partition_id", "msg_offset", "appended_at", "payload", "reason"]
    return validated.filter(F.col("reason").isNotNull()).select(columns)


def profile_payload_fields(log: DataFrame) -> DataFrame:
    """Return the message count and first and last seen times per top-level field and JSON type."""
    expected_types = F.create_map(*map(F.lit, chain(*EXPECTED_FIELDS.items())))
    return (
        with_parsed_json(log, decode_utf8(F.col("payload")))
        .select("appended_at", F.explode(json_object_as_map()).alias("field", "value"))
        .withColumn("shape", pushdown_barrier(F.schema_of_variant("value")))
        .groupBy("field", json_type(F.col("shape")).alias("json_type"))
        .agg(
            F.count("*").alias("messages"),
            F.min("appended_at").alias("first_seen"),
            F.max("appended_at").alias("last_seen"),
        )
        .withColumn(
            "expected",
            F.try_element_at(expected_types, "field").eqNullSafe(F.col("json_type")),
        )
    )
