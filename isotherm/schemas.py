"""Column names and table schemas shared across the library. All timestamps are UTC."""

TOPIC_NAME = "temperature"

STATION_MONTH_KEY = ("station_id", "month")
MEASUREMENT_COLUMNS = ("station_id", "measured_at", "temperature")
STATISTIC_COLUMNS = (
    "average_temperature",
    "temperature_range",
    "median_temperature",
    "mode_temperature",
)
STORE_KEY = ("station_id", "year", "year_month")
STORE_COLUMNS = (*STORE_KEY, *STATISTIC_COLUMNS)

READINGS_SCHEMA = (
    "reading_id bigint, station_id bigint, measured_at timestamp_ntz, temperature float, "
    "arrived_at timestamp_ntz"
)
MEASUREMENTS_SCHEMA = "station_id bigint, measured_at timestamp_ntz, temperature float"
HISTOGRAM_SCHEMA = "station_id bigint, month date, temperature float, readings bigint"
MESSAGE_LOG_SCHEMA = (
    "partition_id bigint, msg_offset bigint, appended_at timestamp_ntz, payload binary"
)
REJECTED_MESSAGES_SCHEMA = f"{MESSAGE_LOG_SCHEMA}, reason string"

KEY_FIELDS = "station_id bigint, year int, year_month string"
STATISTIC_FIELDS = (
    "average_temperature double, temperature_range float, median_temperature float, "
    "mode_temperature float"
)
MONTHLY_RESULT_SCHEMA = f"{KEY_FIELDS}, {STATISTIC_FIELDS}"
COUNTED_MONTHLY_RESULT_SCHEMA = f"{KEY_FIELDS}, readings bigint, {STATISTIC_FIELDS}"

STORE_STRING_FIELDS = ", ".join(f"{name} string" for name in STORE_COLUMNS)
STORED_ROWS_SCHEMA = (
    f"file_name string, {STORE_STRING_FIELDS}, written_at timestamp_ntz"
)

# Data directory table schemas. ``wide_readings`` is omitted because it has one column per station.
TABLE_SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "topic_messages": MESSAGE_LOG_SCHEMA,
    "live_messages": MESSAGE_LOG_SCHEMA,
    "saved_offsets": "partition_id bigint, next_offset bigint, saved_at timestamp_ntz",
    "offset_files": "save_id bigint, consumer_id bigint, saved_at timestamp_ntz, body string",
    "csv_lines": "file_id bigint, line_no bigint, line_text string",
    "stored_months": STORED_ROWS_SCHEMA,
    "backup_months": STORED_ROWS_SCHEMA,
}
