"""Filter, deduplicate, summarize and upsert readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions.numbers import is_finite, is_plausible
from isotherm.functions.times import day_of, month_of, year_month_columns
from isotherm.operators.ordered import UNBOUNDED_FRAME, KeyedSeries
from isotherm.schemas import MEASUREMENT_COLUMNS, STATION_MONTH_KEY

STATION_TIME_KEY = ("station_id", "measured_at")


def has_station_and_time() -> Column:
    """Return whether ``station_id`` and ``measured_at`` are both non-null."""
    return F.col("station_id").isNotNull() & F.col("measured_at").isNotNull()


def is_valid_reading() -> Column:
    """Return whether a row has a station, a time and a finite temperature; never null."""
    temperature = F.col("temperature")
    return has_station_and_time() & temperature.isNotNull() & is_finite(temperature)


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep readings valid for statistics and add ``month``. Sentinel values like -999 are kept."""
    return readings.filter(is_valid_reading()).withColumn(
        "month", month_of(F.col("measured_at"))
    )


def filter_plausible_readings(readings: DataFrame) -> DataFrame:
    """Keep valid readings for weather analysis, excluding sentinel and impossible values."""
    return filter_valid_readings(readings).filter(is_plausible(F.col("temperature")))


def with_calendar_keys(readings: DataFrame) -> DataFrame:
    """Add the ``year`` and ``year_month`` of ``measured_at``."""
    return readings.select("*", *year_month_columns(month_of(F.col("measured_at"))))


def latest_deliveries(readings: DataFrame, order: Sequence[str] = ()) -> DataFrame:
    """Deduplicate by station and time, keeping the row with the highest ``reading_id``.

    Adds the number of ``deliveries`` and whether their temperatures are ``conflicting``. If a later
    window needs the readings in some ``order``, pass it to deduplicate in that same sort; no
    shuffle is needed if they are already partitioned by its first column. The ``order`` columns
    must be determined by station and time, and are kept in the output.
    """
    keys = list(dict.fromkeys([*order, *STATION_TIME_KEY]))
    aggregates = {
        "reading_id": F.max("reading_id"),
        "temperature": F.max_by("temperature", "reading_id"),
        "deliveries": F.count("*"),
        "lowest": F.min("temperature"),
        "highest": F.max("temperature"),
    }
    if order:
        window = Window.partitionBy(*keys).orderBy("reading_id")
        columns = {
            name: agg.over(window.rowsBetween(*UNBOUNDED_FRAME))
            for name, agg in aggregates.items()
        }
        columns["is_first"] = F.row_number().over(window) == 1
        latest = readings.withColumns(columns).filter("is_first")
    else:
        latest = readings.groupBy(*keys).agg(
            *(agg.alias(name) for name, agg in aggregates.items())
        )
    is_conflicting = (F.col("lowest") != F.col("highest")).alias("conflicting")
    return latest.select(
        *keys, "reading_id", "temperature", "deliveries", is_conflicting
    )


def build_clean_series(readings: DataFrame) -> KeyedSeries:
    """Build each station's time series from the latest plausible reading per timestamp."""
    rows = filter_plausible_readings(readings).select(
        "reading_id", *MEASUREMENT_COLUMNS
    )
    return KeyedSeries(rows, ["station_id"], "measured_at", newest="reading_id")


def compute_daily_summary(readings: DataFrame) -> DataFrame:
    """Compute ``mean``, ``low`` and ``high`` of plausible readings per station and ``day``."""
    day = day_of(F.col("measured_at")).alias("day")
    return (
        filter_plausible_readings(readings)
        .groupBy("station_id", day)
        .agg(*_summary_aggregates())
    )


def compute_monthly_summary(readings: DataFrame) -> DataFrame:
    """Compute ``mean``, ``low`` and ``high`` of plausible readings per station and ``month``."""
    return (
        filter_plausible_readings(readings)
        .groupBy(*STATION_MONTH_KEY)
        .agg(*_summary_aggregates())
    )


def upsert_messages(archive: DataFrame, messages: DataFrame) -> DataFrame:
    """Upsert decoded messages into an archive that has one row per station and time.

    The latest message for each key takes precedence. ``action`` records the outcome for each row,
    and ``previous_temperature`` holds the archived value before the upsert.
    """
    append_order = F.struct("appended_at", "partition_id", "msg_offset", "temperature")
    latest_messages = messages.groupBy(*STATION_TIME_KEY).agg(
        F.max(append_order)["temperature"].alias("sent")
    )
    incoming = F.col("sent")
    previous = F.col("previous_temperature")
    action = (
        F.when(previous.isNull(), "inserted")
        .when(incoming.isNull(), "kept")
        .when(incoming == previous, "confirmed")
        .otherwise("updated")
    )
    return (
        archive.select(
            *STATION_TIME_KEY, F.col("temperature").alias("previous_temperature")
        )
        .join(latest_messages, list(STATION_TIME_KEY), "full")
        .select(
            *STATION_TIME_KEY,
            F.coalesce(incoming, previous).alias("temperature"),
            previous,
            action.alias("action"),
        )
    )


def _summary_aggregates() -> list[Column]:
    return [
        F.avg("temperature").alias("mean"),
        F.min("temperature").alias("low"),
        F.max("temperature").alias("high"),
    ]
