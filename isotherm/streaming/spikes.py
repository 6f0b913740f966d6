"""Streaming temperature spike alerts, which later messages may confirm, update or retract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm import schemas
from isotherm.functions.times import day_of
from isotherm.operators.messages import decode
from isotherm.operators.ordered import KeyedSeries
from isotherm.operators.quality import is_spike
from isotherm.operators.readings import STATION_TIME_KEY, filter_plausible_readings
from isotherm.operators.skew import join_facts
from isotherm.sources.history import HistoryTable
from isotherm.sources.parts import COMPACTION_THRESHOLD, UpsertTable
from isotherm.streaming.service import Service, batch_label
from isotherm.workspace import interim_tables

_STATION_DAY_KEYS = ["station_id", "day"]
_SENT_MEASUREMENTS_SCHEMA = (
    f"{schemas.MEASUREMENTS_SCHEMA}, month date, day date, first_sent timestamp_ntz, "
    "last_sent struct<appended_at: timestamp_ntz, partition_id: bigint, msg_offset: bigint>"
)
_ALERTS_SCHEMA = (
    f"{schemas.MEASUREMENTS_SCHEMA}, previous_temperature float, next_temperature float, "
    "known_at timestamp_ntz"
)


class SpikeAlerts(Service):
    """Maintain an alert for each measurement that differs from both neighbours by over ten degrees.

    The most recently sent message is used for each station and timestamp. Neighbours must be within
    one day, so a batch can only affect alerts from the day before to the day after each of its
    measurements. Those alerts are recomputed, and only the changes are written.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._sent = HistoryTable(spark, f"{location}/sent", _SENT_MEASUREMENTS_SCHEMA)
        self._alerts = UpsertTable(
            spark, f"{location}/alerts", _ALERTS_SCHEMA, STATION_TIME_KEY
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_plausible_readings(decode(stream)).select(
            *schemas.MEASUREMENT_COLUMNS,
            "month",
            day_of(F.col("measured_at")).alias("day"),
            F.col("appended_at").alias("first_sent"),
            F.struct("appended_at", "partition_id", "msg_offset").alias("last_sent"),
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self._alerts.has_update(batch_id):
            return
        if len(self._sent.live_parts()) >= COMPACTION_THRESHOLD:
            self._sent.rewrite(_merge_repeats(self._sent.read()))
        label = batch_label(batch_id)
        self._sent.append(_merge_repeats(batch), label)
        years = {
            year + offset
            for year in self._sent.years_of(label)
            for offset in (-1, 0, 1)
        }
        with interim_tables(self.spark) as write_temp_table:
            appended_df = self._sent.read([self._sent.find_part(label)])
            days_df = write_temp_table(appended_df.select(_STATION_DAY_KEYS).distinct())
            affected_days_df = write_temp_table(_expand_days(days_df, 1))

            def filter_to_affected_days(alerts_df: DataFrame) -> DataFrame:
                keyed_df = alerts_df.withColumn("day", day_of(F.col("measured_at")))
                return join_facts(
                    keyed_df,
                    affected_days_df,
                    _STATION_DAY_KEYS,
                    "left_semi",
                    stored=True,
                ).drop("day")

            history_df = write_temp_table(
                _merge_repeats(self._sent.matching(_expand_days(days_df, 2), years))
            )
            detected_df = write_temp_table(
                filter_to_affected_days(_detect_spikes(history_df))
            )
            existing_df = filter_to_affected_days(self.result())
            retracted_df = existing_df.join(
                detected_df, list(STATION_TIME_KEY), "left_anti"
            )
            self._alerts.upsert(
                detected_df.subtract(existing_df), batch_id, remove=retracted_df
            )

    def result(self) -> DataFrame:
        """Return the active alerts. ``known_at`` is when all three measurements had been sent."""
        return self._alerts.read()


def _merge_repeats(measurements_df: DataFrame) -> DataFrame:
    return measurements_df.groupBy(*schemas.MEASUREMENT_COLUMNS, "month", "day").agg(
        F.min("first_sent").alias("first_sent"), F.max("last_sent").alias("last_sent")
    )


def _expand_days(days_df: DataFrame, radius_days: int) -> DataFrame:
    exploded_df = days_df.select(
        "*",
        F.explode(F.sequence(F.lit(-radius_days), F.lit(radius_days))).alias("step"),
    )
    return exploded_df.select(
        "station_id", F.date_add("day", "step").alias("day")
    ).distinct()


def _detect_spikes(measurements_df: DataFrame) -> DataFrame:
    known_at = F.greatest("previous_first_sent", "first_sent", "next_first_sent").alias(
        "known_at"
    )
    return (
        KeyedSeries(measurements_df, ["station_id"], "measured_at", newest="last_sent")
        .with_neighbours("temperature", "first_sent")
        .filter(is_spike())
        .select(
            *schemas.MEASUREMENT_COLUMNS,
            "previous_temperature",
            "next_temperature",
            known_at,
        )
    )
