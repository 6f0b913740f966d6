"""Final monthly results: each station-month is published once and never revised."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm import files, schemas
from isotherm.functions.times import time_literal
from isotherm.operators.histogram import build_histogram, merge_histograms
from isotherm.operators.lateness import month_close_time
from isotherm.operators.readings import filter_valid_readings
from isotherm.operators.statistics import summarize_months
from isotherm.sources.parts import PartTable
from isotherm.sources.result_store import ResultStore
from isotherm.streaming.holding import BufferingService, Release
from isotherm.streaming.service import batch_label

GRACE_PERIOD = timedelta(hours=48)


class MonthCloser(BufferingService):
    """Finalize each month after a grace period and route late readings to a separate table.

    Consumes a stream of readings and uses the maximum ``arrived_at`` seen so far as its clock.
    """

    def __init__(
        self, spark: SparkSession, location: str, grace_period: timedelta = GRACE_PERIOD
    ):
        super().__init__(spark, location, schemas.HISTOGRAM_SCHEMA)
        self.grace = grace_period
        self.store = ResultStore(spark, f"{location}/store")
        self.too_late = PartTable(
            spark, f"{location}/too_late", schemas.READINGS_SCHEMA
        )
        self._clock_file = f"{location}/clock.json"

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        late_df = filter_valid_readings(batch).filter(~self._is_in_time()).drop("month")
        self.too_late.append(late_df, batch_label(batch_id))
        super().write_batch(batch, batch_id)
        latest_arrival = batch.agg(F.max("arrived_at")).first()[0]
        if latest_arrival and latest_arrival > self._clock():
            files.write_json_atomic(
                self.spark,
                self._clock_file,
                {"latest_arrival": latest_arrival.isoformat()},
            )

    def summarize(self, batch: DataFrame) -> DataFrame:
        return build_histogram(
            filter_valid_readings(batch).filter(self._is_in_time()),
            schemas.STATION_MONTH_KEY,
        )

    def current_horizon(self, catch_up_started: datetime) -> datetime:
        return self._clock()

    def with_due_time(self, summaries_df: DataFrame) -> DataFrame:
        return summaries_df.withColumn("due_at", month_close_time(self.grace))

    def publish(self, due_df: DataFrame, release: Release) -> None:
        self.store.append(
            summarize_months(merge_histograms(due_df, schemas.STATION_MONTH_KEY)),
            release.label,
        )

    def result(self) -> DataFrame:
        """Return the statistics of all finalized months."""
        finalized_df = self.store.results(
            f"{schemas.MONTHLY_RESULT_SCHEMA}, readings bigint"
        )
        return finalized_df.select(
            *schemas.STORE_KEY, "readings", *schemas.STATISTIC_COLUMNS
        )

    def _is_in_time(self) -> Column:
        """Check that a reading arrived before its month closed and the month is still unpublished."""
        published_until = time_literal(self.last_release().horizon)
        return F.greatest("arrived_at", published_until) < month_close_time(self.grace)

    def _clock(self) -> datetime:
        iso_timestamp = files.read_json(self.spark, self._clock_file).get(
            "latest_arrival"
        )
        return datetime.fromisoformat(iso_timestamp) if iso_timestamp else datetime.min
