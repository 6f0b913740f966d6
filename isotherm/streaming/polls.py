"""Streaming processor that computes monthly statistics per poll interval."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm import schemas
from isotherm.functions.times import interval, time_literal
from isotherm.operators.histogram import build_histogram, merge_histograms, summarize
from isotherm.operators.lateness import POLL_INTERVAL, poll_start
from isotherm.operators.messages import decode_valid_messages
from isotherm.operators.skew import semi_join_with_pushdown
from isotherm.operators.statistics import with_month_labels
from isotherm.sources.result_store import ResultStore
from isotherm.streaming.holding import BufferingService, Release
from isotherm.workspace import materialize

_POLL_GROUP_KEYS = ("poll_start", *schemas.STATION_MONTH_KEY)
_POLL_STORE_KEY = ("poll_start", *schemas.STORE_KEY)


class PollProcessor(BufferingService):
    """Append monthly statistics for each ten-second poll interval to a CSV store.

    Messages are assigned to intervals by append time rather than processing time, so the output is
    the same whether the service kept up or processed a backlog. A message that arrives after its
    interval was published still counts towards that interval, and the affected row is replaced.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(
            spark, location, f"poll_start timestamp_ntz, {schemas.HISTOGRAM_SCHEMA}"
        )
        self.store = ResultStore(spark, f"{location}/store")

    def transform(self, stream: DataFrame) -> DataFrame:
        readings_df = decode_valid_messages(stream).withColumn(
            "poll_start", poll_start()
        )
        return readings_df.select(*_POLL_GROUP_KEYS, "temperature")

    def summarize(self, batch: DataFrame) -> DataFrame:
        return build_histogram(batch, _POLL_GROUP_KEYS)

    def with_due_time(self, summaries_df: DataFrame) -> DataFrame:
        return summaries_df.withColumn(
            "due_at", F.col("poll_start") + interval(POLL_INTERVAL)
        )

    def publish(self, due_df: DataFrame, release: Release) -> None:
        late_df = due_df.filter(
            F.col("due_at") <= time_literal(release.previous_horizon)
        )
        if release.number > 1 and not late_df.isEmpty():
            revised_df = materialize(self._revised_rows(late_df))
            if not revised_df.isEmpty():
                self.store.replace(
                    with_month_labels(revised_df),
                    _POLL_STORE_KEY,
                    F.lit(f"{release.label}.csv"),
                )
                due_df = due_df.join(revised_df, list(_POLL_GROUP_KEYS), "left_anti")
        self.store.append(
            with_month_labels(
                summarize(merge_histograms(due_df, _POLL_GROUP_KEYS), _POLL_GROUP_KEYS)
            ),
            release.label,
        )

    def result(self) -> DataFrame:
        """Return all statistics published so far."""
        schema = f"{schemas.MONTHLY_RESULT_SCHEMA}, poll_start timestamp_ntz, readings bigint"
        columns = [*_POLL_STORE_KEY, "readings", *schemas.STATISTIC_COLUMNS]
        return self.store.results(schema).select(columns)

    def _revised_rows(self, late_df: DataFrame) -> DataFrame:
        """Recompute the published rows affected by late data from their full histograms."""
        late_counts_df = late_df.groupBy(*_POLL_GROUP_KEYS).agg(
            F.sum("readings").alias("late_readings")
        )
        histogram_df = merge_histograms(
            semi_join_with_pushdown(
                self._inbox.read(), late_df.select(*_POLL_GROUP_KEYS)
            ),
            _POLL_GROUP_KEYS,
        )
        stats_df = summarize(histogram_df, _POLL_GROUP_KEYS).join(
            late_counts_df, list(_POLL_GROUP_KEYS)
        )
        return stats_df.filter(F.col("readings") > F.col("late_readings")).drop(
            "late_readings"
        )
