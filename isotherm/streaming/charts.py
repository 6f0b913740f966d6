"""Streaming service that refreshes charts when the topic goes idle."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm import schemas
from isotherm.functions.numbers import float_to_printed_double
from isotherm.functions.times import interval, month_of
from isotherm.jobs.charts import write_images, write_series
from isotherm.operators.charts import CHART_KEY
from isotherm.operators.histogram import merge_histograms
from isotherm.operators.messages import decode
from isotherm.operators.readings import is_valid_reading
from isotherm.operators.sessions import (
    TIMESTAMP_RESOLUTION,
    TOPIC_IDLE_TIMEOUT,
    to_spans,
    with_session,
)
from isotherm.operators.skew import join_facts
from isotherm.operators.statistics import summarize_months
from isotherm.sources.histograms import HistogramTable, with_year
from isotherm.sources.parts import PartTable
from isotherm.streaming.holding import BufferingService, Release
from isotherm.workspace import materialize

_MAX_SESSION_GAP = TOPIC_IDLE_TIMEOUT - TIMESTAMP_RESOLUTION
_SPAN_FIELDS = "slot bigint, first_at timestamp_ntz, last_at timestamp_ntz"
_SUMMARY_SCHEMA = f"{_SPAN_FIELDS}, {schemas.HISTOGRAM_SCHEMA}"
_TRAFFIC_SCHEMA = f"{_SPAN_FIELDS}, station_id bigint, month date, readings bigint"


class ChartRefresher(BufferingService):
    """Rewrite the charts that changed once the topic has been idle for two minutes.

    Charts are computed from cumulative histograms of all messages, so they are exact. If ``draw``
    is set, each chart's image is written alongside its series.
    """

    def __init__(self, spark: SparkSession, location: str, draw: bool = False):
        super().__init__(spark, location, _SUMMARY_SCHEMA)
        self.draw = draw
        self.chart_folder = f"{location}/charts"
        self._histograms = HistogramTable(spark, f"{location}/histograms")
        self._traffic = PartTable(spark, f"{location}/traffic", _TRAFFIC_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Decode messages, keeping invalid ones as nulls because they also reset the idle timeout."""
        return decode(stream).select(
            "appended_at",
            F.when(is_valid_reading(), F.col("station_id")).alias("station_id"),
            F.when(is_valid_reading(), month_of(F.col("measured_at"))).alias("month"),
            F.when(is_valid_reading(), F.col("temperature")).alias("temperature"),
        )

    def summarize(self, batch: DataFrame) -> DataFrame:
        keys = [*schemas.STATION_MONTH_KEY, "temperature"]
        return to_spans(
            batch, keys, "appended_at", _MAX_SESSION_GAP, F.count("*").alias("readings")
        )

    def with_due_time(self, summaries_df: DataFrame) -> DataFrame:
        slots_df = summaries_df.groupBy("slot").agg(*_span_aggregates())
        session_end = F.max("last_at").over(Window.partitionBy("session"))
        due_times_df = with_session(slots_df, [], _MAX_SESSION_GAP).select(
            "slot", (session_end + interval(TOPIC_IDLE_TIMEOUT)).alias("due_at")
        )
        return join_facts(summaries_df, due_times_df, ["slot"])

    def publish(self, due_df: DataFrame, release: Release) -> None:
        label = release.label
        valid_df = due_df.filter(F.col("station_id").isNotNull())
        self._histograms.add(
            merge_histograms(valid_df, schemas.STATION_MONTH_KEY), label
        )
        stats_df = summarize_months(
            self._histograms.changed_by(label, CHART_KEY)
        ).withColumns(
            {
                name: float_to_printed_double(F.col(name))
                for name in schemas.STATISTIC_COLUMNS
            }
        )
        if self.draw:
            stats_df = materialize(stats_df)
            write_images(stats_df, self.chart_folder)
        write_series(stats_df, self.chart_folder)
        grouped = due_df.groupBy("slot", *schemas.STATION_MONTH_KEY)
        self._traffic.append(
            grouped.agg(*_span_aggregates(), F.sum("readings").alias("readings")), label
        )

    def result(self) -> DataFrame:
        """Return counts of new readings, total readings and total months per refresh and chart.

        The log is recomputed from all published traffic. Messages that arrive after their session
        was considered closed therefore extend it, or merge it with the next one, instead of
        forming a separate session.
        """
        traffic_df = self.with_due_time(self._traffic.read())
        return _build_refresh_log(
            with_year(traffic_df.filter(F.col("station_id").isNotNull()))
        )


def _span_aggregates() -> list[Column]:
    return [F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")]


def _build_refresh_log(traffic_df: DataFrame) -> DataFrame:
    """Compute running totals per chart, ordered by refresh time."""
    cumulative_window = Window.partitionBy(*CHART_KEY).orderBy("due_at")
    is_new_month = (
        F.row_number().over(Window.partitionBy(*CHART_KEY, "month").orderBy("due_at"))
        == 1
    )
    return (
        traffic_df.groupBy(*CHART_KEY, "month", "due_at")
        .agg(F.sum("readings").alias("readings"))
        .repartition(*CHART_KEY)
        .withColumn("opens_month", is_new_month)
        .groupBy(*CHART_KEY, "due_at")
        .agg(
            F.sum("readings").alias("new_readings"),
            F.count_if("opens_month").alias("new_months"),
        )
        .select(
            F.col("due_at").alias("refreshed_at"),
            *CHART_KEY,
            "new_readings",
            F.sum("new_readings").over(cumulative_window).alias("readings"),
            F.sum("new_months").over(cumulative_window).cast("int").alias("months"),
        )
    )
