"""Exact monthly statistics, updated incrementally per batch without rescanning old readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.times import month_of
from isotherm.operators.histogram import build_histogram, merge_histograms, summarize
from isotherm.operators.readings import filter_valid_readings
from isotherm.operators.statistics import with_month_labels
from isotherm.schemas import STATION_MONTH_KEY, STATISTIC_COLUMNS
from isotherm.sources.parts import PartTable

_SCHEMA = (
    "batch date, station_id bigint, month date, temperature float, readings bigint"
)


class BatchSummaries:
    """Per-batch histograms, where a batch is all readings that arrived in the same month.

    Each row records both a temperature's count in a station-month and the batch that contributed
    to that station-month. :meth:`fold` splits these into count rows and lineage rows, each with the
    other's columns set to null, so that counts can be summed across batches.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._table = PartTable(spark, location, _SCHEMA)

    def load(self, readings: DataFrame) -> None:
        """Append histograms for any number of complete batches, skipping those already loaded."""
        batched_df = filter_valid_readings(readings).withColumn(
            "batch", month_of(F.col("arrived_at"))
        )
        # One row per calendar month at most, so this is small enough to broadcast.
        loaded_batches = F.broadcast(self._contributions().select("batch").distinct())
        new_readings = batched_df.join(loaded_batches, "batch", "left_anti")
        self._table.append(build_histogram(new_readings, ["batch", *STATION_MONTH_KEY]))

    def fold(self) -> None:
        """Compact all stored summaries into one without changing the resulting statistics."""
        contributions = self._contributions().distinct()
        self._table.rewrite(
            self._counts().unionByName(contributions, allowMissingColumns=True)
        )

    def statistics(self) -> DataFrame:
        """Return the four statistics and the number of contributing batches per station-month."""
        batch_count = F.count_distinct("batch").alias("batches")
        batch_counts_df = (
            self._contributions().groupBy(*STATION_MONTH_KEY).agg(batch_count)
        )
        stats_df = summarize(self._counts(), STATION_MONTH_KEY).join(
            batch_counts_df, list(STATION_MONTH_KEY)
        )
        return with_month_labels(
            stats_df.select(
                *STATION_MONTH_KEY, "batches", "readings", *STATISTIC_COLUMNS
            )
        )

    def _counts(self) -> DataFrame:
        counts = self._table.read().filter(F.col("readings").isNotNull()).drop("batch")
        return (
            counts
            if self._table.holds_only()
            else merge_histograms(counts, STATION_MONTH_KEY)
        )

    def _contributions(self) -> DataFrame:
        return (
            self._table.read()
            .filter(F.col("batch").isNotNull())
            .select("batch", *STATION_MONTH_KEY)
        )
