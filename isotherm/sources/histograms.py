"""Persisted histograms that give exact monthly statistics regardless of how data was batched."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.operators.histogram import merge_histograms
from isotherm.schemas import HISTOGRAM_SCHEMA, STATION_MONTH_KEY
from isotherm.sources.history import HistoryTable
from isotherm.sources.parts import COMPACTION_THRESHOLD
from isotherm.workspace import materialize


class HistogramTable:
    """Counts per station, month and temperature, updated incrementally by each poll.

    Counts can be queried by ``station_id`` and either ``month`` or ``year``.
    """

    def __init__(
        self, spark: SparkSession, location: str, fold_after: int = COMPACTION_THRESHOLD
    ):
        self.parts = HistoryTable(spark, location, f"{HISTOGRAM_SCHEMA}, year int")
        self.fold_after = fold_after

    def add(self, histogram: DataFrame, label: str) -> None:
        """Append a histogram, skipping the append if the label already exists."""
        if len(self.parts.live_parts()) >= self.fold_after:
            self.parts.rewrite(
                with_year(merge_histograms(self.parts.read(), STATION_MONTH_KEY))
            )
        self.parts.append(with_year(histogram), label)

    def added(self, label: str) -> DataFrame:
        """Return the histogram appended under ``label``, including its ``year`` column."""
        return self.parts.read([self.parts.find_part(label)])

    def changed_by(self, label: str, keys: Sequence[str]) -> DataFrame:
        """Return the cumulative histogram for the keys updated under ``label``."""
        delta_df = self.added(label)
        if self.parts.holds_only(label):
            return delta_df
        counts_df = self.parts.matching(
            delta_df.select(*keys), self.parts.years_of(label)
        )
        return materialize(merge_histograms(counts_df, STATION_MONTH_KEY))


def with_year(histogram: DataFrame) -> DataFrame:
    """Add a ``year`` column derived from ``month``."""
    return histogram.withColumn("year", F.year("month"))
