"""Exact statistics from value counts.

Medians and modes can't be merged across batches, but counts per temperature are additive.
Counting first also mitigates skew from high-volume stations. Counts are combined map-side before
any shuffle, and a sensor reports only a few hundred distinct values regardless of its sampling
rate, so groups are small by the time they are sorted. A group that still has high cardinality is
split into value ranges.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.numbers import is_in_tenths
from isotherm.operators.ordered import UNBOUNDED_FRAME, MergeableAggregate, with_totals
from isotherm.operators.skew import HotKeys

MEDIAN_QUANTILE = Fraction(1, 2)


@dataclass(frozen=True)
class Distribution:
    """Aggregate expressions over a histogram with the :meth:`ranks` columns, ordered by value.

    Null is a candidate for the mode, where it sorts lowest, and is excluded from the mean and
    quantiles.
    """

    count: str = "readings"
    value: str = "temperature"

    def ranks(self) -> dict[str, MergeableAggregate]:
        """Return the cumulative, total and maximum counts required for quantiles and the mode."""
        return {
            f"{self.count}_up_to": MergeableAggregate(F.sum, self._measured()),
            f"{self.count}_total": MergeableAggregate(
                F.sum, self._measured(), UNBOUNDED_FRAME
            ),
            f"{self.count}_top": MergeableAggregate(
                F.max, F.col(self.count), UNBOUNDED_FRAME
            ),
        }

    def size(self) -> Column:
        """Return the number of values."""
        return F.sum(self.count)

    def mean(self) -> Column:
        """Return the mean in double precision."""
        weighted = F.col(self.value).cast("double") * self._measured()
        return F.sum(weighted) / F.sum(self._measured())

    def from_share(self, q: Fraction) -> Column:
        """Return the row's value if its cumulative fraction is at least ``q``, otherwise null."""
        cumulative = F.col(f"{self.count}_up_to")
        total = F.col(f"{self.count}_total")
        return F.when(
            cumulative * q.denominator >= total * q.numerator, F.col(self.value)
        )

    def quantile(self, q: Fraction) -> Column:
        """Return the value at sorted position ceil(q * n), without interpolation."""
        return F.min(self.from_share(q))

    def median(self) -> Column:
        """Return the lower median."""
        return self.quantile(MEDIAN_QUANTILE)

    def mode(self) -> Column:
        """Return the most frequent value, breaking ties by the highest value."""
        count = F.col(self.count)
        is_most_frequent = (count > 0) & (count == F.col(f"{self.count}_top"))
        return F.max(F.when(is_most_frequent, F.col(self.value)))

    def _measured(self) -> Column:
        count = F.col(self.count)
        return F.when(F.col(self.value).isNotNull() & (count > 0), count)


FULL_DISTRIBUTION = Distribution()


def build_histogram(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``readings`` per key and ``temperature``. Grouping normalizes -0.0 to 0.0."""
    return df.groupBy(*keys, "temperature").agg(F.count("*").alias("readings"))


def merge_histograms(histograms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the counts of histogram rows with the same keys and temperature."""
    return histograms.groupBy(*keys, "temperature").agg(
        F.sum("readings").alias("readings")
    )


def find_hot_groups(histogram: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find groups with too many distinct temperatures for a single task.

    Ordinary values, in tenths of a degree, have too low a cardinality to cause skew, so only the
    others are counted.
    """
    return HotKeys(histogram.filter(~is_in_tenths(F.col("temperature"))), keys)


def with_ranks(
    histogram: DataFrame, keys: Sequence[str], *distributions: Distribution
) -> DataFrame:
    """Add the rank columns needed to aggregate ``distributions`` over the same keys."""
    ranks = {
        name: rank for dist in distributions for name, rank in dist.ranks().items()
    }
    chunks = find_hot_groups(histogram, keys).chunks("temperature")
    return with_totals(histogram, keys, ["temperature"], chunks, ranks)


def summarize(
    histogram: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``readings``, mean, range, median, mode and any extra aggregates per key.

    The histogram's source is first scanned for hot keys, so cache it if it is expensive to compute.
    """
    return (
        with_ranks(histogram, keys, FULL_DISTRIBUTION)
        .groupBy(*keys)
        .agg(
            FULL_DISTRIBUTION.size().alias("readings"),
            FULL_DISTRIBUTION.mean().alias("average_temperature"),
            (F.max("temperature") - F.min("temperature")).alias("temperature_range"),
            FULL_DISTRIBUTION.median().alias("median_temperature"),
            FULL_DISTRIBUTION.mode().alias("mode_temperature"),
            *extra_aggs,
        )
    )


def compute_mode_by(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the mode of ``value_col`` per group, breaking ties by the highest value.

    Null is a candidate and sorts lowest. Returns the keys, ``mode``, its ``mode_count``, the
    number of ``tied_values`` with that count, and the group's ``rows``. Every step is a plain
    aggregation, so a group may have any number of distinct values.
    """
    value_counts = df.groupBy(*keys, F.col(value_col).alias("mode")).agg(
        F.count("*").alias("mode_count")
    )
    by_frequency = value_counts.groupBy(*keys, "mode_count").agg(
        F.max("mode").alias("mode"), F.count("*").alias("tied_values")
    )
    return by_frequency.groupBy(*keys).agg(
        F.max_by("mode", "mode_count").alias("mode"),
        F.max("mode_count").alias("mode_count"),
        F.max_by("tied_values", "mode_count").alias("tied_values"),
        F.sum(F.col("mode_count") * F.col("tied_values")).alias("rows"),
    )
