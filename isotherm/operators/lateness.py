"""Measure the effect of late-arriving data and incremental delivery on monthly results."""

from collections.abc import Sequence
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.times import (
    interval,
    micros_between,
    month_of,
    time_bucket_start,
)
from isotherm.operators.histogram import (
    FULL_DISTRIBUTION,
    MEDIAN_QUANTILE,
    Distribution,
    build_histogram,
    with_ranks,
    summarize,
)
from isotherm.operators.ordered import MergeableAggregate, with_totals
from isotherm.operators.readings import (
    STATION_TIME_KEY,
    has_station_and_time,
    filter_valid_readings,
)
from isotherm.operators.skew import HotKeys
from isotherm.operators.statistics import with_month_labels
from isotherm.schemas import STATION_MONTH_KEY
from isotherm.workspace import materialize

# How often the processor polls for new messages.
POLL_INTERVAL = timedelta(seconds=10)

# Default grace periods to compare, from zero to 90 days.
GRACE_PERIOD_HOURS = (0, 1, 6, 24, 48, 168, 720, 2160)


def poll_start() -> Column:
    """Return the start of the polling interval in which a message was appended."""
    return time_bucket_start(F.col("appended_at"), POLL_INTERVAL)


def month_close_time(grace_period: timedelta) -> Column:
    """Return the cutoff for a ``month``: the start of the next month plus the grace period."""
    return F.add_months("month", 1).cast("timestamp_ntz") + interval(grace_period)


def arrival_delays(readings: DataFrame) -> DataFrame:
    """Compute median, p99 and max delay in seconds, and the out-of-order count, per station."""
    delay = micros_between(F.col("measured_at"), F.col("arrived_at"))
    with_delay = readings.filter(has_station_and_time()).withColumn("delay", delay)
    hot_keys = HotKeys(with_delay, ["station_id"])
    return _compute_delay_quantiles(with_delay, hot_keys).join(
        _count_out_of_order(with_delay, hot_keys), "station_id"
    )


def compute_late_revisions(readings: DataFrame) -> DataFrame:
    """Compare on-time and final statistics for months with readings arriving after month end."""
    on_time = Distribution("on_time")
    is_on_time = month_of(F.col("arrived_at")) <= F.col("month")
    histogram = (
        filter_valid_readings(readings)
        .groupBy(*STATION_MONTH_KEY, "temperature")
        .agg(
            F.count("*").alias(FULL_DISTRIBUTION.count),
            F.count_if(is_on_time).alias(on_time.count),
        )
    )
    revised = (
        with_ranks(histogram, STATION_MONTH_KEY, on_time, FULL_DISTRIBUTION)
        .groupBy(*STATION_MONTH_KEY)
        .agg(
            on_time.size().alias("on_time_readings"),
            (FULL_DISTRIBUTION.size() - on_time.size()).alias("late_readings"),
            on_time.mean().alias("first_average"),
            on_time.median().alias("first_median"),
            on_time.mode().alias("first_mode"),
            FULL_DISTRIBUTION.mean().alias("final_average"),
            FULL_DISTRIBUTION.median().alias("final_median"),
            FULL_DISTRIBUTION.mode().alias("final_mode"),
        )
        .filter(F.col("late_readings") > 0)
    )
    return with_month_labels(revised, with_year=False)


def compute_grace_period_losses(
    readings: DataFrame, grace_hours: Sequence[int] = GRACE_PERIOD_HOURS
) -> DataFrame:
    """Count the late readings and incomplete station-months that each grace period would leave."""

    def count_late(hours: int) -> Column:
        count = F.count_if(
            F.col("arrived_at") >= month_close_time(timedelta(hours=hours))
        )
        return F.struct(F.lit(hours).alias("grace_hours"), count.alias("late"))

    return (
        filter_valid_readings(readings)
        .groupBy(*STATION_MONTH_KEY)
        .agg(
            F.count("*").alias("readings"),
            F.array(*map(count_late, grace_hours)).alias("losses"),
        )
        .select("readings", F.inline("losses"))
        .groupBy("grace_hours")
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("late").alias("late_readings"),
            F.count("*").alias("station_months"),
            F.count_if(F.col("late") > 0).alias("incomplete_months"),
        )
    )


def compute_per_poll_error(messages: DataFrame) -> DataFrame:
    """Compare exact statistics with averaged per-poll statistics for months spanning several polls.

    Values are counted per poll in one pass over the valid messages, then rolled up by month.
    """
    month_histogram_key = [*STATION_MONTH_KEY, "temperature"]
    poll_histogram = build_histogram(
        messages.withColumn("poll", poll_start()), [*STATION_MONTH_KEY, "poll"]
    )
    histograms = (
        materialize(poll_histogram)
        .groupingSets(
            [[*month_histogram_key, "poll"], month_histogram_key],
            *month_histogram_key,
            "poll",
        )
        .agg(F.sum("readings").alias("readings"))
    )
    is_poll = F.col("poll").isNotNull()
    metrics = {
        name: F.col(f"{name}_temperature") for name in ("average", "median", "mode")
    }
    comparison = (
        summarize(histograms, [*STATION_MONTH_KEY, "poll"])
        .groupBy(*STATION_MONTH_KEY)
        .agg(
            F.count("poll").alias("polls"),
            *(
                F.max(F.when(~is_poll, v)).alias(f"true_{name}")
                for name, v in metrics.items()
            ),
            *(
                F.avg(F.when(is_poll, v)).alias(f"drawn_{name}")
                for name, v in metrics.items()
            ),
        )
        .filter(F.col("polls") > 1)
    )
    return with_month_labels(comparison, with_year=False)


def _compute_delay_quantiles(readings: DataFrame, hot_keys: HotKeys) -> DataFrame:
    delays = Distribution(count="count", value="delay")
    quantiles = {
        "median_delay": MEDIAN_QUANTILE,
        "p99_delay": Fraction(99, 100),
        "max_delay": Fraction(1),
    }
    return (
        readings.groupBy("station_id", "delay")
        .count()
        .transform(
            with_totals,
            ["station_id"],
            ["delay"],
            hot_keys.chunks("delay"),
            delays.ranks(),
        )
        .groupBy("station_id")
        .agg(
            delays.size().alias("readings"),
            *((delays.quantile(q) / 1e6).alias(name) for name, q in quantiles.items()),
        )
    )


def _count_out_of_order(readings: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Count, per station, the readings that arrived after a reading with a later event time.

    Ties on arrival time are sorted by event time, so readings that arrived together are never out
    of order relative to each other.
    """
    order_cols = ["arrived_at", "measured_at"]
    event_time = F.col("measured_at")

    def merge_duplicates(df: DataFrame) -> DataFrame:
        return df.groupBy("station_id", *order_cols).agg(
            F.sum("copies").alias("copies")
        )

    arrivals = readings.select(
        *STATION_TIME_KEY, "arrived_at", F.lit(1).cast("bigint").alias("copies")
    )
    running_max = {"latest": MergeableAggregate(F.max, event_time)}
    out_of_order_count = F.when(
        event_time < F.col("latest"), F.col("copies")
    ).otherwise(0)
    return (
        hot_keys.reduced(arrivals, merge_duplicates)
        .transform(
            with_totals,
            ["station_id"],
            order_cols,
            hot_keys.chunks(*order_cols),
            running_max,
        )
        .groupBy("station_id")
        .agg(F.sum(out_of_order_count).alias("out_of_order"))
    )
