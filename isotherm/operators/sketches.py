"""Bounded-memory approximations using Spark's mergeable sketches, and deterministic sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions.numbers import normalize_negative_zero
from isotherm.functions.times import month_label
from isotherm.operators.readings import STATION_TIME_KEY, filter_valid_readings
from isotherm.operators.statistics import with_month_labels
from isotherm.schemas import STATION_MONTH_KEY

DEFAULT_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def approximate_monthly_medians(
    readings: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate each station-month's median, with a rank error of at most n / ``accuracy``."""
    medians = (
        filter_valid_readings(readings)
        .groupBy(*STATION_MONTH_KEY)
        .agg(
            F.count("*").alias("readings"),
            F.percentile_approx(
                normalize_negative_zero(F.col("temperature")), 0.5, accuracy
            ).alias("median_temperature"),
        )
    )
    return with_month_labels(medians, with_year=False)


def build_monthly_quantile_sketches(readings: DataFrame, k: int = 1024) -> DataFrame:
    """Build one KLL sketch per ``month`` across all stations (about 12 KB, 0.3% rank error)."""
    sketch = F.kll_sketch_agg_float(
        normalize_negative_zero(F.col("temperature")), k
    ).alias("sketch")
    return (
        filter_valid_readings(readings)
        .groupBy("month")
        .agg(F.count("*").alias("readings"), sketch)
    )


def estimate_yearly_quantiles(
    sketches: DataFrame, percentiles: Sequence[int] = DEFAULT_PERCENTILES
) -> DataFrame:
    """Estimate yearly percentiles by merging the monthly sketches."""
    probabilities = F.lit([percentile / 100 for percentile in percentiles])
    quantiles = F.kll_sketch_get_quantile_float(F.col("sketch"), probabilities)
    return (
        sketches.groupBy(F.year("month").alias("year"))
        .agg(
            F.sum("readings").alias("readings"),
            F.kll_merge_agg_float("sketch").alias("sketch"),
        )
        .select(
            "year", "readings", F.posexplode(quantiles).alias("index", "temperature")
        )
        .withColumn("percent", F.lit(list(percentiles))[F.col("index")])
        .select("year", "percent", "readings", "temperature")
    )


def estimate_distinct_counts(messages: DataFrame, precision: int = 16) -> DataFrame:
    """Estimate distinct stations and measurements per year and overall, with about 0.4% error.

    The "all" row is the union of the yearly HyperLogLog sketches, so messages are decoded once.
    """
    count_exprs = {
        "stations": F.col("station_id"),
        "measurements": F.xxhash64(*STATION_TIME_KEY),
    }
    yearly_sketches = messages.groupBy(F.year("month").alias("year")).agg(
        F.count("*").alias("messages"),
        *(
            F.hll_sketch_agg(expr, precision).alias(name)
            for name, expr in count_exprs.items()
        ),
    )
    period = F.when(F.col("year").isNull(), "all").otherwise(
        F.format_string("%04d", "year")
    )
    return (
        yearly_sketches.rollup("year")
        .agg(
            F.sum("messages").alias("messages"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in count_exprs
            ),
        )
        .select(period.alias("period"), "messages", *count_exprs)
    )


def approximate_station_modes(
    readings: DataFrame, max_items_tracked: int = 3000
) -> DataFrame:
    """Approximate each station's most frequent temperature using a frequent-items sketch.

    With the default sketch size, the count error is below n / 1000. If no value's frequency exceeds
    the error bound, the sketch returns no items. Any of the station's values is then an equally
    good estimate, so the maximum is used.
    """
    top_items = F.call_function(
        "approx_top_k", F.col("temperature"), F.lit(1), F.lit(max_items_tracked)
    )
    return (
        filter_valid_readings(readings)
        .withColumn("temperature", normalize_negative_zero(F.col("temperature")))
        .groupBy("station_id")
        .agg(
            F.count("*").alias("readings"),
            F.coalesce(F.get(top_items, 0)["item"], F.max("temperature")).alias(
                "mode_temperature"
            ),
            F.coalesce(F.get(top_items, 0)["count"], F.lit(1)).alias("estimated_count"),
        )
    )


def sample_months(
    readings: DataFrame, sample_size: int = 10, seed: int = 0
) -> DataFrame:
    """Sample each station-month uniformly and add each row's sampling ``weight``.

    The readings with the smallest hashed IDs are selected, so the result is independent of row
    order and each task shuffles at most ``sample_size`` readings per station-month.
    """
    valid_df = filter_valid_readings(readings)
    month_window = Window.partitionBy(*STATION_MONTH_KEY)
    sampling_window = month_window.orderBy(
        F.xxhash64(F.lit(seed), "reading_id"), "reading_id"
    )
    weight = F.col("count") / F.least(F.col("count"), F.lit(sample_size))
    return (
        valid_df.withColumn("ticket", F.row_number().over(sampling_window))
        .filter(F.col("ticket") <= sample_size)
        .join(valid_df.groupBy(*STATION_MONTH_KEY).count(), list(STATION_MONTH_KEY))
        .select(
            "station_id",
            month_label(),
            F.row_number().over(month_window.orderBy("reading_id")).alias("draw"),
            "reading_id",
            "measured_at",
            "temperature",
            weight.alias("weight"),
        )
    )
