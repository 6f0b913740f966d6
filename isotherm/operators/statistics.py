"""Exact temperature statistics (mean, range, median and mode) at several grains."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.numbers import is_finite
from isotherm.functions.times import day_of, month_label, month_of, year_month_columns
from isotherm.operators.histogram import (
    FULL_DISTRIBUTION,
    build_histogram,
    find_hot_groups,
    compute_mode_by,
    summarize,
)
from isotherm.operators.ordered import UNBOUNDED_FRAME, MergeableAggregate, with_totals
from isotherm.operators.readings import filter_valid_readings
from isotherm.schemas import STATION_MONTH_KEY, STATISTIC_COLUMNS
from isotherm.workspace import materialize

MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)


def with_month_labels(df: DataFrame, with_year: bool = True) -> DataFrame:
    """Replace ``month`` with ``year`` (optional) and ``year_month``, preserving column order."""
    month_index = df.columns.index("month")
    label_cols = year_month_columns() if with_year else [month_label()]
    return df.select(
        *df.columns[:month_index], *label_cols, *df.columns[month_index + 1 :]
    )


def build_monthly_histogram(readings: DataFrame) -> DataFrame:
    """Count valid readings per station, ``month`` and temperature."""
    return build_histogram(filter_valid_readings(readings), STATION_MONTH_KEY)


def summarize_months(histogram: DataFrame) -> DataFrame:
    """Compute summary statistics per station-month from a histogram and add month labels."""
    return with_month_labels(summarize(histogram, STATION_MONTH_KEY))


def compute_monthly_statistics(readings: DataFrame) -> DataFrame:
    """Compute summary statistics of valid readings per station and calendar month."""
    return summarize_months(materialize(build_monthly_histogram(readings)))


def build_unfiltered_histogram(df: DataFrame) -> DataFrame:
    """Build a monthly histogram of all rows, including undecodable messages as null keys.

    Non-finite temperatures are treated as null, and null can be a month's mode.
    """
    temperature = F.col("temperature")
    keyed_df = df.select(
        "station_id",
        month_of(F.col("measured_at")).alias("month"),
        F.when(is_finite(temperature), temperature).alias("temperature"),
    )
    return build_histogram(keyed_df, STATION_MONTH_KEY)


def summarize_unfiltered(histogram: DataFrame) -> DataFrame:
    """Compute summary statistics. Groups with a null key are not real series and get no mode."""
    has_key = F.col("station_id").isNotNull() & F.col("year_month").isNotNull()
    mode = F.when(has_key, F.col("mode_temperature"))
    return (
        summarize_months(histogram)
        .withColumn("mode_temperature", mode)
        .drop("readings")
    )


def compute_monthly_modes(df: DataFrame) -> DataFrame:
    """Compute each station-month's mode and how dominant it is, including null and NaN values."""
    keyed_df = df.withColumn("month", month_of(F.col("measured_at")))
    modes = compute_mode_by(keyed_df, STATION_MONTH_KEY, "temperature")
    return with_month_labels(modes).withColumnsRenamed(
        {"mode": "mode_temperature", "rows": "readings"}
    )


def compute_daily_statistics(readings: DataFrame) -> DataFrame:
    """Compute summary statistics per station-day, plus min and max and when each first occurred."""
    keys = ["station_id", "day"]
    histogram = (
        filter_valid_readings(readings)
        .withColumn("day", day_of(F.col("measured_at")))
        .groupBy(*keys, "temperature")
        .agg(F.count("*").alias("readings"), F.min("measured_at").alias("first_at"))
    )
    return summarize(
        histogram,
        keys,
        F.min("temperature").alias("min_temperature"),
        F.min_by("first_at", "temperature").alias("min_at"),
        F.max("temperature").alias("max_temperature"),
        F.max_by("first_at", "temperature").alias("max_at"),
    )


def compute_rollup_statistics(readings: DataFrame) -> DataFrame:
    """Compute summary statistics per station-year, station, month, year and overall.

    A single scan builds histograms for all five grouping sets, so no level is averaged from
    another, and the grand total group has only one row per distinct temperature.
    """
    keys = ["station_id", "year", "month"]
    levels = [["station_id", "year"], ["station_id"], ["month"], ["year"], []]
    histograms = (
        filter_valid_readings(readings)
        .select("station_id", F.year("month").alias("year"), "month", "temperature")
        .groupingSets(
            [[*level, "temperature"] for level in levels], *keys, "temperature"
        )
        .agg(F.count("*").alias("readings"))
    )
    by_station, by_year, by_month = (F.col(key).isNotNull() for key in keys)
    level = (
        F.when(by_station & by_year, "station_year")
        .when(by_station, "station")
        .when(by_month, "network_month")
        .when(by_year, "network_year")
        .otherwise("network")
    )
    period = F.when(by_year, F.format_string("%04d", "year")).otherwise(month_label())
    return summarize(materialize(histograms), keys).select(
        level.alias("level"),
        "station_id",
        period.alias("period"),
        "readings",
        *STATISTIC_COLUMNS,
    )


def compute_monthly_box_plots(
    readings: DataFrame, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute the min, max, quartiles and outlier count per station-month."""
    histogram = materialize(build_monthly_histogram(readings))
    chunks = find_hot_groups(histogram, STATION_MONTH_KEY).chunks("temperature")
    quartiles = {
        f"q{n}": MergeableAggregate(
            F.min, FULL_DISTRIBUTION.from_share(Fraction(n, 4)), UNBOUNDED_FRAME
        )
        for n in (1, 3)
    }
    value, q1, q3 = (F.col(name).cast("double") for name in ("temperature", "q1", "q3"))
    margin = iqr_multiplier * (q3 - q1)
    outlier_count = F.when(
        (value < q1 - margin) | (value > q3 + margin), F.col("readings")
    ).otherwise(0)
    box_plots = (
        histogram.transform(
            with_totals,
            STATION_MONTH_KEY,
            ["temperature"],
            chunks,
            FULL_DISTRIBUTION.ranks(),
        )
        .transform(with_totals, STATION_MONTH_KEY, ["temperature"], chunks, quartiles)
        .groupBy(*STATION_MONTH_KEY)
        .agg(
            FULL_DISTRIBUTION.size().alias("readings"),
            F.min("temperature").alias("lowest"),
            F.min("q1").alias("q1"),
            FULL_DISTRIBUTION.median().alias("median"),
            F.min("q3").alias("q3"),
            F.max("temperature").alias("highest"),
            F.sum(outlier_count).alias("outliers"),
        )
    )
    return with_month_labels(box_plots, with_year=False)


def compute_monthly_averages(readings: DataFrame) -> DataFrame:
    """Compute the ``average_temperature`` of valid readings per station and ``month``."""
    average = F.avg("temperature").alias("average_temperature")
    return filter_valid_readings(readings).groupBy(*STATION_MONTH_KEY).agg(average)


def pivot_monthly_means(readings: DataFrame) -> DataFrame:
    """Pivot monthly means to one row per station-year, with an annual mean for complete years."""
    average = F.col("average_temperature")

    def mean_for_month(month: int) -> Column:
        return F.max(F.when(F.month("month") == month, average))

    return (
        compute_monthly_averages(readings)
        .groupBy("station_id", F.year("month").alias("year"))
        .agg(
            *(
                mean_for_month(month).alias(f"t_{name}")
                for month, name in enumerate(MONTH_NAMES, 1)
            ),
            F.when(F.count("*") == len(MONTH_NAMES), F.avg(average)).alias("annual"),
        )
    )
