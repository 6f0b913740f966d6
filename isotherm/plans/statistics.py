"""Exact and approximate descriptive statistics for the archive."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.jobs import reports
from isotherm.jobs.summaries import BatchSummaries
from isotherm.operators import clipping, lateness, sketches, statistics
from isotherm.operators.messages import decode_valid_messages
from isotherm.sources.data_folder import read_messages, read_table
from isotherm.sources.tables import export_csv
from isotherm.workspace import create_scratch_dir


def monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the temperature mean, range, median and mode per station and calendar month."""
    readings_df = read_table(spark, data_dir, "readings")
    return reports.export_monthly_statistics(readings_df, create_scratch_dir(spark))


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-station-month temperature histograms, enough to derive all monthly statistics."""
    readings_df = read_table(spark, data_dir, "readings")
    return statistics.with_month_labels(statistics.build_monthly_histogram(readings_df))


def monthly_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station-month's mode over all rows, including nulls, and how dominant it is."""
    return statistics.compute_monthly_modes(read_table(spark, data_dir, "readings"))


def merged_batch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly statistics by storing and merging partial aggregates per arrival month."""
    summaries = BatchSummaries(spark, create_scratch_dir(spark))
    summaries.load(read_table(spark, data_dir, "readings"))
    summaries.fold()
    return summaries.statistics()


def daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, range, median and mode per station-day, plus the extremes and their times."""
    return statistics.compute_daily_statistics(read_table(spark, data_dir, "readings"))


def stats_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up mean, range, median and mode by station-year, by station and network-wide."""
    return statistics.compute_rollup_statistics(read_table(spark, data_dir, "readings"))


def monthly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics for each station-month."""
    return statistics.compute_monthly_box_plots(read_table(spark, data_dir, "readings"))


def year_by_month_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot monthly means into twelve columns per station and year, and export them as CSV."""
    pivoted_df = statistics.pivot_monthly_means(read_table(spark, data_dir, "readings"))
    return export_csv(pivoted_df, f"{create_scratch_dir(spark)}/table")


def clipped_monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station-month's mean and range after iteratively removing all outliers."""
    return clipping.compute_clipped_monthly_means(
        read_table(spark, data_dir, "readings")
    )


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival delay and out-of-order metrics for each station."""
    return lateness.arrival_delays(read_table(spark, data_dir, "readings"))


def late_data_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months revised by late-arriving data, with their statistics before and after."""
    return lateness.compute_late_revisions(read_table(spark, data_dir, "readings"))


def grace_period_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the late data dropped by closing months after grace periods of 0 to 90 days."""
    return lateness.compute_grace_period_losses(read_table(spark, data_dir, "readings"))


def partial_average_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of averaged per-poll results against the exact monthly statistics."""
    return lateness.compute_per_poll_error(
        decode_valid_messages(read_messages(spark, data_dir))
    )


def approx_monthly_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate station-month medians in bounded memory, with a relative rank error of 1/10,000."""
    return sketches.approximate_monthly_medians(read_table(spark, data_dir, "readings"))


def approx_yearly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate network-wide yearly percentiles from compact, persisted monthly sketches."""
    readings_df = read_table(spark, data_dir, "readings")
    return reports.yearly_percentiles(readings_df, create_scratch_dir(spark))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct stations and measurements in the topic."""
    return sketches.estimate_distinct_counts(
        decode_valid_messages(read_messages(spark, data_dir))
    )


def approx_station_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's most frequent temperature over its full history."""
    return sketches.approximate_station_modes(read_table(spark, data_dir, "readings"))


def sample_station_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample of ten readings per station-month."""
    return sketches.sample_months(read_table(spark, data_dir, "readings"))
