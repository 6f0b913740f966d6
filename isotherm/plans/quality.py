"""Data quality queries for invalid or missing data in the station time series."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.operators import quality
from isotherm.sources.data_folder import read_table


def monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly coverage to identify incomplete or missing months."""
    return quality.compute_monthly_coverage(read_table(spark, data_dir, "readings"))


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each station's time series, relative to its own reporting interval."""
    return quality.reading_gaps(read_table(spark, data_dir, "readings"))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of six or more consecutive readings with the same value."""
    return quality.find_stuck_runs(read_table(spark, data_dir, "readings"))


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect single readings that differ from both adjacent readings by more than ten degrees."""
    return quality.detect_spikes(read_table(spark, data_dir, "readings"))


def cleaned_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly statistics after applying corrections and dropping sentinels and spikes."""
    return quality.compute_cleaned_monthly_statistics(
        read_table(spark, data_dir, "readings")
    )


def hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all stations to a common hourly grid, filling gaps of up to three hours."""
    resampled_df = quality.resample(read_table(spark, data_dir, "readings"))
    return resampled_df.withColumnRenamed("grid_at", "hour_at")


def reference_station_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's monthly bias against the best-covered one to detect sensor drift."""
    return quality.compute_reference_bias(read_table(spark, data_dir, "readings"))


def copied_station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of station IDs that duplicate the same sensor's time series."""
    return quality.copied_station_groups(read_table(spark, data_dir, "readings"))
