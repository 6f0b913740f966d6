"""Climate analysis queries over the temperature readings."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.operators import climate
from isotherm.sources.data_folder import read_table


def monthly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station-month with the station's climate normal and the previous year."""
    return climate.compute_monthly_anomalies(read_table(spark, data_dir, "readings"))


def threshold_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count frost, ice, summer and hot days per station and year."""
    return climate.count_threshold_days(read_table(spark, data_dir, "readings"))


def heat_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive days among a station's warmest 10%."""
    return climate.find_heat_spells(read_table(spark, data_dir, "readings"))


def record_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months in which a station broke its own record for that calendar month."""
    return climate.find_record_months(read_table(spark, data_dir, "readings"))


def extreme_stations_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three warmest and three coldest stations for each month."""
    return climate.rank_extreme_stations(read_table(spark, data_dir, "readings"))


def rolling_30_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's mean, median and range over a trailing 30-day window."""
    return climate.compute_rolling_statistics(
        read_table(spark, data_dir, "readings"), days=30
    )


def diurnal_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the typical diurnal temperature cycle per station and calendar month."""
    return climate.compute_diurnal_cycle(read_table(spark, data_dir, "readings"))
