"""Queries that fit models to the archived readings and the wide table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from isotherm.jobs import reports
from isotherm.models import breaks, covariance, homogenization, peers, trends
from isotherm.operators.readings import compute_monthly_summary
from isotherm.sources.data_folder import read_table
from isotherm.workspace import create_scratch_dir

FORECAST_TEST_START = date(2017, 1, 1)


def warming_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's seasonally adjusted warming trend per decade."""
    return trends.warming_trends(read_table(spark, data_dir, "readings"))


def seasonal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a smooth seasonal curve per station, giving an expected temperature for any date."""
    return trends.seasonal_curves(read_table(spark, data_dir, "readings"))


def network_temperature_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a network-wide monthly index that is robust to stations opening and closing."""
    return reports.fit_network_index(
        read_table(spark, data_dir, "readings"), create_scratch_dir(spark)
    )


def station_level_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each station's series at change points where the mean shifts by over one degree."""
    return breaks.segment_by_mean_shift(read_table(spark, data_dir, "readings"))


def station_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's most correlated peers, used as references in homogenization."""
    return peers.find_best_peers(
        compute_monthly_summary(read_table(spark, data_dir, "readings"))
    )


def homogenize_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct monthly means for station relocations and sensor changes by comparing with peers."""
    return homogenization.homogenize(read_table(spark, data_dir, "readings"))


def station_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into four climate types by their twelve-month temperature profiles."""
    return reports.fit_climate_types(
        read_table(spark, data_dir, "readings"), create_scratch_dir(spark)
    )


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict daily means from 2017 onward using a model trained on earlier years."""
    readings = read_table(spark, data_dir, "readings")
    return reports.train_and_score_forecast(
        readings, create_scratch_dir(spark), FORECAST_TEST_START
    )


def station_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the wide table's stations over their shared timestamps."""
    return covariance.station_correlations(read_table(spark, data_dir, "wide_readings"))


def weather_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three principal components of the wide table's station anomalies."""
    return covariance.anomaly_principal_components(
        read_table(spark, data_dir, "wide_readings")
    )


def fill_wide_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the wide table's missing and held-out values from the other stations."""
    wide_df = read_table(spark, data_dir, "wide_readings")
    return reports.fill_and_score_gaps(wide_df, create_scratch_dir(spark))
