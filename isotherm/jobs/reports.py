"""Jobs that write a report, or a fitted model and its error metrics, to a new directory."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.models import clusters, forecast, gaps, network
from isotherm.models.scoring import error_report
from isotherm.operators import sketches
from isotherm.operators.readings import is_valid_reading
from isotherm.operators.statistics import compute_monthly_statistics
from isotherm.sources.tables import export_csv, export_parquet
from isotherm.workspace import materialize

logger = logging.getLogger(__name__)


def export_monthly_statistics(readings: DataFrame, location: str) -> DataFrame:
    """Write monthly ``statistics`` as CSV, and quarantine invalid readings in ``set_aside``."""
    invalid_df = export_parquet(
        readings.filter(~is_valid_reading()), f"{location}/set_aside"
    )
    logger.info(
        "Set aside %d readings without station, time or temperature", invalid_df.count()
    )
    return export_csv(compute_monthly_statistics(readings), f"{location}/statistics")


def yearly_percentiles(readings: DataFrame, location: str) -> DataFrame:
    """Write monthly quantile sketches to ``sketches`` and estimate yearly percentiles from them."""
    monthly_sketches = export_parquet(
        sketches.build_monthly_quantile_sketches(readings), f"{location}/sketches"
    )
    return sketches.estimate_yearly_quantiles(monthly_sketches)


def fit_network_index(readings: DataFrame, location: str) -> DataFrame:
    """Write the fitted ``station_offsets`` and return the network's monthly levels."""
    levels, offsets = network.network_index(readings)
    offsets.write.parquet(f"{location}/station_offsets")
    return levels


def fit_climate_types(readings: DataFrame, location: str) -> DataFrame:
    """Write each cluster's mean curve to ``cluster_profiles`` and return station assignments."""
    assignments, profiles = clusters.climate_clusters(readings)
    profiles.write.parquet(f"{location}/cluster_profiles")
    return assignments


def train_and_score_forecast(
    readings: DataFrame, location: str, test_from: date
) -> DataFrame:
    """Train on days before ``test_from``, save and reload ``model.json``, and score the rest."""
    spark = readings.sparkSession
    model_path = f"{location}/model.json"
    examples = export_parquet(forecast.build_examples(readings), f"{location}/examples")
    forecast.NextDayModel.fit(examples, before=test_from).save(spark, model_path)
    model = forecast.NextDayModel.load(spark, model_path)
    predictions = model.predict(examples.filter(F.col("day") >= test_from))
    _report_errors(error_report(predictions, "predicted", "previous"), location)
    return predictions


def fill_and_score_gaps(wide_df: DataFrame, location: str) -> DataFrame:
    """Impute a wide table's missing and held-out cells, and write the held-out ``errors``."""
    estimates = materialize(gaps.impute_missing(wide_df))
    _report_errors(error_report(estimates, "estimate", "baseline"), location)
    return estimates.drop("baseline")


def _report_errors(report: DataFrame, location: str) -> None:
    logger.info(
        "Held-out errors: %s", export_csv(report, f"{location}/errors").first().asDict()
    )
