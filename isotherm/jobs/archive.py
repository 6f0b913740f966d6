"""Maintain an archive with one row per station and timestamp by upserting from the topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm import schemas
from isotherm.operators.messages import decode_valid_messages
from isotherm.operators.readings import (
    latest_deliveries,
    upsert_messages,
    filter_valid_readings,
)
from isotherm.sources.archive import YearArchive
from isotherm.workspace import cached

_SCHEMA = f"{schemas.MEASUREMENTS_SCHEMA}, previous_temperature float, action string"


def merge_into_archive(
    log_df: DataFrame, location: str, initial_readings_df: DataFrame
) -> DataFrame:
    """Upsert a message log's measurements into the archive at ``location`` and return the result.

    The first merge seeds the archive with the latest version of each reading in
    ``initial_readings_df``. Later merges read and rewrite only the year partitions present in the
    log. The previous version of the archive stays readable until the merge succeeds.
    """
    archive = YearArchive(log_df.sparkSession, location, _SCHEMA)
    updates_df = decode_valid_messages(log_df).drop("payload")
    if archive.year_folders():
        with cached(updates_df):
            years = [
                year
                for (year,) in updates_df.select(F.year("month")).distinct().collect()
            ]
            affected_df = archive.read().filter(F.col("year").isin(years))
            load_id = archive.write_years(upsert_messages(affected_df, updates_df))
    else:
        seed_df = latest_deliveries(filter_valid_readings(initial_readings_df))
        load_id = archive.write_years(upsert_messages(seed_df, updates_df))

    is_prior_load = F.col("load") < load_id
    previous_temperature = F.when(is_prior_load, F.col("temperature")).otherwise(
        F.col("previous_temperature")
    )
    action = F.when(is_prior_load, "kept").otherwise(F.col("action"))
    return archive.read_with_loads().select(
        *schemas.MEASUREMENT_COLUMNS,
        previous_temperature.alias("previous_temperature"),
        action.alias("action"),
    )
