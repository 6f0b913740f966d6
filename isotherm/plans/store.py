"""Inspection and maintenance queries for the result store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.jobs import maintenance
from isotherm.operators import store
from isotherm.sources.data_folder import read_messages, read_table
from isotherm.sources.result_store import ResultStore, sanitize_file_name
from isotherm.workspace import create_scratch_dir

_TABLES = ("stored_months", "backup_months")


def typed_store_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the stored rows to the typed schema and count the invalid values in each row."""
    result_store = _create_scratch_store(spark, data_dir, "stored_months")
    return maintenance.export_typed(result_store, create_scratch_dir(spark))


def store_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate station-month keys in the store and report how much their rows differ."""
    return store.find_duplicate_keys(read_table(spark, data_dir, "stored_months"))


def stations_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stations that reported, joined and dropped out in each stored year."""
    return store.compute_yearly_turnover(read_table(spark, data_dir, "stored_months"))


def station_year_slice(
    spark: SparkSession, data_dir: str, station_id: int = 164, year: int = 2016
) -> DataFrame:
    """Return the stored rows for one station and year, as read for a single chart."""
    return store.select_station_year(
        read_table(spark, data_dir, "stored_months"), station_id, year
    )


def upsert_result_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert months recomputed from the log over their partial rows, and return the store."""
    result_store = _create_scratch_store(spark, data_dir, "stored_months")
    quarantine_store = ResultStore(spark, create_scratch_dir(spark))
    return maintenance.recompute_months(
        result_store, read_messages(spark, data_dir), quarantine_store
    )


def compact_result_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the store, dropping duplicate files from replayed polls, and return its rows."""
    return maintenance.compact(_create_scratch_store(spark, data_dir, "stored_months"))


def backup_result_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy every file in the store to the backup and return the backup's rows."""
    backup_store = _create_scratch_store(spark, data_dir, "backup_months")
    maintenance.back_up(
        _create_scratch_store(spark, data_dir, "stored_months"), backup_store
    )
    return backup_store.read()


def verify_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the backup with the store, file by file."""
    stored_df = read_table(spark, data_dir, "stored_months")
    return store.compare_files(stored_df, read_table(spark, data_dir, "backup_months"))


def restore_result_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the store's missing files from the backup and return the restored rows."""
    result_store = _create_scratch_store(spark, data_dir, "stored_months")
    return maintenance.restore_missing_files(
        result_store, _create_scratch_store(spark, data_dir, "backup_months")
    )


def incremental_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up only missing or corrupt CSV files and report the action taken for each file."""
    report_df = maintenance.back_up_incremental(
        *(_create_csv_store(spark, data_dir, table) for table in _TABLES)
    )
    stored_df, backup_df = (read_table(spark, data_dir, table) for table in _TABLES)
    file_names_df = stored_df.union(backup_df).select("file_name").distinct()
    report_df = report_df.withColumnRenamed("file_name", "written_as")
    file_names_df = file_names_df.withColumn(
        "written_as", sanitize_file_name(F.col("file_name"))
    )
    return file_names_df.join(report_df, "written_as").drop("written_as")


def recovery_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which charts would be lost or changed if the store were rebuilt from the backup."""
    result_store = _create_scratch_store(spark, data_dir, "stored_months")
    backup_store = _create_csv_store(spark, data_dir, "backup_months")
    return maintenance.run_recovery_drill(
        result_store, backup_store, create_scratch_dir(spark)
    )


def _create_csv_store(spark: SparkSession, data_dir: str, table: str) -> ResultStore:
    """Create a store by writing a table back out as its original CSV files."""
    result_store = ResultStore(spark, f"{create_scratch_dir(spark)}/{table}")
    result_store.write_files(read_table(spark, data_dir, table))
    return result_store


def _create_scratch_store(
    spark: SparkSession, data_dir: str, table: str
) -> ResultStore:
    """Create a store that is seeded from a table and writes changes to a scratch directory."""
    location = f"{create_scratch_dir(spark)}/{table}"
    return ResultStore(spark, location, seed=read_table(spark, data_dir, table))
