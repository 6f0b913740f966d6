"""Operators on result store rows: seven string columns plus ``file_name`` and ``written_at``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions.fingerprints import checksum, multiset_fingerprint
from isotherm.functions.text import (
    YEAR_MONTH_PATTERN,
    STATION_ID_PATTERN,
    matches,
    parse_number,
)
from isotherm.functions.times import count_calendar_months
from isotherm.operators.skew import join_facts
from isotherm.schemas import STATISTIC_COLUMNS, STORE_COLUMNS

MONTH_KEY = ("station_id", "year_month")

# Columns that define a file's content. Extra columns are included when present.
_CONTENT_COLUMNS = (*STORE_COLUMNS, "extras")


def has_valid_key() -> Column:
    """Check that a row has a valid station ID and month, and a matching year. Never null."""
    year_month = F.col("year_month")
    is_valid = (
        matches(F.col("station_id"), STATION_ID_PATTERN)
        & matches(year_month, YEAR_MONTH_PATTERN)
        & (F.col("year") == F.substring(year_month, 1, 4))
    )
    return F.coalesce(is_valid, F.lit(False))


def filter_valid_keys(stored: DataFrame) -> DataFrame:
    """Keep rows with a valid key and cast station and year to numbers; statistics stay strings."""
    return stored.filter(has_valid_key()).withColumns(_numeric_key_columns())


def to_typed_rows(stored: DataFrame) -> DataFrame:
    """Keep rows with a valid key and cast station, year and statistics to numeric types."""
    return cast_columns(stored.filter(has_valid_key()))


def cast_columns(stored: DataFrame) -> DataFrame:
    """Cast strings to numeric types. ``bad_cells`` counts the statistics that failed to parse."""
    parsed_cols = {name: parse_number(F.col(name)) for name in STATISTIC_COLUMNS}
    parse_failures = (
        (F.col(name).isNotNull() & col.isNull()).cast("int")
        for name, col in parsed_cols.items()
    )
    return stored.withColumn("bad_cells", sum(parse_failures)).withColumns(
        _numeric_key_columns() | parsed_cols
    )


def month_of_year() -> Column:
    """Extract the month number (1 to 12) from a valid ``year_month``."""
    return F.substring("year_month", 6, 2).try_cast("int")


def find_duplicate_keys(stored: DataFrame) -> DataFrame:
    """Find station-months stored more than once and report how much the duplicates differ."""
    average = parse_number(F.col("average_temperature"))
    return (
        filter_valid_keys(stored)
        .groupBy(*MONTH_KEY)
        .agg(
            F.count("*").alias("stored_rows"),
            F.count_distinct("file_name").alias("files"),
            F.count_distinct(F.struct(*STATISTIC_COLUMNS)).alias("versions"),
            F.min(average).alias("lowest_average"),
            F.max(average).alias("highest_average"),
        )
        .filter(F.col("stored_rows") > 1)
    )


def select_station_year(stored: DataFrame, station_id: int, year: int) -> DataFrame:
    """Return typed rows for one station-year; ``month_seq`` is the dense rank of the month."""
    prefilter = (F.col("year") == f"{year:04d}") & F.col("station_id").endswith(
        str(station_id)
    )
    typed_df = to_typed_rows(stored.filter(prefilter)).filter(
        F.col("station_id") == station_id
    )
    months = typed_df.agg(F.sort_array(F.collect_set("year_month"))).scalar()
    month_seq = F.array_position(months, F.col("year_month")).cast("int")
    return typed_df.select(
        "year_month", month_seq.alias("month_seq"), "file_name", *STATISTIC_COLUMNS
    )


def compute_yearly_turnover(stored: DataFrame) -> DataFrame:
    """Count the active, complete (all twelve months), new and dropped stations per year."""
    year = F.col("year")
    station_window = Window.partitionBy("station_id").orderBy(year)
    active_entry = F.struct(year, F.lit(True).alias("reported"))
    dropped_entry = F.struct((year + 1).alias("year"), F.lit(False).alias("reported"))
    has_next_year = F.lead(year).over(station_window) == year + 1
    year_entries = F.when(has_next_year, F.array(active_entry)).otherwise(
        F.array(active_entry, dropped_entry)
    )
    reported = F.col("reported")
    return (
        filter_valid_keys(stored)
        .groupBy("station_id", "year")
        .agg((count_calendar_months(month_of_year()) == 12).alias("complete"))
        .withColumn("new", F.lag(year).over(station_window).isNull())
        .withColumn("counts_in", year_entries)
        .select("complete", "new", F.inline("counts_in"))
        .groupBy("year")
        .agg(
            F.count_if(reported).alias("stations"),
            F.count_if(reported & F.col("complete")).alias("complete_stations"),
            F.count_if(reported & F.col("new")).alias("new_stations"),
            F.count_if(~reported).alias("dropped_stations"),
        )
        .filter(F.col("stations") > 0)
    )


def exclude_months(stored: DataFrame, months: DataFrame) -> DataFrame:
    """Return, unchanged, the rows with a valid key not in ``months``, which must be distinct."""
    numeric_id = F.col("station_id").try_cast("bigint").alias("number")
    valid_df = stored.filter(has_valid_key())
    excluded_df = months.select(numeric_id, "year_month")
    return join_facts(
        valid_df.select("*", numeric_id), excluded_df, excluded_df.columns, "left_anti"
    ).drop("number")


def find_files_missing_from(other: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows of ``stored`` whose ``file_name`` does not appear in ``other``."""
    return join_facts(
        stored, other.select("file_name").distinct(), ["file_name"], "left_anti"
    )


def compare_files(store: DataFrame, backup: DataFrame) -> DataFrame:
    """Reconcile store and backup per file, with row counts, unmatched counts and a ``status``."""
    compare_cols = ["file_name", *_CONTENT_COLUMNS]
    store, backup = (
        _serialize_extras(df).select(*compare_cols, F.lit(in_store).alias("in_store"))
        for df, in_store in ((store, True), (backup, False))
    )
    count_diff = F.col("store_rows") - F.col("backup_rows")
    status = (
        F.when(F.col("backup_rows") == 0, "not_backed_up")
        .when(F.col("store_rows") == 0, "only_in_backup")
        .when(F.col("missing_rows") + F.col("extra_rows") == 0, "same")
        .otherwise("differs")
    )
    return (
        store.union(backup)
        .groupBy(*compare_cols)
        .agg(
            F.count_if("in_store").alias("store_rows"),
            F.count_if(~F.col("in_store")).alias("backup_rows"),
        )
        .groupBy("file_name")
        .agg(
            F.sum("store_rows").alias("store_rows"),
            F.sum("backup_rows").alias("backup_rows"),
            F.sum(F.greatest(count_diff, F.lit(0))).alias("missing_rows"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("extra_rows"),
        )
        .withColumn("status", status)
    )


def compute_file_checksums(stored: DataFrame) -> DataFrame:
    """Compute each file's row count and checksum without shuffling individual rows."""
    aggregations = F.count("*").alias("file_rows"), checksum(*_CONTENT_COLUMNS).alias(
        "checksum"
    )
    return _serialize_extras(stored).groupBy("file_name").agg(*aggregations)


def deduplicate_files(stored: DataFrame) -> DataFrame:
    """Return the earliest file per distinct content, with ``file_rows`` and ``copies`` counts."""
    by_file = _serialize_extras(stored).groupBy("file_name")
    fingerprints = by_file.agg(
        F.count("*").alias("file_rows"),
        multiset_fingerprint(*_CONTENT_COLUMNS).alias("content"),
        F.min("written_at").alias("written_at"),
    )
    earliest_file = F.min(F.struct("written_at", "file_name"))["file_name"]
    return (
        fingerprints.groupBy("file_rows", "content")
        .agg(earliest_file.alias("file_name"), F.count("*").alias("copies"))
        .drop("content")
    )


def flag_missing_keys(df: DataFrame, stored: DataFrame) -> DataFrame:
    """Add ``key_was_missing``, true if the station-month (as strings) is not in ``stored``."""
    # Wrap the join key in a struct for null-safe equality.
    join_key = F.struct(*MONTH_KEY).alias("key")
    existing_keys = stored.select(
        join_key, F.lit(False).alias("key_was_missing")
    ).distinct()
    flagged_df = join_facts(df.select("*", join_key), existing_keys, ["key"], "left")
    return flagged_df.fillna(True, ["key_was_missing"]).drop("key")


def _serialize_extras(stored: DataFrame) -> DataFrame:
    """Serialize ``extras`` to a JSON string, or null if the row has none."""
    if "extras" not in stored.columns:
        return stored.withColumn("extras", F.lit(None).cast("string"))
    return stored.withColumn(
        "extras", F.nullif(F.to_json(F.sort_array("extras")), F.lit("[]"))
    )


def _numeric_key_columns() -> dict[str, Column]:
    key_types = {"station_id": "bigint", "year": "int"}
    return {name: F.col(name).try_cast(dtype) for name, dtype in key_types.items()}
