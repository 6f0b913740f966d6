"""Parse and validate wide CSV files, given as rows of ``file_id``, ``line_no`` and ``line_text``.

Line 1 of each file is the header: a time column and one column per station. Fields are not quoted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.documents import pushdown_barrier
from isotherm.functions.text import (
    PLAIN_DECIMAL_PATTERN,
    matches,
    parse_timestamp,
    parse_station_number,
)
from isotherm.functions.times import month_of
from isotherm.operators.histogram import summarize
from isotherm.operators.readings import STATION_TIME_KEY
from isotherm.operators.skew import join_facts
from isotherm.operators.statistics import with_month_labels
from isotherm.schemas import STATION_MONTH_KEY, STATISTIC_COLUMNS
from isotherm.workspace import materialize

# The header of the time column, and the cell values that indicate a missing measurement.
TIME_COLUMN_HEADER = "MESS_DATUM"
NULL_CELL_VALUES = ("", "NA", "NaN")


def parse_headers(lines: DataFrame) -> DataFrame:
    """Parse each header into ``time_index`` (zero-based, or null) and per-column ``station_ids``."""
    labels = F.transform(F.split("line_text", ","), lambda label: F.trim(label))
    time_index = (
        F.nullif(F.array_position("labels", TIME_COLUMN_HEADER), F.lit(0)).cast("int")
        - 1
    )
    return (
        lines.filter(F.col("line_no") == 1)
        .withColumn("labels", labels)
        .select(
            "file_id",
            time_index.alias("time_index"),
            F.transform("labels", parse_station_number).alias("station_ids"),
        )
    )


def measurements(lines: DataFrame, file_headers: DataFrame) -> DataFrame:
    """Return one row per plain decimal in a station column, with the line's raw ``time_text``.

    Only the files in ``file_headers`` are read. Lines without a time, or with more cells than their
    header, are skipped. ``measured_at`` is the parsed timestamp, or null if it is invalid.
    ``line_no`` and ``column_no`` locate the cell in its file.
    """
    data_lines = _split_lines(lines, file_headers).filter(
        (F.col("line_no") > 1) & (F.col("time_text") != "") & ~_has_extra_cells()
    )
    return (
        _explode_station_cells(data_lines, F.col("station_ids"))
        .filter(
            F.col("station_id").isNotNull()
            & matches(F.col("cell"), PLAIN_DECIMAL_PATTERN)
        )
        .select(
            "file_id",
            "line_no",
            "column_no",
            "time_text",
            "measured_at",
            "station_id",
            F.col("cell").try_cast("double").alias("temperature"),
        )
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Assign a ``verdict`` to each header, each invalid line, and each cell of the valid lines."""
    line_verdict = (
        F.when(F.col("line_no") == 1, "header")
        .when(F.col("time_index").isNull(), "no_time_column")
        .when(_has_extra_cells(), "too_many_cells")
        .when(F.col("measured_at").isNull(), "bad_time")
    )
    cell = F.col("cell")
    cell_verdict = (
        F.when(F.col("station_id").isNull(), "not_a_station")
        .when(cell.isNull() | cell.isin(*NULL_CELL_VALUES), "empty_cell")
        .when(matches(cell, PLAIN_DECIMAL_PATTERN), "good_cell")
        .otherwise("bad_cell")
    )
    validated_lines = _split_lines(lines, parse_headers(lines)).withColumn(
        "verdict", line_verdict
    )
    cells = _explode_station_cells(
        validated_lines, F.when(F.col("verdict").isNull(), F.col("station_ids"))
    )
    return cells.withColumn("verdict", F.coalesce("verdict", cell_verdict))


def build_file_reports(validated: DataFrame) -> DataFrame:
    """Summarize each file's header and count its lines and cells by validation result."""
    verdict = F.col("verdict")
    is_header = verdict == "header"
    is_bad_line = F.col("column_no").isNull() & ~is_header
    station_count = F.when(
        is_header, F.array_size(F.array_compact("station_ids"))
    ).otherwise(0)
    return validated.groupBy("file_id").agg(
        F.bool_or(F.col("time_index").isNotNull()).alias("has_time"),
        F.max(station_count).alias("stations"),
        F.count_if(is_bad_line | (F.col("column_no") == 1)).alias("data_lines"),
        F.count_if(is_bad_line).alias("bad_lines"),
        F.count_if(verdict == "good_cell").alias("good_cells"),
        F.count_if(verdict == "empty_cell").alias("empty_cells"),
        F.count_if(verdict == "bad_cell").alias("bad_cells"),
    )


def extract_validation_errors(validated: DataFrame) -> DataFrame:
    """Return the location, ``reason`` and ``text`` of each invalid line and cell."""
    is_line = F.col("column_no").isNull()
    is_error = F.when(is_line, F.col("verdict") != "header").otherwise(
        F.col("verdict") == "bad_cell"
    )
    return validated.filter(is_error).select(
        "file_id",
        "line_no",
        "column_no",
        "station_id",
        F.col("verdict").alias("reason"),
        F.when(is_line, F.col("line_text")).otherwise(F.col("cell")).alias("text"),
    )


def to_correction_candidates(measurements_df: DataFrame) -> DataFrame:
    """Convert :func:`measurements` with a valid timestamp to the :func:`standing` input schema."""
    temperature = F.col("temperature").cast("float")
    delivery = F.struct(
        "file_id", "line_no", "column_no", temperature.alias("temperature")
    )
    return measurements_df.filter(F.col("measured_at").isNotNull()).select(
        *STATION_TIME_KEY,
        delivery.alias("last"),
        temperature.alias("lowest"),
        temperature.alias("highest"),
    )


def standing(candidates: DataFrame) -> DataFrame:
    """Deduplicate by station and time, keeping the ``last`` delivery and the overall min and max.

    Min and max are order-independent and idempotent, so previous output can be merged with new,
    out-of-order or already processed files.
    """
    return (
        candidates.groupBy(*STATION_TIME_KEY)
        .agg(
            F.max("last").alias("last"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
        )
        .withColumn("month", month_of(F.col("measured_at")))
    )


def compute_corrected_statistics(latest_measurements: DataFrame) -> DataFrame:
    """Compute monthly statistics of the latest measurements and count those that were corrected."""
    histogram = latest_measurements.groupBy(*STATION_MONTH_KEY, "last.temperature").agg(
        F.count("*").alias("readings"),
        F.count_if(F.col("lowest") != F.col("highest")).alias("corrected"),
    )
    corrected_count = F.sum("corrected").alias("corrected")
    summary = summarize(materialize(histogram), STATION_MONTH_KEY, corrected_count)
    return with_month_labels(
        summary.select(*STATION_MONTH_KEY, "readings", "corrected", *STATISTIC_COLUMNS)
    )


def _split_lines(lines: DataFrame, file_headers: DataFrame) -> DataFrame:
    """Join each line to its file's header, split it into ``cells`` and parse its timestamp."""
    return (
        join_facts(lines, file_headers, ["file_id"], "left")
        .withColumn("cells", pushdown_barrier(F.split("line_text", ",")))
        .withColumn("time_text", F.trim(F.get("cells", "time_index")))
        .withColumn("measured_at", parse_timestamp(F.col("time_text")))
    )


def _has_extra_cells() -> Column:
    return F.array_size("cells") > F.array_size("station_ids")


def _explode_station_cells(split_lines: DataFrame, station_ids: Column) -> DataFrame:
    """Explode to one ``cell`` per header column, or one null cell if ``station_ids`` is null."""
    return split_lines.select(
        "*", F.posexplode_outer(station_ids).alias("index", "station_id")
    ).withColumns(
        {"column_no": F.col("index") + 1, "cell": F.trim(F.get("cells", "index"))}
    )
