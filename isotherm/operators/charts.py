"""Chart datasets: one chart per station and year, with three monthly series."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from isotherm.functions.bootstrap import bootstrap_confidence_interval
from isotherm.functions.documents import pushdown_barrier
from isotherm.functions.times import count_calendar_months
from isotherm.operators import store
from isotherm.operators.grouped import GroupFunction, apply_per_group
from isotherm.operators.skew import spread
from isotherm.rendering.chart import draw_charts
from isotherm.rendering.style import CHART_LINES, ChartLine

CHART_KEY = ("station_id", "year")

# Chart title template and output file names within each station/year directory.
TITLE = "Temperature Metrics in %d (Station: %d)"
IMAGE_FILE = "temperature_metrics.png"
SERIES_FILE = "temperature_metrics.csv"

_POINT_KEY = (*CHART_KEY, "year_month", "metric")


def chart_path_column(file_name: str) -> Column:
    """Return the path of a chart file, relative to the output directory."""
    return F.concat_ws("/", "station_id", "year", F.lit(file_name)).alias("path")


def chart_title_column() -> Column:
    """Return the formatted chart title."""
    return F.format_string(TITLE, "year", "station_id").alias("title")


def build_chart_index(stored: DataFrame) -> DataFrame:
    """List the charts for the stored results, with their title, path and month coverage."""
    month = store.month_of_year()

    def format_year_month(month_number: Column) -> Column:
        return F.format_string("%04d-%02d", "year", month_number)

    return (
        store.filter_valid_keys(stored)
        .groupBy(*CHART_KEY)
        .agg(
            chart_title_column(),
            chart_path_column(IMAGE_FILE),
            count_calendar_months(month).alias("months"),
            format_year_month(F.min(month)).alias("first_month"),
            format_year_month(F.max(month)).alias("last_month"),
            F.count("*").alias("stored_rows"),
            F.max("written_at").alias("last_written_at"),
        )
    )


def find_changed_charts(messages: DataFrame) -> DataFrame:
    """Return the charts affected by valid messages, with counts and the earliest append time."""
    return messages.groupBy("station_id", F.year("month").alias("year")).agg(
        F.count("*").alias("new_readings"),
        count_calendar_months(F.month("month")).alias("months"),
        F.min("appended_at").alias("waiting_since"),
    )


def build_chart_series(results: DataFrame) -> DataFrame:
    """Build the data points of every series from monthly results whose statistics are doubles.

    Values are rounded to one decimal, half to even. If a month has several results, its point is
    the mean of their rounded values; if it has no non-null value, the point's ``value`` is null.
    The output is partitioned by chart.
    """
    style = F.coalesce(
        *(
            F.when(F.col("metric") == line.metric, _line_style_struct(line))
            for line in CHART_LINES
        )
    )
    series_window = Window.partitionBy(*CHART_KEY, "metric").orderBy("year_month")
    return (
        _unpivot_rounded_metrics(results)
        .groupBy(*_POINT_KEY)
        .agg(F.avg("number").alias("value"), F.count("number").alias("stored_rows"))
        .transform(spread, *CHART_KEY)
        .withColumns(
            {"style": style, "seq": F.count("value").over(series_window).cast("int")}
        )
        .select(*_POINT_KEY, "style.*", "seq", "value", "stored_rows")
    )


def build_series_csv_files(series: DataFrame) -> DataFrame:
    """Return each chart's ``path`` and its ``points`` (at most 36) serialized as CSV ``content``.

    A chart with no values gets a header-only file, which overwrites any previously written points.
    """
    point = F.when(F.col("value").isNotNull(), F.struct(*series.columns))
    header = F.array(F.lit(",".join(series.columns)))
    lines = F.concat(header, F.transform("points", lambda x: F.to_csv(x)), F.lit([""]))
    return (
        series.groupBy(*CHART_KEY)
        .agg(F.sort_array(F.collect_list(point)).alias("points"))
        .select("*", chart_path_column(SERIES_FILE))
        .withColumn("content", F.array_join(lines, "\n").cast("binary"))
    )


def render_chart_images(results: DataFrame) -> DataFrame:
    """Return each chart's ``path`` and PNG ``content``. A chart with no values has empty axes."""
    month = store.month_of_year().alias("month")
    point = F.struct("metric", month, "value", "band_low", "band_high")
    draw_udf = F.pandas_udf(draw_charts, "binary")
    return (
        spread(_compute_points_with_bands(results), *CHART_KEY)
        .groupBy(*CHART_KEY)
        .agg(F.collect_list(F.when(F.col("value").isNotNull(), point)).alias("points"))
        .select(
            *CHART_KEY, chart_title_column(), chart_path_column(IMAGE_FILE), "points"
        )
        .withColumn("content", draw_udf("title", "year", "points"))
        .withColumns(
            {"points": F.array_size("points"), "image_bytes": F.octet_length("content")}
        )
    )


def compute_confidence_bands(results: DataFrame) -> DataFrame:
    """Compute a deterministic 95% bootstrap band for each point that averages several values."""
    return (
        _compute_points_with_bands(results).where(F.col("stored_rows") > 1).drop("year")
    )


def compare_charts(
    live: DataFrame, restored: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Compare restored and live series, counting same, changed, lost and extra points per chart."""
    live, restored = (
        series.where(F.col("value").isNotNull()).select(
            *_POINT_KEY, F.col("value").alias(name)
        )
        for series, name in ((live, "live"), (restored, "restored"))
    )
    difference = F.abs(F.col("live") - F.col("restored"))
    match_count = F.count_if(difference <= tolerance)
    status = (
        F.when(F.count("restored") == 0, "lost")
        .when(F.count("live") == 0, "extra")
        .when(match_count == F.count("*"), "same")
        .otherwise("differs")
    )
    return (
        live.join(restored, list(_POINT_KEY), "full")
        .groupBy(*CHART_KEY)
        .agg(
            match_count.cast("int").alias("same_points"),
            F.count_if(difference > tolerance).cast("int").alias("changed_points"),
            F.count_if(F.col("restored").isNull()).cast("int").alias("lost_points"),
            F.count_if(F.col("live").isNull()).cast("int").alias("extra_points"),
            F.max(difference).alias("max_difference"),
            status.alias("status"),
        )
    )


def apply_per_station_year(
    monthly: DataFrame, routine: GroupFunction, schema: StructType | str
) -> DataFrame:
    """Apply ``routine`` to each station-year of a DataFrame with one row per station and month.

    ``routine`` receives up to twelve rows, sorted by ``year_month``, and returns any number of
    rows matching ``schema``.
    """
    return apply_per_group(monthly, CHART_KEY, "year_month", routine, schema)


YEAR_SHAPE_SCHEMA = (
    "station_id bigint, year int, months int, warmest_month string, coldest_month string, "
    "amplitude double, largest_step double"
)


def year_shape(series: pd.DataFrame) -> pd.DataFrame:
    """Summarize a year's extremes and largest change. Use with :func:`apply_per_station_year`."""
    means = series["average_temperature"].to_numpy()
    labels = series["year_month"].to_numpy()
    summary = {
        "station_id": series["station_id"].iat[0],
        "year": series["year"].iat[0],
        "months": len(means),
        "warmest_month": labels[means.argmax()],
        "coldest_month": labels[means.argmin()],
        "amplitude": np.ptp(means),
        "largest_step": np.abs(np.diff(means)).max() if len(means) > 1 else np.nan,
    }
    return pd.DataFrame([summary])


def _line_style_struct(line: ChartLine) -> Column:
    return F.struct(
        F.lit(line.label).alias("label"),
        F.lit(line.color).alias("color"),
        F.lit(line.linestyle).alias("linestyle"),
    )


def _unpivot_rounded_metrics(results: DataFrame) -> DataFrame:
    """Unpivot to one row per result and plotted ``metric``, with its rounded ``number`` or null."""
    metrics = [line.metric for line in CHART_LINES]
    unpivoted = results.unpivot([*CHART_KEY, "year_month"], metrics, "metric", "number")
    return unpivoted.withColumn("number", pushdown_barrier(F.bround("number", 1)))


def _compute_points_with_bands(results: DataFrame) -> DataFrame:
    """Compute each point and its confidence band. A point with no data has a null ``value``."""
    count = F.col("count")
    return (
        _unpivot_rounded_metrics(results)
        .groupBy(*_POINT_KEY, "number")
        .agg(F.nullifzero(F.count("number")).alias("count"))
        .transform(spread, *_POINT_KEY)
        .groupBy(*_POINT_KEY)
        .agg(
            F.sum(count).alias("stored_rows"),
            (F.sum(F.col("number") * count) / F.sum(count)).alias("value"),
            F.collect_list(F.when(count > 0, F.struct("count", "number"))).alias(
                "sample"
            ),
        )
        .withColumn("sample", F.sort_array("sample"))
        .withColumn(
            "band",
            bootstrap_confidence_interval(
                F.col("sample.number"), F.col("sample.count")
            ),
        )
        .select(*_POINT_KEY, "stored_rows", "value", "band.*")
    )
