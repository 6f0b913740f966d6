"""Queries for yearly station charts: the chart index, data series and rendered images."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm import schemas
from isotherm.jobs.charts import export_series, write_images
from isotherm.jobs.end_to_end import ChartRun
from isotherm.operators import charts
from isotherm.operators.statistics import with_month_labels, compute_monthly_averages
from isotherm.operators.store import MONTH_KEY, to_typed_rows
from isotherm.sources.data_folder import read_csv_lines, read_table
from isotherm.sources.result_store import ResultStore
from isotherm.workspace import create_scratch_dir


def chart_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every chart to render, with its title, path and the months it covers."""
    return charts.build_chart_index(read_table(spark, data_dir, "stored_months"))


def chart_series_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export three monthly series per chart from the CSV result store, one directory per chart."""
    scratch_dir = create_scratch_dir(spark)
    store = ResultStore(spark, f"{scratch_dir}/store")
    store.append(
        read_table(spark, data_dir, "stored_months").select(*schemas.STORE_COLUMNS)
    )
    return export_series(store, f"{scratch_dir}/charts")


def chart_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every chart as a PNG on the executors and list the images."""
    return write_images(
        to_typed_rows(read_table(spark, data_dir, "stored_months")),
        create_scratch_dir(spark),
    )


def chart_confidence_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence band for each point whose month has multiple rows."""
    return charts.compute_confidence_bands(
        to_typed_rows(read_table(spark, data_dir, "stored_months"))
    )


def station_year_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a Python function to each station-year, here one that summarizes the annual curve."""
    monthly_df = with_month_labels(
        compute_monthly_averages(read_table(spark, data_dir, "readings"))
    )
    return charts.apply_per_station_year(
        monthly_df, charts.year_shape, charts.YEAR_SHAPE_SCHEMA
    )


def csv_to_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from CSV to charts and backup; join stored months to their chart points."""
    pipeline = ChartRun(spark, create_scratch_dir(spark))
    points = pipeline.run(read_csv_lines(spark, data_dir))
    chart_metrics = {
        f"chart_{name}": F.max(
            F.when(F.col("metric") == f"{name}_temperature", F.col("value"))
        )
        for name in ("average", "median", "mode")
    }
    pivoted_df = points.groupBy(*MONTH_KEY).agg(
        *(expr.alias(name) for name, expr in chart_metrics.items())
    )
    return (
        pipeline.statistics()
        .join(pivoted_df, list(MONTH_KEY))
        .select(
            *schemas.STORE_KEY, "readings", *schemas.STATISTIC_COLUMNS, *chart_metrics
        )
    )
