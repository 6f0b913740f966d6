"""Export each station-year chart, as CSV data or an image, to a ``station/year`` directory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.operators import charts
from isotherm.operators.store import to_typed_rows
from isotherm.sources.named_files import write_named_files
from isotherm.sources.result_store import ResultStore


def write_series(results_df: DataFrame, folder: str) -> DataFrame:
    """Write or overwrite the CSV file for each chart in the typed monthly results.

    Returns the data points that were written.
    """
    written_df = write_named_files(
        charts.build_series_csv_files(charts.build_chart_series(results_df)), folder
    )
    return written_df.select(F.inline("points"))


def write_images(results_df: DataFrame, folder: str) -> DataFrame:
    """Write or overwrite the image for each chart in the typed monthly results; return a row per image."""
    return write_named_files(charts.render_chart_images(results_df), folder)


def export_series(store: ResultStore, folder: str) -> DataFrame:
    """Export the data series for every chart in a store. A missing or empty store yields no charts."""
    return write_series(to_typed_rows(store.read()), folder)


def draw_images(store: ResultStore, folder: str) -> DataFrame:
    """Render an image for every chart in a store."""
    return write_images(to_typed_rows(store.read()), folder)
