"""End-to-end pipeline from wide CSV files to messages, statistics, charts and a backup."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm import schemas
from isotherm.functions.numbers import floor_div
from isotherm.jobs.charts import write_images, write_series
from isotherm.jobs.ingest import publish_deliveries
from isotherm.jobs.maintenance import back_up
from isotherm.jobs.processor import poll_once
from isotherm.operators import deliveries, messages
from isotherm.operators.charts import CHART_KEY, build_chart_series
from isotherm.operators.statistics import build_monthly_histogram, summarize_months
from isotherm.operators.store import to_typed_rows
from isotherm.sources.histograms import HistogramTable
from isotherm.sources.parts import PartTable, label_of
from isotherm.sources.progress import ProgressFile
from isotherm.sources.result_store import ResultStore
from isotherm.sources.tables import create_empty_df
from isotherm.sources.topic import FolderTopic
from isotherm.workspace import cached, materialize

# Each store file holds one year of data for a range of this many station IDs.
_STATIONS_PER_FILE = 16_384


class ChartRun:
    """Runs all stages, keeping their state under one directory. ``draw`` also renders chart images.

    Every stage tracks its progress, so a run that stops at any point can be restarted, with the
    same or additional files, without double counting. A new file triggers processing only for the
    years that it contains.
    """

    def __init__(self, spark: SparkSession, location: str, draw: bool = False):
        self.spark = spark
        self.draw = draw
        self.topic = FolderTopic(spark, f"{location}/topic")
        self.progress = ProgressFile(spark, f"{location}/progress.json")
        self.quarantine = PartTable(
            spark, f"{location}/quarantine", schemas.REJECTED_MESSAGES_SCHEMA
        )
        self.histograms = HistogramTable(spark, f"{location}/histograms")
        self.store = ResultStore(spark, f"{location}/store")
        self.backup = ResultStore(spark, f"{location}/backup")
        self.chart_folder = f"{location}/charts"
        self._file_lists = PartTable(
            spark, f"{location}/published_files", "origin string"
        )

    def run(self, lines_df: DataFrame) -> DataFrame:
        """Run all stages on the input files and return the data points of the updated charts."""
        self._publish_new_files(lines_df)
        points_df = build_chart_series(
            to_typed_rows(create_empty_df(self.spark, schemas.STORED_ROWS_SCHEMA))
        )

        def process_batch(log_df: DataFrame, label: str) -> None:
            nonlocal points_df
            points_df = points_df.unionByName(self._process(log_df, label))

        while poll_once(self.topic, self.progress, process_batch):
            pass
        return points_df

    def statistics(self) -> DataFrame:
        """Return the stored results, with one row per station and month."""
        return self.store.results(f"{schemas.MONTHLY_RESULT_SCHEMA}, readings bigint")

    def _publish_new_files(self, lines_df: DataFrame) -> None:
        """Publish files that have not been published yet.

        The file manifest is written first, and counts as committed only once the topic has a part
        with the same label.
        """
        published_labels = set(map(label_of, self.topic.log.live_parts()))
        manifests = [
            part
            for part in self._file_lists.live_parts()
            if label_of(part) in published_labels
        ]
        origin = F.col("file_id").cast("string")
        headers_df = deliveries.parse_headers(lines_df).withColumn("origin", origin)
        headers_df = materialize(
            headers_df.join(self._file_lists.read(manifests), "origin", "left_anti")
        )
        if not headers_df.isEmpty():
            label = self._file_lists.new_label()
            self._file_lists.append(headers_df.select("origin"), label)
            publish_deliveries(lines_df, self.topic, label, headers_df.drop("origin"))

    def _process(self, log_df: DataFrame, label: str) -> DataFrame:
        """Merge a batch into the histograms and refresh the affected statistics, charts and backup."""
        with cached(
            messages.validate_messages(log_df.drop("origin"), clock_times_only=True)
        ) as validated_df:
            self.histograms.add(build_monthly_histogram(validated_df), label)
            self.quarantine.append_any(messages.rejected(validated_df), label)
        pruned_store = self._files_of(self.histograms.parts.years_of(label))
        updated_stats_df = summarize_months(
            self.histograms.changed_by(label, schemas.STATION_MONTH_KEY)
        )
        station_bucket = floor_div(F.col("station_id"), _STATIONS_PER_FILE)
        pruned_store.replace(
            updated_stats_df,
            schemas.STORE_KEY,
            F.format_string("year-%d_%d.csv", "year", station_bucket),
        )

        chart_keys_df = self.histograms.added(label).select(*CHART_KEY).distinct()
        results_df = to_typed_rows(pruned_store.read()).join(
            chart_keys_df, list(CHART_KEY), "left_semi"
        )
        if self.draw:
            write_images(results_df, self.chart_folder)
        points_df = write_series(results_df, self.chart_folder)
        if pruned_store.moved_rows() is None:
            self.backup.copy_in(pruned_store.csv_files())
        else:
            back_up(self.store, self.backup, keep_replaced_files=False)
        return points_df

    def _files_of(self, years: Sequence[int]) -> ResultStore:
        """Return a view of the store that prunes the files this job wrote for other years."""

        def may_contain_years(file_name: Column) -> Column:
            year = F.regexp_extract(file_name, r"^year-(\d+)_", 1)
            return year.isin("", *map(str, years))

        return ResultStore(self.spark, self.store.location, only=may_contain_years)
