"""Command-line interface. Each subcommand is a function whose parameters define its arguments.

A ``topic`` is a directory or ``kafka://host:port/name``. Other arguments are paths
on any file system that Spark can access.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm import schemas
from isotherm.jobs import maintenance
from isotherm.jobs.charts import draw_images, export_series
from isotherm.jobs.corrections import CorrectedStore
from isotherm.jobs.end_to_end import ChartRun
from isotherm.jobs.ingest import publish_deliveries, validate_deliveries
from isotherm.jobs.processor import process_new_messages
from isotherm.operators.store import compare_files
from isotherm.plans.catalog import discover_queries
from isotherm.session import build_session
from isotherm.sources.csv_files import read_lines, watch_folder
from isotherm.sources.parts import PartFolder
from isotherm.sources.progress import ProgressFile
from isotherm.sources.result_store import ResultStore
from isotherm.sources.tables import stream_parquet, write_csv
from isotherm.sources.topic import open_topic
from isotherm.streaming import measurements, monitoring
from isotherm.streaming.archiving import TopicArchiver
from isotherm.streaming.charts import ChartRefresher
from isotherm.streaming.closing import MonthCloser
from isotherm.streaming.deliveries import DeliveryPublisher
from isotherm.streaming.polls import PollProcessor
from isotherm.streaming.service import Service, run_with_retries
from isotherm.streaming.spikes import SpikeAlerts

TOPIC_SERVICES = {
    "processor": PollProcessor,
    "charts": partial(ChartRefresher, draw=True),
    "statistics": measurements.LiveStatistics,
    "dedup": measurements.Deduplicator,
    "latest": measurements.LatestReadings,
    "rates": monitoring.IngestRates,
    "bursts": monitoring.TopicBursts,
    "spikes": SpikeAlerts,
}
READING_SERVICES = {"sessions": monitoring.StationSessions, "close-months": MonthCloser}


def run(spark: SparkSession, csv_folder: str, location: str) -> None:
    """Run the full pipeline on wide CSV files to produce statistics, charts and a backup."""
    ChartRun(spark, location, draw=True).run(read_lines(spark, csv_folder))


def validate(spark: SparkSession, csv_folder: str, output: str) -> None:
    """Write a validation report for each CSV file and quarantine invalid lines and cells."""
    report_df = validate_deliveries(
        read_lines(spark, csv_folder), f"{output}/quarantine"
    )
    write_csv(report_df, f"{output}/report")


def ingest(spark: SparkSession, csv_folder: str, topic: str) -> None:
    """Publish one JSON message per measurement in wide CSV files."""
    publish_deliveries(read_lines(spark, csv_folder), open_topic(spark, topic))


def process(spark: SparkSession, topic: str, store: str, progress_file: str) -> None:
    """Poll the topic once, append monthly statistics for new messages, and commit the offsets."""
    appended_df = process_new_messages(
        open_topic(spark, topic),
        ResultStore(spark, store),
        ProgressFile(spark, progress_file),
    )
    print(f"Appended {appended_df.count()} rows")


def charts(spark: SparkSession, store: str, output: str) -> None:
    """Export the data series and render the image for each chart in a store."""
    result_store = ResultStore(spark, store)
    export_series(result_store, output)
    print(f"Drew {draw_images(result_store, output).count()} charts")


def correct(spark: SparkSession, csv_folder: str, location: str, output: str) -> None:
    """Upsert measurements from new and changed CSV files, then export the corrected statistics."""
    corrected_store = CorrectedStore(spark, location)
    corrected_store.load(read_lines(spark, csv_folder))
    write_csv(corrected_store.statistics(), output)


def backup(spark: SparkSession, store: str, backup_store: str) -> None:
    """Run a full backup of a store, overwriting the previous backup."""
    maintenance.back_up(ResultStore(spark, store), ResultStore(spark, backup_store))


def sync(spark: SparkSession, store: str, backup_store: str) -> None:
    """Run an incremental backup, copying only files that are missing or corrupt in the backup."""
    files_df = maintenance.back_up_incremental(
        ResultStore(spark, store), ResultStore(spark, backup_store)
    )
    files_df.groupBy("action").agg(F.count("*").alias("files")).orderBy("action").show()


def drill(spark: SparkSession, store: str, backup_store: str, output: str) -> None:
    """Rebuild a store from its backup alone, and report which charts would differ."""
    stores = ResultStore(spark, store), ResultStore(spark, backup_store)
    write_csv(maintenance.run_recovery_drill(*stores, output), f"{output}/report")


def verify(spark: SparkSession, store: str, backup_store: str) -> None:
    """Count the backup files that are intact, corrupt, missing, or present only in the backup."""
    store_dfs = (
        ResultStore(spark, path).read_whole(strict=False)
        for path in (store, backup_store)
    )
    comparison_df = compare_files(*store_dfs)
    comparison_df.groupBy("status").agg(F.count("*").alias("files")).orderBy(
        "status"
    ).show()


def restore(spark: SparkSession, store: str, backup_store: str) -> None:
    """Restore a store's missing files from its backup."""
    restored_df = maintenance.restore_missing_files(
        ResultStore(spark, store), ResultStore(spark, backup_store)
    )
    print(f"Restored {restored_df.count()} rows")


def compact(spark: SparkSession, store: str) -> None:
    """Compact a store into fewer files, dropping duplicate files."""
    maintenance.compact(ResultStore(spark, store))


def upsert(spark: SparkSession, topic: str, store: str, set_aside: str) -> None:
    """Recompute the months present in a topic and replace their partial rows in a store."""
    log_df = open_topic(spark, topic).read()
    maintenance.recompute_months(
        ResultStore(spark, store), log_df, ResultStore(spark, set_aside)
    )


def superseded(spark: SparkSession, location: str) -> None:
    """List the directories of a store or table that a rewrite has superseded."""
    for path in PartFolder(spark, location).superseded():
        print(path)


def watch(
    spark: SparkSession, csv_folder: str, topic: str, location: str, once: bool
) -> None:
    """Watch a directory and publish wide CSV files as they arrive."""
    publisher = DeliveryPublisher(spark, location, open_topic(spark, topic))
    _run_service(publisher, watch_folder(spark, csv_folder), once)


def serve(
    spark: SparkSession, service: str, source: str, location: str, once: bool
) -> None:
    """Run a streaming service on a topic, or on Parquet readings (sessions, close-months)."""
    if service in TOPIC_SERVICES:
        factory = TOPIC_SERVICES[service]
        stream_df = open_topic(spark, source).stream()
    else:
        factory = READING_SERVICES[service]
        stream_df = stream_parquet(spark, source, schemas.READINGS_SCHEMA)
    _run_service(factory(spark, location), stream_df, once)


def alert(
    spark: SparkSession, topic: str, readings: str, location: str, once: bool
) -> None:
    """Write alerts for messages outside the historical extremes in a Parquet table of readings."""
    alert_service = measurements.RecordAlerts(spark, location)
    alert_service.learn_limits(spark.read.parquet(readings))
    _run_service(alert_service, open_topic(spark, topic).stream(), once)


def archive(
    spark: SparkSession, topic: str, output: str, location: str, once: bool
) -> None:
    """Archive a topic's raw messages to the output directory, checkpointing to the given location."""
    _run_service(
        TopicArchiver(spark, location, output), open_topic(spark, topic).stream(), once
    )


def query(spark: SparkSession, name: str, data_dir: str, output: str) -> None:
    """Run a predefined query on a data directory and write the result as Parquet."""
    discover_queries()[name](spark, data_dir).write.parquet(output)


def queries() -> None:
    """List the predefined queries."""
    for name, query_fn in discover_queries().items():
        print(f"{name:27}{inspect.getdoc(query_fn).splitlines()[0]}")


COMMANDS = (
    run,
    validate,
    ingest,
    process,
    charts,
    correct,
    backup,
    sync,
    drill,
    verify,
    restore,
    compact,
    upsert,
    superseded,
    watch,
    serve,
    alert,
    archive,
    query,
    queries,
)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per function in ``COMMANDS``."""
    choices = {
        "service": [*TOPIC_SERVICES, *READING_SERVICES],
        "name": sorted(discover_queries()),
    }
    parser = argparse.ArgumentParser(
        prog="isotherm", epilog=__doc__.partition("\n\n")[2]
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for name in inspect.signature(command).parameters:
            if name == "once":
                subparser.add_argument(
                    "--once", action="store_true", help="catch up and stop"
                )
            elif name in choices:
                subparser.add_argument(
                    name, choices=choices[name], metavar=name, help="%(choices)s"
                )
            elif name != "spark":
                subparser.add_argument(name)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    command = args.pop("command")
    if "spark" in inspect.signature(command).parameters:
        args["spark"] = build_session()
    command(**args)


def _run_service(service: Service, stream_df: DataFrame, once: bool) -> None:
    if once:
        run_with_retries(lambda: service.catch_up(stream_df))
    else:
        service.serve(stream_df)
