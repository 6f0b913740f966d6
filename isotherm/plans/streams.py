"""Queries that run each streaming service over a full replay of a recorded table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.operators.messages import parse_payloads
from isotherm.sources.csv_files import (
    write_delivery_files,
    extract_delivery_file_id,
    watch_folder,
)
from isotherm.sources.data_folder import (
    read_table,
    replay_in_batches,
    replay_messages,
    replay_table,
)
from isotherm.sources.topic import FolderTopic
from isotherm.streaming.archiving import TopicArchiver
from isotherm.streaming.charts import ChartRefresher
from isotherm.streaming.closing import MonthCloser
from isotherm.streaming.deliveries import DeliveryPublisher
from isotherm.streaming.holding import MAX_TIMESTAMP
from isotherm.streaming.measurements import (
    Deduplicator,
    LatestReadings,
    LiveStatistics,
    RecordAlerts,
)
from isotherm.streaming.monitoring import IngestRates, StationSessions, TopicBursts
from isotherm.streaming.polls import PollProcessor
from isotherm.streaming.service import run_with_retries
from isotherm.streaming.spikes import SpikeAlerts
from isotherm.workspace import create_scratch_dir


def poll_and_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly statistics that the processor appends for each ten-second poll."""
    service = PollProcessor(spark, create_scratch_dir(spark))
    service.catch_up(replay_messages(spark, data_dir), MAX_TIMESTAMP)
    return service.result()


def charts_after_idle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the charts that the chart service refreshes each time the topic becomes idle."""
    service = ChartRefresher(spark, create_scratch_dir(spark))
    service.catch_up(replay_messages(spark, data_dir), MAX_TIMESTAMP)
    return service.result()


def stream_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one row of exact statistics per station-month, updated on each micro-batch."""
    service = LiveStatistics(spark, create_scratch_dir(spark))
    service.catch_up(replay_in_batches(spark, data_dir, "topic_messages", batches=3))
    return service.result()


def stream_csv_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish CSV files from a landing directory and summarize messages per file and station."""
    scratch_dir = create_scratch_dir(spark)
    write_delivery_files(
        read_table(spark, data_dir, "csv_lines"), f"{scratch_dir}/landing"
    )
    topic = FolderTopic(spark, f"{scratch_dir}/topic")
    DeliveryPublisher(spark, scratch_dir, topic).catch_up(
        watch_folder(spark, f"{scratch_dir}/landing")
    )
    return (
        parse_payloads(topic.read(), "string", "bigint", "double")
        .groupBy(
            extract_delivery_file_id(F.col("origin")).alias("file_id"), "station_id"
        )
        .agg(
            F.count("*").alias("messages"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
        )
    )


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic's measurements so that each is written only once."""
    service = Deduplicator(spark, create_scratch_dir(spark))
    service.catch_up(replay_messages(spark, data_dir))
    return service.result()


def stream_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest measurement, unaffected by replays of older data."""
    service = LatestReadings(spark, create_scratch_dir(spark))
    service.catch_up(replay_messages(spark, data_dir))
    return service.result()


def stream_record_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages outside the historical range for their station and calendar month."""
    service = RecordAlerts(spark, create_scratch_dir(spark))
    service.learn_limits(read_table(spark, data_dir, "readings"))
    service.catch_up(replay_messages(spark, data_dir))
    return service.result()


def stream_ingest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-partition throughput and rejects in two-minute windows sliding by ten seconds."""
    service = IngestRates(spark, create_scratch_dir(spark))
    service.catch_up(replay_messages(spark, data_dir))
    return service.result()


def stream_topic_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the topic's traffic into producer runs using a two-minute inactivity gap."""
    service = TopicBursts(spark, create_scratch_dir(spark))
    service.catch_up(replay_table(spark, data_dir, "topic_messages"))
    return service.result()


def stream_station_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's sessions of continuous reporting and when they ended."""
    service = StationSessions(spark, create_scratch_dir(spark))
    service.catch_up(replay_table(spark, data_dir, "readings"))
    return service.result()


def stream_close_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalize and publish each station-month once, 48 hours after the month ends."""
    service = MonthCloser(spark, create_scratch_dir(spark))
    service.catch_up(replay_table(spark, data_dir, "readings"))
    return service.result()


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live topic's spike alerts not retracted by a late or corrected message."""
    service = SpikeAlerts(spark, create_scratch_dir(spark))
    service.catch_up(replay_in_batches(spark, data_dir, "live_messages", batches=3))
    return service.result()


def stream_archive_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all raw messages in the topic and summarize them by partition and day."""
    service = TopicArchiver(spark, create_scratch_dir(spark))
    stream_df = replay_in_batches(spark, data_dir, "topic_messages", batches=3)
    run_with_retries(lambda: service.catch_up(stream_df))
    return service.result()
