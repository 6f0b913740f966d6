"""Ingestion queries: convert source files and archived readings to messages, and back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.jobs import ingest
from isotherm.jobs.archive import merge_into_archive
from isotherm.jobs.corrections import CorrectedStore
from isotherm.operators import messages, wide
from isotherm.operators.readings import latest_deliveries, filter_valid_readings
from isotherm.operators.skew import repartition_small_scan
from isotherm.sources.archive import YearArchive
from isotherm.sources.data_folder import read_csv_lines, read_messages, read_table
from isotherm.sources.topic import FolderTopic
from isotherm.workspace import create_scratch_dir


def ingest_csv_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one JSON message per measurement in the CSV files, and read the messages back."""
    topic = FolderTopic(spark, f"{create_scratch_dir(spark)}/topic")
    ingest.publish_deliveries(read_csv_lines(spark, data_dir), topic)
    parsed_df = messages.parse_payloads(topic.read(), "string", "bigint", "double")
    return parsed_df.select(
        F.col("timestamp").alias("time_text"), "station_id", "temperature"
    )


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each CSV file's header, bad lines and bad cells, and quarantine the invalid data."""
    lines = read_csv_lines(spark, data_dir)
    return ingest.validate_deliveries(lines, f"{create_scratch_dir(spark)}/quarantine")


def reprocess_changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly statistics after applying corrections from later deliveries.

    Loads the earlier half of the deliveries and then the full set, simulating a job rerun over a
    directory that has received new files.
    """
    lines = read_csv_lines(spark, data_dir)
    store = CorrectedStore(spark, create_scratch_dir(spark), file_id_type="bigint")
    cutoff_file_id = lines.agg(F.avg("file_id")).first()[0]
    store.load(lines.filter(F.col("file_id") <= cutoff_file_id))
    store.load(lines)
    return store.statistics()


def unpivot_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot a table with one column per station into one row per measurement."""
    return wide.unpivot(read_table(spark, data_dir, "wide_readings"))


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive to a topic, and read each message back with its parsed fields."""
    topic = FolderTopic(spark, f"{create_scratch_dir(spark)}/topic")
    readings = repartition_small_scan(
        read_table(spark, data_dir, "readings"), "reading_id"
    )
    ingest.publish_readings(readings, topic)
    return messages.parse_payloads(topic.read(), "string", "bigint", "float").select(
        F.col("origin").cast("bigint").alias("reading_id"),
        F.col("payload").cast("string"),
        F.col("timestamp").cast("timestamp_ntz").alias("measured_at"),
        "station_id",
        "temperature",
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's partition, offset and three decoded fields (null if unparseable)."""
    decoded_df = messages.decode(read_messages(spark, data_dir))
    return decoded_df.select(
        "partition_id", "msg_offset", "measured_at", "station_id", "temperature"
    )


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that would corrupt the statistics and list their rejection reasons."""
    messages_df = read_messages(spark, data_dir)
    rejected_df = ingest.quarantine_messages(
        messages_df, create_scratch_dir(spark)
    ).rejected
    return rejected_df.withColumn("payload_bytes", messages.payload_bytes()).drop(
        "payload"
    )


def message_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payload keys and value types that producers send, to detect schema drift."""
    return messages.profile_payload_fields(read_messages(spark, data_dir))


def dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by station and timestamp, keeping the latest valid delivery."""
    return latest_deliveries(
        filter_valid_readings(read_table(spark, data_dir, "readings"))
    )


def archive_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all readings partitioned by year, with calendar keys, and read the archive back."""
    archive = YearArchive(spark, create_scratch_dir(spark))
    archive.write_years(read_table(spark, data_dir, "readings"))
    return archive.read()


def merge_topic_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's measurements into the archive and report the outcome for each row."""
    messages_df = read_messages(spark, data_dir)
    return merge_into_archive(
        messages_df, create_scratch_dir(spark), read_table(spark, data_dir, "readings")
    )
