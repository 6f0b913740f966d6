"""Queries for consumer offsets and lag, and the poll that advances the processor's offsets."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.jobs import processor
from isotherm.operators import offsets
from isotherm.operators.charts import find_changed_charts
from isotherm.operators.messages import decode_valid_messages
from isotherm.sources.data_folder import read_messages, read_table, table_path
from isotherm.sources.progress import ProgressFile, positions_to_df
from isotherm.sources.result_store import ResultStore
from isotherm.sources.topic import FolderTopic
from isotherm.workspace import create_scratch_dir


def process_new_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll once, append monthly statistics for unread messages as CSV, then commit the offsets."""
    store = ResultStore(spark, create_scratch_dir(spark))
    progress = _create_progress_file(spark, data_dir)
    return processor.process_new_messages(
        _open_folder_topic(spark, data_dir), store, progress
    )


def read_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the messages that the processor has not consumed yet."""
    columns = ["partition_id", "msg_offset", "start_offset", "appended_at", "payload"]
    return offsets.unread_messages(
        _read_message_log(spark, data_dir), _read_saved_offsets(spark, data_dir)
    ).select(columns)


def new_data_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each partition's end offset with its saved offset and flag those with new data."""
    return offsets.partition_status(
        _read_message_log(spark, data_dir), _read_saved_offsets(spark, data_dir)
    )


def changed_station_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the charts affected by unread messages, so that only those need re-rendering."""
    unread_df = offsets.unread_messages(
        read_messages(spark, data_dir), _read_saved_offsets(spark, data_dir)
    )
    return find_changed_charts(decode_valid_messages(unread_df))


def advance_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit the log's end offsets and return each partition's previous and new offset."""
    progress = _create_progress_file(spark, data_dir)
    previous_offsets_df = positions_to_df(spark, progress.read()).toDF(
        "partition_id", "previous_offset"
    )
    processor.seek_to_end(_open_folder_topic(spark, data_dir), progress)
    new_offsets_df = positions_to_df(spark, progress.read())
    return previous_offsets_df.join(new_offsets_df, "partition_id", "right").fillna(
        0, ["previous_offset"]
    )


def recover_offset_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover consumer offsets from all progress file versions and write out the unreadable ones."""
    versions_df = read_table(spark, data_dir, "offset_files")
    offsets.find_unreadable_progress_files(versions_df).write.parquet(
        f"{create_scratch_dir(spark)}/unreadable"
    )
    return offsets.recover_progress(offsets.parse_progress_entries(versions_df))


def unreadable_offset_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the progress file versions that no consumer can resume from, with the reason."""
    return offsets.find_unreadable_progress_files(
        read_table(spark, data_dir, "offset_files")
    )


def consumer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the backlog in messages and bytes per consumer and partition."""
    entries_df = offsets.parse_progress_entries(
        read_table(spark, data_dir, "offset_files")
    )
    return offsets.compute_backlog(
        _read_message_log(spark, data_dir), offsets.get_last_saved_offsets(entries_df)
    )


def expirable_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each partition all consumers have read, and its slowest consumer."""
    entries_df = offsets.parse_progress_entries(
        read_table(spark, data_dir, "offset_files")
    )
    return offsets.find_expirable_messages(
        _read_message_log(spark, data_dir), offsets.get_last_saved_offsets(entries_df)
    )


def processor_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the processor's consumer lag at each offset commit."""
    return offsets.compute_lag_history(
        _read_message_log(spark, data_dir), read_table(spark, data_dir, "saved_offsets")
    )


def offset_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges missing from the log, including those that expired unread."""
    return offsets.find_missing_offset_ranges(
        _read_message_log(spark, data_dir), _read_saved_offsets(spark, data_dir)
    )


def _read_message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages")


def _open_folder_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    return FolderTopic(spark, table_path(data_dir, "topic_messages"))


def _read_saved_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return offsets.get_max_saved_offsets(read_table(spark, data_dir, "saved_offsets"))


def _create_progress_file(spark: SparkSession, data_dir: str) -> ProgressFile:
    """Create a scratch progress file initialized with the processor's highest saved offsets."""
    progress = ProgressFile(spark, f"{create_scratch_dir(spark)}/progress.json")
    progress.advance(dict(_read_saved_offsets(spark, data_dir).collect()))
    return progress
