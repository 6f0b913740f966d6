"""Publish measurements to the topic and quarantine invalid input."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.operators import deliveries, messages
from isotherm.operators.readings import filter_valid_readings
from isotherm.sources.tables import export_parquet
from isotherm.sources.topic import Topic


class QuarantineResult(NamedTuple):
    """The tables written by :func:`quarantine_messages`."""

    accepted: DataFrame
    rejected: DataFrame
    counts: DataFrame


def publish_deliveries(
    lines_df: DataFrame,
    topic: Topic,
    label: str | None = None,
    headers_df: DataFrame | None = None,
) -> None:
    """Publish one message per measurement in wide CSV files.

    Each message's origin is its file ID. Timestamps are sent unparsed and validated by consumers.
    Pass ``headers_df`` to publish only the files with those headers.
    """
    if headers_df is None:
        headers_df = deliveries.parse_headers(lines_df)
    measurements_df = deliveries.measurements(lines_df, headers_df)
    topic.publish(messages.encode(measurements_df, "time_text", "file_id"), label)


def publish_readings(readings_df: DataFrame, topic: Topic) -> None:
    """Replay valid archived readings to a topic losslessly, using the reading ID as the origin."""
    topic.publish(
        messages.encode(filter_valid_readings(readings_df), "measured_at", "reading_id")
    )


def validate_deliveries(lines_df: DataFrame, quarantine_path: str) -> DataFrame:
    """Write invalid lines and cells of wide CSV files to a new table and return a per-file report."""
    validated_df = deliveries.validate_lines(lines_df)
    deliveries.extract_validation_errors(validated_df).write.parquet(quarantine_path)
    return deliveries.build_file_reports(validated_df)


def quarantine_messages(log_df: DataFrame, location: str) -> QuarantineResult:
    """Split a log into accepted measurements and rejected messages, and count both per partition.

    A single partitioned write produces ``messages/verdict=accepted`` and
    ``messages/verdict=rejected``, so the log is decoded once and every message is written to
    exactly one of them.
    """
    verdict = F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    validated_df = messages.validate_messages(log_df).withColumn("verdict", verdict)
    written_df = export_parquet(
        validated_df, f"{location}/messages", partition_by=["verdict"]
    )
    is_accepted = F.col("verdict") == "accepted"
    counts_df = written_df.groupBy("partition_id").agg(
        F.count_if(is_accepted).alias("accepted"),
        F.count_if(~is_accepted).alias("rejected"),
    )
    return QuarantineResult(
        accepted=written_df.filter(is_accepted).drop("payload", "reason", "verdict"),
        rejected=messages.rejected(written_df.filter(~is_accepted)),
        counts=export_parquet(counts_df, f"{location}/counts"),
    )
