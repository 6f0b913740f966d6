"""The message log between producers and consumers, backed by a Kafka topic or a directory.

Both backends accept DataFrames with a ``payload`` (bytes) and an ``origin`` (a string identifying
the source file or reading). Both return ``partition_id``, ``msg_offset``, ``appended_at``,
``payload`` and ``origin``.
"""

import json
from collections.abc import Mapping
from itertools import accumulate
from typing import Protocol
from urllib.parse import parse_qs, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm import files, schemas
from isotherm.functions.numbers import floor_div
from isotherm.functions.times import to_utc
from isotherm.operators import offsets
from isotherm.sources.parts import PartTable
from isotherm.sources.progress import positions_to_df
from isotherm.sources.tables import create_local_df, stream_parquet
from isotherm.workspace import interim_tables

_SCHEMA = f"{schemas.MESSAGE_LOG_SCHEMA}, origin string"

# ``monotonically_increasing_id`` starts each task's IDs at its partition ID times this value.
_IDS_PER_TASK = 1 << 33

# Sentinel for the earliest retained message in Kafka's ``startingOffsets``.
_EARLIEST_OFFSET = -2

_MESSAGES_PER_CORE_AND_BATCH = 10_000_000


class Topic(Protocol):
    """Interface for publishing to and consuming from a message log."""

    def publish(self, messages_df: DataFrame, label: str | None = None) -> None:
        """Append messages. ``label`` is an idempotency key for backends that support one."""

    def read(self, start: Mapping[int, int] | None = None) -> DataFrame:
        """Read from each partition's ``start`` offset, or from the beginning if it has none."""

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of all existing and future messages."""


class FolderTopic:
    """A message log stored as Parquet files. Each publish is atomic."""

    def __init__(
        self, spark: SparkSession, location: str, partitions: int | None = None
    ):
        self.spark = spark
        self.log = PartTable(spark, location, _SCHEMA)
        self.partitions = partitions or spark.sparkContext.defaultParallelism

    def publish(self, messages_df: DataFrame, label: str | None = None) -> None:
        """Assign messages to partitions round-robin, with contiguous offsets and no shuffle.

        Each input split is first staged by its own task, which numbers its rows. The cumulative
        split sizes then give every message a global index that is stable across task retries.
        """
        label = label or self.log.new_label()
        if self.log.find_part(label):
            return
        split_id = F.spark_partition_id().cast("bigint")
        row_index = F.monotonically_increasing_id() - split_id * _IDS_PER_TASK
        with interim_tables(self.spark) as stage:
            staged_df = stage(
                messages_df.select(
                    "payload", "origin", split_id.alias("split"), row_index.alias("row")
                )
            )
            split_sizes = dict(sorted(staged_df.groupBy("split").count().collect()))
            *split_starts, message_count = accumulate(split_sizes.values(), initial=0)
            split_starts = create_local_df(
                self.spark,
                "split bigint, start bigint",
                list(split_sizes),
                split_starts,
            )
            global_index = F.col("start") + F.col("row")
            partition = global_index % self.partitions
            base_offset = F.lit(self._reserve(message_count, label))[
                partition.cast("int")
            ]
            records_df = staged_df.join(split_starts, "split").select(
                partition.alias("partition_id"),
                (base_offset + floor_div(global_index, self.partitions)).alias(
                    "msg_offset"
                ),
                to_utc(F.current_timestamp()).alias("appended_at"),
                "payload",
                "origin",
            )
            if message_count:
                self.log.append(records_df, label)

    def read(self, start: Mapping[int, int] | None = None) -> DataFrame:
        log_df = self.log.read()
        if not start:
            return log_df
        return offsets.unread_messages(
            log_df, positions_to_df(self.spark, start)
        ).select(log_df.columns)

    def stream(self) -> DataFrame:
        if not files.exists(self.spark, self.log.location):
            files.make_directory(self.spark, self.log.location)
        return stream_parquet(self.spark, self.log.location, _SCHEMA)

    def _reserve(self, message_count: int, label: str) -> list[int]:
        """Reserve offsets for a publish and return each partition's base offset.

        Offsets reserved by the previous publish are reused if its part was never committed.
        """
        reservation_path = f"{self.log.location}/_offsets.json"
        if reservation := files.read_json(self.spark, reservation_path):
            offsets_before = dict(
                reservation[
                    "after" if self.log.find_part(reservation["label"]) else "before"
                ]
            )
        else:
            offsets_before = dict(offsets.get_end_offsets(self.log.read()).collect())
        base_offsets = [
            offsets_before.get(partition, 0) for partition in range(self.partitions)
        ]
        offsets_after = offsets_before | {
            partition: base_offset
            + len(range(partition, message_count, self.partitions))
            for partition, base_offset in enumerate(base_offsets)
        }
        reservation = {
            "label": label,
            "before": list(offsets_before.items()),
            "after": list(offsets_after.items()),
        }
        files.write_json_atomic(self.spark, reservation_path, reservation)
        return base_offsets


class KafkaTopic:
    """A Kafka topic accessed through the ``spark-sql-kafka`` connector, with at-least-once delivery.

    Messages have no key, so a high-volume station is spread across all partitions; the origin is
    sent as a header. Kafka requires a starting offset for every partition, so unless ``partitions``
    is set, the partition count is fetched from the broker whenever a reader resumes.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str = schemas.TOPIC_NAME,
        partitions: int | None = None,
    ):
        self.spark = spark
        self.servers = bootstrap_servers
        self.name = name
        self.partitions = partitions

    def publish(self, messages_df: DataFrame, label: str | None = None) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "topic": self.name,
        }
        to_kafka_records(messages_df).write.format("kafka").options(**options).save()

    def read(self, start: Mapping[int, int] | None = None) -> DataFrame:
        options = self.reader_options(start)
        return from_kafka_records(
            self.spark.read.format("kafka").options(**options).load()
        )

    def stream(self) -> DataFrame:
        batch_size = (
            _MESSAGES_PER_CORE_AND_BATCH * self.spark.sparkContext.defaultParallelism
        )
        options = {**self.reader_options(), "maxOffsetsPerTrigger": batch_size}
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def count_partitions(self) -> int:
        """Fetch the partition count from the broker using the connector's bundled AdminClient."""
        properties = self.spark._jvm.java.util.Properties()
        properties.put("bootstrap.servers", self.servers)
        admin = self.spark._jvm.org.apache.kafka.clients.admin.AdminClient.create(
            properties
        )
        try:
            topics = admin.describeTopics([self.name]).allTopicNames().get()
            return len(topics[self.name].partitions())
        finally:
            admin.close()

    def reader_options(self, start: Mapping[int, int] | None = None) -> dict[str, str]:
        """Build Kafka source options. ``minPartitions`` splits large partitions across tasks."""
        starting_offsets = "earliest"
        if start:
            partitions = range(self.partitions or self.count_partitions())
            positions = {**dict.fromkeys(partitions, _EARLIEST_OFFSET), **start}
            starting_offsets = json.dumps({self.name: positions})
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "includeHeaders": "true",
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema."""
    origin_header = F.struct(
        F.lit("origin").alias("key"), F.col("origin").cast("binary").alias("value")
    )
    return messages_df.select(
        F.col("payload").alias("value"), F.array(origin_header).alias("headers")
    )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message log schema."""
    origin_header = F.get(
        F.filter("headers", lambda header: header["key"] == "origin"), 0
    )
    return records_df.select(
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        to_utc(F.col("timestamp")).alias("appended_at"),
        F.col("value").alias("payload"),
        origin_header["value"].cast("string").alias("origin"),
    )


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Open the topic at ``kafka://host:port/name[?partitions=N]`` or at a directory path."""
    url = urlsplit(address)
    if url.scheme != "kafka":
        return FolderTopic(spark, address)
    partitions = next(map(int, parse_qs(url.query).get("partitions", [])), None)
    return KafkaTopic(
        spark, url.netloc, url.path.strip("/") or schemas.TOPIC_NAME, partitions
    )
