"""Streaming services that monitor ingest rates, traffic bursts and station inactivity."""

from abc import abstractmethod
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.times import interval
from isotherm.operators.lateness import POLL_INTERVAL
from isotherm.operators.messages import decode, payload_bytes
from isotherm.operators.readings import has_station_and_time, is_valid_reading
from isotherm.operators.sessions import (
    TIMESTAMP_RESOLUTION,
    TOPIC_IDLE_TIMEOUT,
    merge_spans,
    to_spans,
)
from isotherm.sources.parts import UpsertTable
from isotherm.streaming.service import Service
from isotherm.workspace import cached

STATION_IDLE_TIMEOUT = timedelta(hours=48)

_SPAN_FIELDS = "first_at timestamp_ntz, last_at timestamp_ntz"


class IngestRates(Service):
    """Count messages, bytes and rejects per partition in 2-minute windows sliding by 10 seconds."""

    stateful = True

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._table = UpsertTable(
            spark,
            f"{location}/rates",
            "partition_id bigint, period_start timestamp_ntz, "
            "messages bigint, payload_bytes bigint, rejected bigint",
            ["partition_id", "period_start"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        sliding_window = F.window(
            "appended_at",
            f"{TOPIC_IDLE_TIMEOUT.seconds} seconds",
            f"{POLL_INTERVAL.seconds} seconds",
        )
        return (
            decode(stream)
            .withColumns({"size": payload_bytes(), "is_rejected": ~is_valid_reading()})
            .groupBy("partition_id", sliding_window)
            .agg(
                F.count("*").alias("messages"),
                F.sum("size").alias("payload_bytes"),
                F.count_if("is_rejected").alias("rejected"),
            )
            .withColumn("period_start", F.col("window.start"))
            .drop("window")
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._table.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        """Return the metrics for every non-empty window, as of the last batch."""
        return self._table.read()


class SessionTracker(Service):
    """Maintain a session table in which new rows extend sessions and late rows may merge them.

    Spark's ``session_window`` requires a grouping key and a watermark, which drops late rows. Here
    the session table is the state: each batch's spans are merged with the stored sessions that are
    within ``max_gap`` of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        keys: Sequence[str],
        max_gap: timedelta,
    ):
        super().__init__(spark, location)
        self.keys = list(keys)
        self.max_pause = max_gap
        self._table = UpsertTable(
            spark, f"{location}/sessions", schema, [*keys, "first_at"]
        )

    @abstractmethod
    def spans(self, batch: DataFrame) -> DataFrame:
        """Aggregate a batch into time spans."""

    @abstractmethod
    def totals(self) -> list[Column]:
        """Return the aggregate expressions for the remaining columns when spans are merged."""

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self._table.has_update(batch_id):
            return
        with cached(self.spans(batch).drop("slot")) as new_spans_df:
            earliest_start = new_spans_df.agg(F.min("first_at")).scalar()
            candidates_df = self._table.read().filter(
                F.col("last_at") + interval(self.max_pause) >= earliest_start
            )
            if self.keys:
                candidates_df = candidates_df.join(
                    new_spans_df.select(self.keys).distinct(), self.keys, "left_semi"
                )
            merged_df = merge_spans(
                candidates_df.unionByName(new_spans_df),
                self.keys,
                self.max_pause,
                *self.totals(),
            )
            self._table.upsert(merged_df, batch_id, remove=candidates_df)


class TopicBursts(SessionTracker):
    """Sessionize topic traffic into producer runs, using a two-minute inactivity gap."""

    def __init__(self, spark: SparkSession, location: str):
        schema = f"{_SPAN_FIELDS}, messages bigint, partition_ids array<bigint>"
        super().__init__(
            spark, location, schema, [], TOPIC_IDLE_TIMEOUT - TIMESTAMP_RESOLUTION
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select("partition_id", "appended_at")

    def spans(self, batch: DataFrame) -> DataFrame:
        message_count = F.count("*").alias("messages")
        partition_ids = F.collect_set("partition_id").alias("partition_ids")
        return to_spans(
            batch,
            self.keys,
            "appended_at",
            self.max_pause,
            message_count,
            partition_ids,
        )

    def totals(self) -> list[Column]:
        partition_ids = F.array_distinct(
            F.flatten(F.collect_set(F.sort_array("partition_ids")))
        )
        return [
            F.sum("messages").alias("messages"),
            partition_ids.alias("partition_ids"),
        ]

    def result(self) -> DataFrame:
        """Return all bursts so far. The latest one may still be open."""
        return self._table.read().select(
            "first_at",
            "last_at",
            (F.col("last_at") + interval(TOPIC_IDLE_TIMEOUT)).alias("idle_at"),
            "messages",
            F.array_size("partition_ids").cast("bigint").alias("partitions"),
        )


class StationSessions(SessionTracker):
    """Sessionize a stream of readings into periods of continuous reporting per station."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        max_gap: timedelta = STATION_IDLE_TIMEOUT,
    ):
        schema = f"station_id bigint, {_SPAN_FIELDS}, readings bigint"
        super().__init__(spark, location, schema, ["station_id"], max_gap)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(has_station_and_time()).select("station_id", "measured_at")

    def spans(self, batch: DataFrame) -> DataFrame:
        reading_count = F.count("*").alias("readings")
        return to_spans(batch, self.keys, "measured_at", self.max_pause, reading_count)

    def totals(self) -> list[Column]:
        return [F.sum("readings").alias("readings")]

    def result(self) -> DataFrame:
        """Return all sessions so far, each with the time its station is considered inactive."""
        silent_at = (F.col("last_at") + interval(self.max_pause)).alias("silent_at")
        return self._table.read().select(
            "station_id", "first_at", "last_at", silent_at, "readings"
        )
