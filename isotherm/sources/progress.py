"""How far a consumer has read: a JSON file like ``{"temperature": {"0": 120, "3": 77}}``.

It holds one number per partition of the topic, however many messages there are.
"""

import hashlib
import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm import files, schemas
from isotherm.operators import offsets
from isotherm.sources.tables import create_local_df


def positions_to_df(spark: SparkSession, positions: Mapping[int, int]) -> DataFrame:
    """Convert consumer positions to a DataFrame of ``partition_id`` and ``next_offset``."""
    schema = "partition_id bigint, next_offset bigint"
    return create_local_df(spark, schema, list(positions), list(positions.values()))


@dataclass(frozen=True)
class PollRange:
    """A fixed offset range per partition, from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: dict[int, int]
    end: dict[int, int]

    @property
    def label(self) -> str:
        """A deterministic label for the poll's output, stable across retries."""
        range_json = json.dumps([self.start, self.end], sort_keys=True)
        return f"poll-{hashlib.sha256(range_json.encode()).hexdigest()[:24]}"

    def cut(self, unread_df: DataFrame) -> DataFrame:
        """Keep messages before the end offsets, leaving later arrivals for the next poll."""
        end_offsets_df = F.broadcast(positions_to_df(unread_df.sparkSession, self.end))
        in_range = F.col("msg_offset") < F.col("next_offset")
        return (
            unread_df.join(end_offsets_df, "partition_id")
            .filter(in_range)
            .drop("next_offset")
        )


class ProgressFile:
    """Stores a consumer's committed offsets, with its in-flight range in a sidecar file."""

    def __init__(
        self, spark: SparkSession, location: str, topic_name: str = schemas.TOPIC_NAME
    ):
        self.spark = spark
        self.location = location
        self.topic_name = topic_name

    def read(self) -> dict[int, int]:
        """Return the next offset to read for each partition with a committed offset."""
        return _with_int_keys(
            files.read_json(self.spark, self.location).get(self.topic_name, {})
        )

    def advance(self, positions: Mapping[int, int]) -> None:
        """Commit offsets without rewinding any, preserving other partitions and topics."""
        offsets_by_topic = files.read_json(self.spark, self.location)
        committed = _with_int_keys(offsets_by_topic.get(self.topic_name, {}))
        for partition, offset in positions.items():
            committed[partition] = max(offset, committed.get(partition, offset))
        offsets_by_topic[self.topic_name] = dict(sorted(committed.items()))
        files.write_json_atomic(self.spark, self.location, offsets_by_topic)

    def claim(self, unread_df: DataFrame) -> PollRange | None:
        """Reserve the offset range for the next poll, or return None if there is nothing to read.

        The range is persisted before processing starts. If the consumer stops before committing,
        it replays the same range even if new messages have arrived in the meantime.
        """
        start = self.read()
        claim_location = f"{self.location}.claim"
        last_claim = files.read_json(self.spark, claim_location)
        if last_claim and _with_int_keys(last_claim["start"]) == start:
            return PollRange(start, _with_int_keys(last_claim["end"]))
        end = dict(offsets.get_end_offsets(unread_df).collect())
        if not end:
            return None
        files.write_json_atomic(
            self.spark, claim_location, {"start": start, "end": end}
        )
        return PollRange(start, end)


def _with_int_keys(positions: Mapping[str, int]) -> dict[int, int]:
    return {int(partition): offset for partition, offset in positions.items()}
