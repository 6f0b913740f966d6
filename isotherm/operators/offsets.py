"""Offset tracking for the message log: unread messages, missing offsets and consumer lag.

A topic has few partitions and each may be very large, so these operators never sort or join the
log by ``partition_id`` alone.
"""

from datetime import timedelta
from functools import reduce
from itertools import chain, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions.documents import json_object_as_map, with_parsed_json
from isotherm.functions.text import matches
from isotherm.functions.times import epoch_micros, to_micros
from isotherm.operators.messages import payload_bytes
from isotherm.operators.ordered import (
    KeyedSeries,
    MergeableAggregate,
    with_as_of_totals,
)
from isotherm.operators.skew import join_facts
from isotherm.schemas import TOPIC_NAME
from isotherm.workspace import materialize

# Maximum number of positions inlined into the query plan as literals. Above this, positions are
# joined and the pushdown filter is built from the minimum offsets of this many partition ranges.
MAX_INLINED_POSITIONS = 128

# Maximum number of lower bounds in the pushdown filter. Each adds a check per message, and a few
# dozen make the generated loop too large for the JVM to compile.
MAX_SCAN_BOUNDS = 12

PARTITION_ID_PATTERN = r"0|[1-9][0-9]{0,8}"

_WORD_BITS = 6
_WORD_SIZE = 1 << _WORD_BITS

# Bucket widths, chosen so that a bucket holds many messages but few saved positions.
_OFFSETS_PER_BUCKET = 256
_TIME_BUCKET_WIDTH = timedelta(seconds=10)


def get_max_saved_offsets(saves: DataFrame) -> DataFrame:
    """Return each partition's highest saved ``next_offset``, so that rewinds have no effect."""
    return saves.groupBy("partition_id").agg(F.max("next_offset").alias("next_offset"))


def get_end_offsets(log: DataFrame) -> DataFrame:
    """Return each partition's ``end_offset``, the offset of its last message plus one."""
    return log.groupBy("partition_id").agg(_end_offset())


def unread_messages(
    log: DataFrame, positions: DataFrame, max_inlined: int = MAX_INLINED_POSITIONS
) -> DataFrame:
    """Return messages at or after their partition's saved position, ``start_offset`` (default 0)."""
    log_with_starts, is_unread = _with_start_offsets(log, positions, max_inlined)
    return log_with_starts.filter(is_unread)


def partition_status(
    log: DataFrame, positions: DataFrame, max_inlined: int = MAX_INLINED_POSITIONS
) -> DataFrame:
    """Compare saved and end offsets per partition, and flag whether any is new or unchanged."""
    log_with_starts, _ = _with_start_offsets(log, positions, max_inlined)
    unread_count = F.count_if(F.col("msg_offset") >= F.col("start_offset"))
    status = (
        log_with_starts.groupBy("partition_id")
        .agg(_end_offset(), unread_count.alias("unread"))
        .join(
            positions.withColumnRenamed("next_offset", "saved_offset"),
            "partition_id",
            "full",
        )
        .fillna(0, ["saved_offset", "unread"])
        .select("partition_id", "saved_offset", "end_offset", "unread")
        .withColumn("has_new", F.col("unread") > 0)
    )
    is_unchanged = F.col("end_offset").isNotNull() & ~F.col("has_new")
    topic_flags = F.struct(
        F.bool_or("has_new").alias("any_new"),
        F.bool_or(is_unchanged).alias("any_unchanged"),
    )
    flagged = status.withColumn("overall", status.agg(topic_flags).scalar())
    return flagged.select(*status.columns, "overall.*")


def find_missing_offset_ranges(log: DataFrame, positions: DataFrame) -> DataFrame:
    """Find offset ranges missing between messages ("hole") or deleted while unread ("expired")."""
    runs = materialize(_find_contiguous_offset_runs(log))

    def missing_range_columns(first_missing: Column, kind: str) -> list[Column]:
        return [
            F.col("partition_id"),
            first_missing.alias("first_missing"),
            (F.col("first") - 1).alias("last_missing"),
            (F.col("first") - first_missing).alias("missing"),
            F.lit(kind).alias("kind"),
        ]

    holes = (
        KeyedSeries(runs, ["partition_id"], "first")
        .with_neighbours("last")
        .select(missing_range_columns(F.col("previous_last") + 1, "hole"))
    )
    expired = (
        runs.groupBy("partition_id")
        .agg(F.min("first").alias("first"))
        .join(positions, "partition_id", "left")
        .select(missing_range_columns(F.coalesce("next_offset", F.lit(0)), "expired"))
    )
    return holes.unionByName(expired).filter(F.col("missing") > 0)


def compute_lag_history(log: DataFrame, saves: DataFrame) -> DataFrame:
    """Compute the partition's end offset and the consumer lag as of each save."""
    saved_offsets = saves.groupBy("partition_id", "saved_at").agg(
        F.max("next_offset").alias("next_offset")
    )
    with_end_offsets = with_as_of_totals(
        log.withColumn("position", epoch_micros(F.col("appended_at"))),
        saved_offsets.withColumn("position", epoch_micros(F.col("saved_at"))),
        "partition_id",
        {"end_offset": MergeableAggregate(F.max, F.col("msg_offset") + 1)},
        to_micros(_TIME_BUCKET_WIDTH),
    )
    lag = F.col("end_offset") - F.col("next_offset")
    return with_end_offsets.select(
        *saved_offsets.columns, "end_offset", lag.alias("offsets_behind")
    )


def compute_backlog(log: DataFrame, positions: DataFrame) -> DataFrame:
    """Add the count, size and oldest append time of unread messages to any number of positions."""
    aggregates = {
        "unread": MergeableAggregate(F.sum, F.lit(1)),
        "unread_bytes": MergeableAggregate(F.sum, payload_bytes()),
        "oldest_unread_at": MergeableAggregate(F.min, F.col("appended_at")),
    }
    backlog = with_as_of_totals(
        log.withColumn("position", -F.col("msg_offset")),
        positions.withColumn("position", -F.col("next_offset")),
        "partition_id",
        aggregates,
        _OFFSETS_PER_BUCKET,
    )
    return backlog.select(*positions.columns, *aggregates).fillna(
        0, ["unread", "unread_bytes"]
    )


def find_expirable_messages(log: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the slowest consumer and the volume read by all, for each partition with consumers."""
    slowest = F.min(
        F.struct("next_offset", F.col("consumer_id").alias("slowest_consumer"))
    )
    min_offsets = positions.groupBy("partition_id").agg(slowest.alias("slowest"))
    min_offsets = materialize(min_offsets.select("partition_id", "slowest.*"))
    log_with_starts, _ = _with_start_offsets(log, min_offsets, MAX_INLINED_POSITIONS)
    consumed = (
        log_with_starts.filter(F.col("msg_offset") < F.col("start_offset"))
        .groupBy("partition_id")
        .agg(
            F.count("*").alias("messages"),
            F.sum(payload_bytes()).alias("payload_bytes"),
        )
    )
    return min_offsets.join(consumed, "partition_id", "left").fillna(
        0, ["messages", "payload_bytes"]
    )


def parse_progress_entries(
    progress_files: DataFrame, topic_name: str = TOPIC_NAME
) -> DataFrame:
    """Parse saved offsets from each consumer progress file version, skipping malformed entries."""
    topic_offsets = json_object_as_map(f"$['{topic_name}']")
    is_integer = F.schema_of_variant("value") == "BIGINT"
    return (
        with_parsed_json(progress_files, F.col("body"))
        .select(
            "consumer_id", "save_id", F.explode(topic_offsets).alias("key", "value")
        )
        .filter(matches(F.col("key"), PARTITION_ID_PATTERN) & is_integer)
        .select(
            "consumer_id",
            "save_id",
            F.col("key").try_cast("bigint").alias("partition_id"),
            F.try_variant_get("value", "$", "bigint").alias("next_offset"),
        )
        .filter(F.col("next_offset") >= 0)
    )


def find_unreadable_progress_files(
    progress_files: DataFrame, topic_name: str = TOPIC_NAME
) -> DataFrame:
    """Find the progress file versions a consumer cannot resume from, each with a ``reason``."""
    reason = (
        F.when(F.coalesce("body", F.lit("")) == "", "empty")
        .when(F.col("document").isNull(), "invalid_json")
        .when(json_object_as_map(f"$['{topic_name}']").isNull(), "topic_missing")
    )
    return (
        with_parsed_json(progress_files, F.col("body"))
        .select("save_id", "consumer_id", "saved_at", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def get_last_saved_offsets(entries: DataFrame) -> DataFrame:
    """Return the most recently saved ``next_offset`` per consumer and partition."""
    return entries.groupBy("consumer_id", "partition_id").agg(
        F.max_by("next_offset", "save_id").alias("next_offset")
    )


def recover_progress(entries: DataFrame) -> DataFrame:
    """Return the resume offset and rewind count per consumer and partition.

    ``forgotten`` flags partitions that are missing from the consumer's latest save.
    """
    keys = ["consumer_id", "partition_id"]
    latest_save_id = F.max("last_save").over(Window.partitionBy("consumer_id"))
    return (
        KeyedSeries(materialize(entries), keys, "save_id")
        .with_neighbours("next_offset")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("saves"),
            F.max("next_offset").alias("resume_offset"),
            F.max_by("next_offset", "save_id").alias("last_offset"),
            F.count_if(F.col("next_offset") < F.col("previous_next_offset")).alias(
                "rewinds"
            ),
            F.max("save_id").alias("last_save"),
        )
        .withColumn("forgotten", F.col("last_save") < latest_save_id)
        .drop("last_save")
    )


def _end_offset() -> Column:
    return (F.max("msg_offset") + 1).alias("end_offset")


def _with_start_offsets(
    log: DataFrame, positions: DataFrame, max_inlined: int
) -> tuple[DataFrame, Column]:
    """Return the log with ``start_offset`` added, and an efficient predicate for unread messages.

    Each message is compared with its own partition's position. Partitions with similar positions
    also share a lower bound that is pushed down to the Parquet scan to skip already consumed data.
    """
    partition = F.col("partition_id")
    offset = F.col("msg_offset")
    collected = dict(
        positions.select("partition_id", "next_offset").take(max_inlined + 1)
    )
    if len(collected) > max_inlined:
        start_offsets = positions.select(
            partition, F.col("next_offset").alias("start_offset")
        )
        log_with_starts = join_facts(log, start_offsets, ["partition_id"], "left")
        is_unread = _unread_pushdown_filter(positions, max_inlined) & (
            offset >= F.col("start_offset")
        )
        return log_with_starts.fillna(0, ["start_offset"]), is_unread
    saved_offsets = {
        key: value for key, value in collected.items() if None not in (key, value)
    }
    lookup = F.create_map(*map(F.lit, chain(*saved_offsets.items()))).cast(
        "map<bigint, bigint>"
    )
    start_offset = F.coalesce(F.try_element_at(lookup, partition), F.lit(0))
    groups = _coalesce_bounds(
        {
            key: saved_offsets[key]
            for key in sorted(saved_offsets, key=saved_offsets.get)
        }
    )
    predicates = [(offset >= bound) & partition.isin(keys) for keys, bound in groups]
    predicates.append(~partition.isin(*collected) & (offset >= 0))
    is_unread = (offset >= F.col("start_offset")) & reduce(or_, predicates)
    return log.withColumn("start_offset", start_offset), is_unread


def _unread_pushdown_filter(positions: DataFrame, max_ranges: int) -> Column:
    """Build a pushdown filter that reads each range of partition IDs from its lowest position."""
    partition = F.col("partition_id")
    offset = F.col("msg_offset")
    min_id, max_id = positions.agg(F.min(partition), F.max(partition)).first()
    width = (max_id - min_id) // max_ranges + 1
    ranges = positions.groupBy(partition - (partition - min_id) % width)
    range_stats = {
        start: stats
        for start, *stats in ranges.agg(F.count("*"), F.min("next_offset")).collect()
    }
    bounds = {}
    for start in range(min_id, max_id + 1, width):
        end, (count, min_offset) = min(start + width - 1, max_id), range_stats.get(
            start, (0, 0)
        )
        if min_offset is not None:
            bounds[start] = min_offset if count > end - start else min(min_offset, 0)
    predicates = (
        partition.between(starts[0], min(starts[-1] + width - 1, max_id))
        & (offset >= bound)
        for starts, bound in _coalesce_bounds(bounds)
    )
    return reduce(or_, predicates, (partition < min_id) | (partition > max_id))


def _coalesce_bounds(bounds: dict[int, int]) -> list[tuple[list[int], int]]:
    """Group consecutive keys, splitting where bounds differ most, and take each group's minimum."""
    keys, values = list(bounds), list(bounds.values())
    splits_by_gap = sorted(
        range(1, len(keys)), key=lambda i: -abs(values[i] - values[i - 1])
    )
    splits = sorted({0, *splits_by_gap[: MAX_SCAN_BOUNDS - 1], len(keys)})
    return [
        (keys[start:end], min(values[start:end])) for start, end in pairwise(splits)
    ]


def _find_contiguous_offset_runs(log: DataFrame) -> DataFrame:
    """Find runs of up to 64 contiguous offsets, from ``first`` to ``last`` inclusive.

    Offsets are packed into 64-bit bitmasks before the shuffle. A run starts at a set bit whose
    lower neighbour is clear and ends at a set bit whose upper neighbour is clear.
    """
    offset, mask = F.col("msg_offset"), F.col("mask")
    bit_index = offset.bitwiseAND(_WORD_SIZE - 1).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)

    def find_edge_indices(shifted_mask: Column) -> Column:
        edges = mask.bitwiseAND(F.bitwise_not(shifted_mask))
        indices = F.sequence(F.lit(0), F.lit(_WORD_SIZE - 1))
        return F.filter(indices, lambda index: F.getbit(edges, index) == 1)

    starts = F.when(mask == -1, F.lit([0])).otherwise(
        find_edge_indices(F.shiftleft(mask, 1))
    )
    ends = F.when(mask == -1, F.lit([_WORD_SIZE - 1])).otherwise(
        find_edge_indices(F.shiftrightunsigned(mask, 1))
    )
    return (
        log.groupBy("partition_id", offset.bitwiseAND(-_WORD_SIZE).alias("word"))
        .agg(F.bit_or(bit).alias("mask"))
        .select(
            "partition_id",
            "word",
            F.inline(F.arrays_zip(starts, ends)).alias("start", "end"),
        )
        .select(
            "partition_id",
            (F.col("word") + F.col("start")).alias("first"),
            (F.col("word") + F.col("end")).alias("last"),
        )
    )
