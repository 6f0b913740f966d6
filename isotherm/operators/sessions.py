"""Sessionization: group rows into sessions that end when the gap between rows exceeds a limit.

Rows are first pre-aggregated into *spans* (``first_at`` to ``last_at``), one per time bucket, and
then merged into sessions. A session is itself a span, so results can be updated incrementally with
new or late-arriving rows.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.times import day_of, interval, time_bucket_index
from isotherm.operators.ordered import PRECEDING_FRAME, MergeableAggregate, with_totals
from isotherm.operators.skew import Chunks

TIMESTAMP_RESOLUTION = timedelta(microseconds=1)

# The topic is considered idle after this long without a message.
TOPIC_IDLE_TIMEOUT = timedelta(seconds=120)


def to_spans(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_gap: timedelta,
    *aggregations: Column
) -> DataFrame:
    """Aggregate to one span per key and time bucket. No gap in a bucket can exceed ``max_gap``."""
    bucket = time_bucket_index(F.col(time_col), max_gap + TIMESTAMP_RESOLUTION).alias(
        "slot"
    )
    return df.groupBy(*keys, bucket).agg(
        F.min(time_col).alias("first_at"),
        F.max(time_col).alias("last_at"),
        *aggregations
    )


def with_session(
    spans: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Add a ``session`` column with the start time of each span's session. Spans may overlap.

    A key has at most one new span per time bucket, so the time range bounds its window size. With
    no keys, the data is chunked by day to avoid processing it all in a single task.
    """
    order_by = ["first_at", "last_at"]
    chunks = None if keys else Chunks.by(day_of(F.col("first_at")))
    max_prior_end = {
        "reach": MergeableAggregate(F.max, F.col("last_at"), PRECEDING_FRAME)
    }
    within_gap = F.col("first_at") - F.col("reach") <= interval(max_gap)
    session_start = {
        "session": MergeableAggregate(
            F.max, F.when(within_gap, None).otherwise(F.col("first_at"))
        )
    }
    return (
        spans.transform(with_totals, keys, order_by, chunks, max_prior_end)
        .transform(
            with_totals,
            keys,
            [*order_by, F.asc_nulls_first("reach")],
            chunks,
            session_start,
        )
        .drop("reach")
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], max_gap: timedelta, *aggregations: Column
) -> DataFrame:
    """Return one row per key and session with ``first_at``, ``last_at`` and the aggregations."""
    return (
        with_session(spans, keys, max_gap)
        .groupBy(*keys, "session")
        .agg(F.max("last_at").alias("last_at"), *aggregations)
        .withColumnRenamed("session", "first_at")
    )
