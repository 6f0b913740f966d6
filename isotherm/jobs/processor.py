"""Batch-mode processor: runs one poll per call and checkpoints its offsets in a JSON file."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from isotherm import schemas
from isotherm.operators import offsets
from isotherm.operators.messages import decode
from isotherm.operators.skew import repartition_small_scan
from isotherm.operators.statistics import (
    summarize_unfiltered,
    build_unfiltered_histogram,
)
from isotherm.sources.progress import ProgressFile
from isotherm.sources.result_store import ResultStore
from isotherm.sources.tables import create_empty_df
from isotherm.sources.topic import Topic
from isotherm.workspace import cached


def poll_once(
    topic: Topic, progress: ProgressFile, handler: Callable[[DataFrame, str], None]
) -> str | None:
    """Pass a fixed offset range of unread messages to ``handler``, then commit the offsets.

    ``handler`` also receives the poll's label. Returns that label, or None if there were no unread
    messages. After a crash, the same messages are replayed with the same label, so using the label
    as an idempotency key for writes gives exactly-once semantics.
    """
    unread_df = topic.read(progress.read())
    poll = progress.claim(unread_df)
    if poll is None:
        return None
    handler(poll.cut(repartition_small_scan(unread_df, "msg_offset")), poll.label)
    progress.advance(poll.end)
    return poll.label


def process_new_messages(
    topic: Topic, store: ResultStore, progress: ProgressFile
) -> DataFrame:
    """Append monthly statistics for the unread messages to the store, and return the new rows."""

    def append_statistics(messages: DataFrame, label: str) -> None:
        with cached(build_unfiltered_histogram(decode(messages))) as histogram:
            store.append(summarize_unfiltered(histogram), label)

    label = poll_once(topic, progress, append_statistics)
    if label is None:
        return create_empty_df(store.spark, schemas.MONTHLY_RESULT_SCHEMA)
    return store.results(schemas.MONTHLY_RESULT_SCHEMA, label)


def seek_to_end(topic: Topic, progress: ProgressFile) -> None:
    """Advance a consumer's offsets to the end of the log."""
    progress.advance(
        dict(offsets.get_end_offsets(topic.read(progress.read())).collect())
    )
