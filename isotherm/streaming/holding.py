"""Base class for services that buffer rows until they are due, then publish them exactly once."""

from abc import abstractmethod
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm import files
from isotherm.functions.times import time_literal
from isotherm.sources.parts import PartTable
from isotherm.streaming.service import Service, batch_label
from isotherm.workspace import cached

# Typical upper bound on the delay between a message being timestamped and becoming readable.
IN_FLIGHT_MARGIN = timedelta(seconds=10)

# Horizon to use once a log has ended, so that all of its rows are due.
MAX_TIMESTAMP = datetime.max

_HORIZON_FIELDS = ("horizon", "previous_horizon")


class Release(NamedTuple):
    """Write-ahead record of a publish: its batch range and the cutoff time (horizon) for due rows.

    Rows that were already due at ``previous_horizon`` are late arrivals.
    """

    number: int = 0
    first_batch: int = 0
    next_batch: int = 0
    horizon: datetime = datetime.min
    previous_horizon: datetime = datetime.min
    done: bool = False

    @property
    def label(self) -> str:
        """The label for all output written by this release."""
        return f"release-{self.number}"


class BufferingService(Service):
    """Stage batch summaries in an inbox table and publish the due rows in a separate *release*.

    A release runs after a full catch-up, so batches may arrive out of order. It is clock-driven, so
    it also runs while the stream is idle. A watermark would guarantee neither. Each release is
    persisted before it is executed, and an incomplete release is resumed first after a crash.
    """

    def __init__(self, spark: SparkSession, location: str, summary_schema: str):
        super().__init__(spark, location)
        self._inbox = PartTable(spark, f"{location}/inbox", summary_schema)
        self._waiting = PartTable(spark, f"{location}/waiting", summary_schema)
        self._release_file = f"{location}/release.json"

    @abstractmethod
    def summarize(self, batch: DataFrame) -> DataFrame:
        """Aggregate a batch into rows that match the summary schema."""

    @abstractmethod
    def with_due_time(self, summaries_df: DataFrame) -> DataFrame:
        """Add a ``due_at`` column to the full set of unpublished summaries."""

    @abstractmethod
    def publish(self, due_df: DataFrame, release: Release) -> None:
        """Write results for the due summaries, which may include late data. Must be idempotent."""

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._inbox.append(self.summarize(batch), batch_label(batch_id))

    def catch_up(self, stream: DataFrame, horizon: datetime | None = None) -> None:
        """Process all available data, then publish the rows due at ``horizon`` (default: now)."""
        started_at = datetime.now(UTC).replace(tzinfo=None)
        previous_release = self.last_release()
        self._carry_out(previous_release)
        super().catch_up(stream)

        next_batch = previous_release.next_batch
        while self._inbox.find_part(batch_label(next_batch)):
            next_batch += 1
        horizon = max(
            horizon or self.current_horizon(started_at), previous_release.horizon
        )
        batch_range = previous_release.next_batch, next_batch
        release = Release(
            previous_release.number + 1, *batch_range, horizon, previous_release.horizon
        )
        has_new_batches = next_batch > previous_release.next_batch
        if has_new_batches or not self._unpublished(release).filter("is_due").isEmpty():
            self._write_down(release)
            self._carry_out(release)

    def current_horizon(self, catch_up_started: datetime) -> datetime:
        """Return the time up to which the stream is complete after a catch-up."""
        return catch_up_started - IN_FLIGHT_MARGIN

    def last_release(self) -> Release:
        """Return the most recently persisted release, which may be incomplete."""
        record = files.read_json(self.spark, self._release_file)
        if not record:
            return Release()
        horizons = {key: datetime.fromisoformat(record[key]) for key in _HORIZON_FIELDS}
        return Release(**record | horizons)

    def _serve_for_a_while(self, stream: DataFrame) -> None:
        self.catch_up(stream)

    def _write_down(self, release: Release) -> None:
        horizons = {key: getattr(release, key).isoformat() for key in _HORIZON_FIELDS}
        files.write_json_atomic(
            self.spark, self._release_file, release._asdict() | horizons
        )

    def _carry_out(self, release: Release) -> None:
        if release.number and not release.done:
            with cached(self._unpublished(release)) as summaries_df:
                if not (due_df := summaries_df.filter("is_due")).isEmpty():
                    self.publish(due_df.drop("is_due"), release)
                pending_df = summaries_df.filter(~F.col("is_due")).drop(
                    "due_at", "is_due"
                )
                self._waiting.append_any(pending_df, release.label)
            self._write_down(release._replace(done=True))

    def _unpublished(self, release: Release) -> DataFrame:
        """Return the new batches and the previous release's pending rows, with an ``is_due`` flag."""
        batch_ids = range(release.first_batch, release.next_batch)
        paths = [self._inbox.find_part(batch_label(batch_id)) for batch_id in batch_ids]
        if pending_path := self._waiting.find_part(Release(release.number - 1).label):
            paths.append(pending_path)
        summaries_df = self.with_due_time(self._inbox.read(paths))
        return summaries_df.withColumn(
            "is_due", F.col("due_at") <= time_literal(release.horizon)
        )
