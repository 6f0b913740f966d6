"""Base class for streaming services: storage location, checkpointing and run modes."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta
from time import sleep

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from isotherm.operators.lateness import POLL_INTERVAL
from isotherm.workspace import cached

logger = logging.getLogger(__name__)

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

# State is never evicted, so keep it on disk in RocksDB unless the session overrides this.
STATE_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


class Service(ABC):
    """A streaming query that stores its checkpoint and tables under one location.

    Spark replays an interrupted micro-batch with the same batch ID. Services write idempotently by
    batch ID, so stopping at any point neither loses nor duplicates data.
    """

    # True if ``transform`` aggregates, in which case each batch contains the updated rows.
    stateful = False

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``write_batch``."""
        return stream

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream. Must be idempotent."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query with the given trigger, resuming from its checkpoint."""
        with _apply_session_defaults(self.spark, STATE_DEFAULTS):
            return (
                self.transform(stream)
                .writeStream.outputMode("update" if self.stateful else "append")
                .option("checkpointLocation", f"{self.location}/checkpoint")
                .foreachBatch(
                    self._write_changes if self.stateful else self.write_batch
                )
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all currently available data, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    def serve(self, stream: DataFrame) -> None:
        """Poll for new data every ten seconds, retrying failures with :func:`run_with_retries`."""
        while True:
            run_with_retries(lambda: self._serve_for_a_while(stream))
            sleep(POLL_INTERVAL.seconds)

    def _serve_for_a_while(self, stream: DataFrame) -> None:
        """Run the query until it fails. A failure after a completed batch resets the retry count."""
        query = self.start(stream, processingTime=f"{POLL_INTERVAL.seconds} seconds")
        try:
            query.awaitTermination()
        except StreamingQueryException:
            if not query.lastProgress:
                raise
            logger.exception("The query failed and will be restarted")

    def _write_changes(self, batch: DataFrame, batch_id: int) -> None:
        """Evaluate the batch exactly once to commit its state, even on a replay, then write it."""
        with cached(batch):
            batch.count()
            self.write_batch(batch, batch_id)


def run_with_retries(
    action: Callable[[], None],
    retry_delay: timedelta = POLL_INTERVAL,
    max_attempts: int = 5,
) -> None:
    """Run an action, retrying after a delay. Re-raise after ``max_attempts`` consecutive failures."""
    for attempt in range(1, max_attempts + 1):
        try:
            return action()
        except (PySparkException, Py4JError, OSError) as error:
            if attempt == max_attempts:
                raise
            logger.warning("Attempt %d of %d failed: %s", attempt, max_attempts, error)
        sleep(retry_delay.total_seconds())


def batch_label(batch_id: int) -> str:
    """Return the label under which a batch is written."""
    return f"batch-{batch_id}"


@contextmanager
def _apply_session_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Temporarily set defaults for unset config keys. A query copies the config when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
