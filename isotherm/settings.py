"""Library-specific Spark settings. They affect execution plans but never results."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    """An integer setting that can be overridden in the session config under ``key``."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Keys with more rows than this are treated as skewed and split across tasks.
MAX_ROWS_PER_KEY = Setting("spark.isotherm.maxRowsPerKey", 200_000)

# Time series sorts use more than the session's shuffle partitions if rows per task would exceed this.
MAX_ROWS_PER_TASK = Setting("spark.isotherm.maxRowsPerTask", 2_000_000)

# The smaller side of a join is broadcast if its JSON-serialized size is at most this many bytes.
MAX_BROADCAST_BYTES = Setting("spark.isotherm.maxBroadcastBytes", 32 * 1024 * 1024)
