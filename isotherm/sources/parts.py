"""Tables that jobs append to incrementally.

A table is a directory of *parts*. Each part is written once under a label, so retrying a write
after a crash is idempotent. Rewriting the whole table creates a new *generation*, which readers
switch to as soon as it is committed::

    table/batch-0, table/batch-1                  before any rewrite
    table/generations/000001/base, .../batch-2    after the first rewrite
"""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm import files
from isotherm.sources.tables import create_empty_df

COMPACTION_THRESHOLD = 100

_GENERATIONS_DIR = "generations"
_BASE_DIR = "base"


def label_of(part: str) -> str:
    """Extract the label from a part's path."""
    return part.rpartition("/")[2]


class PartFolder:
    """Manages a table's parts and generations, independent of file format.

    Supports a single writer and any number of concurrent readers.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def live_paths(self) -> list[str]:
        """Return a list with the current generation's path, or an empty list if it has no data."""
        folder = self._current()
        has_parts = files.glob_exists(self.spark, f"{folder}/[!_.]*")
        return [folder] if has_parts or files.is_file(self.spark, folder) else []

    def live_parts(self) -> list[str]:
        """Return the paths of the parts in the current generation."""
        return files.glob(self.spark, f"{self._current()}/[!_.]*")

    def holds_only(self, label: str = _BASE_DIR) -> bool:
        """Return whether ``label`` is the only live part. Defaults to a rewrite's base part."""
        return [label_of(path) for path in self.live_parts()] == [label]

    def superseded(self) -> list[str]:
        """Return the paths that new readers no longer need, for a retention policy to expire."""
        generations = self._generations()
        root_paths = (
            files.glob(self.spark, f"{self.location}/[!_.]*") if generations else []
        )
        return [
            path for path in root_paths if label_of(path) != _GENERATIONS_DIR
        ] + generations[:-1]

    def find_part(self, label: str) -> str | None:
        """Return the path of the part with this label in any generation, or None if not found."""
        for folder in (self.location, f"{self.location}/{_GENERATIONS_DIR}/[0-9]*"):
            if matches := files.glob(self.spark, f"{folder}/{label}"):
                return matches[0]
        return None

    @staticmethod
    def new_label() -> str:
        """Generate a unique part label."""
        return f"load-{uuid4().hex}"

    def new_part(self, label: str | None = None) -> AbstractContextManager[str]:
        """Provide a staging directory that is committed as a new part if the block succeeds."""
        return files.staged(
            self.spark, f"{self._current()}/{label or self.new_label()}"
        )

    @contextmanager
    def new_generation(self) -> Iterator[str]:
        """Yield a staging directory that replaces the table's contents if the block succeeds."""
        latest = self._generations()[-1:]
        generation_id = int(label_of(latest[0])) + 1 if latest else 1
        with files.staged(
            self.spark, f"{self.location}/{_GENERATIONS_DIR}/{generation_id:06d}"
        ) as folder:
            yield f"{folder}/{_BASE_DIR}"

    def _generations(self) -> list[str]:
        return files.glob(self.spark, f"{self.location}/{_GENERATIONS_DIR}/[0-9]*")

    def _current(self) -> str:
        return (self._generations() or [self.location])[-1]


class PartTable(PartFolder):
    """A Parquet table with a fixed schema."""

    def __init__(self, spark: SparkSession, location: str, schema: str):
        super().__init__(spark, location)
        self.schema = schema

    def read(self, paths: Sequence[str] | None = None) -> DataFrame:
        """Read the current generation, or only the given paths."""
        paths = self.live_paths() if paths is None else paths
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append rows as a single part, skipping the write if the label already exists."""
        if label is None or self.find_part(label) is None:
            with self.new_part(label) as folder:
                self._write(df, folder)

    def append_any(self, df: DataFrame, label: str) -> None:
        """Like :meth:`append`, but skip empty input. ``df`` must be cheap to evaluate twice."""
        if not df.isEmpty():
            self.append(df, label)

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite the table. ``df`` may be derived from the table's current contents."""
        with self.new_generation() as folder:
            self._write(df, folder)

    def _write(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(folder)


class UpsertTable:
    """A merge-on-read table with one current row per key. Write cost depends only on update size.

    Each update is stored as a separate part, and reads select the latest row per key. Parts are
    compacted once there are ``fold_after`` of them, which bounds the rows stored for each key.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        keys: Sequence[str],
        fold_after: int = COMPACTION_THRESHOLD,
    ):
        self.parts = PartTable(
            spark, location, f"{schema}, version bigint, removed boolean"
        )
        self.keys = list(keys)
        self.fold_after = fold_after

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        return self._newest().drop("version", "removed")

    def has_update(self, version: int) -> bool:
        """Return whether update ``version`` has been applied."""
        return self.parts.find_part(f"update-{version}") is not None

    def upsert(
        self, updates_df: DataFrame, version: int, remove: DataFrame | None = None
    ) -> None:
        """Delete the keys in ``remove``, then upsert ``updates_df``. Idempotent per ``version``."""
        if len(self.parts.live_parts()) >= self.fold_after:
            self.parts.rewrite(self._newest().sortWithinPartitions(*self.keys))
        changes_df = updates_df.withColumn("removed", F.lit(False))
        if remove is not None:
            tombstones_df = remove.select(*self.keys, F.lit(True).alias("removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        versioned_df = changes_df.withColumn("version", F.lit(version).cast("bigint"))
        self.parts.append(versioned_df, f"update-{version}")

    def _newest(self) -> DataFrame:
        parts = self.parts.live_parts()
        df = self.parts.read(parts)
        if len(parts) > 1:
            precedence = F.col("version") * 2 + F.when(F.col("removed"), 0).otherwise(1)
            value_cols = [name for name in df.columns if name not in self.keys]
            df = df.groupBy(*self.keys).agg(
                *(F.max_by(c, precedence).alias(c) for c in value_cols)
            )
        return df.filter(~F.col("removed"))
