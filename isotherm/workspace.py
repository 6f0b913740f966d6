"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from isotherm import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It may be unset only in local mode, where a temporary directory is used instead.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        folder = files.make_temp_directory(spark, Path(tempfile.gettempdir()).as_uri())
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty checkpoint subdirectory that lasts for the lifetime of the application."""
    return files.make_temp_directory(spark, get_checkpoint_dir(spark))


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly compute a DataFrame and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def stored(frame: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet in shared storage and read it back.

    Unlike a checkpoint, a Parquet table is compressed, has a known size and allows column pruning.
    """
    spark = frame.sparkSession
    location = f"{folder or create_scratch_dir(spark)}/{uuid4().hex}"
    frame.write.parquet(location)
    return spark.read.schema(frame.schema).parquet(location)


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a variant of :func:`stored` whose tables are deleted when the context exits."""
    with files.temporary_folder(spark, get_checkpoint_dir(spark)) as folder:
        yield partial(stored, folder=folder)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context. Lineage is kept, so lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
