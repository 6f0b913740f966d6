"""File utilities for any Hadoop-compatible file system that the Spark session can access."""

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def _resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    fs = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(path)


def qualified_uri(spark: SparkSession, location: str) -> str:
    """Return a location as a fully qualified URI, defaulting to the session's scheme and host."""
    return _resolve(spark, location)[1].toUri().toASCIIString()


def qualified_path(spark: SparkSession, location: str) -> str:
    """Return the same location as :func:`qualified_uri`, but without percent-encoding."""
    return _resolve(spark, location)[1].toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at a location."""
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether a location is a regular file."""
    fs, path = _resolve(spark, location)
    return fs.isFile(path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    fs, path = _resolve(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, path = _resolve(spark, pattern)
    return bool(fs.globStatus(path))


def count_input_files(df: DataFrame) -> int:
    """Count a DataFrame's input files without transferring their names from the JVM."""
    return len(df._jdf.inputFiles())


def glob_alternation(values: Iterable[object]) -> str:
    """Build a ``{a,b,c}`` glob alternation. Values are not escaped, so use plain words or numbers."""
    return "{" + ",".join(map(str, values)) + "}"


def make_directory(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, path = _resolve(spark, location)
    fs.mkdirs(path)


def make_temp_directory(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    fs, path = _resolve(spark, f"{parent}/isotherm-{uuid4().hex}")
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return path.toString()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a uniquely named directory that is deleted when the context exits."""
    fs, path = _resolve(spark, make_temp_directory(spark, parent))
    try:
        yield path.toString()
    finally:
        fs.cancelDeleteOnExit(path)
        fs.delete(path, True)


@contextmanager
def staged(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a hidden staging directory and rename it to ``location`` if the block succeeds."""
    fs, target_path = _resolve(spark, location)
    _, staging_path = _resolve(
        spark, f"{target_path.getParent().toString()}/_staging/{uuid4().hex}"
    )
    try:
        yield staging_path.toString()
        if fs.exists(target_path) or not fs.rename(staging_path, target_path):
            raise OSError(
                f"Could not publish {location}; is another job writing there?"
            )
    except Exception:
        fs.delete(staging_path, True)
        raise


def read_json(spark: SparkSession, location: str) -> dict:
    """Read a small JSON file into a dict. Return an empty dict if the file does not exist."""
    fs, path = _resolve(spark, location)
    if not fs.exists(path):
        return {}
    stream = fs.open(path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_json_atomic(spark: SparkSession, location: str, content: Mapping) -> None:
    """Write a small JSON file atomically, so that readers never see a partial write."""
    fs, target_path = _resolve(spark, location)
    is_local = fs.getUri().getScheme() == "file"
    if is_local:
        # Bypass checksums: a sidecar checksum file cannot be replaced atomically with the data.
        fs = fs.getRawFileSystem()
    temp_path = target_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    if not is_local:
        _rename_overwrite(spark, fs, temp_path, target_path)
    elif not fs.rename(temp_path, target_path):
        raise OSError(f"Could not replace {location}")


def _rename_overwrite(
    spark: SparkSession,
    fs: JavaObject,
    source_path: JavaObject,
    target_path: JavaObject,
) -> None:
    """Rename a file and overwrite the target, which ``FileSystem.rename`` does not allow on HDFS."""
    hadoop_fs = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop_fs.Options.Rename, 1)
    options[0] = hadoop_fs.Options.Rename.OVERWRITE
    file_context = hadoop_fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(source_path, target_path, options)
