"""Helpers for reading and writing path-based Parquet and CSV tables."""

from collections.abc import Sequence
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from isotherm import files

# Standard CSV, in which a quote is escaped by doubling it.
CSV_DIALECT = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

_BYTES_PER_CORE_AND_BATCH = 512 * 1024 * 1024


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def create_local_df(spark: SparkSession, schema: str, *columns: Sequence) -> DataFrame:
    """Create a small DataFrame from in-memory columns, as a relation with known size statistics."""
    if len(columns[0]) == 0:
        return create_empty_df(spark, schema)
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(list(columns), names=struct_type.names), struct_type
    )


def write_csv(df: DataFrame, location: str, **options: str) -> None:
    """Write a new CSV table with headers, preserving leading and trailing whitespace."""
    df.write.options(**options).csv(
        location,
        header=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def export_csv(df: DataFrame, location: str) -> DataFrame:
    """Write a new CSV table with headers and read it back with the original schema.

    Strings round-trip losslessly. A random ``nullValue`` prevents parsing a quoted "" as null.
    """
    dialect = {**CSV_DIALECT, "lineSep": "\n"}
    write_csv(df, location, **dialect)
    reader = df.sparkSession.read.options(
        multiLine=True, nullValue=uuid4().hex, **dialect
    )
    return reader.csv(location, df.schema, header=True, mode="FAILFAST")


def export_parquet(
    df: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back."""
    df.write.parquet(location, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader. Batches are capped so a restart mid-backlog loses little work."""
    # Files moved into the directory keep their modification time and must not be skipped as old.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    max_batch_bytes = _BYTES_PER_CORE_AND_BATCH * spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", max_batch_bytes)


def stream_parquet(
    spark: SparkSession, location: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and newly arriving Parquet files at or under ``location``."""
    if files.is_file(spark, location):
        # The file source requires a directory or a glob, so wrap the file name in braces.
        parent, separator, name = location.rpartition("/")
        location = f"{parent}{separator}{{{name}}}"
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(location)
    )
