"""Read the tables in a data directory in batch mode or replay them as streams."""

import math

from pyspark.sql import DataFrame, SparkSession

from isotherm.operators.skew import repartition_small_scan
from isotherm.schemas import TABLE_SCHEMAS
from isotherm.sources.tables import stream_parquet
from isotherm.workspace import create_scratch_dir


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory of them."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory."""
    return spark.read.load(
        table_path(data_dir, table_name), "parquet", TABLE_SCHEMAS.get(table_name)
    )


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the message log, repartitioning small inputs across all cores as decoding is costly."""
    return repartition_small_scan(
        read_table(spark, data_dir, "topic_messages"), "msg_offset"
    )


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CSV lines, repartitioning small inputs across all cores as each line has many fields."""
    return repartition_small_scan(read_table(spark, data_dir, "csv_lines"), "line_no")


def replay_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Replay a table as a stream, with no ordering guarantee."""
    return stream_parquet(
        spark, table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )


def replay_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the message log as a stream, repartitioned as in :func:`read_messages`."""
    stream_df = replay_table(spark, data_dir, "topic_messages")
    return repartition_small_scan(
        stream_df, "msg_offset", scan=read_table(spark, data_dir, "topic_messages")
    )


def replay_in_batches(
    spark: SparkSession, data_dir: str, table_name: str, batches: int
) -> DataFrame:
    """Replay a table as a stream of approximately ``batches`` micro-batches.

    Micro-batches consist of whole files, so a table with too few files is first repartitioned
    into a scratch copy.
    """
    table_df = read_table(spark, data_dir, table_name)
    location = table_path(data_dir, table_name)
    file_count = len(table_df.inputFiles())
    if file_count < batches:
        file_count = batches * spark.sparkContext.defaultParallelism
        location = f"{create_scratch_dir(spark)}/replay"
        table_df.repartition(file_count).write.parquet(location)
    return stream_parquet(
        spark, location, TABLE_SCHEMAS[table_name], math.ceil(file_count / batches)
    )
