"""Read and write delivered CSV files as rows of ``file_id``, ``line_no`` and ``line_text``.

Headers vary between files, which Spark's CSV reader cannot handle, so files are read as text.
They remain splittable, so a very large file is read by multiple tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm import files
from isotherm.functions.numbers import floor_div
from isotherm.functions.times import to_utc
from isotherm.operators.ordered import PRECEDING_FRAME
from isotherm.operators.skew import join_facts, spread
from isotherm.sources.named_files import write_text_files
from isotherm.sources.tables import create_file_stream_reader
from isotherm.workspace import materialize

# Characters that a text reader treats as a line terminator or a byte order mark.
_STRIPPED_CHARS_PATTERN = "[\r\n\ufeff]"

_LINES_PER_PART = 65_536


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all files in a directory as numbered lines.

    ``file_id`` is the file's modification time followed by its path, so later deliveries sort
    higher and a modified file counts as a new delivery.
    """
    return number_lines(
        _with_split_metadata(spark.read.text(folder, recursiveFileLookup=True))
    )


def watch_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream files as they land in a directory; pass each micro-batch to :func:`number_lines`."""
    files.make_directory(spark, folder)
    return _with_split_metadata(create_file_stream_reader(spark).text(folder))


def number_lines(text_df: DataFrame) -> DataFrame:
    """Assign 1-based line numbers per file, using row order within splits and split line counts.

    The input is materialized because file splits can change as executors are added or removed.
    The output is repartitioned evenly, even for a large compressed file with a single split.
    """
    lines_df = materialize(
        text_df.withColumn("row_id", F.monotonically_increasing_id())
    )
    preceding_splits_window = (
        Window.partitionBy("file_id").orderBy("split").rowsBetween(*PRECEDING_FRAME)
    )
    preceding_line_count = F.coalesce(
        F.sum("lines").over(preceding_splits_window), F.lit(0)
    )
    split_offsets_df = (
        lines_df.groupBy("file_id", "split")
        .agg(F.count("*").alias("lines"), F.min("row_id").alias("first_row_id"))
        .select(
            "file_id",
            "split",
            (preceding_line_count + 1 - F.col("first_row_id")).alias("shift"),
        )
    )
    line_no = (F.col("row_id") + F.col("shift")).alias("line_no")
    joined_df = join_facts(lines_df, split_offsets_df, ["file_id", "split"])
    return spread(
        joined_df.select("file_id", line_no, "line_text"), "file_id", "line_no"
    )


def write_delivery_files(lines_df: DataFrame, folder: str) -> None:
    """Write archived lines back to CSV files, committing each atomically regardless of size.

    Deliveries with a missing header are skipped; otherwise a data row would be read as the header.
    """
    files_with_header_df = lines_df.filter(F.col("line_no") == 1).select("file_id")
    output_df = join_facts(
        lines_df, files_with_header_df, ["file_id"], "left_semi"
    ).select(
        F.format_string("%d.csv", "file_id").alias("path"),
        floor_div(F.col("line_no"), _LINES_PER_PART).alias("piece"),
        F.col("line_no").alias("place"),
        F.regexp_replace("line_text", _STRIPPED_CHARS_PATTERN, "\ufffd").alias("text"),
    )
    write_text_files(output_df, folder)


def extract_delivery_file_id(path: Column) -> Column:
    """Extract the numeric ``file_id`` from a path written by :func:`write_delivery_files`."""
    return F.substring_index(F.substring_index(path, "/", -1), ".", 1).try_cast(
        "bigint"
    )


def _with_split_metadata(text_df: DataFrame) -> DataFrame:
    modified_at = to_utc(F.col("_metadata.file_modification_time")).cast("string")
    return text_df.select(
        F.concat_ws(" ", modified_at, "_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line_text"),
    )
