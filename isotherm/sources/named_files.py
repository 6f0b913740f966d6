"""Sinks for writing large numbers of explicitly named files, such as charts.

Spark's writers generate their own file names and commit directories sequentially. Here each task
commits its own files, so the sink scales with the cluster.
"""

import hashlib
import os
import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from pathlib import Path
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm import files
from isotherm.operators.skew import spread
from isotherm.workspace import materialize, get_checkpoint_dir

_BLOCK_BYTES = 1 << 20


def write_named_files(df: DataFrame, folder: str) -> DataFrame:
    """Write each row's ``content`` to its ``path`` under ``folder`` and return the other columns.

    Existing files are replaced atomically, so task retries and reruns are idempotent. Compression
    is inferred from the file extension, such as ``.gz``.
    """
    write_batches = partial(_write, files.qualified_uri(df.sparkSession, folder))
    return materialize(df.mapInArrow(write_batches, df.drop("content").schema))


def copy_files(manifest_df: DataFrame, folder: str) -> None:
    """Concatenate each row's ``sources``, an array of URIs, into its ``path`` under ``folder``.

    Each file is streamed, then read back and verified by checksum before it replaces any existing
    file. On a local file system, a single-source copy also preserves the modification time.
    """
    copy_batches = partial(
        _copy_and_verify, files.qualified_uri(manifest_df.sparkSession, folder)
    )
    copied_df = spread(manifest_df.select("path", "sources"), "path").mapInArrow(
        copy_batches, "path string"
    )
    copied_df.write.format("noop").mode("append").save()


def write_text_files(lines_df: DataFrame, folder: str) -> None:
    """Write each row's ``text`` as a line of its ``path``, ordered by ``piece`` and ``place``.

    Chunks of a large file are written in parallel, then concatenated and committed atomically.
    """
    spark = lines_df.sparkSession
    sorted_lines = F.sort_array(F.collect_list(F.struct("place", "text")))["text"]
    extension = F.regexp_extract("path", r"\.\w{1,8}\z", 0)
    chunk_name = F.format_string("%s-%d%s", F.sha1("path"), "piece", extension)
    chunks_df = (
        spread(lines_df, "path", "piece")
        .groupBy("path", "piece")
        .agg(F.concat_ws("\n", sorted_lines, F.lit("")).cast("binary").alias("content"))
        .withColumns({"whole": F.col("path"), "path": chunk_name})
    )
    with files.temporary_folder(spark, get_checkpoint_dir(spark)) as staging_dir:
        chunk_uri = F.concat(
            F.lit(f"{files.qualified_uri(spark, staging_dir)}/"), "path"
        ).alias("source")
        chunk_uris = F.sort_array(F.collect_list(F.struct("piece", chunk_uri)))[
            "source"
        ]
        manifest_df = (
            write_named_files(chunks_df, staging_dir).groupBy("whole").agg(chunk_uris)
        )
        copy_files(manifest_df.toDF("path", "sources"), folder)


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to a PyArrow file system and path for use in a task."""
    return FileSystem.from_uri(quote(uri, safe=":/@%").replace("s3a://", "s3://", 1))


@contextmanager
def drafted(system: FileSystem, root: str, path: str) -> Iterator[str]:
    """Yield a hidden temporary path that replaces ``path`` if the block succeeds."""
    target_path = posixpath.join(root, path)
    folder, file_name = posixpath.split(target_path)
    temp_path = posixpath.join(
        folder, f".{uuid4().hex}.draft{posixpath.splitext(file_name)[1]}"
    )
    system.create_dir(folder)
    yield temp_path
    # Hadoop keeps a sidecar checksum for local files and ignores it only if it is empty.
    if (
        system.type_name == "local"
        and (crc_path := Path(folder, f".{file_name}.crc")).exists()
    ):
        crc_path.write_bytes(b"")
    system.move(temp_path, target_path)


def _write(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    system, root = resolve_file_system(uri)
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            with drafted(system, root, path) as temp_path, system.open_output_stream(
                temp_path
            ) as stream:
                stream.write(content.as_buffer())
        yield batch.drop_columns("content")


def _copy_and_verify(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    system, root = resolve_file_system(uri)
    for batch in batches:
        for path, sources in zip(
            batch["path"].to_pylist(), batch["sources"].to_pylist()
        ):
            source_hash = hashlib.sha256()
            target_hash = hashlib.sha256()
            with drafted(system, root, path) as temp_path:
                with system.open_output_stream(temp_path, compression=None) as stream:
                    for source in sources:
                        for block in _iter_blocks(*resolve_file_system(source)):
                            source_hash.update(block)
                            stream.write(block)
                for block in _iter_blocks(system, temp_path):
                    target_hash.update(block)
                if source_hash.digest() != target_hash.digest():
                    raise OSError(f"The copy of {path} doesn't match its original")
                if system.type_name == "local" and len(sources) == 1:
                    mtime_ns = FileSystem.get_file_info(
                        *resolve_file_system(sources[0])
                    ).mtime_ns
                    os.utime(temp_path, ns=(mtime_ns, mtime_ns))
        yield batch.select(["path"])


def _iter_blocks(system: FileSystem, path: str) -> Iterator[bytes]:
    with system.open_input_stream(path, compression=None) as stream:
        while block := stream.read(_BLOCK_BYTES):
            yield block
