"""Read and write WARC web archives as DataFrames of payload chunks.

A record of any size is a sequence of rows with the same ``record_id``, ordered by ``chunk_no``. The
reader and writer stream these rows and hash the payload incrementally, so no task holds a whole
record in memory, and archives can be filtered or rewritten with ordinary DataFrame operations.
Tasks open the files directly.
"""

import io
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from isotherm import files
from isotherm.llm import warc_format
from isotherm.llm.frames import explode_range
from isotherm.sources.named_files import drafted, resolve_file_system
from isotherm.workspace import stored

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BUFFER_BYTES = 1 << 16
_BATCH_BYTES = 8 << 20
_BATCH_ROWS = 2048

CHUNK_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "warc_header": pa.string(),
        "http_header": pa.binary(),
        "chunk_no": pa.int64(),
        "offset": pa.int64(),
        "data": pa.binary(),
        "digest": pa.string(),
        "is_last": pa.bool_(),
        "error": pa.string(),
    }
)


def page_records(
    pages: DataFrame,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = 1 << 20,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Convert each row of ``page_id``, ``url`` and ``html`` to the chunks of a WARC record.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id becomes a response record and the others become revisit records. The page id is
    stored in the ``Page-ID`` header field.

    A null html becomes an empty payload, and a null url is written as ``about:blank``. Null page
    ids sort last. Rows with the same id and payload are all written and share one record id. Other
    columns are ignored.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce(F.col("url").cast("string"), F.lit("about:blank")).alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).alias("size"),
        F.sha1(payload).alias("digest"),
    )
    originals_df = stored(
        pages.where(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    is_revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("original")
    )
    http_header = F.format_string(_HTTP_HEADER, "size").cast("binary")
    warc_date = (captured_at or datetime.now(UTC)).astimezone(UTC)
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(f"{warc_date:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.regexp_replace("url", "[\r\n]", "%0A"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _base32(F.col("digest"))),
        "WARC-Refers-To": F.when(is_revisit, _record_id(F.col("original"))),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header).cast("long")
        + F.octet_length("payload"),
    }
    header_lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    warc_header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *header_lines, F.lit("\r\n"))
    num_chunks = F.greatest(F.ceil(F.octet_length("payload") / chunk_bytes), F.lit(1))
    chunk_data = F.substring(
        "payload", F.col("chunk_no") * chunk_bytes + 1, chunk_bytes
    )
    return (
        pages.join(originals_df, "digest", "left")
        .withColumn(
            "payload", F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
        )
        .withColumn("record_id", _record_id(F.col("page_id")))
        .withColumns({"warc_header": warc_header, "http_header": http_header})
        .withColumn("chunk_no", explode_range(num_chunks))
        .select(
            "record_id",
            "warc_header",
            "http_header",
            "chunk_no",
            chunk_data.alias("data"),
        )
    )


def write_archives(chunks: DataFrame, folder: str) -> None:
    """Write a DataFrame of chunks to a new directory, as one ``.warc.gz`` file per partition.

    A record's chunks must be contiguous and in order, which holds unless they were shuffled; after
    a shuffle, repartition by ``record_id`` and sort. A missing chunk or digest mismatch fails the
    job. The output is staged and only appears once complete, and a retried task overwrites its own
    file.
    """
    spark = chunks.sparkSession
    chunks = chunks.select("warc_header", "http_header", "chunk_no", "data")
    with files.staged(spark, folder) as staging_dir:
        files.make_directory(spark, staging_dir)
        write_partition = partial(
            _write_archive, files.qualified_uri(spark, staging_dir)
        )
        chunks.mapInArrow(write_partition, "archive string").write.format("noop").mode(
            "append"
        ).save()


def read_archives(
    spark: SparkSession, folder: str, chunk_bytes: int = 1 << 20, strict: bool = True
) -> DataFrame:
    """Recursively read ``.warc`` and ``.warc.gz`` files into a DataFrame with :data:`CHUNK_SCHEMA`.

    Each record yields one row per ``chunk_bytes`` of payload, or one row if the payload is empty.
    ``digest`` is the running base32 SHA-1 of the payload up to the end of the row's ``data``. A
    corrupt archive fails the job or, if ``strict`` is false, ends with a row with ``error`` set.
    """
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be positive.")
    reader = spark.read.options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    uris_df = reader.format("binaryFile").load(folder).select("_metadata.file_path")
    return uris_df.mapInArrow(
        partial(_read_archives, chunk_bytes, strict), from_arrow_schema(CHUNK_SCHEMA)
    )


def header_field(name: str) -> Column:
    """Extract a field's value from ``warc_header``, or null if it is missing or empty."""
    pattern = rf"(?i)\n\Q{name}\E:(?:\r?\n[ \t]|[ \t])*([^\r\n]*)"
    return F.nullif(F.rtrim(F.regexp_extract("warc_header", pattern, 1)), F.lit(""))


def record_index(chunks: DataFrame) -> DataFrame:
    """Build an index with one row per complete record, resolving revisits to their responses.

    Returns ``record_id``, ``record_type``, ``page_id``, ``url``, ``payload_bytes`` and
    ``payload_digest`` (both of the full payload), ``refers_to`` (the response's page id) and
    ``is_intact`` (whether the declared digest matches). A revisit whose response is missing has
    nulls in the resolved columns.
    """
    records_df = stored(
        chunks.where("is_last").select(
            "record_id",
            "record_type",
            header_field("Page-ID").try_cast("long").alias("page_id"),
            header_field("WARC-Target-URI").alias("url"),
            header_field("WARC-Payload-Digest").alias("declared"),
            header_field("WARC-Refers-To").alias("original_id"),
            (F.col("offset") + F.octet_length("data")).alias("payload_bytes"),
            F.col("digest").alias("payload_digest"),
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    payload_cols = ["payload_bytes", "payload_digest"]
    non_revisits_df = records_df.where(~is_revisit)
    revisits_df = records_df.where(is_revisit).drop(*payload_cols)
    originals_df = non_revisits_df.select("record_id", "page_id", *payload_cols)
    originals_df = originals_df.toDF(
        "original_id", "refers_to", *payload_cols
    ).dropDuplicates(["original_id"])
    resolved_df = revisits_df.join(stored(originals_df), "original_id", "left")
    is_intact = F.upper("declared") == F.concat(F.lit("SHA1:"), "payload_digest")
    return (
        non_revisits_df.unionByName(resolved_df, allowMissingColumns=True)
        .withColumn("is_intact", is_intact)
        .drop("declared", "original_id")
    )


def _record_id(page_id: Column) -> Column:
    """Build a name-based UUID, so that a revisit can reference its response without a lookup."""
    md5_hex = F.md5(F.concat_ws(":", page_id, "digest"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(md5_hex, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _base32(sha1_hex: Column) -> Column:
    """Convert a hexadecimal SHA-1 to RFC 4648 base32, 40 bits at a time."""
    parts = (
        F.conv(F.substring(sha1_hex, start, 10), 16, 32) for start in (1, 11, 21, 31)
    )
    digits = F.concat(*(F.lpad(part, 8, "0") for part in parts))
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def _write_archive(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    fs, folder = resolve_file_system(uri)
    file_name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
    with drafted(fs, folder, file_name) as temp_path:
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as sink:
            rows = (
                row
                for batch in chain([first_batch], batches)
                for row in batch.to_pylist()
            )
            warc_format.write_chunks(sink, rows)
    yield pa.record_batch({"archive": [file_name]})


def _read_archives(
    chunk_bytes: int, strict: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri in batch["file_path"].to_pylist():
            yield from _to_record_batches(_chunk_rows(uri, chunk_bytes, strict))


def _chunk_rows(uri: str, chunk_bytes: int, strict: bool) -> Iterator[dict]:
    fs, path = resolve_file_system(uri)
    with io.BufferedReader(fs.open_input_stream(path), _BUFFER_BYTES) as source:
        try:
            for chunk in warc_format.read_chunks(source, chunk_bytes):
                yield chunk | {"archive": uri}
        except (warc_format.MalformedArchive, OSError) as error:
            if strict:
                raise warc_format.MalformedArchive(f"{uri}: {error}") from error
            yield {"archive": uri, "data": b"", "is_last": False, "error": str(error)}


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    batch, buffered_bytes = [], 0
    for row in rows:
        batch.append(row)
        buffered_bytes += len(row["data"])
        if buffered_bytes >= _BATCH_BYTES or len(batch) >= _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(batch, CHUNK_SCHEMA)
            batch, buffered_bytes = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, CHUNK_SCHEMA)
