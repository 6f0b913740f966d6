import base64
import gzip
import hashlib
import io
import random
import re
import tracemalloc
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from isotherm.llm import queries, warc, warc_format
from isotherm.llm.frames import create_local_dataframe
from tests.helpers import count_rows_by_value
from tests.llm.corpora import prose, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"


def compute_sha1_digest(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_resource_record(body):
    """Build a synthetic record in the older WARC/1.0 format, with a folded header field."""
    header = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:x>\r\nContent-Length: %d"
    return header % len(body) + b"\r\n\r\n" + body + b"\r\n\r\n"


def write_and_read_archives(spark, tmp_path, rows, **options):
    archive_dir = str(tmp_path / "web archives")
    pages_df = with_conflicting_columns(
        create_local_dataframe(spark, PAGES_SCHEMA, rows)
    )
    warc.write_archives(
        warc.page_records(pages_df, chunk_bytes=70_000, **options), archive_dir
    )
    return warc.read_archives(spark, archive_dir, chunk_bytes=100_000)


def test_large_payload_round_trips_in_chunks_with_cumulative_digests(spark, tmp_path):
    html = "é\r\n\r\nWARC/1.1\r\n" + prose(random.Random(0), 200_000)
    chunks = write_and_read_archives(
        spark, tmp_path, [(1, "http://example.com/", html)]
    )
    chunks = chunks.orderBy("chunk_no").collect()
    payload = html.encode()
    assert b"".join(chunk.data for chunk in chunks) == payload
    assert [chunk.is_last for chunk in chunks] == [False] * (
        len(payload) // 100_000
    ) + [True]
    assert all(
        chunk.digest == compute_sha1_digest(payload[: chunk.offset + 100_000])
        for chunk in chunks
    )


@pytest.mark.parametrize(
    ("min_bytes", "of_empty"), [(0, ("revisit", 1)), (1, ("response", None))]
)
def test_duplicates_become_revisit_records_referring_to_smallest_page_id(
    spark, tmp_path, min_bytes, of_empty
):
    rows = [
        (1, None, None),
        (2, "http://a\r\nContent-Length: 9", ""),
        (None, "u", "abc"),
    ]
    rows += [(3, "u", "abc"), (3, "u", "abc"), (4, "u", "abc")]
    index_df = warc.record_index(
        write_and_read_archives(spark, tmp_path, rows, min_revisit_bytes=min_bytes)
    )
    empty_fields = (0, compute_sha1_digest(b""), True)
    abc_fields = (3, compute_sha1_digest(b"abc"), True)
    columns = [
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "is_intact",
    ]
    assert count_rows_by_value(index_df, *columns) == Counter(
        [(1, "response", None, *empty_fields), (2, *of_empty, *empty_fields)]
        + [(3, "response", None, *abc_fields)] * 2
        + [(4, "revisit", 3, *abc_fields), (None, "revisit", 3, *abc_fields)]
    )


def test_archives_are_standard_gzip_and_deduplicate_payloads(spark, tmp_path):
    write_and_read_archives(
        spark,
        tmp_path,
        [(n, f"http://example.com/{n}", "<p>same</p>") for n in range(50)],
    )
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.rglob("*.warc.gz")
    )
    assert (content.count(b"WARC/1.1\r\n"), content.count(b"<p>same</p>")) == (50, 1)
    assert (
        len(set(re.findall(rb"WARC-Record-ID: <urn:uuid:[-0-9a-f]{36}>", content)))
        == 50
    )


def test_rewrite_preserves_valid_chunks_and_rejects_missing_or_altered_chunks(
    spark, tmp_path
):
    chunks_df = write_and_read_archives(
        spark, tmp_path, [(1, "u", "ab" * 150_000), (2, "u", "short")]
    )
    warc.write_archives(chunks_df, str(tmp_path / "copy"))
    copied_df = warc.read_archives(spark, str(tmp_path / "copy"), chunk_bytes=100_000)
    assert count_rows_by_value(copied_df.drop("archive")) == count_rows_by_value(
        chunks_df.drop("archive")
    )
    altered_df = chunks_df.withColumn("data", F.upper("data").cast("binary"))
    for invalid_df in (chunks_df.filter("chunk_no != 1"), altered_df):
        with pytest.raises(Exception, match="don't make up"):
            warc.write_archives(invalid_df, str(tmp_path / "broken"))
    assert not (tmp_path / "broken").exists()


def test_truncated_archive_raises_in_strict_mode_and_reports_error_otherwise(
    spark, tmp_path
):
    # The second record is deliberately truncated.
    (tmp_path / "a.warc").write_bytes(
        make_resource_record(b"whole") + make_resource_record(b"cut short")[:-8]
    )
    with pytest.raises(Exception, match="ends within a record"):
        warc.read_archives(spark, str(tmp_path)).collect()
    chunks_df = warc.read_archives(spark, str(tmp_path), strict=False)
    assert count_rows_by_value(
        chunks_df, "record_id", "data", chunks_df["error"].isNull()
    ) == Counter([("<urn:x>", b"whole", True), (None, b"", False)])


def test_read_chunks_streams_large_record_with_bounded_memory():
    source = io.BytesIO(make_resource_record(bytes(20_000_000)))
    tracemalloc.start()
    total_bytes = sum(
        len(chunk["data"]) for chunk in warc_format.read_chunks(source, 65_536)
    )
    peak_memory = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (total_bytes, peak_memory < 1_000_000) == (20_000_000, True)


def test_all_sample_pages_round_trip(spark, sample_dir):
    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    payloads = {page["page_id"]: (page["html"] or "").encode() for page in pages}
    min_id_by_payload = {
        payloads[page_id]: page_id for page_id in sorted(payloads, reverse=True)
    }
    expected = Counter()
    for page_id, payload in payloads.items():
        type_and_ref = (
            ("response", None)
            if min_id_by_payload[payload] == page_id
            else ("revisit", min_id_by_payload[payload])
        )
        expected[
            page_id, len(payload), compute_sha1_digest(payload), *type_and_ref, True
        ] += 1
    assert count_rows_by_value(queries.archived_pages(spark, sample_dir)) == expected
