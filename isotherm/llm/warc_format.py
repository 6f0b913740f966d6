"""Streaming reader and writer for the WARC record format (ISO 28500), using bounded-size chunks."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

_MAX_HEADER_BYTES = 1 << 24
_GZIP_MEMBER = 16 + zlib.MAX_WBITS
_HAS_HTTP_HEADER = ("response", "request", "revisit")


class MalformedArchive(ValueError):
    """Raised when a record is truncated or violates the WARC format."""


def write_chunks(sink: BinaryIO, chunks: Iterator[dict]) -> None:
    """Write each record as a separate gzip member, validating its length and digest."""
    for first_chunk in chunks:
        fields = _parse_fields(first_chunk["warc_header"])
        remaining_bytes = int(fields["content-length"]) - len(
            first_chunk["http_header"]
        )
        compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=_GZIP_MEMBER)
        hasher = hashlib.sha1()
        sink.write(
            compressor.compress(
                first_chunk["warc_header"].encode() + first_chunk["http_header"]
            )
        )
        for chunk_no, chunk in enumerate(chain([first_chunk], chunks)):
            if (chunk["warc_header"], chunk["chunk_no"]) != (
                first_chunk["warc_header"],
                chunk_no,
            ):
                break
            sink.write(compressor.compress(chunk["data"]))
            hasher.update(chunk["data"])
            remaining_bytes -= len(chunk["data"])
            if remaining_bytes <= 0:
                break
        declared_digest = re.fullmatch(
            "sha1:([A-Z2-7]{32})", fields.get("warc-payload-digest", "")
        )
        should_verify = declared_digest and fields.get("warc-type") != "revisit"
        if remaining_bytes or (
            should_verify and declared_digest[1] != _base32(hasher.digest())
        ):
            raise MalformedArchive(
                f"The chunks don't make up {fields.get('warc-record-id')}."
            )
        sink.write(compressor.compress(b"\r\n\r\n") + compressor.flush())


def read_chunks(source: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield the raw payload chunks of an uncompressed archive, at least one per record."""
    while version_line := source.readline(_MAX_HEADER_BYTES):
        if not version_line.strip():
            continue
        if not version_line.startswith(b"WARC/"):
            raise MalformedArchive(f"A record starts with {version_line[:20]!r}.")
        warc_header = (version_line + _read_header(source, _MAX_HEADER_BYTES)).decode(
            errors="replace"
        )
        fields = _parse_fields(warc_header)
        if not fields.get("content-length", "").isdecimal():
            raise MalformedArchive("A record has no valid Content-Length.")
        size = int(fields["content-length"])
        http_header = b""
        is_http = fields.get("content-type", "").startswith("application/http")
        if is_http and fields.get("warc-type") in _HAS_HTTP_HEADER:
            http_header = _read_header(source, min(size, _MAX_HEADER_BYTES))
        size -= len(http_header)

        hasher = hashlib.sha1()
        for chunk_no, offset in enumerate(range(0, max(size, 1), chunk_bytes)):
            end = min(offset + chunk_bytes, size)
            data = source.read(end - offset)
            if len(data) < end - offset:
                raise MalformedArchive("The archive ends within a record.")
            hasher.update(data)
            yield {
                "record_id": fields.get("warc-record-id"),
                "record_type": fields.get("warc-type"),
                "warc_header": warc_header,
                "http_header": http_header,
                "chunk_no": chunk_no,
                "offset": offset,
                "data": data,
                "digest": _base32(hasher.digest()),
                "is_last": end == size,
            }


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _read_header(source: BinaryIO, max_bytes: int) -> bytes:
    """Read lines up to and including the first empty line, but at most ``max_bytes`` bytes."""
    header = bytearray()
    while line := source.readline(max_bytes - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)


def _parse_fields(header: str) -> dict[str, str]:
    """Parse a header into a dict keyed by lowercase field name."""
    lines = (
        header.replace("\r\n", "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
        .split("\n")
    )
    parts = (line.partition(":") for line in lines[1:] if line)
    return {name.lower(): value.strip() for name, _, value in parts}
