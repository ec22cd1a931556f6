"""Encode and decode WARC 1.1 records (ISO 28500). Each is a separate gzip member, so it can be read independently."""

from __future__ import annotations

import base64
import gzip
import hashlib
import string
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

WARC_VERSION = b"WARC/1.1"
BLANK_LINE = b"\r\n\r\n"
HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
COMPRESSION_LEVEL = 1
GZIP_WBITS = 16 + zlib.MAX_WBITS
SCAN_CHUNK_BYTES = 1 << 16


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in upper-case base32, the conventional format for web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_target_uri(url: str | None) -> str:
    """Percent-encode any characters in the URL that could break a header line."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def build_http_header(content_length: int) -> bytes:
    lines = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % content_length
    )
    return lines + BLANK_LINE


def encode(fields: Mapping[str, str], block: bytes) -> bytes:
    lines = "".join(
        f"\r\n{name}: {value}"
        for name, value in {**fields, "Content-Length": len(block)}.items()
    )
    record = b"".join([WARC_VERSION, lines.encode(), BLANK_LINE, block, BLANK_LINE])
    return gzip.compress(record, COMPRESSION_LEVEL, mtime=0)


def decode(member: bytes) -> tuple[dict[str, str], bytes]:
    """Decompress a record and return its header fields and HTTP payload."""
    return _parse_record(gzip.decompress(member))


def scan_records(stream: BinaryIO) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Yield each record's offset, length, fields and payload, holding one record in memory at a time."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(SCAN_CHUNK_BYTES):
        decompressor = zlib.decompressobj(GZIP_WBITS)
        parts = [decompressor.decompress(buffer)]
        input_bytes = len(buffer)
        while not decompressor.eof:
            if not (chunk := stream.read(SCAN_CHUNK_BYTES)):
                raise ValueError(f"The record at byte {offset} is cut off.")
            parts.append(decompressor.decompress(chunk))
            input_bytes += len(chunk)
        buffer = decompressor.unused_data
        yield offset, input_bytes - len(buffer), *_parse_record(b"".join(parts))
        offset += input_bytes - len(buffer)


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = record.partition(BLANK_LINE)
    version, *lines = header.decode(errors="replace").split("\r\n")
    fields = {
        name: value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(fields.get("Content-Length", 0))
    if not version.startswith("WARC/") or body[length:] != BLANK_LINE:
        raise ValueError("This gzip member is not exactly one WARC record.")
    return fields, body[:length].partition(BLANK_LINE)[2]
