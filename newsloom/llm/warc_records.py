"""Encode WARC records (ISO 28500) as one gzip member each, and parse them lazily, headers first.

Like some crawlers, this module stores each member's size in the gzip extra field ``sl``. A reader
can then skip an unwanted record after decompressing only its headers.
"""

from __future__ import annotations

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple
from urllib.parse import quote

_GZIP_MAGIC = b"\x1f\x8b"
_SIZED_HEAD, _SIZED_HEAD_BYTES = "<4s6x6sII", 24
_SIZED_MEMBER_MARKERS = (_GZIP_MAGIC + b"\x08\x04", b"\x0c\x00sl\x08\x00")
_BLANK_LINE = b"\r\n\r\n"
_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_PEEK_BYTES = 512


class Record(NamedTuple):
    """Headers keyed by lowercase name, and a block reader that is valid until the scan advances."""

    headers: dict[str, str]
    read_block: Callable[[], bytes]


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a gzip member.

    Null headers are omitted, and control characters in headers are percent-encoded.
    """
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    lines = [_CONTROL_CHARS.sub(lambda match: quote(match[0]), line) for line in lines]
    header_bytes = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}"]
    ).encode()
    record = b"".join([header_bytes, _BLANK_LINE, block, _BLANK_LINE])
    body = zlib.compress(record, 1)[2:-4] + struct.pack(
        "<II", zlib.crc32(record), len(record)
    )
    sizes = _SIZED_HEAD_BYTES + len(body), len(record)
    return struct.pack(_SIZED_HEAD, *_SIZED_MEMBER_MARKERS, *sizes) + body


def scan(file: io.BufferedReader, start: int, end: int) -> Iterator[Record]:
    """Yield records from a plain or gzipped file, beginning with the one at offset ``start``.

    The scan stops at ``end`` if the gzip members store their size, and at EOF otherwise. Corrupt
    data raises an exception.
    """
    while start < end:
        file.seek(start)
        header_bytes = file.read(_SIZED_HEAD_BYTES)
        file.seek(start)
        *markers, size, _ = struct.unpack(
            _SIZED_HEAD, header_bytes.ljust(_SIZED_HEAD_BYTES)
        )
        if tuple(markers) != _SIZED_MEMBER_MARKERS or not size:
            is_gzip = header_bytes.startswith(_GZIP_MAGIC)
            yield from _scan_stream(
                gzip.GzipFile(fileobj=file, mode="rb") if is_gzip else file
            )
            return
        yield _open_member(file, start + size)
        start += size


def _open_member(file: io.BufferedReader, end: int) -> Record:
    decompressor = zlib.decompressobj(wbits=31)
    decompressed = b""
    while _BLANK_LINE not in decompressed:
        chunk = file.read(min(_PEEK_BYTES, end - file.tell()))
        if not chunk:
            raise ValueError("a WARC record ends within its headers")
        decompressed += decompressor.decompress(chunk)
    header_bytes, _, block_prefix = decompressed.partition(_BLANK_LINE)
    headers = _parse_headers(header_bytes)

    def read_block() -> bytes:
        remainder = decompressor.decompress(file.read(end - file.tell()))
        if not decompressor.eof:
            raise ValueError("a gzip member is shorter than its content")
        return _validate_block(block_prefix + remainder, headers)

    return Record(headers, read_block)


def _scan_stream(stream: io.BufferedIOBase) -> Iterator[Record]:
    lines = []
    while line := stream.readline():
        if line.strip():
            lines.append(line)
        elif lines:
            record = _open_in_stream(stream, _parse_headers(b"".join(lines)))
            lines = []
            block_end = stream.tell() + int(record.headers["content-length"])
            yield record
            stream.seek(block_end)
    if lines:
        raise ValueError("a WARC record ends within its headers")


def _open_in_stream(stream: io.BufferedIOBase, headers: dict[str, str]) -> Record:
    size = int(headers["content-length"])
    return Record(headers, lambda: _validate_block(stream.read(size), headers))


def _validate_block(data: bytes, headers: dict[str, str]) -> bytes:
    size = int(headers["content-length"])
    if len(data) < size:
        raise ValueError("a WARC record is shorter than its Content-Length")
    return data[:size]


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    version, *lines = (
        _HEADER_FOLD.sub(" ", header_bytes.decode(errors="replace")).strip().split("\n")
    )
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t\r") for name, _, value in fields}
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise ValueError(f"not the start of a WARC record: {version[:40]!r}")
    return headers
