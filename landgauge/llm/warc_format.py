"""Serialize and parse WARC 1.1 records (ISO 28500). Headers are parsed first, and content blocks are read lazily."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

from landgauge.errors import DataQualityError

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"

# Gzip header with an eight-byte extra field, "ML", that stores the total member length. Other readers ignore it;
# this one uses it to skip a record without decompressing the remainder.
_GZIP_HEADER = (
    _GZIP_MAGIC + b"\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sH", 12, b"ML", 8)
)
_GZIP_HEADER_BYTES = len(_GZIP_HEADER) + 8

_MAX_HEADER_BYTES = 1 << 24
_HEADER_STEP, _BLOCK_STEP = 1 << 10, 1 << 16


def compress_record(
    headers: Iterable[tuple[str, str]], block: bytes, level: int
) -> bytes:
    """Serialize a record as one gzip member. Line breaks in headers are percent-encoded to prevent header injection."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers),
        f"Content-Length: {len(block)}",
    ]
    header_text = "\r\n".join(
        line.replace("\r", "%0D").replace("\n", "%0A") for line in lines
    )
    record = b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])
    body = zlib.compress(record, level, -zlib.MAX_WBITS) + struct.pack(
        "<II", zlib.crc32(record), len(record) % 2**32
    )
    return _GZIP_HEADER + struct.pack("<Q", _GZIP_HEADER_BYTES + len(body)) + body


def split_http(content_type: str | None, block: bytes) -> tuple[bytes, bytes]:
    """Split a content block into its HTTP headers (including the status line) and payload.

    If the content type is not ``application/http``, the whole block is the payload.
    """
    if not (content_type or "").lower().startswith("application/http"):
        return b"", block
    http_headers, separator, payload = block.partition(_BLANK_LINE)
    return http_headers + separator, payload


class RecordReader:
    """Iterates over the record headers of a plain or gzipped WARC file, lowercasing header names.

    A record's content block is skipped unless ``block`` is called before advancing the iterator. Corrupt input raises
    ``DataQualityError``.
    """

    def __init__(self, file: BinaryIO, name: str) -> None:
        self._file, self._name = file, name
        self._is_gzip = file.read(2) == _GZIP_MAGIC
        self._file_size = file.seek(0, 2)
        file.seek(0)
        self._buffer = bytearray()
        self._inflater = None
        self._member_end: int | None = None
        self._unread = 0

    def __iter__(self) -> Iterator[dict[str, str]]:
        while (raw_headers := self._next_head()) is not None:
            headers = self._parse(raw_headers)
            self._unread = int(headers["content-length"])
            yield headers
            if self._unread:
                self._skip_block()

    def block(self) -> bytes:
        """Read the content block of the current record."""
        size, self._unread = self._unread, 0
        while len(self._buffer) < size:
            self._fill_or_fail(_BLOCK_STEP)
        block = bytes(memoryview(self._buffer)[:size])
        del self._buffer[:size]
        return block

    def _next_head(self) -> bytes | None:
        while True:
            del self._buffer[: len(self._buffer) - len(self._buffer.lstrip(b"\r\n"))]
            raw_headers, separator, remainder = self._buffer.partition(_BLANK_LINE)
            if separator:
                self._buffer = remainder
                return bytes(raw_headers)
            if len(raw_headers) > _MAX_HEADER_BYTES:
                raise self._damage("a record's headers don't end")
            if raw_headers:
                self._fill_or_fail(max(_HEADER_STEP, len(raw_headers)))
            elif not self._fill(_HEADER_STEP):
                return None

    def _parse(self, raw_headers: bytes) -> dict[str, str]:
        version, *lines = (
            raw_headers.decode(errors="replace")
            .replace("\r\n ", " ")
            .replace("\r\n\t", " ")
            .split("\r\n")
        )
        headers = {
            name.lower(): value.strip(" \t")
            for name, _, value in (line.partition(":") for line in lines)
        }
        if (
            not version.startswith("WARC/")
            or not headers.get("content-length", "").isdecimal()
        ):
            raise self._damage("a record lacks its version or length")
        return headers

    def _skip_block(self) -> None:
        remaining, self._unread = self._unread, 0
        if remaining > len(self._buffer) and (self._member_end or not self._is_gzip):
            end = self._member_end or self._file.tell() + remaining - len(self._buffer)
            if end > self._file_size:
                raise self._damage("it ends within a record")
            self._file.seek(end)
            self._buffer, self._inflater = bytearray(), None
            return
        while remaining > len(self._buffer):
            remaining -= len(self._buffer)
            self._buffer.clear()
            self._fill_or_fail(_BLOCK_STEP)
        del self._buffer[:remaining]

    def _fill_or_fail(self, size: int) -> None:
        if not self._fill(size):
            raise self._damage("it ends within a record")

    def _fill(self, size: int) -> bool:
        """Append up to ``size`` uncompressed bytes to the buffer. Return False at end of file."""
        if self._file.tell() >= self._file_size:
            if self._inflater:
                raise self._damage("it ends within a gzip member")
            return False
        self._buffer += self._inflate(size) if self._is_gzip else self._file.read(size)
        return True

    def _inflate(self, size: int) -> bytes:
        start = self._file.tell()
        compressed = self._file.read(size)
        if self._inflater is None:
            self._inflater, self._member_end = (
                zlib.decompressobj(16 + zlib.MAX_WBITS),
                None,
            )
            if (
                compressed.startswith(_GZIP_HEADER)
                and len(compressed) >= _GZIP_HEADER_BYTES
            ):
                self._member_end = (
                    start + struct.unpack_from("<Q", compressed, len(_GZIP_HEADER))[0]
                )
        try:
            decompressed = self._inflater.decompress(compressed, size)
        except zlib.error as error:
            raise self._damage(str(error)) from error
        unused = (
            self._inflater.unused_data
            if self._inflater.eof
            else self._inflater.unconsumed_tail
        )
        self._file.seek(start + len(compressed) - len(unused))
        if self._inflater.eof:
            self._inflater = None
        return decompressed

    def _damage(self, reason: str) -> DataQualityError:
        return DataQualityError(
            f"{self._name} is damaged near byte {self._file.tell()}: {reason}."
        )
