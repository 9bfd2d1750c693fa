"""Encoding and decoding of WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"

# Maximum size of a stored (uncompressed) deflate block. An archive nested in a payload can look like a run of
# valid members for at most this many bytes, so a longer run, or one that reaches EOF, is top-level.
MAX_STORED_BLOCK_BYTES = 65_535

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_VERSION_PREFIX = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES, _FEED_BYTES = 1 << 20, 1 << 13


class CorruptArchiveError(ValueError):
    """Raised when there is no valid record at an offset where one should start."""


@dataclass(frozen=True)
class Record:
    """A WARC record spanning bytes ``start`` to ``end`` of its file. Header names are lowercase."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes

    def http_parts(self) -> tuple[dict[str, str], bytes]:
        """Split the block into HTTP headers and payload. A non-HTTP block is returned whole as the payload."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return {}, self.block
        raw_headers, _, payload = self.block.partition(_BLANK_LINE)
        return _fields(raw_headers), payload


def encode_record(headers: Mapping[str, str | None], block: bytes, level: int) -> bytes:
    """Encode a record as one gzip member, omitting headers whose value is ``None``."""
    fields = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    raw_headers = f"WARC/1.1\r\n{fields}Content-Length: {len(block)}".encode()
    return zlib.compress(
        b"".join([raw_headers, _BLANK_LINE, block, _BLANK_LINE]), level, _GZIP_WBITS
    )


class ArchiveReader:
    """Reads the records in any byte range of an open file without scanning from the beginning."""

    def __init__(self, file: pa.NativeFile, name: str) -> None:
        self._file = file
        self._name = name
        self._size = file.size()
        self._buffer, self._buffer_start = b"", 0

    def records(self, start: int, stop: int) -> Iterator[Record]:
        """Yield the records that start in the range, reading each in full even if it extends past ``stop``."""
        position = self._first_member(start, stop) if start else 0
        if position is None:
            return
        while position < min(stop, self._size) and (
            record := self._record_at(position)
        ):
            yield record
            position = record.end
        # Look ahead: the next split would mistake members just before a corrupt one for nested members and skip them.
        if not self._begins_run(position):
            raise CorruptArchiveError(
                f"{self._name} is damaged at or shortly after byte {position}"
            )

    def _first_member(self, start: int, stop: int) -> int | None:
        for base in range(start, stop, _FEED_BYTES):
            window = self._read(
                base, min(_FEED_BYTES, stop - base) + len(GZIP_MAGIC) - 1
            )
            offset = -1
            while (offset := window.find(GZIP_MAGIC, offset + 1)) >= 0:
                if self._begins_run(base + offset):
                    return base + offset
        return None

    def _begins_run(self, start: int) -> bool:
        position = start
        while position < self._size and position - start <= MAX_STORED_BLOCK_BYTES:
            if not (record := self._record_at(position)):
                return False
            position = record.end
        return True

    def _record_at(self, start: int) -> Record | None:
        """Parse the gzip member at ``start``; return ``None`` unless its checksum, WARC header and length are valid."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        position = start
        while not decompressor.eof:
            chunk = self._read(position, _FEED_BYTES)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not _VERSION_PREFIX.startswith(
                content[: len(_VERSION_PREFIX)]
            ):
                return None
            position += len(chunk)
        raw_headers, _, body = bytes(content).partition(_BLANK_LINE)
        headers = _fields(raw_headers)
        length = parse_content_length(headers)
        if (
            length is None
            or length > len(body)
            or body[length:].strip(b"\r\n")
            or "warc-type" not in headers
        ):
            return None
        return Record(
            start, position - len(decompressor.unused_data), headers, body[:length]
        )

    def _read(self, start: int, count: int) -> bytes:
        count = min(count, self._size - start)
        if count <= 0:
            return b""
        if (
            not self._buffer_start
            <= start
            <= self._buffer_start + len(self._buffer) - count
        ):
            self._buffer, self._buffer_start = (
                self._file.read_at(min(_READ_BYTES, self._size - start), start),
                start,
            )
        return self._buffer[
            start - self._buffer_start : start - self._buffer_start + count
        ]


def parse_content_length(headers: Mapping[str, str]) -> int | None:
    """Parse ``Content-Length``; return ``None`` unless it is a non-negative integer of at most 18 digits."""
    text = headers.get("content-length", "")
    return int(text) if text.isdecimal() and len(text) < 19 else None


def _fields(raw_headers: bytes) -> dict[str, str]:
    """Parse the header fields after the first line, unfolding continuation lines that start with whitespace."""
    lines = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")[1:]
    )
    return {
        name.strip().lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
