"""Streaming reader and writer for WARC records (ISO 28500), working in chunks rather than buffering whole records."""

from __future__ import annotations

import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_VERSION = b"WARC/1.1"
_LINE_END = b"\r\n"
_MAX_HEAD_BYTES = 1024 * 1024
_GZIP_WINDOW = 16 + zlib.MAX_WBITS


class Chunk(NamedTuple):
    """A contiguous slice of a record's payload.

    ``payload_bytes`` and ``payload_digest`` (SHA-1, hexadecimal) are cumulative up to the end of this chunk,
    so on the last chunk they cover the full payload. ``http_head`` is set on the first chunk only.
    """

    record_id: str | None
    chunk_no: int
    is_last: bool
    headers: dict[str, str]
    http_head: bytes
    data: bytes
    payload_bytes: int
    payload_digest: str | None
    error: str | None = None


def read_stream(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield the chunks of every record. An empty payload produces a single empty chunk.

    If the stream is corrupt or truncated, a final chunk reports the problem in ``error``.
    """
    record_id, chunk_no = None, 0
    try:
        while (headers := _read_headers(stream)) is not None:
            record_id = headers.get("warc-record-id")
            for chunk in _read_block(stream, headers, chunk_bytes):
                chunk_no = chunk.chunk_no + 1
                yield chunk
            record_id, chunk_no = None, 0
    except (ValueError, EOFError, zlib.error) as exc:
        yield Chunk(record_id, chunk_no, False, {}, b"", b"", 0, None, str(exc))


def _read_headers(stream: BinaryIO) -> dict[str, str] | None:
    """Parse the next record's headers, keyed by lowercase name. Return None at the end of the stream."""
    while (line := stream.readline(_MAX_HEAD_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError("A record does not start with a WARC version.")
    headers, name = {}, ""
    for field in (
        _read_head(stream, _MAX_HEAD_BYTES)
        .decode(errors="replace")
        .rstrip()
        .split("\n")
    ):
        if field[:1] in " \t" and name:
            headers[name] += f" {field.strip()}"
        else:
            name, _, value = field.partition(":")
            headers[name := name.strip().lower()] = value.strip()
    return headers


def _read_head(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, stopping early at ``max_bytes``."""
    head = bytearray()
    while len(head) < max_bytes:
        line = stream.readline(max_bytes - len(head))
        if not line:
            raise EOFError("The archive ends inside a record's headers.")
        head += line
        if line in (_LINE_END, b"\n"):
            break
    return bytes(head)


def _read_block(
    stream: BinaryIO, headers: dict[str, str], chunk_bytes: int
) -> Iterator[Chunk]:
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("A record has no valid Content-Length.")
    content_length = int(headers["content-length"])
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    http_head = (
        _read_head(stream, min(content_length, _MAX_HEAD_BYTES)) if is_http else b""
    )
    payload_size = content_length - len(http_head)

    record_id = headers.get("warc-record-id")
    digest = hashlib.sha1(usedforsecurity=False)
    for chunk_no, start in enumerate(range(0, max(payload_size, 1), chunk_bytes)):
        end = min(start + chunk_bytes, payload_size)
        data = stream.read(end - start)
        if len(data) < end - start:
            raise EOFError("The archive ends inside a record's payload.")
        digest.update(data)
        yield Chunk(
            record_id,
            chunk_no,
            end == payload_size,
            headers,
            http_head,
            data,
            end,
            digest.hexdigest(),
        )
        http_head = b""


class GzipMemberReader(io.RawIOBase):
    """Decompresses concatenated gzip members, producing at most the requested number of bytes per read."""

    def __init__(self, source: BinaryIO) -> None:
        self._source = source
        self._member, self._input = None, b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while True:
            self._input = self._input or self._source.read(io.DEFAULT_BUFFER_SIZE)
            source_eof = not self._input
            if source_eof and not self._member:
                return 0
            member = self._member or zlib.decompressobj(_GZIP_WINDOW)
            data = member.decompress(self._input, len(buffer))
            self._member, self._input = (
                (None, member.unused_data)
                if member.eof
                else (member, member.unconsumed_tail)
            )
            if data:
                buffer[: len(data)] = data
                return len(data)
            if source_eof and self._member:
                raise EOFError("The archive ends inside a compressed record.")


class RecordWriter:
    """Writes one record, chunk by chunk, as a separate gzip member."""

    def __init__(
        self, sink: BinaryIO, headers: Mapping[str, str], http_head: bytes, level: int
    ) -> None:
        self._sink = sink
        self._member = zlib.compressobj(level, wbits=_GZIP_WINDOW)
        self._missing = int(headers["content-length"])
        fields = (
            f"{_canonical_field_name(name)}: {_escape_newlines(value)}".encode()
            for name, value in headers.items()
        )
        sink.write(
            self._member.compress(_LINE_END.join([_VERSION, *fields, _LINE_END]))
        )
        self.write(http_head)

    def write(self, data: bytes) -> None:
        """Append data to the record's content block."""
        self._missing -= len(data)
        self._sink.write(self._member.compress(data))

    def finish(self) -> None:
        """Check that the bytes written match Content-Length, then terminate the record."""
        if self._missing:
            raise ValueError(
                f"A record's chunks miss its Content-Length by {self._missing} bytes."
            )
        self._sink.write(self._member.compress(2 * _LINE_END) + self._member.flush())


def _canonical_field_name(name: str) -> str:
    """Return the canonical capitalization of a lowercase header name."""
    return "-".join(
        part.upper() if part in ("warc", "id", "uri", "ip") else part.title()
        for part in name.split("-")
    )


def _escape_newlines(value: str) -> str:
    return value.replace("\r", "%0D").replace("\n", "%0A")
