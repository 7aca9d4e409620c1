"""Streaming WARC (ISO 28500) parser that yields chunks without buffering whole records."""

import gzip
import hashlib
import io
import zlib
from base64 import b32encode
from collections.abc import Iterator
from itertools import count
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b"
_MAX_HEADER_BYTES = 1 << 20
_LINE_ENDS = (b"\r\n", b"\n")


class Chunk(NamedTuple):
    """A slice of a record's payload, with the running payload length and base32 SHA-1 including this slice.

    The last chunk of a record also includes its WARC ``headers``, keyed by lowercase name, and its ``http_headers``.
    """

    record_number: int
    record_id: str | None = None
    chunk_number: int = 0
    data: bytes = b""
    bytes_so_far: int = 0
    digest_so_far: str | None = None
    is_last: bool = True
    headers: dict[str, str] | None = None
    http_headers: str | None = None
    damage: str | None = None


class _MalformedWarcError(Exception):
    """Raised when the input does not conform to the WARC format."""


def _read_header_lines(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first empty line, consuming at most ``max_bytes`` bytes."""
    lines = []
    remaining = min(max_bytes, _MAX_HEADER_BYTES)
    while remaining and not (lines and lines[-1] in _LINE_ENDS):
        if not (line := stream.readline(remaining)):
            raise _MalformedWarcError("cut off")
        lines.append(line)
        remaining -= len(line)
    if not remaining and max_bytes >= _MAX_HEADER_BYTES:
        raise _MalformedWarcError("header too long")
    return b"".join(lines)


def _read_next_headers(stream: BinaryIO) -> dict[str, str] | None:
    """Parse the next record's WARC headers, or return None at EOF."""
    while (version := stream.readline(64)) in _LINE_ENDS:
        pass
    if not version:
        return None
    if not version.startswith(b"WARC/"):
        raise _MalformedWarcError("not a record")
    text = (
        _read_header_lines(stream, _MAX_HEADER_BYTES)
        .decode(errors="replace")
        .replace("\r\n", "\n")
    )
    fields = (
        line.partition(":")
        for line in text.replace("\n ", " ").replace("\n\t", " ").split("\n")
        if line
    )
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def _payload_chunks(
    stream: BinaryIO, record: Chunk, headers: dict[str, str], chunk_bytes: int
) -> Iterator[Chunk]:
    content_length = headers.get("content-length", "")
    if not content_length.isdecimal() or len(content_length) > 18:
        raise _MalformedWarcError("no length")
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers = _read_header_lines(stream, int(content_length)) if is_http else b""
    payload_size = int(content_length) - len(http_headers)
    offset = 0
    digest = hashlib.sha1(usedforsecurity=False)
    for chunk_number in count():
        read_size = min(payload_size - offset, chunk_bytes)
        if len(data := stream.read(read_size)) < read_size:
            raise _MalformedWarcError("cut off")
        digest.update(data)
        offset += read_size
        chunk = Chunk(
            *record[:2],
            chunk_number,
            data,
            offset,
            b32encode(digest.digest()).decode(),
            offset == payload_size,
        )
        if chunk.is_last:
            break
        yield chunk
    # Skip verification for revisit and truncated records: they declare the digest of the referenced or full payload.
    is_verifiable = (
        headers.get("warc-type") != "revisit" and "warc-truncated" not in headers
    )
    algorithm, _, expected = (
        headers.get("warc-payload-digest", "").upper().partition(":")
    )
    mismatch = (
        is_verifiable
        and algorithm == "SHA1"
        and expected not in (chunk.digest_so_far, digest.hexdigest().upper())
    )
    yield chunk._replace(
        headers=headers,
        http_headers=http_headers.decode("latin-1"),
        damage="wrong digest" if mismatch else None,
    )


def read_chunks(file: io.BufferedReader, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield one or more chunks for each record in a plain or gzipped archive.

    If the file becomes unreadable, yield a final empty chunk with the error in ``damage``.
    """
    stream = (
        gzip.GzipFile(fileobj=file, mode="rb")
        if file.peek(2)[:2] == _GZIP_MAGIC
        else file
    )
    for record_number in count():
        error_chunk = Chunk(record_number)
        try:
            if (headers := _read_next_headers(stream)) is None:
                return
            error_chunk = Chunk(record_number, headers.get("warc-record-id"))
            for chunk in _payload_chunks(stream, error_chunk, headers, chunk_bytes):
                yield chunk
                error_chunk = chunk._replace(
                    chunk_number=chunk.chunk_number + 1, data=b"", is_last=True
                )
        except (_MalformedWarcError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            yield error_chunk._replace(
                damage=(
                    str(error)
                    if isinstance(error, _MalformedWarcError)
                    else "broken compression"
                )
            )
            return
