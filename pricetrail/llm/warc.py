"""Write pages as WARC files and read WARC files into a table of chunks.

The table has one row per record and chunk number, which bounds the row size regardless of the record size.
Each row includes the running payload digest, so a record's last row is enough to describe and verify the record.
"""

import gzip
import hashlib
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    length,
    lit,
    sha2,
    struct,
    try_element_at,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pricetrail.llm.batches import limit_arrow_batches, encode_utf8
from pricetrail.llm.warc_format import read_chunks
from pricetrail.operators.joins import lookup_join
from pricetrail.sources.file_streams import (
    iter_bounded_batches,
    list_files,
    open_file,
    repartition_listing,
)
from pricetrail.sources.storage import Location
from pricetrail.sources.workspace import materialize

CHUNK_BYTES = 1 << 16

_CHUNK_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_number": pa.int64(),
        "record_id": pa.string(),
        "chunk_number": pa.int64(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "is_last": pa.bool_(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.string(),
        "damage": pa.string(),
    }
)
_PIECE_SCHEMA = pa.schema({"piece": pa.binary()})
_GZIP_WINDOW_BITS = 16 + zlib.MAX_WBITS
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
# Non-alphanumeric characters that may appear unescaped in a URI.
_URI_SAFE_CHARACTERS = "!#$%&'()*+,/:;=?@[]~"


def _target_uri(page: dict) -> str:
    return quote(page["url"], _URI_SAFE_CHARACTERS) if page["url"] else "about:blank"


def _record_id(page: dict, digest: str, date: str) -> str:
    return (
        f"<{uuid5(NAMESPACE_URL, repr((page['id'], page['url'], digest, date))).urn}>"
    )


def _serialize_record(
    page: dict, original: dict | None, payload: memoryview, date: str
) -> Iterator[bytes | memoryview]:
    """Yield a serialized WARC record in chunks. Payload chunks are zero-copy views of the Arrow batch."""
    digest = b32encode(hashlib.sha1(payload, usedforsecurity=False).digest()).decode()
    http_headers = _HTTP_HEADERS.format(len(payload))
    body = payload[:0] if original else payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": original and _REVISIT_PROFILE,
        "WARC-Refers-To": original and _record_id(original, digest, date),
        "WARC-Refers-To-Target-URI": original and _target_uri(original),
        "WARC-Refers-To-Date": original and date,
        "Page-ID": page["id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_headers) + len(body),
    }
    warc_headers = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    yield f"WARC/1.1\r\n{warc_headers}\r\n{http_headers}".encode()
    yield from (
        body[start : start + CHUNK_BYTES] for start in range(0, len(body), CHUNK_BYTES)
    )
    yield b"\r\n\r\n"


def _compress_record(
    record: Iterable[bytes | memoryview], level: int
) -> Iterator[bytes]:
    """Compress a record as a separate gzip member, yielding fragments of roughly ``CHUNK_BYTES``.

    Each fragment omits a trailing zero byte, which the text writer restores as its line separator. A flush always
    emits one, and the member's last byte is the most significant byte of its length. For records of 16 MiB or more
    that byte is nonzero, so an empty member is appended.
    """
    compressor = zlib.compressobj(level, wbits=_GZIP_WINDOW_BITS)
    buffer = b""
    for chunk in record:
        buffer += compressor.compress(chunk)
        if len(buffer) >= CHUNK_BYTES:
            fragment, _, buffer = (
                buffer + compressor.flush(zlib.Z_SYNC_FLUSH)
            ).rpartition(b"\0")
            yield fragment
    buffer += compressor.flush()
    yield (buffer + gzip.compress(b"", mtime=0) if buffer[-1] else buffer)[:-1]


def write_warc(
    pages: DataFrame,
    output_dir: Location,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    compression_level: int = 1,
) -> None:
    """Write each (page_id, url, html) row as a WARC record to a new directory, with one gzipped archive per task.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id is a ``response``,
    and its duplicates are ``revisit`` records that reference it and omit the payload.

    A null html becomes an empty payload and a null url becomes ``about:blank``. A null id sorts last and is omitted
    from the record. Duplicate rows produce identical records. Other columns are ignored.

    Output uses Spark's built-in writer, so any Hadoop file system works and failed attempts leave no partial files.
    """
    limit_arrow_batches(pages.sparkSession)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    page_struct = struct(
        col("page_id").isNull().alias("nameless"),
        col("page_id").cast("long").alias("id"),
        "url",
    )
    pages = pages.select(
        page_struct.alias("page"), encode_utf8(col("html")).alias("payload")
    )
    pages = pages.withColumn("content", unhex(sha2("payload", 256)))
    pages_by_hash = pages.where(length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    duplicates = pages_by_hash.agg(
        F.min("page").alias("first"), count("*").alias("pages")
    ).where("pages > 1")
    # Materialize for size statistics, so Spark shuffles the payloads only if this table is too large to broadcast.
    pages = pages.join(materialize(duplicates), "content", "left")

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        records = (
            _serialize_record(
                page.as_py(), original.as_py(), memoryview(html.as_buffer()), date
            )
            for page, original, html in rows
        )
        fragments = (
            (fragment,)
            for record in records
            for fragment in _compress_record(record, compression_level)
        )
        return iter_bounded_batches(fragments, _PIECE_SCHEMA, lambda row: len(row[0]))

    original_col = when(col("first") != col("page"), col("first")).alias("original")
    lines = pages.select("page", original_col, "payload").mapInArrow(
        compress_batches, from_arrow_schema(_PIECE_SCHEMA)
    )
    # Disable the per-file row limit, which could split a WARC record across files.
    writer = lines.select(col("piece").cast("string")).write.option(
        "maxRecordsPerFile", 0
    )
    writer.text(output_dir.uri, compression="none", lineSep="\0")
    stems = [
        name.removesuffix(".txt")
        for name in output_dir.names()
        if name.endswith(".txt")
    ]
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                lambda stem: (output_dir / f"{stem}.txt").rename(
                    output_dir / f"{stem}.warc.gz"
                ),
                stems,
            )
        )


def read_warc(input_dir: Location, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files under a directory as chunks, buffering at most a few MB per task.

    Rows are keyed by ``archive``, ``record_number`` and ``chunk_number``; :class:`~pricetrail.llm.warc_format.Chunk`
    describes the other columns. An empty payload has one empty chunk, and a directory without archives yields no rows.
    ``damage`` flags a payload digest mismatch or the point at which a file becomes unreadable.
    """
    if chunk_bytes < 1:
        raise ValueError("a chunk needs at least one byte")

    def iter_chunks(files: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for file in (file for batch in files for file in batch.to_pylist()):
            with open_file(file["uri"]) as stream:
                yield from (
                    (file["file_path"], *chunk)
                    for chunk in read_chunks(stream, chunk_bytes)
                )

    data_index = _CHUNK_SCHEMA.names.index("data")
    archives = repartition_listing(list_files(input_dir, (".warc", ".warc.gz")))
    return archives.mapInArrow(
        lambda files: iter_bounded_batches(
            iter_chunks(files), _CHUNK_SCHEMA, lambda row: len(row[data_index])
        ),
        from_arrow_schema(_CHUNK_SCHEMA),
    )


def describe_records(chunks: DataFrame) -> DataFrame:
    """Return one row of metadata per record, using only its last chunk. Payloads are not shuffled.

    Columns: ``archive``, ``record_number``, ``record_id``, ``record_type``, ``url``, ``page_id``, the computed
    ``payload_bytes`` and ``payload_digest``, ``refers_to`` and ``damage``. A revisit takes the size and digest of the
    referenced response, with that response's page id in ``refers_to``; all three are null if the response is missing.
    """

    def get_header(name: str) -> Column:
        return try_element_at("headers", lit(name))

    records = materialize(
        chunks.where("is_last").select(
            "archive",
            "record_number",
            "record_id",
            get_header("warc-type").alias("record_type"),
            get_header("warc-target-uri").alias("url"),
            get_header("page-id").try_cast("long").alias("page_id"),
            expr(
                "struct(bytes_so_far AS payload_bytes, digest_so_far AS payload_digest) AS payload"
            ),
            when(
                get_header("warc-type") == "revisit", get_header("warc-refers-to")
            ).alias("referred"),
            "damage",
        )
    )
    responses = records.where("record_type = 'response' AND damage IS NULL")
    originals = responses.groupBy(col("record_id").alias("referred")).agg(
        F.min("page_id").alias("refers_to"), F.min("payload").alias("original")
    )
    resolved = lookup_join(records, originals, ["referred"])
    resolved = resolved.withColumn(
        "payload", expr("IF(record_type = 'revisit', original, payload)")
    )
    return resolved.select(*records.columns[:6], "payload.*", "refers_to", "damage")
