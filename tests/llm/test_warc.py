import gzip
import hashlib
import random
import tracemalloc
import zlib
from base64 import b32encode

import pytest

from pricetrail.llm import queries, warc
from pricetrail.llm.warc import describe_records, read_warc, write_warc
from pricetrail.llm.warc_format import read_chunks
from tests.llm.corpus import LONG_TEXT, make_df, read_sample_rows
from tests.support import assert_same_rows, collect_rows

REPORT_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def digest(payload):
    return b32encode(hashlib.sha1(payload).digest()).decode()


def reference_records(rows, min_revisit_bytes=0):
    payloads = [(row[0], (row[2] or "").encode()) for row in rows]
    first_id_by_payload = {}
    records = []
    for page_id, payload in sorted(
        payloads, key=lambda page: (page[0] is None, page[0] or 0)
    ):
        is_revisit = (
            first_id_by_payload.setdefault(payload, page_id) != page_id
            and len(payload) >= min_revisit_bytes
        )
        type_fields = (
            ("revisit", first_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        records.append((page_id, len(payload), digest(payload), *type_fields))
    return records


def pages(spark, rows, partitions=3):
    return make_df(spark, "page_id long, url string, html string", rows, partitions)


def make_resource_record(payload, declared_digest=None):
    headers = f"warc-type: resource\r\nWARC-Payload-Digest:\r\n sha1:{declared_digest or digest(payload)}\r\n"
    return (
        f"WARC/1.0\r\n{headers}Content-Length: {len(payload)}\r\n\r\n".encode()
        + payload
        + b"\r\n\r\n"
    )


def test_query_round_trips_all_pages(spark, sample_tables):
    expected = reference_records(
        read_sample_rows(sample_tables, "pages", "page_id", "url", "html")
    )
    assert_same_rows(
        collect_rows(queries.archived_pages(spark, sample_tables)),
        [(*row, None) for row in expected],
    )


@pytest.mark.parametrize("least", [0, 6])
def test_writes_revisit_records_and_handles_edge_cases(spark, folder, least):
    header_like_payload = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"
    payloads = [
        None,
        "",
        "short",
        "short",
        header_like_payload,
        header_like_payload,
        LONG_TEXT,
        LONG_TEXT,
    ]
    rows = [
        (9 - i, f"https://example.org/{i} é\r\nPage-ID: 5", html)
        for i, html in enumerate(payloads)
    ]
    rows += [
        (0, None, "twice"),
        (0, None, "twice"),
        (20, "", "twice"),
        (None, "x", header_like_payload),
        (None, "y", "alone"),
    ]
    write_warc(pages(spark, rows), folder / "my crawl", min_revisit_bytes=least)
    records_df = describe_records(read_warc(folder / "my crawl"))
    assert_same_rows(
        collect_rows(records_df, *REPORT_COLUMNS), reference_records(rows, least)
    )


def test_chunks_cover_payload_with_running_digest(spark, folder):
    payload = LONG_TEXT[:4000].encode()
    write_warc(
        pages(spark, [(1, "https://example.org/", payload.decode())]), folder / "crawl"
    )
    columns = ["chunk_number", "data", "bytes_so_far", "digest_so_far", "is_last"]
    assert sorted(
        collect_rows(read_warc(folder / "crawl", chunk_bytes=1000), *columns)
    ) == [
        (
            chunk_number,
            payload[end - 1000 : end],
            end,
            digest(payload[:end]),
            end == 4000,
        )
        for chunk_number, end in enumerate(range(1000, 4001, 1000))
    ]


def test_writes_one_gzip_member_per_record_regardless_of_size(spark, folder, tmp_path):
    rows = [(1, "a", "small"), (2, "b", "x" * (1 << 24)), (3, "c", "after")]
    write_warc(pages(spark, rows, 1), folder / "crawl")
    [remaining], members = [
        path.read_bytes() for path in tmp_path.rglob("part-*.warc.gz")
    ], []
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert [(member[:10], member[-4:]) for member in members if member] == [
        (b"WARC/1.1\r\n", b"\r\n\r\n")
    ] * 3
    assert_same_rows(
        collect_rows(describe_records(read_warc(folder / "crawl")), *REPORT_COLUMNS),
        reference_records(rows),
    )


def test_writes_large_record_in_chunks_to_single_file(spark, folder):
    html = random.Random(0).randbytes(1 << 20).hex()
    record = warc._serialize_record(
        {"id": 1, "url": None}, None, memoryview(html.encode()), "2024-01-01T00:00:00Z"
    )
    assert max(map(len, warc._compress_record(record, 1))) < 3 * warc.CHUNK_BYTES

    session = spark.newSession()
    rows = [(1, "a", html), (2, "b", "after")]
    session.conf.set("spark.sql.files.maxRecordsPerFile", "2")
    write_warc(pages(session, rows, 1), folder / "crawl")
    assert_same_rows(
        collect_rows(describe_records(read_warc(folder / "crawl")), *REPORT_COLUMNS),
        reference_records(rows),
    )


def test_streams_large_record_with_bounded_memory(tmp_path):
    (tmp_path / "huge.warc.gz").write_bytes(
        gzip.compress(make_resource_record(bytes(50 << 20)), 1)
    )
    tracemalloc.start()
    with open(tmp_path / "huge.warc.gz", "rb") as file:
        last_chunks = [
            (chunk.bytes_so_far, chunk.damage)
            for chunk in read_chunks(file, 1 << 16)
            if chunk.is_last
        ]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert last_chunks == [(50 << 20, None)] and peak_bytes < 2 << 20


def test_reports_corruption_and_preserves_valid_records(spark, folder, tmp_path):
    # These archives are deliberately corrupted.
    valid_record = make_resource_record(b"sound")
    files = {
        "cut.warc": valid_record + make_resource_record(b"0123456789")[:-8],
        "_old/digest.warc": make_resource_record(b"changed", digest(b"original"))
        + valid_record,
        "stray.warc": valid_record + b"<html>",
        "zip.warc.gz": gzip.compress(valid_record) + gzip.compress(valid_record)[:30],
        "empty.warc": b"",
    }
    (tmp_path / "_old").mkdir()
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    errors = ["cut off", "wrong digest", "not a record", "broken compression"]
    expected = [
        (name, record_error)
        for name, error in zip(files, errors, strict=False)
        for record_error in (None, error)
    ]
    assert_same_rows(
        collect_rows(
            describe_records(read_warc(folder, chunk_bytes=4)), "archive", "damage"
        ),
        expected,
    )


def test_empty_input_returns_no_records(spark, folder):
    write_warc(pages(spark, []), folder / "crawl")
    assert collect_rows(describe_records(read_warc(folder / "crawl"))) == []
