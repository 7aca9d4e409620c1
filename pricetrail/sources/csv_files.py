"""Stream CSV files of any size in chunks aligned to record boundaries."""

import re
import shutil
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import replace
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    last,
    lead,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pricetrail.errors import DamagedRecordError
from pricetrail.functions.csv_text import Dialect
from pricetrail.operators.master import validate_csv_records
from pricetrail.schemas import COLUMNS
from pricetrail.sources.file_streams import (
    iter_bounded_batches,
    resolve_file_system,
    list_files,
    open_file,
    open_range,
    repartition_listing,
)
from pricetrail.sources.storage import Location
from pricetrail.sources.workspace import materialize

PART_BYTES = 1 << 18
SPAN_BYTES = 1 << 23
MAX_RECORD_BYTES = 1 << 26

# Skip previous versions and uncommitted writes (ours or Spark's), so their rows are never chosen during deduplication.
_EXCLUDED_PATH_PATTERN = r"(^|/)(_previous|_staging-[^/]*|_temporary)/"
_PARTS_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "header": pa.binary(),
        "records_before": pa.int64(),
        "records": pa.list_(pa.binary()),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"start": pa.int64(), "records": pa.int64(), "ends_quoted": pa.bool_()}
)
_BLOCK_FIELDS = {
    "file_path": pa.string(),
    "uri": pa.string(),
    "size": pa.int64(),
    "offset": pa.int64(),
}
_BLOCK_SCAN_SCHEMA = pa.schema(
    _BLOCK_FIELDS | {"outside": _SCAN_RESULT_TYPE, "inside": _SCAN_RESULT_TYPE}
)


def _check_record_length(record: bytes, name: str) -> None:
    if len(record) > MAX_RECORD_BYTES:
        raise ValueError(
            f"{name} has a record of over {MAX_RECORD_BYTES} bytes; is a quote left open?"
        )


def _record_runs(
    file: BinaryIO, name: str, pattern: re.Pattern
) -> Iterator[list[bytes]]:
    """Yield the file's records in chunks of about :data:`PART_BYTES`."""
    remainder = b""
    while chunk := file.read(max(PART_BYTES, len(remainder))):
        buffer = remainder + chunk
        matches = list(pattern.finditer(buffer))
        # A record that reaches the end of the buffer may continue in the next chunk.
        remainder = (
            matches.pop()[0] if matches and matches[-1].end() == len(buffer) else b""
        )
        _check_record_length(remainder, name)
        if matches:
            yield [match[0] for match in matches]
    if remainder:
        yield [remainder]


def _header(span: dict, pattern: re.Pattern) -> bytes:
    with open_file(span["uri"]) as file:
        return next(_record_runs(file, span["file_path"], pattern))[0]


def _read_block_lines(block: dict) -> tuple[int, bytes]:
    """Read the complete lines that start in a file block. Return the first line's offset and the lines."""
    start = max(0, block["offset"] - 1)
    with open_range(block["uri"], start, block["size"] - start) as file:
        if block["offset"]:
            start += len(file.readline(SPAN_BYTES + 1))
        lines = file.read(block["offset"] + SPAN_BYTES - start)
        remainder = (
            file.readline(MAX_RECORD_BYTES + 1)
            if lines and not lines.endswith(b"\n")
            else b""
        )
    _check_record_length(remainder, block["file_path"])
    return start, lines + remainder


def _scan_block(block: dict, pattern: re.Pattern) -> tuple[tuple, tuple]:
    """Return a block's :data:`_SCAN_RESULT_TYPE` for each initial state: outside a quoted field, then inside one."""
    if block["size"] < SPAN_BYTES:
        # The file fits in a single span, so there is no need to scan it.
        return (0, 0, False), (None, 0, True)
    start, lines = _read_block_lines(block)
    buffer = b'"' + lines

    def build_scan_result(record_starts: array, end: int) -> tuple:
        return (
            start + record_starts[0] - 1 if record_starts else None,
            len(record_starts),
            end == len(buffer),
        )

    outside_starts, outside_end = array("q"), 0
    for match in pattern.finditer(buffer, 1):
        outside_starts.append(match.start())
        outside_end = match.end()

    matches = pattern.finditer(buffer)
    inside_starts = array("q")
    inside_end = next(matches).end()
    for match in matches:
        index = bisect_left(outside_starts, match.start())
        # Once both scans reach the same record boundary, their remaining records are identical.
        if match.start() in outside_starts[index : index + 1]:
            inside_starts = inside_starts + outside_starts[index:]
            inside_end = outside_end
            break
        inside_starts.append(match.start())
        inside_end = match.end()
    return build_scan_result(outside_starts, outside_end), build_scan_result(
        inside_starts, inside_end
    )


def compute_record_spans(files_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Split the listed files into record-aligned spans of about :data:`SPAN_BYTES`, distributed across tasks.

    Each span has a ``file_path``, ``uri``, ``start`` offset, length in ``bytes`` and ``records_before`` count.
    Quoted fields may contain newlines, so a block's first line may not start a record. Each block is therefore
    scanned for both initial quote states, and the results of the preceding blocks determine which one applies.
    """
    pattern = re.compile(dialect.record.encode())

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (row for batch in batches for row in batch.to_pylist())
        scans = (
            (*map(block.get, _BLOCK_FIELDS), *_scan_block(block, pattern))
            for block in blocks
        )
        return iter_bounded_batches(scans, _BLOCK_SCAN_SCHEMA, lambda row: len(row[1]))

    offsets = explode(sequence(lit(0), "bytes", lit(SPAN_BYTES)))
    blocks_df = files_df.select(
        "file_path", "uri", col("bytes").alias("size"), offsets.alias("offset")
    )
    blocks_df = blocks_df.withColumn(
        "bytes", least(col("size") - col("offset"), lit(SPAN_BYTES))
    )
    scans_df = repartition_listing(blocks_df).mapInArrow(
        scan_blocks, from_arrow_schema(_BLOCK_SCAN_SCHEMA)
    )

    file_window = Window.partitionBy("uri").orderBy("offset")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    # If both scans end in the same quote state, the block resets the state to that value. Any other block
    # toggles the state if its ``outside`` scan ends quoted, and preserves it otherwise.
    toggles_state = col("outside.ends_quoted")
    scans_df = scans_df.withColumn(
        "turns", count_if(toggles_state).over(preceding_window)
    )
    toggles_at_reset = last(
        when(toggles_state == col("inside.ends_quoted"), col("turns")), ignorenulls=True
    ).over(preceding_window)
    starts_quoted = (col("turns") - zeroifnull(toggles_at_reset)) % 2 == 1
    resolved_df = scans_df.withColumn(
        "reading", when(starts_quoted, col("inside")).otherwise(col("outside"))
    )
    span_starts_df = resolved_df.select(*_BLOCK_FIELDS, "reading.*").where(
        col("start").isNotNull()
    )
    span_length = coalesce(lead("start").over(file_window), "size") - col("start")
    spans_df = span_starts_df.withColumns(
        {
            "bytes": span_length,
            "records_before": zeroifnull(F.sum("records").over(preceding_window)),
        }
    )
    return repartition_listing(
        spans_df.select("file_path", "uri", "start", "bytes", "records_before")
    )


def split_csv_file(file: Location, dialect: Dialect, folder: Location) -> list[str]:
    """Split a CSV file into compressed part files in ``folder`` and return their URIs.

    Each part contains the header and one span from :func:`compute_record_spans`.
    """
    pattern = re.compile(dialect.record.encode())
    folder_uri = folder.absolute.uri

    def copy_span(span: dict) -> str:
        # Use a unique file name per attempt so that partial output from a failed task is never read.
        uri = f"{folder_uri}/{uuid4().hex}.csv.zst"
        fs, path = resolve_file_system(uri)
        with open_range(
            span["uri"], span["start"], span["bytes"]
        ) as source, fs.open_output_stream(path) as part_file:
            if span["records_before"]:
                part_file.write(_header(span, pattern) + b"\n")
            shutil.copyfileobj(source, part_file, PART_BYTES)
        return uri

    def copy_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"uri": list(map(copy_span, batch.to_pylist()))})
            for batch in batches
        )

    return [
        row.uri
        for row in compute_record_spans(list_files(file), dialect)
        .mapInArrow(copy_spans, "uri string")
        .collect()
    ]


def read_csv_files(location: Location, dialect: Dialect) -> DataFrame:
    """Read and validate a single file, or every ``.csv`` file under a directory.

    Returns the output of :func:`~pricetrail.operators.master.validate_csv_records`. Tasks read the spans from
    :func:`compute_record_spans`, so large files are read in parallel without shuffling their contents.
    """
    pattern = re.compile(dialect.record.encode())

    def iter_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for span in (row for batch in batches for row in batch.to_pylist()):
            records_before = span["records_before"]
            header = _header(span, pattern) if records_before else None
            with open_range(span["uri"], span["start"], span["bytes"]) as file:
                for records in _record_runs(file, span["file_path"], pattern):
                    header = header or records[0]
                    yield span["file_path"], header, records_before, records
                    records_before += len(records)

    def read_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return iter_bounded_batches(
            iter_parts(batches), _PARTS_SCHEMA, lambda part: sum(map(len, part[-1]))
        )

    files_df = list_files(location, (".csv",)).where(
        ~col("file_path").rlike(_EXCLUDED_PATH_PATTERN)
    )
    string_casts = {
        "header": col("header").cast("string"),
        "records": col("records").cast("array<string>"),
    }
    parts_df = compute_record_spans(files_df, dialect).mapInArrow(
        read_spans, from_arrow_schema(_PARTS_SCHEMA)
    )
    return validate_csv_records(parts_df.withColumns(string_casts), dialect)


def read_csv_strict(location: Location, dialect: Dialect) -> DataFrame:
    """Read all records as string columns plus ``file_path``, preserving ``""`` as an empty string.

    Raises :class:`~pricetrail.errors.DamagedRecordError` if any record is malformed.
    """
    records_df = materialize(read_csv_files(location, replace(dialect, exact=True)))
    if (
        invalid_row := records_df.where("reason IS NOT NULL")
        .select("file_path", "record_no", "reason")
        .first()
    ):
        raise DamagedRecordError(
            f"record {invalid_row.record_no} of {invalid_row.file_path}: {invalid_row.reason}"
        )
    return records_df.select(*COLUMNS, "file_path")
