"""List and stream files from Spark tasks, for formats that Spark's built-in readers cannot handle.

The built-in readers skip empty files and names that start with a dot or an underscore, and load an unknown format as
one value per file. This module lists every file and reads it as a buffered stream through Arrow's file systems.
"""

import io
import math
import shutil
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from itertools import accumulate
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pricetrail.errors import StorageError
from pricetrail.sources.storage import Location
from pricetrail.sources.workspace import materialize_with_metrics

COPY_BYTES = 1 << 26

_LISTING_SCHEMA = pa.schema(
    {"file_path": pa.string(), "uri": pa.string(), "bytes": pa.int64()}
)
_ARROW_SCHEMES = {"s3a": "s3"}
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 1 << 22
_BATCH_ROWS = 4096


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for an absolute, unescaped Hadoop URI."""
    scheme, _, path = uri.partition(":")
    authority, _, path = (
        path[2:].partition("/") if path.startswith("//") else ("", "", path[1:])
    )
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/{quote(path)}"
    )


def can_stream(location: Location) -> bool:
    """Return whether Arrow has a file system for the location. Spark supports more storage backends than Arrow."""
    try:
        resolve_file_system(location.absolute.uri)
    except (pa.ArrowException, OSError):
        return False
    return True


def is_mounted(location: Location) -> bool:
    """Return whether the location is on a local or mounted disk, where tasks can write to one file concurrently."""
    return location.absolute.uri.startswith("file:")


def open_file(uri: str) -> io.BufferedReader:
    """Open a file as a raw byte stream, without decompressing it based on its extension."""
    fs, path = resolve_file_system(uri)
    return io.BufferedReader(
        fs.open_input_stream(path, compression=None), _BUFFER_BYTES
    )


@contextmanager
def open_range(uri: str, start: int, length: int) -> Iterator[io.BufferedReader]:
    """Like :func:`open_file`, but read only ``length`` bytes from offset ``start``."""
    fs, path = resolve_file_system(uri)
    with fs.open_input_file(path) as file, io.BufferedReader(
        file.get_stream(start, length), _BUFFER_BYTES
    ) as reader:
        yield reader


def iter_bounded_batches(
    rows: Iterable[tuple], schema: pa.Schema, size: Callable[[tuple], int]
) -> Iterator[pa.RecordBatch]:
    """Yield Arrow batches bounded by row count and total bytes. ``size`` returns a row's size in bytes."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        if (buffered_bytes := buffered_bytes + size(row)) >= _BATCH_BYTES or len(
            buffer
        ) == _BATCH_ROWS:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, pa.struct(schema)))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, pa.struct(schema)))


def _list_entries(root: str, folder: str, recursive: bool) -> Iterator[tuple]:
    fs, base_path = resolve_file_system(root)

    def to_entry(file_info: FileInfo) -> tuple:
        path = file_info.path[len(base_path) :].lstrip("/") + "/" * (
            file_info.type == FileType.Directory
        )
        return path, f"{root}/{path}", file_info.size

    return map(
        to_entry,
        fs.get_file_info(
            FileSelector(f"{base_path}/{folder}".rstrip("/"), recursive=recursive)
        ),
    )


def list_files(
    root: Location,
    suffixes: tuple[str, ...] = ("",),
    folders: Collection[str] | None = None,
) -> DataFrame:
    """Recursively list the entries matching ``suffixes``, with their relative ``file_path``, ``uri`` and ``bytes``.

    Subfolders appear as rows with a trailing slash. Each top-level subfolder is listed in a task, and ``folders``
    restricts which ones are listed. If ``root`` is a file, it is listed regardless of suffix. No file is opened.
    """
    if not root.exists():
        raise StorageError(f"{root.uri} does not exist")
    uri = root.absolute.uri.rstrip("/")
    if not root.is_folder():
        root_entries, suffixes = [(root.name, uri, root.size())], ("",)
    elif folders is None:
        root_entries = list(_list_entries(uri, "", False))
    else:
        root_entries = [(f"{name}/", f"{uri}/{name}/", None) for name in folders]

    def walk_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for entry in (
            tuple(row.values()) for batch in batches for row in batch.to_pylist()
        ):
            yield entry
            if entry[0].endswith("/"):
                yield from _list_entries(uri, entry[0], True)

    def list_matching_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        entries = (
            entry for entry in walk_entries(batches) if entry[0].endswith(suffixes)
        )
        return iter_bounded_batches(
            entries, _LISTING_SCHEMA, lambda entry: len(entry[1])
        )

    root_df = root.spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(root_entries, pa.struct(_LISTING_SCHEMA)))
    )
    return root_df.mapInArrow(list_matching_entries, from_arrow_schema(_LISTING_SCHEMA))


def repartition_listing(listing_df: DataFrame) -> DataFrame:
    """Materialize a file listing and repartition it based on total file size and default parallelism."""
    spark = listing_df.sparkSession
    listing_df, metrics = materialize_with_metrics(listing_df, bytes=F.sum("bytes"))
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil((metrics.bytes or 0) / max_partition_bytes),
    )
    return listing_df.repartition(max(1, min(num_partitions, metrics.row_count)))


def concatenate_files(folder: Location, target: Location) -> None:
    """Concatenate a folder's data files in name order into a new file, which must satisfy :func:`is_mounted`.

    Each task copies one block of :data:`COPY_BYTES` to a fixed offset, so task retries are idempotent.
    """
    parts = sorted(
        entry
        for entry in _list_entries(folder.absolute.uri, "", False)
        if not entry[0].startswith((".", "_"))
    )
    offsets = list(accumulate((size for _, _, size in parts), initial=0))
    _, path = resolve_file_system(target.absolute.uri)
    with open(path, "xb") as file:
        file.truncate(offsets[-1])

    def copy_block(block_start: int) -> None:
        block_end = min(block_start + COPY_BYTES, offsets[-1])
        with open(path, "r+b") as output:
            output.seek(block_start)
            for index in range(
                bisect_right(offsets, block_start) - 1, bisect_left(offsets, block_end)
            ):
                copy_start, copy_end = max(block_start, offsets[index]), min(
                    block_end, offsets[index + 1]
                )
                with open_range(
                    parts[index][1], copy_start - offsets[index], copy_end - copy_start
                ) as reader:
                    shutil.copyfileobj(reader, output, _BUFFER_BYTES)
            if output.tell() != block_end:
                raise OSError(f"a part of {path} is shorter than it was listed")

    block_starts = range(0, offsets[-1], COPY_BYTES)
    folder.spark.sparkContext.parallelize(
        block_starts, max(1, len(block_starts))
    ).foreach(copy_block)
