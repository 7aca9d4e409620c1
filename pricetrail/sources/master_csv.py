"""Read and write the master: the full history as CSV with a header, published under a fixed name."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pricetrail.functions.csv_text import DOUBLED_QUOTES, Dialect
from pricetrail.schemas import (
    COLUMNS,
    DAY,
    EXTERNAL_COLUMNS,
    EXTERNAL_DAY,
    TABLES,
    TEXT,
    record,
)
from pricetrail.sources import csv_files
from pricetrail.sources.file_streams import can_stream, is_mounted, concatenate_files
from pricetrail.sources.storage import (
    Location,
    find_latest_version,
    publish,
    temporary_folder,
)
from pricetrail.sources.tables import empty_table
from pricetrail.sources.workspace import create_workspace

_CSV_WRITE_OPTIONS = {
    "header": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_COMPRESSED_EXTENSIONS = (
    ".bz2",
    ".deflate",
    ".gz",
    ".gzip",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)


def _split_for_parallel_read(file: Location, dialect: Dialect) -> list[str]:
    """Split the file, since Spark reads a multiline CSV in one task. Return the chunk paths, or [] if not split."""
    if (
        file.size() <= csv_files.SPAN_BYTES
        or file.name.lower().endswith(_COMPRESSED_EXTENSIONS)
        or not can_stream(file)
    ):
        return []
    return csv_files.split_csv_file(file, dialect, create_workspace(file.spark))


def read_master(location: Location, dialect: Dialect = DOUBLED_QUOTES) -> DataFrame:
    """Read a master file, or a master folder's ``.csv`` part files, as 17 string columns plus ``file_path``.

    Return an empty DataFrame if the master is missing. A mismatched header or malformed record fails the read;
    for archives that contain those, see :func:`pricetrail.sources.csv_files.read_csv_files`.
    """
    latest_version = find_latest_version(location)
    if latest_version is None:
        return empty_table(location.spark, TABLES["master_rows"])
    reader = location.spark.read.schema(record(**dict.fromkeys(EXTERNAL_COLUMNS, TEXT)))
    paths = [latest_version.uri]
    file_path = col("_metadata.file_path")
    if latest_version.is_folder():
        reader = reader.options(recursiveFileLookup=True, pathGlobFilter="*.csv")
    elif chunk_paths := _split_for_parallel_read(latest_version, dialect):
        paths = chunk_paths
        file_path = lit(latest_version.escaped_uri)
    # By default Spark also reads "" as null. Avoid that with a random nullValue that no file contains.
    reader = reader.options(
        nullValue=uuid4().hex, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    rows = reader.options(**_CSV_WRITE_OPTIONS, **dialect.options).csv(paths)
    return rows.withColumn("file_path", file_path).withColumnRenamed(EXTERNAL_DAY, DAY)


def _write_single_file(rows: DataFrame, staging: Location) -> Location:
    parts_dir = staging / "parts"
    options = _CSV_WRITE_OPTIONS | DOUBLED_QUOTES.options
    if not is_mounted(staging):
        rows.repartition(1).write.options(**options).csv(parts_dir.uri)
        return parts_dir / next(
            name for name in parts_dir.names() if name.startswith("part-")
        )
    rows.write.options(**options).csv(parts_dir.uri, header=False, compression="none")
    (parts_dir / "header").write_text(",".join(EXTERNAL_COLUMNS) + "\n")
    concatenate_files(parts_dir, staging / "master")
    return staging / "master"


def _write_folder(rows: DataFrame, staging: Location) -> Location:
    # Values may contain line breaks, so Spark cannot split a part file on read. Rebalance to even out file sizes.
    rows.hint("rebalance", "deal_id").write.options(
        **_CSV_WRITE_OPTIONS, **DOUBLED_QUOTES.options
    ).csv((staging / "master").uri)
    return staging / "master"


def write_master(
    master_df: DataFrame, location: Location, *, single_file: bool = False
) -> None:
    """Publish a DataFrame of string columns as the master, keeping the previous version on failure.

    By default the master is a folder of part files written in parallel. ``single_file`` produces one plain file for
    tools that require it. On a local or mounted disk, tasks write that file in parallel. Other storage backends allow
    only one writer per file, so use it there only for small masters.
    """
    rows = master_df.select(*COLUMNS).toDF(*EXTERNAL_COLUMNS)
    write = _write_single_file if single_file else _write_folder
    with temporary_folder(location.parent, "_staging") as staging:
        publish(write(rows, staging), location)
