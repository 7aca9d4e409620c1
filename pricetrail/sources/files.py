"""Raw snapshots stored as files: one JSON array in ``<day>/<entity>.json`` per feed and day."""

from collections.abc import Collection, Iterator
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, split, when
from pyspark.sql.pandas.types import from_arrow_schema

from pricetrail.errors import BrokenSnapshotError
from pricetrail.functions.object_keys import feed_entity
from pricetrail.operators.facts import Feeds
from pricetrail.operators.snapshots import bad_files, parse_files, extract_feeds
from pricetrail.sources.day_table import parse_day
from pricetrail.sources.file_streams import (
    iter_bounded_batches,
    list_files,
    open_file,
    repartition_listing,
)
from pricetrail.sources.storage import Location
from pricetrail.sources.workspace import materialize

_MAX_FILES_IN_ERROR = 20
_OBJECTS_SCHEMA = pa.schema(
    {"feed_id": pa.int64(), "object_key": pa.string(), "body": pa.binary()}
)


def read_collector_folders(root: Location) -> DataFrame:
    """List everything under ``<root>/<feed_id>/`` as (feed_id, object_key, uri, bytes) rows. No file is opened.

    Folders are listed too, so an empty day folder is reported as three missing files.
    """
    path_parts = split("file_path", "/", 2)
    objects_df = list_files(root).select(
        path_parts[0].try_cast("long").alias("feed_id"),
        get(path_parts, 1).alias("object_key"),
        "uri",
        "bytes",
    )
    return objects_df.dropna(subset=["feed_id", "object_key"])


def _read_objects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def read_bytes(uri: str) -> bytes:
        with open_file(uri) as file:
            return file.read()

    rows = (row for batch in batches for row in batch.to_pylist())
    objects = (
        (row["feed_id"], row["object_key"], row["uri"] and read_bytes(row["uri"]))
        for row in rows
    )
    return iter_bounded_batches(
        objects, _OBJECTS_SCHEMA, lambda row: len(row[-1] or b"")
    )


def with_bodies(objects_df: DataFrame) -> DataFrame:
    """Load file contents into a ``body`` column unless it exists. Only feed files are read; other rows get null."""
    if "body" in objects_df.columns:
        return objects_df
    listing_df = objects_df.withColumn(
        "uri", when(feed_entity(col("object_key")).isNotNull(), col("uri"))
    )
    contents_df = repartition_listing(listing_df).mapInArrow(
        _read_objects, from_arrow_schema(_OBJECTS_SCHEMA)
    )
    return contents_df.withColumn("body", col("body").cast("string"))


class SnapshotFolders:
    """A :class:`~pricetrail.sources.feeds.FeedSource` backed by one collector's ``<day>/<entity>.json`` files."""

    def __init__(self, location: Location):
        self.location = location

    def days(self) -> list[date]:
        day_names = (name for name in self.location.names() if parse_day(name))
        return [
            parse_day(name) for name in day_names if (self.location / name).is_folder()
        ]

    def read(self, days: Collection[date]) -> Feeds:
        files_df = list_files(self.location, folders=[day.isoformat() for day in days])
        objects_df = files_df.selectExpr(
            "0L AS feed_id", "file_path AS object_key", "uri", "bytes"
        )
        parsed_df = materialize(parse_files(with_bodies(objects_df)))
        if (
            invalid_files := bad_files(parsed_df)
            .orderBy("object_key")
            .take(_MAX_FILES_IN_ERROR)
        ):
            raise BrokenSnapshotError(
                ", ".join(
                    f"{file.object_key} is {file.file_state}" for file in invalid_files
                )
            )
        return extract_feeds(parsed_df)
