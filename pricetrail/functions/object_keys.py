"""Object keys in a collector's raw directory, where daily feeds are stored at ``<yyyy-MM-dd>/<entity>.json``."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract, substring_index, when

from pricetrail.functions.conversions import to_date
from pricetrail.schemas import ENTITIES


def snapshot_path(snapshot_date: Column, entity: Column) -> Column:
    """Build the expected object key for a snapshot date and entity."""
    return concat(snapshot_date.cast("string"), lit("/"), entity, lit(".json"))


def folder_date(object_key: Column) -> Column:
    """Parse the key's top-level directory as a date; null for root-level files and directories such as ``tmp``."""
    return when(object_key.contains("/"), to_date(substring_index(object_key, "/", 1)))


def feed_entity(object_key: Column) -> Column:
    """Extract the feed entity from the key; null for backups, nested files and other unrecognized keys."""
    entity = regexp_extract(object_key, rf"^[^/]*/({'|'.join(ENTITIES)})\.json\z", 1)
    return when(entity != "", entity)
