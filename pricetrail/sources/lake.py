"""The raw data lake: each feed's unmodified records in ``<entity>/snapshot_date=<day>/`` as UTF-8 JSON Lines."""

from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    format_string,
    lit,
    raise_error,
    when,
)

from pricetrail.errors import BrokenSnapshotError
from pricetrail.functions import json_text
from pricetrail.operators.days import create_days_df
from pricetrail.operators.facts import Feeds
from pricetrail.schemas import (
    DATE,
    DAY,
    ENTITIES,
    FEED_COLUMNS,
    FEED_JSON,
    TEXT,
    record,
)
from pricetrail.sources.day_table import (
    read_days,
    list_partition_days,
    write_partitions,
)
from pricetrail.sources.storage import Location
from pricetrail.sources.workspace import create_workspace
from pricetrail.sources.write_notes import WriteAheadLog


class Lake:
    """A :class:`~pricetrail.sources.feeds.FeedSource` backed by JSON Lines, which is splittable unlike a JSON array."""

    def __init__(self, location: Location):
        self.location = location
        self.notes = WriteAheadLog(location / "_landings")

    def land(self, entity: str, records_df: DataFrame, days: Collection[date]) -> int:
        """Overwrite the feed's partitions for ``days`` with (snapshot_date, record) rows. Return the record count.

        A blank line is added to each partition, so a day without records still overwrites its previous data and
        can be distinguished from a day that was never landed.
        """
        blank_lines_df = create_days_df(self.location.spark, days).withColumn(
            "record", lit("")
        )
        lines_df = records_df.select(DAY, "record").unionByName(blank_lines_df)
        return write_partitions(
            lines_df, self.location / entity, replace=True, file_format="text"
        ) - len(set(days))

    def days(self) -> list[date]:
        return list_partition_days(self.location / "deals")

    def read_feed(self, entity: str, days: Collection[date] | None = None) -> DataFrame:
        """Read a feed's columns and ``snapshot_date``.

        A field with the wrong type becomes null. A line that is not a JSON object fails the job that reads it;
        with only a declared schema, Spark would silently return a row of nulls.
        """
        corrupt_col = self.location.spark.conf.get(
            "spark.sql.columnNameOfCorruptRecord"
        )
        schema = record(FEED_JSON[entity], **{corrupt_col: TEXT, DAY: DATE})
        df = read_days(self.location / entity, schema, days, "json")

        fields = FEED_JSON[entity].fieldNames()
        is_object = json_text.is_record_array(concat(lit("["), corrupt_col, lit("]")))
        # Spark disallows scanning only the corrupt record column, so the message also references a parsed field.
        details = [col(name).cast("string") for name in (DAY, fields[0], corrupt_col)]
        message = format_string(
            f"broken line in the {entity} of %s ({fields[0]} %s): %s", *details
        )
        valid_df = df.filter(
            when(col(corrupt_col).isNull() | is_object, True).otherwise(
                raise_error(message)
            )
        )
        columns = zip(fields, FEED_COLUMNS[entity], strict=True)
        return valid_df.select(
            *[
                col(name).cast(target.dataType).alias(target.name)
                for name, target in columns
            ],
            DAY,
        )

    def read(self, days: Collection[date]) -> Feeds:
        if incomplete_days := sorted(self.notes.unfinished_days().intersection(days)):
            raise BrokenSnapshotError(
                f"the landing of {', '.join(map(str, incomplete_days))} stopped halfway; ingest it again"
            )
        for entity in ENTITIES:
            if missing_days := sorted(
                set(days).difference(list_partition_days(self.location / entity))
            ):
                raise BrokenSnapshotError(
                    f"no {entity} were landed for {', '.join(map(str, missing_days))}"
                )
        return Feeds(*(self.read_feed(entity, days) for entity in ENTITIES))

    def records_per_day(self, count_col: str) -> DataFrame:
        """Count the records per day across all three feeds, in a column named ``count_col``."""
        feed_dfs = [self.read_feed(entity).select(DAY) for entity in ENTITIES]
        return (
            reduce(DataFrame.union, feed_dfs)
            .groupBy(DAY)
            .agg(count("*").alias(count_col))
        )


class ScratchLake(Lake):
    """A lake in a new per-run workspace. It is the only kind of lake from which the library deletes partitions."""

    def __init__(self, spark: SparkSession):
        super().__init__(create_workspace(spark))

    def delete_days(self, days: Collection[date]) -> None:
        for entity in ENTITIES:
            for day in days:
                self.location.discard(f"{entity}/{DAY}={day.isoformat()}")
