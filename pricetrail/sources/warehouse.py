"""Warehouse storage: one row per deal and day, in a Parquet table or a SQL database."""

from collections.abc import Collection
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame

from pricetrail.operators.days import exclude_days, filter_by_days
from pricetrail.operators.keys import filter_new_rows
from pricetrail.schemas import WAREHOUSE
from pricetrail.sources.day_table import DayTable, write_partitions
from pricetrail.sources.storage import Location, temporary_folder


class Warehouse(Protocol):
    """Target table interface for the load jobs. For writes, ``days`` must include every day present in ``df``."""

    def create(self) -> None:
        """Create the table if it does not exist."""

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the given days (default: all). A missing table reads as empty; an unreachable one raises."""

    def insert(self, df: DataFrame, days: Collection[date]) -> None:
        """Insert rows. Their keys must be unique and not already in the table."""

    def upsert(self, df: DataFrame, days: Collection[date]) -> None:
        """Insert rows, replacing existing rows with the same key. Keys must be unique within ``df``."""


class FolderWarehouse(DayTable):
    """A :class:`Warehouse` stored as Parquet, partitioned by day."""

    def __init__(self, location: Location):
        super().__init__(location, WAREHOUSE)

    def create(self) -> None:
        self.location.make_folder()

    def insert(self, df: DataFrame, days: Collection[date]) -> None:
        self.append(df)

    def upsert(self, df: DataFrame, days: Collection[date]) -> None:
        self.replace_days(filter_new_rows(self.read(days), df).unionByName(df))

    def replace_days(self, df: DataFrame) -> int:
        """Stage the day partitions and swap them in, so an interruption leaves each unchanged or fully replaced.

        Spark's overwrite deletes a partition before moving the new one in, and the warehouse may hold the only copy.
        """
        self.check_columns(df)
        with temporary_folder(self.location, "_staging") as staging_dir:
            staged_table = DayTable(staging_dir / "days", self.schema)
            rows_written = write_partitions(df, staged_table.location, replace=False)
            for partition_dir in staged_table.folders():
                self.swap_in(staged_table.location / partition_dir)
        return rows_written


class WarehouseClone:
    """A copy-on-write :class:`Warehouse` over an existing table, which is never modified or copied up front.

    Only changes are stored: appended rows, and the full day partition of any replaced row. This allows a trial
    load against a warehouse of any size.
    """

    def __init__(self, original_df: DataFrame, location: Location):
        self._original = original_df
        self._appended = FolderWarehouse(location / "appended")
        self._rewritten = FolderWarehouse(location / "rewritten")

    def create(self) -> None:
        """Do nothing, since the table already exists."""

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        original_df = (
            self._original if days is None else filter_by_days(self._original, days)
        )
        combined_df = original_df.unionByName(self._appended.read(days))
        return exclude_days(combined_df, self._rewritten.days()).unionByName(
            self._rewritten.read(days)
        )

    def added_rows(self) -> DataFrame:
        """Return the rows whose keys are not in the original table."""
        rewritten_days = self._rewritten.days()
        new_rewritten_df = filter_new_rows(
            self._rewritten.read(), filter_by_days(self._original, rewritten_days)
        )
        return exclude_days(self._appended.read(), rewritten_days).unionByName(
            new_rewritten_df
        )

    def insert(self, df: DataFrame, days: Collection[date]) -> None:
        if set(days).isdisjoint(self._rewritten.days()):
            self._appended.insert(df, days)
        else:
            self.upsert(df, days)

    def upsert(self, df: DataFrame, days: Collection[date]) -> None:
        self._rewritten.replace_days(
            filter_new_rows(self.read(days), df).unionByName(df)
        )
