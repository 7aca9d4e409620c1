"""Tables partitioned by snapshot day, so that a job lists, reads and overwrites only the partitions it needs."""

import secrets
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from pricetrail.operators.master import require_same_columns
from pricetrail.schemas import DAY
from pricetrail.sources.storage import Location, generate_unique_name
from pricetrail.sources.tables import empty_table


def parse_day(text: str) -> date | None:
    """Parse a date in strict yyyy-MM-dd format, returning None if it is invalid."""
    try:
        day = date.fromisoformat(text)
    except ValueError:
        return None
    return day if day.isoformat() == text else None


def list_partition_days(root: Location) -> list[date]:
    """Return the sorted days that have a partition folder under ``root``."""
    values = (
        name.removeprefix(f"{DAY}=")
        for name in root.names()
        if name.startswith(f"{DAY}=")
    )
    return [day for day in map(parse_day, values) if day]


def read_days(
    root: Location,
    schema: StructType,
    days: Collection[date] | None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the partitions for ``days``, or all of them if None. Missing folders are skipped; other errors propagate."""
    if days is None:
        paths = [root.uri] if root.exists() else []
    else:
        paths = [
            (root / f"{DAY}={day}").uri
            for day in sorted(set(days).intersection(list_partition_days(root)))
        ]
    if not paths:
        return empty_table(root.spark, schema)
    return root.spark.read.load(paths, file_format, schema, basePath=root.uri)


def write_partitions(
    df: DataFrame,
    root: Location,
    *,
    replace: bool,
    by: Sequence[str] = (DAY,),
    file_format: str = "parquet",
) -> int:
    """Append to or overwrite only the partitions present in ``df``, and return the number of rows written.

    Rebalancing writes a small partition as one file and spreads a large one over many tasks.
    """
    observation = Observation()
    rebalanced_df = df.hint("rebalance", *by).observe(
        observation, count("*").alias("rows")
    )
    writer = rebalanced_df.write.format(file_format).partitionBy(*by)
    if replace:
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(
            root.uri
        )
    else:
        # Appends stage their files as attempt 0 by default. A random id avoids committing a killed job's files.
        writer.mode("append").option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        ).save(root.uri)
    return observation.get["rows"]


class DayTable:
    """A Parquet table partitioned by snapshot day. Concurrent writers are not supported."""

    def __init__(self, location: Location, schema: StructType):
        self.location = location
        self.schema = schema
        self._swapping = location / "_swapping"

    def _settle_swaps(self) -> None:
        """Roll back interrupted partition swaps, and archive replaced partitions under ``_previous``."""
        for name in self._swapping.names():
            replaced = (self.location / name).exists()
            target = (
                self.location / "_previous" / generate_unique_name() / name
                if replaced
                else self.location / name
            )
            (self._swapping / name).rename(target)

    def swap_in(self, staged_partition: Location) -> None:
        """Move a staged partition into place, replacing any existing one. The next access recovers from a crash."""
        target = self.location / staged_partition.name
        if target.exists():
            target.rename(self._swapping / staged_partition.name)
        staged_partition.rename(target)
        self._settle_swaps()

    def folders(self) -> list[str]:
        """Return the partition folder names, including the null partition."""
        self._settle_swaps()
        return [name for name in self.location.names() if name.startswith(f"{DAY}=")]

    def days(self) -> list[date]:
        """Return the stored days, parsed from the partition folder names."""
        self._settle_swaps()
        return list_partition_days(self.location)

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the given days, or by default the whole table including the null partition."""
        self._settle_swaps()
        return read_days(self.location, self.schema, days)

    def append(self, df: DataFrame) -> int:
        """Append ``df`` and return the number of rows written."""
        self.check_columns(df)
        return write_partitions(df, self.location, replace=False)

    def replace_days(self, df: DataFrame) -> int:
        """Overwrite only the partitions present in ``df`` and return the number of rows written."""
        self.check_columns(df)
        return write_partitions(df, self.location, replace=True)

    def check_columns(self, df: DataFrame) -> None:
        """Raise unless the columns of ``df`` match both the declared schema and the latest partition."""
        spark = self.location.spark
        require_same_columns(empty_table(spark, self.schema), df)
        if days := self.days():
            latest_df = spark.read.parquet((self.location / f"{DAY}={days[-1]}").uri)
            require_same_columns(latest_df, df.drop(DAY))
