"""Append-only tables with atomic, idempotent batch writes."""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, lit, max_by, struct
from pyspark.sql.types import StructType

from pricetrail.schemas import DAY
from pricetrail.sources.storage import Location, generate_unique_name
from pricetrail.sources.tables import empty_table


class BatchTable:
    """A Parquet table with one directory per batch write attempt.

    An attempt is committed once Spark writes its ``_SUCCESS`` marker. Nothing is renamed or overwritten, so
    commits are also atomic on object stores. Concurrent writers are not supported.
    """

    def __init__(
        self, location: Location, schema: StructType, partitions: Sequence[str] = ()
    ):
        self.location = location
        self.schema = schema
        self._partitions = partitions

    def _complete(self, since: int, before: float) -> Iterator[tuple[int, Location]]:
        """Yield the latest committed attempt per batch in the range, newest first, without probing superseded ones."""
        for name in reversed(self.location.names()):
            batch_id = (
                int(name.removeprefix("batch=").partition("_")[0])
                if name.startswith("batch=")
                else -1
            )
            if (
                max(since, 0) <= batch_id < before
                and (self.location / name / "_SUCCESS").exists()
            ):
                before = batch_id
                yield batch_id, self.location / name

    def batches(self, since: int = 0, before: float = math.inf) -> dict[int, Location]:
        """Map each committed batch ID from ``since`` (inclusive) to ``before`` (exclusive) to its directory."""
        return dict(self._complete(since, before))

    def read(self, since: int = 0, before: float = math.inf) -> DataFrame:
        """Read the committed :meth:`batches` in the given range."""
        batch_uris = [
            batch_dir.uri for batch_dir in self.batches(since, before).values()
        ]
        if not batch_uris:
            return empty_table(self.location.spark, self.schema)
        reader = self.location.spark.read.schema(self.schema).option(
            "basePath", self.location.uri
        )
        return reader.parquet(*batch_uris).select(*self.schema.fieldNames())

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single batch."""
        return self.read(batch_id, before=batch_id + 1)

    def next_batch_id(self) -> int:
        return next((batch_id + 1 for batch_id, _ in self._complete(0, math.inf)), 0)

    def append(self, df: DataFrame, batch_id: int | None = None) -> int:
        """Write ``df`` as the given batch (the next one by default) and return the row count.

        Only the latest committed attempt of a batch is read, so replaying a micro-batch is idempotent.
        Replays cannot be skipped, because a stateful stream must compute the rows to commit its state.
        """
        if batch_id is None:
            batch_id = self.next_batch_id()
        if DAY in self._partitions:
            df = df.hint("rebalance", *self._partitions)
        observation = Observation()
        writer = df.observe(observation, count("*").alias("rows")).write.partitionBy(
            *self._partitions
        )
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(
            (self.location / f"batch={batch_id:08d}_{generate_unique_name()}").uri
        )
        return observation.get["rows"]


class KeyedTable:
    """A merge-on-read table with one current row per key, stored as batches of changed rows.

    An upsert writes only its changes, and reads select the latest row per key. Every ``compact_every`` batches
    the table is compacted into a full snapshot, so reads never merge more than that many batches. Batch IDs must
    be consecutive, like streaming micro-batch IDs.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType,
        key: Sequence[str],
        compact_every: int = 16,
    ):
        self._columns = schema.fieldNames()
        self._key = list(key)
        self._compact_every = compact_every
        self._changes = BatchTable(
            location, StructType(list(schema)).add("changed_in", "long")
        )

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        values = struct(*[name for name in self._columns if name not in self._key])
        latest_df = versions_df.groupBy(*self._key).agg(
            max_by(values, "changed_in").alias("values")
        )
        return latest_df.select(*self._key, "values.*")

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        last_batch_id = max(self._changes.next_batch_id() - 1, 0)
        base_batch_id = last_batch_id - last_batch_id % self._compact_every
        versions_df = self._changes.read(base_batch_id)
        return (
            versions_df if last_batch_id == base_batch_id else self._latest(versions_df)
        ).select(*self._columns)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace rows by key. ``df`` must contain one row per key."""
        batch_id_col = lit(batch_id).cast("long")
        if batch_id and batch_id % self._compact_every == 0:
            previous_df = self._changes.read(
                batch_id - self._compact_every, before=batch_id
            )
            df = self._latest(
                previous_df.unionByName(df.withColumn("changed_in", batch_id_col))
            )
        self._changes.append(df.withColumn("changed_in", batch_id_col), batch_id)
