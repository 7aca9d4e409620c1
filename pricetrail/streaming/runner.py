"""Helpers for running streaming queries with the ``availableNow`` trigger."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pricetrail.sources.batch_table import KeyedTable
from pricetrail.sources.storage import Location
from pricetrail.sources.workspace import is_single_machine


@contextmanager
def _default_state_store_config(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, so a query picks them up when it starts.

    State grows with the number of deals, so it is kept on disk in RocksDB, not on the heap. Unlike batch shuffle
    partitions, state partitions are never coalesced, so a single machine uses one per core instead of 200.
    """
    prefix = "spark.sql.streaming.stateStore"
    defaults = {
        f"{prefix}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{prefix}.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if is_single_machine(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_available_now(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    checkpoint: Location,
    mode: str = "append",
) -> None:
    """Process all input available since the last checkpoint, then stop.

    After a crash Spark replays the last micro-batch with the same ID, so ``write_batch`` must be idempotent.
    """
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint.uri
    )
    with _default_state_store_config(stream_df.sparkSession):
        query = writer.foreachBatch(write_batch).trigger(availableNow=True).start()
    query.awaitTermination()


def upsert_streaming_aggregate(
    aggregate_df: DataFrame, key_cols: Sequence[str], location: Location
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into a :class:`KeyedTable`, and return that table."""
    table = KeyedTable(location, aggregate_df.schema, key_cols)
    run_available_now(
        aggregate_df, table.upsert, get_checkpoint_location(location), "update"
    )
    return table.read()


def get_checkpoint_location(table_dir: Location) -> Location:
    """Return the checkpoint path inside the table directory. The two share batch IDs, so they must move together."""
    return table_dir / "_checkpoint"
