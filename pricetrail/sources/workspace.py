"""Scratch space that outlives any executor, in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import count

from pricetrail.errors import StorageError
from pricetrail.sources.storage import (
    Location,
    SessionFolder,
    temporary_folder,
    generate_unique_name,
)


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether all executors run on the driver's machine."""
    return spark.sparkContext.master.startswith("local")


def _get_shared_folder(spark: SparkSession) -> Location:
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return Location(spark, checkpoint_dir)
    if is_single_machine(spark):
        return Location(spark, tempfile.gettempdir())
    raise StorageError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def create_workspace(spark: SparkSession) -> SessionFolder:
    """Create a scratch directory that lasts until application exit, so lazy DataFrames can still read from it."""
    return SessionFolder(_get_shared_folder(spark), "pricetrail")


def temporary_workspace(spark: SparkSession) -> AbstractContextManager[Location]:
    """Create a scratch directory scoped to a ``with`` block."""
    return temporary_folder(_get_shared_folder(spark), "pricetrail")


def materialize(df: DataFrame, folder: Location | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back, truncating its lineage so that its contents are never recomputed."""
    spark = df.sparkSession
    location = (folder or create_workspace(spark)) / generate_unique_name()
    df.write.parquet(location.uri)
    return spark.read.schema(df.schema).parquet(location.uri)


def materialize_with_metrics(
    df: DataFrame, folder: Location | None = None, **metrics: Column
) -> tuple[DataFrame, Row]:
    """Like :func:`materialize`, but also return ``row_count`` and any extra ``metrics`` observed during the write."""
    observation = Observation()
    metric_cols = [
        expr.alias(name) for name, expr in {"row_count": count("*"), **metrics}.items()
    ]
    return materialize(df.observe(observation, *metric_cols), folder), Row(
        **observation.get
    )
