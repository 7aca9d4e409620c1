"""Storage maintenance: small-file compaction and raw data retention checks."""

import logging
import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    lit,
    pmod,
    substring_index,
    when,
    xxhash64,
)

from pricetrail.operators.days import create_days_df, is_in_days
from pricetrail.operators.facts import build_price_fact
from pricetrail.schemas import COLUMNS, DAY
from pricetrail.sources.day_table import DayTable
from pricetrail.sources.file_streams import list_files
from pricetrail.sources.history import History
from pricetrail.sources.lake import Lake
from pricetrail.sources.storage import temporary_folder

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20
RETENTION_DAYS = 14

_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"


class CompactionReport(NamedTuple):
    """Compaction metrics. File counts cover only the rewritten partitions."""

    days_rewritten: int
    files_before: int
    files_after: int


def partition_folder_name() -> Column:
    """Return the row's partition folder name. Spark writes null days to the Hive default partition."""
    return concat(
        lit(f"{DAY}="),
        coalesce(col(DAY).cast("string"), lit("__HIVE_DEFAULT_PARTITION__")),
    )


def count_files_per_day(table: DayTable) -> DataFrame:
    """Count the data ``files`` and total ``bytes`` per partition ``folder``, using a storage listing."""
    files = list_files(table.location, (".parquet",), table.folders()).filter(
        ~col("file_path").rlike("/[._]")
    )
    folder = substring_index("file_path", "/", 1).alias("folder")
    return files.groupBy(folder).agg(
        count("*").alias("files"), F.sum("bytes").alias("bytes")
    )


@contextmanager
def _pack_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower the file open cost to pack more files into each task, unless the session already sets it.

    By default Spark adds 4 MiB to each file's size, so it would launch a task for every few small files.
    """
    was_unset = spark.conf.get(_OPEN_COST_KEY, None) is None
    if was_unset:
        spark.conf.set(_OPEN_COST_KEY, "128k")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_OPEN_COST_KEY)


def _repartition_for_compaction(
    table: DayTable, file_counts: dict[str, int]
) -> DataFrame:
    """Read the folders in ``file_counts`` and repartition their rows into one Spark partition per target file."""
    *offsets, num_partitions = accumulate(file_counts.values(), initial=0)
    layout = pa.table(
        {
            "folder": list(file_counts),
            "first": offsets,
            "files": list(file_counts.values()),
        }
    )
    layout_df = broadcast(table.location.spark.createDataFrame(layout))
    df = (
        table.read()
        .filter(partition_folder_name().isin(*file_counts))
        .withColumn("folder", partition_folder_name())
        .join(layout_df, "folder")
    )
    partition_id = col("first") + pmod(xxhash64(*table.schema.fieldNames()), "files")
    return df.repartitionById(num_partitions, partition_id.cast("int")).select(
        *table.schema.fieldNames()
    )


def compact_days(
    table: DayTable, target_bytes: int = TARGET_FILE_BYTES
) -> CompactionReport:
    """Compact each day partition that has more files than its size requires.

    Rows are unchanged and other partitions are not read. Compacted files are staged next to the table and
    swapped in one partition at a time, so an interruption leaves every partition complete.
    """
    spark = table.location.spark
    partition_stats = count_files_per_day(table).collect()
    target_file_counts = {
        stats.folder: max(1, math.ceil(stats.bytes / target_bytes))
        for stats in partition_stats
    }
    fragmented_partitions = {
        stats.folder: stats.files
        for stats in partition_stats
        if stats.files > target_file_counts[stats.folder]
    }
    if not fragmented_partitions:
        return CompactionReport(0, 0, 0)

    repartitioned_df = _repartition_for_compaction(
        table, {folder: target_file_counts[folder] for folder in fragmented_partitions}
    )
    with temporary_folder(table.location, "_staging") as staging:
        compacted_dir = staging / "merged"
        with _pack_small_files(spark):
            repartitioned_df.write.option("maxRecordsPerFile", 0).partitionBy(
                DAY
            ).parquet(compacted_dir.uri)
        files_written = sum(
            name.endswith(".parquet")
            for folder in fragmented_partitions
            for name in (compacted_dir / folder).names()
        )
        for folder in sorted(fragmented_partitions.keys() & compacted_dir.names()):
            table.swap_in(compacted_dir / folder)
    report = CompactionReport(
        len(fragmented_partitions), sum(fragmented_partitions.values()), files_written
    )
    log.info("rewrote %d days, from %d files to %d", *report)
    return report


def evaluate_raw_retention(
    lake: Lake, history: History, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Return each landed day's retention ``outcome`` and count of facts absent from the history (``missing_rows``).

    The lake's last ``retention_days`` calendar days are ``recent``. An older day is ``held`` if any of its facts
    are missing from the history, because past prices cannot be fetched again. The comparison uses all columns
    and counts duplicates. The remaining days are ``expired`` and safe to delete.
    """
    days = lake.days()
    expected_df = build_price_fact(lake.read(days)).withColumn("surplus", lit(1))
    stored_df = history.read(
        set(days).intersection(history.finished_days())
    ).withColumn("surplus", lit(-1))
    count_diffs = (
        expected_df.unionByName(stored_df)
        .groupBy(*COLUMNS)
        .agg(F.sum("surplus").alias("surplus"))
    )
    missing_counts = (
        count_diffs.filter("surplus > 0")
        .groupBy(DAY)
        .agg(F.sum("surplus").alias("missing_rows"))
    )
    is_recent = is_in_days(
        [day for day in days if days[-1] - day < timedelta(retention_days)]
    )
    outcome = (
        when(is_recent, "recent")
        .when(col("missing_rows") > 0, "held")
        .otherwise("expired")
    )
    days_df = create_days_df(lake.location.spark, days)
    return (
        days_df.join(missing_counts, DAY, "left")
        .fillna(0)
        .withColumn("outcome", outcome)
    )
