"""Queries that build, refresh and publish the price history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricetrail.operators.days import distinct_days, build_snapshot_calendar
from pricetrail.operators.facts import Feeds, build_price_fact
from pricetrail.operators.master import (
    append_rows,
    parse_master_files,
    stringify,
    cast_master,
)
from pricetrail.plans import archive, collectors, ingest, publish, refresh, upkeep
from pricetrail.schemas import DAY, ENTITIES
from pricetrail.sources import master_csv
from pricetrail.sources.feeds import FeedTables
from pricetrail.sources.history import History
from pricetrail.sources.lake import ScratchLake
from pricetrail.sources.service import ListingService
from pricetrail.sources.tables import read_feeds, read_table_repartitioned, read_table
from pricetrail.sources.workspace import materialize, create_workspace


def _read_master_rows(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "master_rows")


def _read_landed_feeds(spark: SparkSession, tables: str) -> FeedTables:
    return FeedTables(read_feeds(spark, tables))


def _read_pending_feeds(spark: SparkSession, tables: str) -> Feeds:
    watermark = high_water_mark(spark, tables).first()[0]
    return Feeds(
        *(
            feed.filter(col(DAY) > watermark.isoformat())
            for feed in read_feeds(spark, tables)
        )
    )


def migrate_master_to_history(spark: SparkSession, tables: str) -> History:
    """Import the string-typed master into a new history table and return the table."""
    history = History(create_workspace(spark) / "history")
    publish.import_master(_read_master_rows(spark, tables), history)
    return history


def type_master_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Cast the master's string columns to the history schema."""
    return cast_master(_read_master_rows(spark, tables))


def stringify_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Convert the price facts to the master's string format."""
    return stringify(build_price_fact(read_feeds(spark, tables)))


def high_water_mark(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest snapshot date in the master."""
    return publish.get_master_watermark(_read_master_rows(spark, tables))


def ordered_pending_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Return the sorted deal dates after the master's watermark, each with its adjacent dates and remaining count."""
    return build_snapshot_calendar(_read_pending_feeds(spark, tables).deals).orderBy(
        DAY
    )


def union_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Build the price facts for all dates after the master's watermark, scanning each feed once."""
    return build_price_fact(_read_pending_feeds(spark, tables))


def append_to_history(spark: SparkSession, tables: str) -> DataFrame:
    """Union the typed master with the price facts after its watermark, without writing anything."""
    return append_rows(
        cast_master(_read_master_rows(spark, tables), keep=()),
        union_snapshots(spark, tables),
    )


def write_master(spark: SparkSession, tables: str) -> DataFrame:
    """Run an initial load of all landed snapshots into an empty history and return its rows."""
    history = History(create_workspace(spark) / "history")
    refresh.refresh_history(_read_landed_feeds(spark, tables), history)
    return history.read()


def incremental_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Append the snapshots after the watermark and return the full history."""
    history = migrate_master_to_history(spark, tables)
    refresh.refresh_history(_read_landed_feeds(spark, tables), history)
    return history.read()


def backfill_late_days(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill landed dates missing from the history. ``behind_mark`` flags added rows that a refresh would skip."""
    history = migrate_master_to_history(spark, tables)
    watermark = max(history.days(), default=date.min)
    backfilled_df = history.read(
        refresh.backfill_history(_read_landed_feeds(spark, tables), history).days
    )
    return backfilled_df.withColumn("behind_mark", col(DAY) < watermark.isoformat())


def rebuild_relanded_days(spark: SparkSession, tables: str) -> DataFrame:
    """Overwrite the dates that were re-ingested and return the full history."""
    history = migrate_master_to_history(spark, tables)
    refresh.rebuild_days(_read_landed_feeds(spark, tables), history)
    return history.read()


def expire_raw_days(spark: SparkSession, tables: str) -> DataFrame:
    """Land all feeds in a scratch lake, delete expired dates already in the history, and count remaining records."""
    listings = read_feeds(spark, tables)
    lake = ScratchLake(spark)
    history = migrate_master_to_history(spark, tables)
    days = ListingService(listings).days()
    for entity, listing in zip(ENTITIES, listings, strict=True):
        ingest.land_listing(listing, entity, lake, days)
    refresh.refresh_history(_read_landed_feeds(spark, tables), history)

    retention_df = materialize(
        upkeep.evaluate_raw_retention(lake, history).join(
            lake.records_per_day("records_before"), DAY
        )
    )
    lake.delete_days(distinct_days(retention_df.filter("outcome = 'expired'")))
    return retention_df.join(lake.records_per_day("records_after"), DAY, "left").fillna(
        0
    )


def raw_files_to_history(spark: SparkSession, tables: str) -> DataFrame:
    """Transform the raw files of each collector with no missing or corrupt files and return the history."""
    workspace = create_workspace(spark)
    history = collectors.collector_history_table(workspace / "history")
    collectors.refresh_collectors(
        read_table_repartitioned(spark, tables, "raw_files"),
        history,
        workspace / "audit",
    )
    return history.read()


def import_master_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Import the archived master files, quarantine malformed records, and return the typed history."""
    workspace = create_workspace(spark)
    history = archive.archive_history_table(workspace / "history")
    archive.import_archive(
        parse_master_files(read_table_repartitioned(spark, tables, "csv_files")),
        history,
        workspace / "audit",
    )
    return history.read()


def publish_named_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the rows of all master files to a single path and read them back."""
    output_path = create_workspace(spark) / "master.csv"
    master_csv.write_master(_read_master_rows(spark, tables), output_path)
    return master_csv.read_master(output_path).drop("file_path")


def publish_master_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Append the snapshots after the watermark to the master, publish it, and read it back."""
    output_path = create_workspace(spark) / "master.csv"
    master_csv.write_master(
        publish.extend_master(
            _read_master_rows(spark, tables), _read_landed_feeds(spark, tables)
        ),
        output_path,
    )
    return master_csv.read_master(output_path).drop("file_path")
