"""Queries that ingest raw feeds and discover and validate landed snapshots."""

from pyspark.sql import DataFrame, SparkSession

from pricetrail.operators import snapshots
from pricetrail.operators.days import distinct_days
from pricetrail.operators.responses import parse_deal_pages
from pricetrail.plans import ingest
from pricetrail.plans.publish import get_master_watermark
from pricetrail.schemas import DAY
from pricetrail.sources.lake import Lake
from pricetrail.sources.response_lake import ResponseLake
from pricetrail.sources.service import ListingService
from pricetrail.sources.tables import read_feeds, read_table_repartitioned, read_table
from pricetrail.sources.workspace import create_workspace


def ingest_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest all snapshots of the stored listings and count the landed records by ID."""
    service = ListingService(read_feeds(spark, tables))
    lake = Lake(create_workspace(spark))
    ingest.ingest_snapshots(service, lake, service.days())
    return ingest.count_landed_records(lake)


def land_api_responses(spark: SparkSession, tables: str) -> DataFrame:
    """Land the latest complete fetch per collector, date and endpoint, and return the landed records."""
    lake = ResponseLake(create_workspace(spark) / "lake")
    ingest.land_responses(
        read_table_repartitioned(spark, tables, "api_responses"), lake
    )
    return lake.records()


def land_full_deal_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Land the full deal listing, then re-ingest its latest date, which may have been incomplete."""
    deals_df = read_table(spark, tables, "raw_deals")
    lake = Lake(create_workspace(spark))
    days = distinct_days(deals_df)
    ingest.land_listing(deals_df, "deals", lake, days)
    ingest.land_listing(deals_df, "deals", lake, days[-1:])
    return lake.read_feed("deals")


def land_raw_json(spark: SparkSession, tables: str) -> DataFrame:
    """Land all game records as nested JSON, then read them back and flatten them."""
    games_df = read_table(spark, tables, "raw_games")
    lake = Lake(create_workspace(spark))
    ingest.land_listing(games_df, "games", lake, distinct_days(games_df))
    return lake.read_feed("games").select(DAY, "info.*", "cheapestpriceever.*")


def deal_page_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Parse all logged API pages into typed deals, flagging duplicates within a run."""
    return parse_deal_pages(read_table_repartitioned(spark, tables, "api_responses"))


def snapshot_discovery(spark: SparkSession, tables: str) -> DataFrame:
    """Return the landed snapshot dates for each collector."""
    return snapshots.get_landed_snapshots(read_table(spark, tables, "raw_files"))


def stamp_snapshot_date(spark: SparkSession, tables: str) -> DataFrame:
    """Return the raw files in dated directories, with the snapshot date and feed parsed from each path."""
    return snapshots.select_snapshot_files(read_table(spark, tables, "raw_files")).drop(
        "body", "modified_at"
    )


def pending_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Return each collector's landed snapshot dates after the master's watermark, in order."""
    watermark_df = get_master_watermark(read_table(spark, tables, "master_rows"))
    return snapshots.get_pending_snapshots(
        read_table(spark, tables, "raw_files"), watermark_df
    )


def validate_raw_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Return the validation status of the three feed files in each landed snapshot."""
    return snapshots.validate_snapshots(
        snapshots.validate_files(read_table_repartitioned(spark, tables, "raw_files"))
    )


def bad_raw_files(spark: SparkSession, tables: str) -> DataFrame:
    """List the missing or corrupt files that block their collectors and need repair."""
    return snapshots.bad_files(
        snapshots.validate_files(read_table_repartitioned(spark, tables, "raw_files"))
    )


def json_snapshot_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Return the raw records from all valid deal files, with their collector and snapshot date."""
    return snapshots.parse_valid_records(
        read_table(spark, tables, "raw_files"), "deals"
    )
