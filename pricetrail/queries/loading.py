"""Queries for end-to-end warehouse loads and their individual steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import zeroifnull

from pricetrail.operators import key_summary, keys
from pricetrail.operators.days import filter_by_matching_days
from pricetrail.operators.master import (
    select_master_keys,
    parse_master_files,
    cast_master,
)
from pricetrail.plans import archive, daily_run, load
from pricetrail.schemas import COLUMNS, KEY
from pricetrail.sources.history import History
from pricetrail.sources.lake import Lake
from pricetrail.sources.master_csv import read_master, write_master
from pricetrail.sources.service import ListingService
from pricetrail.sources.tables import read_feeds, read_table_repartitioned, read_table
from pricetrail.sources.warehouse import FolderWarehouse, WarehouseClone
from pricetrail.sources.workspace import materialize, create_workspace


def _read_typed_master(spark: SparkSession, tables: str) -> DataFrame:
    return cast_master(read_table(spark, tables, "master_rows"))


def _read_prices(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "warehouse_prices")


def normalize_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Return each master row's key, cast to the warehouse types."""
    return select_master_keys(read_table(spark, tables, "master_rows"))


def conform_warehouse_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Cast the master to the warehouse schema."""
    return keys.conform_to_warehouse(_read_typed_master(spark, tables))


def warehouse_key_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Return the warehouse keys for the master's snapshot dates, the only keys a load needs to check."""
    return filter_by_matching_days(
        _read_prices(spark, tables), normalize_keys(spark, tables)
    ).select(*KEY)


def distinct_loaded_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Return the warehouse keys, deduplicated in case the table was created without a primary key."""
    return _read_prices(spark, tables).select(*KEY).distinct()


def new_rows_anti_join(spark: SparkSession, tables: str) -> DataFrame:
    """Return the typed master rows whose keys are not in the warehouse."""
    return keys.filter_new_rows(
        _read_typed_master(spark, tables), warehouse_key_scan(spark, tables)
    )


def first_file_wins(spark: SparkSession, tables: str) -> DataFrame:
    """Return the typed master rows whose keys do not appear in an earlier file."""
    return keys.keep_first_file_rows(_read_typed_master(spark, tables))


def warehouse_append(spark: SparkSession, tables: str) -> DataFrame:
    """Load the master into a warehouse that does not exist yet, and return that warehouse."""
    workspace = create_workspace(spark)
    warehouse = FolderWarehouse(workspace / "warehouse")
    load.load_warehouse(
        _read_typed_master(spark, tables), warehouse, workspace / "audit"
    )
    return warehouse.read()


def idempotent_load(spark: SparkSession, tables: str) -> DataFrame:
    """Insert the master rows with new keys and return all warehouse rows."""
    workspace = create_workspace(spark)
    warehouse = WarehouseClone(_read_prices(spark, tables), workspace / "warehouse")
    load.load_warehouse(
        _read_typed_master(spark, tables), warehouse, workspace / "audit"
    )
    return warehouse.read()


def load_published_master(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the master as a single CSV file, insert its rows with new keys, and return all warehouse rows."""
    workspace = create_workspace(spark)
    master_path = workspace / "master.csv"
    warehouse = WarehouseClone(_read_prices(spark, tables), workspace / "warehouse")
    write_master(
        read_table(spark, tables, "master_rows"), master_path, single_file=True
    )
    archive.load_master(master_path, warehouse, workspace / "audit")
    return warehouse.read()


def csv_folder_first_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load the archived master files into a new warehouse and return its rows."""
    workspace = create_workspace(spark)
    warehouse = FolderWarehouse(workspace / "warehouse")
    archive.load_archive(
        parse_master_files(read_table_repartitioned(spark, tables, "csv_files")),
        warehouse,
        workspace / "audit",
    )
    return warehouse.read()


def upsert_warehouse_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the master into the warehouse and read back the inserted and updated rows."""
    warehouse = WarehouseClone(
        _read_prices(spark, tables), create_workspace(spark) / "warehouse"
    )
    report = load.merge_corrections(_read_typed_master(spark, tables), warehouse)
    changes_df = report.changes.select(*KEY, "change_kind", "previous_sale_price")
    return (
        warehouse.read(report.days).join(changes_df, KEY).select(report.changes.columns)
    )


def daily_run_end_to_end(spark: SparkSession, tables: str) -> DataFrame:
    """Run ingest, refresh and load for every date in the stored listings, and return all warehouse rows."""
    workspace = create_workspace(spark)
    service = ListingService(read_feeds(spark, tables))
    lake = Lake(workspace / "lake")
    history = History(workspace / "history")
    warehouse = FolderWarehouse(workspace / "warehouse")
    daily_run.run_daily(
        service, lake, history, warehouse, workspace / "audit", service.days()
    )
    return warehouse.read()


def daily_run_through_master(spark: SparkSession, tables: str) -> DataFrame:
    """Run the daily pipeline via the published master for every stored listing date, and return all warehouse rows.

    ``master_records`` is the number of master records with the row's key after the run.
    """
    workspace = create_workspace(spark)
    service = ListingService(read_feeds(spark, tables))
    master_path = workspace / "master.csv"
    warehouse = WarehouseClone(_read_prices(spark, tables), workspace / "warehouse")
    write_master(
        read_table(spark, tables, "master_rows"), master_path, single_file=True
    )
    daily_run.run_daily_via_master(
        service,
        Lake(workspace / "lake"),
        master_path,
        warehouse,
        workspace / "audit",
        service.days(),
    )
    with_counts_df = warehouse.read().join(
        select_master_keys(read_master(master_path)).groupBy(*KEY).count(), KEY, "left"
    )
    return with_counts_df.select(*COLUMNS, zeroifnull("count").alias("master_records"))


def approx_loaded_key_screen(spark: SparkSession, tables: str) -> DataFrame:
    """Materialize a Bloom filter of the warehouse keys and probe it with the master keys."""
    bloom_filter_df = materialize(
        key_summary.build_bloom_filter(_read_prices(spark, tables))
    )
    return key_summary.probe_bloom_filter(
        normalize_keys(spark, tables).filter(keys.has_key()).select(*KEY).distinct(),
        bloom_filter_df,
    )
