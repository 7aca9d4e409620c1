"""Queries that run the streaming jobs from a new checkpoint, reading the tables as file streams until caught up."""

from pyspark.sql import DataFrame, SparkSession

from pricetrail.sources.tables import read_table, stream_table
from pricetrail.sources.warehouse import WarehouseClone
from pricetrail.sources.workspace import create_workspace
from pricetrail.streaming import followers, history


def stream_incremental_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Append deals as they land and return the resulting history."""
    return followers.price_history(tables, create_workspace(spark))


def stream_warehouse_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load master files into the warehouse as they land and return the inserted rows."""
    workspace = create_workspace(spark)
    warehouse = WarehouseClone(
        read_table(spark, tables, "warehouse_prices"), workspace / "warehouse"
    )
    # A master file's rows may span several of the table's part files and must not be split across micro-batches.
    master_stream = stream_table(spark, tables, "master_rows", batch_bytes=None)
    history.stream_master_to_warehouse(master_stream, warehouse, workspace / "audit")
    return warehouse.added_rows()


def stream_snapshot_readiness(spark: SparkSession, tables: str) -> DataFrame:
    """Report which snapshots have all three feed files."""
    return followers.snapshot_readiness(tables, create_workspace(spark))


def stream_landing_delays(spark: SparkSession, tables: str) -> DataFrame:
    """Count late-arriving records per feed and arrival date."""
    return followers.landing_delays(tables, create_workspace(spark))


def stream_current_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest and lowest price for each deal."""
    return followers.current_prices(tables, create_workspace(spark))


def stream_store_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Compute sale statistics per store over seven-day sliding windows."""
    return followers.store_windows(tables, create_workspace(spark))


def stream_sale_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Return the sale sessions for each game and store."""
    return followers.sale_sessions(tables, create_workspace(spark))


def stream_low_price_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Emit one alert for each deal priced at or below its game's all-time low."""
    return followers.low_price_alerts(tables, create_workspace(spark))
