"""Data quality queries covering the pipeline from API responses to stored prices."""

from pyspark.sql import DataFrame, SparkSession

from pricetrail.plans.quarantine import ValidatedDealsTable
from pricetrail.quality import deals, loads, prices, service
from pricetrail.schemas import DAY
from pricetrail.sources.tables import read_feeds, read_table_repartitioned, read_table
from pricetrail.sources.workspace import create_workspace


def api_request_health(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize API retries, failures and latency per day and endpoint."""
    return service.summarize_request_health(
        read_table_repartitioned(spark, tables, "api_responses")
    )


def game_lookup_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find games that a run requested but never received."""
    return service.find_game_lookup_gaps(
        read_table_repartitioned(spark, tables, "api_responses")
    )


def feed_schema_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Profile the fields and JSON types in the raw files."""
    return service.profile_schema_drift(
        read_table_repartitioned(spark, tables, "raw_files")
    )


def conversion_failure_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile raw values that fail conversion and become null, per day and field."""
    return deals.profile_conversion_failures(read_table(spark, tables, "raw_deals"))


def quarantine_bad_deals(spark: SparkSession, tables: str) -> DataFrame:
    """Validate the raw deals and return the quarantined rows with their rejection reasons."""
    validated_table = ValidatedDealsTable(create_workspace(spark))
    validated_table.add(read_table_repartitioned(spark, tables, "raw_deals"))
    reason_columns = ["null_key", "repeated_key", "failed_fields"]
    return validated_table.quarantined().select(
        DAY, "dealid", "gameid", "storeid", *reason_columns
    )


def join_coverage_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Report deals with no matching game or store, and join fan-out from duplicate records, per day."""
    return deals.compute_join_coverage(read_feeds(spark, tables))


def load_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Preview row counts by load status for each master file."""
    return loads.preview_load_counts(
        read_table(spark, tables, "master_rows"),
        read_table(spark, tables, "warehouse_prices"),
    )


def primary_key_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Find keys in the master that violate the warehouse's primary key constraint."""
    return loads.find_primary_key_violations(read_table(spark, tables, "master_rows"))


def master_warehouse_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile the master against the warehouse for each day."""
    return loads.reconcile(
        read_table(spark, tables, "master_rows"),
        read_table(spark, tables, "warehouse_prices"),
    )


def warehouse_daily_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the warehouse's daily control totals for comparison before and after a job."""
    return loads.compute_daily_totals(read_table(spark, tables, "warehouse_prices"))


def history_calendar_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Report each calendar day's coverage across the lake, master and warehouse."""
    table_names = ["raw_deals", "master_rows", "warehouse_prices"]
    return loads.find_calendar_gaps(
        *(read_table(spark, tables, name) for name in table_names)
    )


def cheapest_ever_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Find days on which the feed's all-time low exceeds a previously observed price."""
    return prices.audit_cheapest_ever(read_table(spark, tables, "warehouse_prices"))


def price_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Find stored prices more than an order of magnitude from their game's median."""
    return prices.find_price_outliers(read_table(spark, tables, "warehouse_prices"))
