"""Queries that transform raw feed tables into price facts, end to end or one step at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, explode, size

from pricetrail.operators import deals, facts
from pricetrail.schemas import DAY
from pricetrail.sources.tables import read_feeds, read_table


def daily_price_fact(spark: SparkSession, tables: str) -> DataFrame:
    """Return typed deals enriched with the same day's store name and the game's all-time low price."""
    return facts.build_price_fact(read_feeds(spark, tables))


def clean_deals(spark: SparkSession, tables: str) -> DataFrame:
    """Rename and cast the raw deal columns, converting invalid values to null."""
    return facts.clean_deals(read_table(spark, tables, "raw_deals"))


def game_dimension(spark: SparkSession, tables: str) -> DataFrame:
    """Flatten and cast every game record."""
    return facts.build_game_dimension(read_table(spark, tables, "raw_games"))


def store_dimension(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ID and name of every store record."""
    return facts.build_store_dimension(read_table(spark, tables, "raw_stores"))


def enrich_with_games(spark: SparkSession, tables: str) -> DataFrame:
    """Join typed deals to the same day's game records."""
    return facts.enrich_with_games(
        clean_deals(spark, tables), game_dimension(spark, tables)
    )


def enrich_with_stores(spark: SparkSession, tables: str) -> DataFrame:
    """Join typed deals to the same day's store records."""
    return facts.enrich_with_stores(
        clean_deals(spark, tables), store_dimension(spark, tables)
    )


def referenced_games(spark: SparkSession, tables: str) -> DataFrame:
    """Return the game records referenced by a deal on the same day."""
    return facts.get_referenced_games(
        read_table(spark, tables, "raw_games"), read_table(spark, tables, "raw_deals")
    )


def on_sale_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Return the typed deals that are on sale."""
    return deals.filter_on_sale(clean_deals(spark, tables))


def top_deals(spark: SparkSession, tables: str) -> DataFrame:
    """Return each day's 60 highest-scoring deals on sale (the first page of results)."""
    return deals.get_top_deals(clean_deals(spark, tables))


def distinct_game_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Return the distinct game IDs referenced by each day's deals."""
    return facts.get_referenced_game_ids(read_table(spark, tables, "raw_deals"))


def batch_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Return the lookup batch number for each day and referenced game ID."""
    batches = deals.batch_game_ids(distinct_game_ids(spark, tables))
    return batches.select(DAY, "batch_no", explode("ids").alias("game_id"))


def game_lookup_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Group each day's game IDs into comma-separated lookup batches of at most 25."""
    batches = deals.batch_game_ids(
        distinct_game_ids(spark, tables).filter(deals.is_requestable_id(col("game_id")))
    )
    return batches.select(
        DAY,
        "batch_no",
        size("ids").alias("id_count"),
        array_join("ids", ",").alias("ids"),
    )


def dedupe_daily_deals(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate deals, keeping the latest landed record for each deal and day."""
    return deals.get_latest_deals(read_table(spark, tables, "raw_deals"))


def deals_with_last_known_low(spark: SparkSession, tables: str) -> DataFrame:
    """Enrich each deal with its game's most recently reported all-time low price."""
    return deals.with_last_known_low(
        read_table(spark, tables, "raw_deals"), read_table(spark, tables, "raw_games")
    )
