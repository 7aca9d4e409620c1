"""Queries that show each conversion's output alongside its input, for inspecting results on stored data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, inline, lit

from pricetrail.functions import conversions, json_text, object_keys
from pricetrail.operators.deals import batch_game_ids, is_requestable_id
from pricetrail.operators.facts import DEAL_FIELDS, deal_value, get_referenced_game_ids
from pricetrail.operators.responses import is_successful_response
from pricetrail.operators.snapshots import get_landed_snapshots
from pricetrail.schemas import DAY, ENTITIES
from pricetrail.sources.service import encode_feed, build_games_query
from pricetrail.sources.tables import read_table


def _select_raw_and_typed(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    raw_fields = [DEAL_FIELDS[name] for name in columns]
    return read_table(spark, tables, "raw_deals").select(
        "dealid", DAY, *raw_fields, *map(deal_value, columns)
    )


def cast_boolean(spark: SparkSession, tables: str) -> DataFrame:
    """Return each deal's sale flag as a raw string and as a boolean."""
    return _select_raw_and_typed(spark, tables, "is_on_sale")


def cast_number(spark: SparkSession, tables: str) -> DataFrame:
    """Return each deal's prices and score as raw strings and as decimals."""
    return _select_raw_and_typed(
        spark, tables, "original_price", "sale_price", "deal_score"
    )


def cast_integer(spark: SparkSession, tables: str) -> DataFrame:
    """Return each deal's Metacritic score and player rating as raw strings and as integers."""
    return _select_raw_and_typed(spark, tables, "metacritic_score", "rating")


def epoch_to_date(spark: SparkSession, tables: str) -> DataFrame:
    """Return each deal's release date as epoch seconds and as a UTC date."""
    return _select_raw_and_typed(spark, tables, "release_date")


def parse_date(spark: SparkSession, tables: str) -> DataFrame:
    """Return each master row's day as a raw string and as a parsed date."""
    day = col(DAY)
    master = read_table(spark, tables, "master_rows")
    return master.select(
        "deal_id", day.alias("date_text"), conversions.to_date(day).alias(DAY)
    )


def struct_field(spark: SparkSession, tables: str) -> DataFrame:
    """Flatten each game record's nested fields into top-level columns without casting."""
    return read_table(spark, tables, "raw_games").select(
        DAY, "info.*", "cheapestpriceever.*"
    )


def join_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Build the lookup query string for each batch of game IDs referenced by each day's deals."""
    game_ids = get_referenced_game_ids(read_table(spark, tables, "raw_deals")).filter(
        is_requestable_id(col("game_id"))
    )
    return batch_game_ids(game_ids).select(
        DAY, "batch_no", build_games_query(col("ids")).alias("params")
    )


def json_encode(spark: SparkSession, tables: str) -> DataFrame:
    """Serialize each game record as a JSON line in the landing format."""
    return encode_feed(read_table(spark, tables, "raw_games"), "games")


def json_decode_flatten(spark: SparkSession, tables: str) -> DataFrame:
    """Parse all successful responses from the deals endpoint into one row per raw deal."""
    pages = read_table(spark, tables, "api_responses").filter(
        (col("endpoint") == "deals") & is_successful_response()
    )
    return pages.select(
        "response_id", inline(json_text.decode_records(col("body"), "deals"))
    )


def snapshot_path(spark: SparkSession, tables: str) -> DataFrame:
    """Return the three expected object keys for each landed snapshot."""
    snapshots = get_landed_snapshots(read_table(spark, tables, "raw_files"))
    expected_df = snapshots.withColumn("entity", explode(lit(ENTITIES)))
    return expected_df.withColumn(
        "object_key", object_keys.snapshot_path(col(DAY), col("entity"))
    )
