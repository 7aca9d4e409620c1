"""Build the 17-column price fact table from the three raw feeds."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from pricetrail.functions.conversions import epoch_to_date, cast_from_string, to_decimal
from pricetrail.functions.evaluation import built_once
from pricetrail.operators.joins import lookup_join
from pricetrail.schemas import COLUMNS, DAY, HISTORY

# Maps each deal column in the history table to its raw source field.
DEAL_FIELDS = {
    "store_id": "storeid",
    "game_id": "gameid",
    "deal_id": "dealid",
    "game_title": "title",
    "is_on_sale": "isonsale",
    "original_price": "normalprice",
    "sale_price": "saleprice",
    "metacritic_score": "metacriticscore",
    "rating_text": "steamratingtext",
    "rating": "steamratingpercent",
    "deal_score": "dealrating",
    "release_date": "releasedate",
    "thumbnail_url": "thumb",
}


class Feeds(NamedTuple):
    """Raw feeds covering any number of days. Each record has a ``snapshot_date``."""

    deals: DataFrame
    games: DataFrame
    stores: DataFrame


@built_once
def deal_value(column: str) -> Column:
    """Return the expression that converts a raw deal field to the given history column."""
    raw_col = col(DEAL_FIELDS[column])
    typed_col = (
        epoch_to_date(raw_col)
        if column == "release_date"
        else cast_from_string(raw_col, HISTORY[column].dataType)
    )
    return typed_col.alias(column)


def clean_deals(
    raw_deals: DataFrame, extra_cols: Sequence[str | Column] = (DAY,)
) -> DataFrame:
    """Rename and cast the deal columns and append ``extra_cols``. Invalid values become null; no rows are dropped."""
    return raw_deals.select(*map(deal_value, DEAL_FIELDS), *extra_cols)


def build_game_dimension(
    raw_games: DataFrame, extra_cols: Sequence[str] = (DAY,)
) -> DataFrame:
    """Select each game record's id, its all-time lowest price as reported by the API, and the date of that price."""
    return raw_games.select(
        *extra_cols,
        col("info.gameid").alias("game_id"),
        to_decimal(col("cheapestpriceever.price")).alias("cheapest_price_ever"),
        epoch_to_date(col("cheapestpriceever.date")).alias("cheapest_price_ever_date"),
    )


def build_store_dimension(
    raw_stores: DataFrame, extra_cols: Sequence[str] = (DAY,)
) -> DataFrame:
    """Select each store record's id and name."""
    return raw_stores.select(
        *extra_cols,
        col("storeid").alias("store_id"),
        col("storename").alias("store_name"),
    )


def enrich_with_games(
    deals: DataFrame, games: DataFrame, snapshot_keys: Sequence[str] = (DAY,)
) -> DataFrame:
    """Left join deals to all matching game records in the same snapshot."""
    return deals.join(games, [*snapshot_keys, "game_id"], "left")


def enrich_with_stores(
    deals: DataFrame, stores: DataFrame, snapshot_keys: Sequence[str] = (DAY,)
) -> DataFrame:
    """Left join deals to all matching store records in the same snapshot."""
    return deals.join(stores, [*snapshot_keys, "store_id"], "left")


def build_price_fact(feeds: Feeds, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Build history rows by enriching cleaned deals with the same day's store name and all-time lowest price.

    All days are joined at once, with the snapshot date as a join key. ``extra_keys`` lists additional columns
    that identify a snapshot, such as the collector. Neither dimension has a broadcast hint: Spark broadcasts
    a dimension if it is small enough, and otherwise splits partitions skewed by a hot game or store key.
    """
    snapshot_keys = [*extra_keys, DAY]
    deals = enrich_with_games(
        clean_deals(feeds.deals, snapshot_keys),
        build_game_dimension(feeds.games, snapshot_keys),
        snapshot_keys,
    )
    return enrich_with_stores(
        deals, build_store_dimension(feeds.stores, snapshot_keys), snapshot_keys
    ).select(*extra_keys, *COLUMNS)


def get_referenced_game_ids(raw_deals: DataFrame) -> DataFrame:
    """Return the distinct non-null game ids in each day's deals."""
    return (
        raw_deals.select(DAY, col("gameid").alias("game_id"))
        .filter(col("game_id").isNotNull())
        .distinct()
    )


def get_referenced_games(raw_games: DataFrame, raw_deals: DataFrame) -> DataFrame:
    """Return the game dimension filtered to games referenced by a deal on the same day."""
    return lookup_join(
        build_game_dimension(raw_games),
        get_referenced_game_ids(raw_deals),
        [DAY, "game_id"],
        "left_semi",
    )
