"""Game-level reports across stores and days.

The data can be heavily skewed toward one game. Every report first reduces it to one row per day or per
store, using partial aggregation before the shuffle, and only then applies window functions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    desc,
    explode,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    trunc,
    unix_date,
    when,
)

from pricetrail.functions.prices import has_price, valid_score, valid_price
from pricetrail.operators.days import preceding_days_window
from pricetrail.operators.joins import lookup_join
from pricetrail.schemas import DAY, KEY


def _filter_priced_games(prices: DataFrame) -> DataFrame:
    return prices.filter(col("game_id").isNotNull() & has_price())


def daily_lows(prices: DataFrame) -> DataFrame:
    """Return each game's daily ``lowest_price`` across all stores, omitting days without a price."""
    return (
        _filter_priced_games(prices)
        .groupBy("game_id", DAY)
        .agg(F.min("sale_price").alias("lowest_price"))
    )


def forward_filled_daily_lows(prices: DataFrame) -> DataFrame:
    """Forward-fill gaps in :func:`daily_lows`. ``age_days`` is the number of days since the price was observed."""
    days_valid = datediff(
        lead(DAY).over(Window.partitionBy("game_id").orderBy(DAY)), DAY
    )
    return (
        daily_lows(prices)
        .withColumn("last_age", coalesce(days_valid - 1, lit(0)))
        .withColumn("age_days", explode(sequence(lit(0), "last_age")))
        .select(
            "game_id",
            date_add(DAY, "age_days").alias("calendar_date"),
            "lowest_price",
            "age_days",
        )
    )


def weekly_price_bars(prices: DataFrame) -> DataFrame:
    """Aggregate :func:`daily_lows` into weekly open, high, low and close (OHLC) bars, Monday to Sunday."""
    return (
        daily_lows(prices)
        .groupBy("game_id", trunc(DAY, "week").alias("week_start"))
        .agg(
            min_by("lowest_price", DAY).alias("open_price"),
            F.max("lowest_price").alias("high_price"),
            F.min("lowest_price").alias("low_price"),
            max_by("lowest_price", DAY).alias("close_price"),
            count("*").cast("int").alias("observed_days"),
        )
    )


def prior_low(prices: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Compare each sale price with the game's lowest price across all stores in the preceding ``lookback_days``."""
    prior_lows = daily_lows(prices).select(
        "game_id",
        DAY,
        F.min("lowest_price")
        .over(preceding_days_window(["game_id"], lookback_days))
        .alias("prior_low"),
    )
    beats_prior_low = col("sale_price") < col("prior_low")
    return lookup_join(
        _filter_priced_games(prices).filter("is_on_sale"), prior_lows, ["game_id", DAY]
    ).select(
        *KEY,
        "game_id",
        "sale_price",
        "prior_low",
        beats_prior_low.alias("beats_prior_low"),
    )


def cheapest_store(prices: DataFrame) -> DataFrame:
    """Return the cheapest deal per game and day, with the best price at the second-cheapest store."""
    offers = (
        _filter_priced_games(prices)
        .filter(col("store_id").isNotNull())
        .groupBy("game_id", DAY, "store_id")
        .agg(F.min(struct("sale_price", "deal_id")).alias("offer"))
        .select(
            "game_id",
            DAY,
            "store_id",
            "offer.deal_id",
            col("offer.sale_price").alias("best_price"),
        )
    )
    rank_window = Window.partitionBy("game_id", DAY).orderBy("best_price", "store_id")
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = offers.withColumns(
        {
            "runner_up_price": lead("best_price").over(rank_window),
            "store_count": count("*").over(unbounded_window),
            "place": row_number().over(rank_window),
        }
    )
    return ranked.filter(col("place") == 1).drop("place")


def current_catalog(prices: DataFrame) -> DataFrame:
    """Return one row per game with its latest non-null attributes, first and last seen dates, and deal statistics."""
    attributes = ["game_title", "metacritic_score", "rating", "release_date"]

    def latest_non_null(name: str) -> Column:
        sort_key = struct(-unix_date("last_seen"), "deal_id", name)
        return F.min(when(col(name).isNotNull(), sort_key))[name].alias(name)

    versions = (
        prices.filter(col("game_id").isNotNull())
        .groupBy("game_id", "deal_id", "store_id", *attributes)
        .agg(
            F.min(DAY).alias("first_seen"),
            F.max(DAY).alias("last_seen"),
            F.min(valid_price()).alias("lowest_price"),
        )
    )
    return versions.groupBy("game_id").agg(
        *map(latest_non_null, attributes),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        count_distinct("deal_id").alias("deal_count"),
        count_distinct("store_id").alias("store_count"),
        F.min("lowest_price").alias("lowest_price"),
    )


def best_value_frontier(prices: DataFrame) -> DataFrame:
    """Return the daily Pareto frontier of games on sale, by price and player rating.

    Only the cheapest games at each rating can be Pareto-optimal, so the frontier is computed over at most 100
    rating levels per day, which avoids pairwise comparison of games.
    """
    games = (
        _filter_priced_games(prices)
        .filter(col("is_on_sale") & valid_score("rating").isNotNull())
        .groupBy(DAY, "game_id")
        .agg(F.min("sale_price").alias("best_price"), F.max("rating").alias("rating"))
    )
    higher_rated_window = (
        Window.partitionBy(DAY)
        .orderBy(desc("rating"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    frontier = (
        games.groupBy(DAY, "rating")
        .agg(F.min("best_price").alias("best_price"))
        .withColumn("to_beat", F.min("best_price").over(higher_rated_window))
        .filter(col("to_beat").isNull() | (col("best_price") < col("to_beat")))
    )
    return games.join(
        broadcast(frontier), [DAY, "rating", "best_price"], "left_semi"
    ).select(games.columns)
