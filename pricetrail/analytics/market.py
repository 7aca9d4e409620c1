"""Market-wide aggregates for the dashboard."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    col,
    count_distinct,
    count_if,
    covar_pop,
    desc,
    grouping_id,
    inline,
    isnotnull,
    lit,
    stddev_pop,
    struct,
    trunc,
    try_divide,
    when,
)

from pricetrail.functions.prices import (
    discount,
    has_discount,
    valid_score,
    release_year,
    saving,
)
from pricetrail.operators.ranking import top_n_per_group
from pricetrail.schemas import DAY, PRICE, PRICE_TOTAL


def daily_measures(prices: DataFrame) -> DataFrame:
    """Compute summary metrics for each day."""
    is_on_sale = col("is_on_sale")
    is_all_time_low = is_on_sale & col("sale_price").between(
        0, col("cheapest_price_ever")
    )
    return prices.groupBy(DAY).agg(
        F.count("*").alias("listings"),
        count_if(is_on_sale).alias("deals_on_sale"),
        count_distinct(when(is_on_sale, col("game_id"))).alias("games_on_sale"),
        count_if(is_all_time_low).alias("deals_at_lowest_ever"),
        avg(when(has_discount(), discount())).alias("mean_discount"),
        F.sum(when(has_discount(), saving())).cast(PRICE_TOTAL).alias("savings_total"),
    )


def best_offers(prices: DataFrame, count: int = 20) -> DataFrame:
    """Return the top ``count`` deals per day by savings."""
    offers = prices.filter(has_discount()).select(
        DAY,
        "deal_id",
        "game_title",
        "store_name",
        "sale_price",
        saving().cast(PRICE).alias("saving"),
    )
    return top_n_per_group(offers, [DAY], [desc("saving"), asc("deal_id")], count)


def discount_cube(prices: DataFrame) -> DataFrame:
    """Aggregate listings, games and savings by month, store, rating text and release year, with all subtotals.

    ``rolled_up`` is the grouping id: a bitmask of the rolled-up dimensions (8, 4, 2 and 1, in that order). Rows
    are pre-aggregated per game and month to shrink the input to the cube's 16x expansion.
    """
    dimensions = ["month_start", "store_id", "rating_text", "release_year"]
    per_game = (
        prices.filter(has_discount())
        .withColumns(
            {"month_start": trunc(DAY, "month"), "release_year": release_year()}
        )
        .groupBy(*dimensions, "game_id")
        .agg(
            F.count("*").alias("listings"),
            F.sum("original_price").alias("listed"),
            F.sum(saving()).alias("saved"),
        )
    )
    cube = per_game.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("listings").alias("listing_count"),
        count_distinct("game_id").alias("game_count"),
        F.sum("listed").cast(PRICE_TOTAL).alias("list_total"),
        F.sum("saved").cast(PRICE_TOTAL).alias("savings_total"),
    )
    return cube.select(
        "rolled_up",
        *dimensions,
        "listing_count",
        "game_count",
        "list_total",
        "savings_total"
    )


def rating_price_correlation(prices: DataFrame) -> DataFrame:
    """Compute Pearson correlations between per-game maximum critic score, discount, list price and player rating."""
    measures = {
        "critic": valid_score("metacritic_score"),
        "discount": when(has_discount(), discount()),
        "price": when(has_discount(), col("original_price")),
        "rating": valid_score("rating"),
    }
    games = (
        prices.filter(col("game_id").isNotNull())
        .groupBy("game_id")
        .agg(
            *[
                F.max(value).cast("double").alias(name)
                for name, value in measures.items()
            ]
        )
    )

    def correlate(col_a: str, col_b: str) -> Column:
        x = when(isnotnull(col_b), col(col_a))
        y = when(isnotnull(col_a), col(col_b))
        # Rounding error can give a constant column a tiny variance, and corr fails on zero variance in ANSI mode.
        both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        correlation = when(
            both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
        )
        return struct(
            lit(col_a).alias("measure_a"),
            lit(col_b).alias("measure_b"),
            F.count(x).alias("game_count"),
            correlation.alias("correlation"),
        )

    pairs = array(
        *[correlate(col_a, col_b) for col_a, col_b in combinations(measures, 2)]
    )
    return games.agg(pairs.alias("pairs")).select(inline("pairs"))
