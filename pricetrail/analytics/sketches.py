"""Approximate aggregates using fixed-size, mergeable sketches to avoid shuffling distinct ids or sorted prices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    trunc,
    unix_date,
    when,
    xxhash64,
)

from pricetrail.functions.prices import has_price
from pricetrail.schemas import DAY

# 2^14 HyperLogLog registers: at most 16 KB per sketch, for a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def _distinct_sketch(column: str) -> Column:
    # HLL sketches ignore empty strings, which are valid ids here, so hash the values first.
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), _HLL_LG_CONFIG_K
    )


def _month_start() -> Column:
    return trunc(DAY, "month").alias("month_start")


def distinct_counts(prices: DataFrame) -> DataFrame:
    """Estimate distinct deals and games per store and month, plus a total row per store with a null month."""
    monthly = prices.groupBy("store_id", _month_start()).agg(
        count("*").alias("rows"),
        _distinct_sketch("deal_id").alias("deals"),
        _distinct_sketch("game_id").alias("games"),
    )
    return monthly.groupingSets(
        [["store_id", "month_start"], ["store_id"]], "store_id", "month_start"
    ).agg(
        F.sum("rows").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("deals")).alias("approx_deals"),
        hll_sketch_estimate(hll_union_agg("games")).alias("approx_games"),
    )


def daily_game_sketches(prices: DataFrame) -> DataFrame:
    """Return the number of on-sale ``listings`` and an HLL sketch of their ``games`` per store and day."""
    return (
        prices.filter(
            col("is_on_sale") & col("store_id").isNotNull() & col("game_id").isNotNull()
        )
        .groupBy("store_id", DAY)
        .agg(count("*").alias("listings"), _distinct_sketch("game_id").alias("games"))
    )


def rolling_game_reach(sketches: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute rolling listing and approximate distinct game counts per store from :func:`daily_game_sketches`."""
    rolling_window = (
        Window.partitionBy("store_id")
        .orderBy(unix_date(DAY))
        .rangeBetween(1 - window_days, 0)
    )
    return sketches.select(
        "store_id",
        DAY,
        F.sum("listings").over(rolling_window).alias("listing_count"),
        hll_sketch_estimate(hll_union_agg("games").over(rolling_window)).alias(
            "approx_games"
        ),
    )


def price_quantiles(
    prices: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Estimate sale price percentiles per store and month, with a rank error of at most 0.1%."""
    quantiles = percentile_approx(
        "sale_price", [percentile / 100 for percentile in percentiles], accuracy=1000
    )
    return (
        prices.filter(col("is_on_sale") & has_price())
        .groupBy("store_id", _month_start())
        .agg(count("*").alias("price_count"), quantiles.alias("approx_price"))
        .withColumn("percent_point", lit(list(percentiles)))
        .select(
            "store_id",
            "month_start",
            "price_count",
            inline(arrays_zip("percent_point", "approx_price")),
        )
        .select(
            "store_id", "month_start", "percent_point", "price_count", "approx_price"
        )
    )


def most_listed_games(prices: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Find games that account for at least ``1 / inverse_support`` of all rows, using a frequent-items sketch.

    The sketch never undercounts, so there are no false negatives. With ten counters per possible result it
    overcounts by less than 0.3 times the threshold, which also keeps the result below ``2 * inverse_support`` games.
    """
    top_k = call_function(
        "approx_top_k",
        col("game_id"),
        lit(2 * inverse_support),
        lit(10 * inverse_support),
    )
    return (
        prices.filter(col("game_id").isNotNull())
        .agg(top_k.alias("top"), count("*").alias("total_rows"))
        .select(inline("top").alias("game_id", "approx_rows"), "total_rows")
        .filter(col("approx_rows") * inverse_support >= col("total_rows"))
    )
