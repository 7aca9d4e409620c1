"""Deal-level time series reports. A deal has one row per day, so per-deal windows are bounded by the number of days."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    datediff,
    desc,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from pricetrail.functions.prices import has_price, saving, valid_price
from pricetrail.operators.days import (
    preceding_days_window,
    with_calendar,
    with_streak_id,
)
from pricetrail.operators.ranking import top_n_per_group
from pricetrail.schemas import DAY, KEY, PRICE


def _deal_window() -> WindowSpec:
    return Window.partitionBy("deal_id").orderBy(DAY)


def price_intervals(prices: DataFrame) -> DataFrame:
    """Return one row per run of consecutive snapshot days in which a deal's sale flag and prices were unchanged."""
    state_cols = ["is_on_sale", "original_price", "sale_price"]
    return (
        with_streak_id(with_calendar(prices), ["deal_id", *state_cols])
        .groupBy("deal_id", *state_cols, "streak")
        .agg(
            F.min(DAY).alias("first_date"),
            F.max(DAY).alias("last_date"),
            F.count("*").alias("snapshot_count"),
        )
        .select("deal_id", "first_date", "last_date", *state_cols, "snapshot_count")
    )


def daily_changes(prices: DataFrame) -> DataFrame:
    """Return the deals that appeared, disappeared or were repriced between consecutive snapshot days.

    Each row emits its own day's change and any disappearance on the next snapshot day, which avoids a self-join.
    """
    price = col("sale_price")
    previous_date = col("previous_date")
    next_date = col("next_date")
    flagged = with_calendar(prices).withColumns(
        {
            "listed_before": lag(DAY).over(_deal_window()).eqNullSafe(previous_date),
            "listed_after": lead(DAY).over(_deal_window()).eqNullSafe(next_date),
            "price_before": lag(price).over(_deal_window()),
        }
    )
    is_repriced = previous_date.isNotNull() & ~price.eqNullSafe(col("price_before"))

    def build_change(
        day: Column, previous_day: Column, kind: Column, old: Column, new: Column
    ) -> Column:
        fields = {
            DAY: day,
            "previous_date": previous_day,
            "change_kind": kind,
            "old_price": old,
            "new_price": new,
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    current_change = build_change(
        col(DAY),
        previous_date,
        when(~col("listed_before"), "appeared").when(is_repriced, "repriced"),
        when(col("listed_before"), col("price_before")),
        price,
    )
    next_change = build_change(
        next_date, col(DAY), when(~col("listed_after"), "disappeared"), price, lit(None)
    )
    return (
        flagged.select("deal_id", inline(array(current_change, next_change)))
        .filter(col("change_kind").isNotNull())
        .select(
            DAY, "deal_id", "previous_date", "change_kind", "old_price", "new_price"
        )
    )


def sale_periods(prices: DataFrame) -> DataFrame:
    """Return each deal's contiguous sale periods with their length, lowest price and days since the previous sale."""
    periods = (
        with_streak_id(with_calendar(prices).filter("is_on_sale"), ["deal_id"])
        .groupBy("deal_id", "streak")
        .agg(
            F.min(DAY).alias("first_date"),
            F.max(DAY).alias("last_date"),
            F.min(valid_price()).alias("lowest_price"),
            (F.min("days_left") == 0).alias("ongoing"),
        )
    )
    previous_end = lag("last_date").over(
        Window.partitionBy("deal_id").orderBy("first_date")
    )
    return periods.select(
        "deal_id",
        "first_date",
        "last_date",
        (datediff("last_date", "first_date") + 1).alias("length_days"),
        "lowest_price",
        datediff("first_date", previous_end).alias("days_since_previous"),
        "ongoing",
    )


def all_time_low_deals(prices: DataFrame) -> DataFrame:
    """Return deals on sale at or below their game's all-time low, with the first date at or below that sale price.

    The date is computed once per distinct price rather than per row, since a deal has few distinct prices.
    """
    price = col("sale_price")
    all_time_low = col("cheapest_price_ever")
    priced = prices.filter(has_price())
    first_days = priced.groupBy("deal_id", "sale_price").agg(
        F.min(DAY).alias("first_day")
    )
    first_low_days = first_days.select(
        "deal_id",
        price,
        F.min("first_day")
        .over(Window.partitionBy("deal_id").orderBy(price))
        .alias("first_this_low"),
    )
    lows = priced.filter(col("is_on_sale") & (price <= all_time_low))
    return lows.join(first_low_days, ["deal_id", "sale_price"], "left").select(
        *KEY,
        "game_id",
        "game_title",
        "store_name",
        price,
        all_time_low,
        (price < all_time_low).alias("new_record"),
        "first_this_low",
    )


def biggest_price_drops(prices: DataFrame, count: int = 10) -> DataFrame:
    """Return the largest price drops per store and day, relative to each deal's last known price of any age."""
    drops = (
        prices.filter(has_price())
        .withColumns(
            {
                "previous_date": lag(DAY).over(_deal_window()),
                "previous_price": lag("sale_price").over(_deal_window()),
            }
        )
        .withColumn(
            "price_drop", (col("previous_price") - col("sale_price")).cast(PRICE)
        )
        .filter(col("price_drop") > 0)
        .select(
            DAY,
            "store_id",
            "deal_id",
            "previous_date",
            "previous_price",
            "sale_price",
            "price_drop",
        )
    )
    ranked = top_n_per_group(
        drops, [DAY, "store_id"], [desc("price_drop"), asc("deal_id")], count
    )
    return ranked.select(DAY, "store_id", "place", *drops.columns[2:])


def raised_list_prices(prices: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Return sales whose list price exceeds the deal's minimum in the lookback window, with claimed and real saving."""
    list_price = col("original_price")
    prior_price = col("earlier_list_price")
    lookback_min = F.min(when(list_price > 0, list_price)).over(
        preceding_days_window(["deal_id"], lookback_days)
    )
    return (
        prices.withColumn("earlier_list_price", lookback_min)
        .filter(
            col("is_on_sale")
            & col("sale_price").between(0, list_price)
            & (list_price > prior_price)
        )
        .select(
            *KEY,
            "store_id",
            list_price,
            prior_price,
            saving().cast(PRICE).alias("claimed_saving"),
            (prior_price - col("sale_price")).cast(PRICE).alias("real_saving"),
        )
    )
