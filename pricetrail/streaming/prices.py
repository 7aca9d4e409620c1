"""Streaming price aggregates over raw deals. Each job updates and returns its table.

Data has arrived weeks late in the past, so no watermark is applied unless the caller requests one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    date_sub,
    datediff,
    explode,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    timestamp_seconds,
    unix_date,
    zip_with,
)

from pricetrail.functions.conversions import SECONDS_PER_DAY
from pricetrail.functions.ordering import least_row, descending_time_key
from pricetrail.functions.prices import has_price, valid_price
from pricetrail.operators.facts import clean_deals
from pricetrail.schemas import DAY, PRICE_TOTAL
from pricetrail.sources.storage import Location
from pricetrail.streaming.runner import upsert_streaming_aggregate


def _event_time() -> Column:
    """Return midnight UTC of the snapshot date, so days are 24 hours long in any session time zone."""
    return timestamp_seconds(unix_date(DAY).cast("long") * SECONDS_PER_DAY)


def current_prices(raw_deals: DataFrame, location: Location) -> DataFrame:
    """Track the latest and all-time lowest price of each deal. A late record never overwrites a newer one."""
    recency_keys = [
        descending_time_key(DAY).alias("day_age"),
        descending_time_key("landed_at").alias("landing_age"),
    ]
    deals = clean_deals(raw_deals, [DAY, *recency_keys]).filter(
        col("deal_id").isNotNull() & has_price()
    )
    latest = deals.groupBy("deal_id").agg(
        least_row(
            ["day_age", "landing_age", "sale_price", "game_id", "store_id", DAY]
        ).alias("row"),
        F.min("sale_price").alias("lowest_price"),
    )
    columns = [f"row.{name}" for name in ("game_id", "store_id", "sale_price", DAY)]
    return upsert_streaming_aggregate(
        latest.select("deal_id", *columns, "lowest_price"), ["deal_id"], location
    )


def store_windows(
    raw_deals: DataFrame,
    location: Location,
    window_days: int = 7,
    max_lateness: str | None = None,
) -> DataFrame:
    """Compute the count, sum and minimum of each store's distinct sale observations over windows that slide daily.

    Deduplication keeps state for every observation. ``max_lateness`` (e.g. "60 days") sets a watermark that evicts
    the state of older days and drops records arriving later than that.
    """
    observations = (
        clean_deals(raw_deals)
        .filter(
            col("is_on_sale")
            & has_price()
            & col("deal_id").isNotNull()
            & col("store_id").isNotNull()
        )
        .select(
            "store_id", "deal_id", "sale_price", DAY, _event_time().alias("event_time")
        )
    )
    if max_lateness:
        observations = observations.withWatermark("event_time", max_lateness)
    window_starts = array(*[date_sub(DAY, offset) for offset in range(window_days)])
    window_stats = (
        observations.dropDuplicates()
        .withColumn("period_start", explode(window_starts))
        .groupBy("store_id", "period_start")
        .agg(
            count("*").alias("observations"),
            F.sum("sale_price").cast(PRICE_TOTAL).alias("price_total"),
            F.min("sale_price").alias("lowest_price"),
        )
    )
    return upsert_streaming_aggregate(
        window_stats, ["store_id", "period_start"], location
    )


def _sessionize_sale_days(
    days: Column, observations: Column, max_gap_days: int
) -> Column:
    """Split sorted, distinct days into sessions, each with the lowest price among its (day, price) observations."""

    def find_boundaries(offset: int) -> Column:
        def is_boundary(day: Column, index: Column) -> Column:
            return coalesce(
                F.abs(datediff(get(days, index + offset), day)) > max_gap_days,
                lit(True),
            )

        return F.filter(days, is_boundary)

    def summarize_session(first_date: Column, last_date: Column) -> Column:
        session_observations = F.filter(
            observations, lambda obs: obs[DAY].between(first_date, last_date)
        )
        return struct(
            first_date.alias("first_date"),
            last_date.alias("last_date"),
            size(array_distinct(session_observations[DAY])).alias("days_seen"),
            array_min(session_observations["price"]).alias("lowest_price"),
        )

    return zip_with(find_boundaries(-1), find_boundaries(1), summarize_session)


def sale_sessions(
    raw_deals: DataFrame, location: Location, max_gap_days: int = 2
) -> DataFrame:
    """Sessionize sale days into promotions per game and store, merging days at most ``max_gap_days`` apart.

    A late-arriving day can merge two promotions, so the table stores all promotions for a game and store in one
    row, and each micro-batch upserts the affected keys. The state per key holds only its distinct days and
    prices, regardless of the number of deals.
    """
    key_cols = ["game_id", "store_id"]
    sales = clean_deals(raw_deals).filter("is_on_sale").dropna(subset=key_cols)
    grouped = sales.groupBy(*key_cols).agg(
        sort_array(collect_set(DAY)).alias("days"),
        collect_set(struct(DAY, valid_price().alias("price"))).alias("sightings"),
    )
    promotions = _sessionize_sale_days(
        col("days"), col("sightings"), max_gap_days
    ).alias("promotions")
    return upsert_streaming_aggregate(
        grouped.select(*key_cols, promotions), key_cols, location
    ).select(*key_cols, inline("promotions"))
