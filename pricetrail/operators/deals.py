"""Filter, deduplicate and enrich deals from the raw listing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    desc_nulls_last,
    floor,
    last,
    sort_array,
    when,
)

from pricetrail.functions.ordering import descending_time_key
from pricetrail.operators.facts import DEAL_FIELDS, clean_deals, build_game_dimension
from pricetrail.operators.joins import lookup_join
from pricetrail.operators.keys import has_key
from pricetrail.operators.ranking import (
    first_row_per_key,
    index_distinct_values,
    top_n_per_group,
)
from pricetrail.schemas import DAY, KEY

# API limits: deals per page and game ids per lookup request.
PAGE_SIZE = 60
LOOKUP_BATCH_SIZE = 25


def filter_on_sale(deals: DataFrame) -> DataFrame:
    """Return the cleaned deals where ``is_on_sale`` is true."""
    return deals.filter("is_on_sale")


def get_top_deals(deals: DataFrame, limit: int = PAGE_SIZE) -> DataFrame:
    """Return each day's highest-scoring cleaned deals that are on sale, with their rank in ``place``.

    Ties are broken by deal id and then by all remaining columns, so the result does not depend on input order.
    """
    tiebreaker_cols = [
        name
        for name in deals.columns
        if name not in ("deal_score", "deal_id", "is_on_sale", DAY)
    ]
    order_by = [
        desc_nulls_last("deal_score"),
        *map(asc_nulls_last, ["deal_id", *tiebreaker_cols]),
    ]
    return top_n_per_group(filter_on_sale(deals), [DAY], order_by, limit)


def is_requestable_id(game_id: Column) -> Column:
    """Check whether the id can be included in a comma-separated request."""
    return (game_id != "") & ~game_id.contains(",")


def batch_game_ids(
    game_ids: DataFrame, batch_size: int = LOOKUP_BATCH_SIZE
) -> DataFrame:
    """Batch distinct (snapshot_date, game_id) rows into ``ids`` arrays, with a zero-based ``batch_no`` per day.

    Only a day's last batch can be smaller than ``batch_size``, which minimizes the number of requests.
    """
    indexed_ids = index_distinct_values(game_ids, [DAY], "game_id")
    batch_no = floor(col("position") / batch_size).cast("int").alias("batch_no")
    return indexed_ids.groupBy(DAY, batch_no).agg(
        sort_array(collect_list("game_id")).alias("ids")
    )


def get_latest_deals(raw_deals: DataFrame) -> DataFrame:
    """Return the latest cleaned record per deal and day by ``landed_at``, with the key's row count in ``copies``."""
    value_cols = [name for name in DEAL_FIELDS if name != "deal_id"]
    deals = clean_deals(raw_deals, [DAY, descending_time_key("landed_at").alias("age")])
    latest_deals = first_row_per_key(deals.filter(has_key()), KEY, ["age", *value_cols])
    return latest_deals.select(*DEAL_FIELDS, DAY, "copies")


def with_last_known_low(raw_deals: DataFrame, raw_games: DataFrame) -> DataFrame:
    """Join each deal to its game's all-time lowest price, as last reported on or before the deal's snapshot date.

    The price is forward-filled on a timeline with one row per game and day before joining to the deals,
    which avoids skewed window partitions for games with many deals.
    """
    join_keys = ["game_id", DAY]
    deals = clean_deals(raw_deals).select("deal_id", *join_keys)
    timeline = (
        build_game_dimension(raw_games)
        .select(*join_keys, "cheapest_price_ever")
        .unionByName(deals.select(*join_keys), allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(F.min("cheapest_price_ever").alias("reported"))
    )
    game_window = Window.partitionBy("game_id").orderBy(DAY)
    filled_prices = timeline.select(
        *join_keys,
        last("reported", ignorenulls=True)
        .over(game_window)
        .alias("cheapest_price_ever"),
        F.max(when(col("reported").isNotNull(), col(DAY)))
        .over(game_window)
        .alias("known_on"),
    )
    return lookup_join(deals, filled_prices, join_keys).select(
        "deal_id", *join_keys, "cheapest_price_ever", "known_on"
    )
