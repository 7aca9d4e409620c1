"""Store-level reports comparing sales and prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count_distinct,
    date_add,
    datediff,
    exp,
    explode,
    lag,
    lead,
    lit,
    log,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from pricetrail.functions.prices import discount, has_discount, has_price
from pricetrail.operators.facts import build_store_dimension
from pricetrail.operators.graphs import page_rank
from pricetrail.operators.joins import lookup_join, with_group_totals
from pricetrail.operators.ranking import exact_percentile
from pricetrail.schemas import DAY, PRICE_TOTAL
from pricetrail.sources.workspace import (
    materialize,
    materialize_with_metrics,
    create_workspace,
)

# Up to this many stores, per-store values are broadcast and each game's stores fit in one window partition.
MAX_BROADCAST_STORES = 10_000


def _drop_null_keys(prices: DataFrame) -> DataFrame:
    return prices.filter(col("game_id").isNotNull() & col("store_id").isNotNull())


def store_name_history(prices: DataFrame, raw_stores: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of store names. ``valid_to`` is exclusive, and null for the current version.

    Days without an observation do not close a version. If a store has several names on one day, the minimum is used.
    """
    columns = ["store_id", "store_name", DAY]
    observations = (
        prices.select(*columns)
        .union(build_store_dimension(raw_stores).select(*columns))
        .dropna()
    )
    store_window = Window.partitionBy("store_id").orderBy(DAY)
    return (
        observations.groupBy("store_id", DAY)
        .agg(F.min("store_name").alias("store_name"))
        .withColumn("name_before", lag("store_name").over(store_window))
        .filter(~col("store_name").eqNullSafe(col("name_before")))
        .select(
            "store_id",
            row_number().over(store_window).alias("version_no"),
            "store_name",
            col(DAY).alias("valid_from"),
            lead(DAY).over(store_window).alias("valid_to"),
        )
    )


def store_daily_scorecard(prices: DataFrame) -> DataFrame:
    """Compute on-sale deal and game counts, daily deal share, mean discount and median price per day and store."""
    group_cols = [DAY, "store_id"]
    on_sale = prices.filter("is_on_sale")
    counts = on_sale.groupBy(*group_cols).agg(
        F.count("*").alias("deal_count"),
        count_distinct("game_id").alias("game_count"),
        avg(when(has_discount(), discount())).alias("mean_discount"),
    )
    share = col("deal_count") / F.sum("deal_count").over(Window.partitionBy(DAY))
    medians = exact_percentile(
        on_sale.filter(has_discount()), group_cols, "sale_price", 50, "median_price"
    )
    return lookup_join(
        counts.withColumn("deal_share", share), medians, group_cols, match_nulls=True
    ).select(
        *group_cols,
        "deal_count",
        "game_count",
        "deal_share",
        "mean_discount",
        "median_price",
    )


def store_price_index(prices: DataFrame) -> DataFrame:
    """Compute a daily price index per store, with each deal's geometric mean price as the baseline of 100.

    Normalizing each deal by its own baseline keeps assortment changes from showing up as price changes.
    """
    log_price = log("sale_price")
    return (
        prices.filter(col("sale_price") > 0)
        .withColumn(
            "log_ratio", log_price - avg(log_price).over(Window.partitionBy("deal_id"))
        )
        .groupBy("store_id", DAY)
        .agg(
            F.count("*").alias("deal_count"),
            (100 * exp(avg("log_ratio"))).alias("price_index"),
        )
    )


def store_pair_comparison(prices: DataFrame) -> DataFrame:
    """Compare each store pair on games both offered on the same day: how often each was cheaper, and by how much.

    To avoid a self-join, deals are reduced to one price per store and identical price lists are processed once.
    Each list's pairs feed directly into partial aggregation and never outnumber the output rows.
    """
    price_lists = (
        _drop_null_keys(prices)
        .filter(has_price())
        .groupBy("game_id", DAY, "store_id")
        .agg(F.min("sale_price").alias("price"))
        .groupBy("game_id", DAY)
        .agg(sort_array(collect_list(struct("store_id", "price"))).alias("offers"))
        .filter(size("offers") > 1)
        .groupBy("offers")
        .count()
    )
    remaining_offers = F.slice("offers", col("index") + 2, size("offers"))
    offer_pairs = price_lists.select(
        "*", posexplode("offers").alias("index", "a")
    ).select("count", "a", explode(remaining_offers).alias("b"))
    count = col("count")
    price_diff = col("a.price") - col("b.price")
    outcomes = {
        "a_cheaper": price_diff < 0,
        "b_cheaper": price_diff > 0,
        "equal_price": price_diff == 0,
    }
    return offer_pairs.groupBy(
        col("a.store_id").alias("store_a"), col("b.store_id").alias("store_b")
    ).agg(
        F.sum(count).alias("meetings"),
        *[
            F.sum(when(outcome, count).otherwise(0)).alias(name)
            for name, outcome in outcomes.items()
        ],
        F.sum(price_diff * count).cast(PRICE_TOTAL).alias("difference_total"),
    )


def _refit_store_effects(
    log_prices: DataFrame, effects: DataFrame | None, few_stores: bool
) -> DataFrame:
    """Run one iteration: fit game effects with store effects fixed, then store effects with game effects fixed."""
    if effects is None:
        log_prices = log_prices.withColumn("effect", lit(0.0))
    elif few_stores:
        log_prices = log_prices.join(broadcast(effects), "store_id", "left")
    else:
        log_prices = lookup_join(log_prices, effects, ["store_id"])
    game_effect = avg(col("value") - col("effect"))
    if few_stores:
        log_prices = log_prices.withColumn(
            "game_effect", game_effect.over(Window.partitionBy("game_id"))
        )
    else:
        log_prices = with_group_totals(
            log_prices, ["game_id"], {"game_effect": game_effect}
        )
    return log_prices.groupBy("store_id").agg(
        F.count("*").alias("game_count"),
        avg(col("value") - col("game_effect")).alias("effect"),
    )


def store_price_levels(
    prices: DataFrame, passes: int = 10, few_stores: int = MAX_BROADCAST_STORES
) -> DataFrame:
    """Estimate each store's price level, controlling for game, as a factor with geometric mean 1 across stores.

    Fits a two-way fixed effects model (mean log price = game effect + store effect) by alternating updates.
    With at most ``few_stores`` stores, all iterations reuse a single shuffle by game.
    """
    workspace = create_workspace(prices.sparkSession)
    log_prices = (
        _drop_null_keys(prices)
        .filter(col("sale_price") > 0)
        .groupBy("game_id", "store_id")
        .agg(avg(log("sale_price")).alias("value"))
    )
    log_prices, metrics = materialize_with_metrics(
        log_prices, workspace, stores=approx_count_distinct("store_id")
    )
    use_broadcast = metrics.stores <= few_stores
    if use_broadcast:
        log_prices = log_prices.repartition("game_id")
    effects = None
    for remaining_passes in reversed(range(passes)):
        effects = _refit_store_effects(log_prices, effects, use_broadcast)
        if not (use_broadcast and remaining_passes):
            effects = materialize(effects, workspace)
    price_level = exp(col("effect") - effects.agg(avg("effect")).scalar())
    return effects.select("store_id", "game_count", price_level.alias("price_level"))


def store_sale_leadership(
    prices: DataFrame, reaction_days: int = 3, iterations: int = 20
) -> DataFrame:
    """Score stores by how often others follow their sales, giving more weight to followers that score highly.

    A store follows another when it starts a sale of the same game up to ``reaction_days`` later. The score is
    PageRank weighted by those counts. Sale starts are deduplicated across deals to one per game, store and day.
    """
    valid_prices = _drop_null_keys(prices)
    gap_days = datediff(
        DAY, lag(DAY).over(Window.partitionBy("game_id", "store_id").orderBy(DAY))
    )
    sale_starts = (
        valid_prices.filter("is_on_sale")
        .select("game_id", "store_id", DAY)
        .distinct()
        .withColumn("pause", gap_days)
        .filter(col("pause").isNull() | (col("pause") > reaction_days))
    )
    reaction_day = explode(
        array(*[date_add(DAY, offset + 1) for offset in range(reaction_days)])
    )
    leaders = sale_starts.select(
        "game_id", col("store_id").alias("target"), reaction_day.alias(DAY)
    )
    edges = (
        sale_starts.join(leaders, ["game_id", DAY])
        .filter(col("store_id") != col("target"))
        .groupBy(col("store_id").alias("source"), "target")
        .agg(F.count("*").alias("weight"))
    )
    nodes = valid_prices.select(col("store_id").alias("node")).distinct()
    return page_rank(nodes, edges, iterations).toDF(
        "store_id", "times_followed", "leadership"
    )
