"""Reporting queries over the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from pricetrail.analytics import deals, games, identity, market, sketches, stores
from pricetrail.plans import dashboard
from pricetrail.sources.tables import read_table
from pricetrail.sources.workspace import materialize, create_workspace


def _read_prices(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "warehouse_prices")


def deal_price_intervals(spark: SparkSession, tables: str) -> DataFrame:
    """Collapse consecutive snapshots with unchanged prices into intervals."""
    return deals.price_intervals(_read_prices(spark, tables))


def daily_deal_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Convert the snapshots into a change feed of added, removed and repriced deals."""
    return deals.daily_changes(_read_prices(spark, tables))


def sale_spells(spark: SparkSession, tables: str) -> DataFrame:
    """Return the contiguous sale periods for each deal."""
    return deals.sale_periods(_read_prices(spark, tables))


def all_time_low_deals(spark: SparkSession, tables: str) -> DataFrame:
    """Return the deals priced at or below their game's all-time low."""
    return deals.all_time_low_deals(_read_prices(spark, tables))


def biggest_price_drops(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten largest price drops per store and day."""
    return deals.biggest_price_drops(_read_prices(spark, tables))


def raised_list_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Find discounts inflated by a list price increase within the previous 30 days."""
    return deals.raised_list_prices(_read_prices(spark, tables))


def current_game_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Return the current record for each game."""
    return games.current_catalog(_read_prices(spark, tables))


def daily_low_calendar(spark: SparkSession, tables: str) -> DataFrame:
    """Return each game's lowest price as a forward-filled daily time series."""
    return games.forward_filled_daily_lows(_read_prices(spark, tables))


def weekly_price_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate each game's lowest price into weekly open-high-low-close (OHLC) bars."""
    return games.weekly_price_bars(_read_prices(spark, tables))


def prior_30_day_low(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each sale price with the game's lowest price in the previous 30 days."""
    return games.prior_low(_read_prices(spark, tables))


def cheapest_store_per_game(spark: SparkSession, tables: str) -> DataFrame:
    """Return the cheapest store per game and day, with the second-cheapest store's price."""
    return games.cheapest_store(_read_prices(spark, tables))


def best_value_frontier(spark: SparkSession, tables: str) -> DataFrame:
    """Return the games on each day's Pareto frontier of price and rating."""
    return games.best_value_frontier(_read_prices(spark, tables))


def store_name_history(spark: SparkSession, tables: str) -> DataFrame:
    """Build a slowly changing store dimension (SCD Type 2) from the warehouse and the raw feed."""
    return stores.store_name_history(
        _read_prices(spark, tables), read_table(spark, tables, "raw_stores")
    )


def store_daily_scorecard(spark: SparkSession, tables: str) -> DataFrame:
    """Compute sale metrics per store and day."""
    return stores.store_daily_scorecard(_read_prices(spark, tables))


def store_price_index(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each store's daily price index relative to its own baseline prices."""
    return stores.store_price_index(_read_prices(spark, tables))


def store_pair_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Compare all stores pairwise."""
    return stores.store_pair_comparison(_read_prices(spark, tables))


def store_price_levels(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each store's relative price level for the same games."""
    return stores.store_price_levels(_read_prices(spark, tables))


def store_sale_leadership(spark: SparkSession, tables: str) -> DataFrame:
    """Rank stores by how strongly other stores follow their sales."""
    return stores.store_sale_leadership(_read_prices(spark, tables))


def discount_cube(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate savings by month, store, rating category and release year, with all subtotals."""
    return market.discount_cube(_read_prices(spark, tables))


def rating_price_correlation(spark: SparkSession, tables: str) -> DataFrame:
    """Compute correlations between scores, ratings, list prices and discounts across games."""
    return market.rating_price_correlation(_read_prices(spark, tables))


def daily_best_offers(spark: SparkSession, tables: str) -> DataFrame:
    """Return each day's top 20 deals by savings, as shown on the dashboard."""
    return market.best_offers(_read_prices(spark, tables))


def dashboard_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the dashboard extracts and return the daily measures."""
    output_dir = create_workspace(spark) / "dashboard"
    dashboard.refresh_dashboard(_read_prices(spark, tables), output_dir)
    return dashboard.read_extract(output_dir, "daily_measures")


def game_identity_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster game IDs that refer to the same game, based on shared deals and titles."""
    return identity.game_identity_clusters(_read_prices(spark, tables))


def similar_game_titles(spark: SparkSession, tables: str) -> DataFrame:
    """Find pairs of near-duplicate game titles."""
    return identity.similar_game_titles(_read_prices(spark, tables))


def approx_distinct_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct deal and game counts per store, monthly and overall."""
    return sketches.distinct_counts(_read_prices(spark, tables))


def approx_rolling_game_reach(spark: SparkSession, tables: str) -> DataFrame:
    """Materialize a sketch per store and day, then estimate the distinct games on sale in the trailing 30 days."""
    return sketches.rolling_game_reach(
        materialize(sketches.daily_game_sketches(_read_prices(spark, tables)))
    )


def approx_price_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute approximate sale price quantiles per store and month."""
    return sketches.price_quantiles(_read_prices(spark, tables))


def approx_most_listed_games(spark: SparkSession, tables: str) -> DataFrame:
    """Find the games that account for at least 0.1% of all listings."""
    return sketches.most_listed_games(_read_prices(spark, tables))
