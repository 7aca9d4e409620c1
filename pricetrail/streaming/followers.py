"""Entry points that run the streaming jobs against a directory of source tables that receive new files.

Each takes the source directory and an output location, processes any new files, and returns the output table.
"""

from pyspark.sql import DataFrame

from pricetrail.operators.facts import Feeds
from pricetrail.schemas import ENTITIES
from pricetrail.sources.storage import Location
from pricetrail.sources.tables import read_table, stream_table
from pricetrail.streaming import alerts, arrivals, history, prices


def price_history(tables: str, location: Location) -> DataFrame:
    games, stores = (
        read_table(location.spark, tables, name) for name in ("raw_games", "raw_stores")
    )
    return history.stream_deals_to_history(
        stream_table(location.spark, tables, "raw_deals"), games, stores, location
    )


def current_prices(tables: str, location: Location) -> DataFrame:
    return prices.current_prices(
        stream_table(location.spark, tables, "raw_deals"), location
    )


def store_windows(tables: str, location: Location) -> DataFrame:
    return prices.store_windows(
        stream_table(location.spark, tables, "raw_deals"), location
    )


def sale_sessions(tables: str, location: Location) -> DataFrame:
    return prices.sale_sessions(
        stream_table(location.spark, tables, "raw_deals"), location
    )


def low_price_alerts(tables: str, location: Location) -> DataFrame:
    deals, games = (
        stream_table(location.spark, tables, name)
        for name in ("raw_deals", "raw_games")
    )
    return alerts.run_low_price_alerts(deals, games, location)


def snapshot_readiness(tables: str, location: Location) -> DataFrame:
    return arrivals.track_snapshot_readiness(
        stream_table(location.spark, tables, "raw_files"), location
    )


def landing_delays(tables: str, location: Location) -> DataFrame:
    feeds = Feeds(
        *(stream_table(location.spark, tables, f"raw_{entity}") for entity in ENTITIES)
    )
    return arrivals.landing_delays(feeds, location)


STREAMING_JOBS = {
    "price_history": price_history,
    "current_prices": current_prices,
    "store_windows": store_windows,
    "sale_sessions": sale_sessions,
    "low_price_alerts": low_price_alerts,
    "snapshot_readiness": snapshot_readiness,
    "landing_delays": landing_delays,
}
