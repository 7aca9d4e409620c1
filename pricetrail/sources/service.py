"""Price service clients for the ingest job: live over REST, or replayed from stored full listings."""

from collections.abc import Collection
from datetime import date
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    format_string,
    lit,
    sequence,
    transform,
    url_encode,
)

from pricetrail.errors import ServiceError
from pricetrail.functions import json_text
from pricetrail.operators.days import create_days_df, distinct_days, filter_by_days
from pricetrail.operators.deals import PAGE_SIZE, is_requestable_id, get_top_deals
from pricetrail.operators.facts import Feeds, clean_deals
from pricetrail.schemas import DAY
from pricetrail.sources.rest import FetchPolicy, Transport, fetch
from pricetrail.sources.workspace import materialize

# Query string templates: a page of deals on sale, highest rated first, and a lookup of games by id.
DEALS_QUERY = f"onSale=1&sortBy=dealRating&pageSize={PAGE_SIZE}&pageNumber=%d"
GAMES_QUERY = "ids=%s&format=array"


def build_games_query(ids: Column) -> Column:
    """Build the query string that looks up an array of game ids."""
    return format_string(GAMES_QUERY, array_join(transform(ids, url_encode), ","))


class PriceService(Protocol):
    """Provides each feed as (snapshot_date, record) rows, where ``record`` is the full record as one line of JSON."""

    def deals(self, days: Collection[date], num_pages: int) -> DataFrame:
        """Return the first ``num_pages`` pages of deals on sale, highest rated first."""

    def can_look_up(self, game_id: Column) -> Column:
        """Return whether the id can be used in a lookup request."""

    def games(self, days: Collection[date], batches_df: DataFrame) -> DataFrame:
        """Return the games requested by (snapshot_date, ids) rows, with one lookup per row."""

    def stores(self, days: Collection[date]) -> DataFrame:
        """Return all stores."""


class RestService:
    """The live :class:`PriceService`. It only serves current prices, so a day is just a label for the run."""

    def __init__(
        self,
        spark: SparkSession,
        transport: Transport,
        policy: FetchPolicy | None = None,
    ):
        self._spark = spark
        self._transport = transport
        self._policy = policy or FetchPolicy()

    def deals(self, days: Collection[date], num_pages: int) -> DataFrame:
        pages_df = create_days_df(self._spark, days).withColumn(
            "page", explode(sequence(lit(0), lit(num_pages - 1)))
        )
        return self._records(
            "deals", pages_df.withColumn("params", format_string(DEALS_QUERY, "page"))
        )

    def can_look_up(self, game_id: Column) -> Column:
        return is_requestable_id(game_id)

    def games(self, days: Collection[date], batches_df: DataFrame) -> DataFrame:
        return self._records(
            "games", batches_df.withColumn("params", build_games_query(col("ids")))
        )

    def stores(self, days: Collection[date]) -> DataFrame:
        return self._records(
            "stores", create_days_df(self._spark, days).withColumn("params", lit(""))
        )

    def _records(self, endpoint: str, requests_df: DataFrame) -> DataFrame:
        """Fetch records, materializing and validating the responses so that no downstream failure or retry refetches."""
        requests_df = requests_df.select(DAY, lit(endpoint).alias("endpoint"), "params")
        responses_df = materialize(fetch(requests_df, self._transport, self._policy))
        if failure := responses_df.filter(~col("succeeded")).first():
            raise ServiceError(
                f"{endpoint}?{failure.params} gave no records in {failure.attempts} attempts"
                f" (last status {failure.http_status}: {failure.body!s:.200})"
            )
        return responses_df.select(
            DAY, explode(json_text.split_records(col("body"))).alias("record")
        )


class ListingService:
    """A :class:`PriceService` backed by stored full listings, which allows backfilling past days."""

    def __init__(self, listings: Feeds):
        self._listings = listings

    def days(self) -> list[date]:
        """Return the distinct days across all listings."""
        return distinct_days(
            reduce(DataFrame.union, [listing.select(DAY) for listing in self._listings])
        )

    def deals(self, days: Collection[date], num_pages: int) -> DataFrame:
        deals_df = clean_deals(
            filter_by_days(self._listings.deals, days),
            [DAY, json_text.feed_record("deals").alias("raw")],
        )
        return encode_feed(
            get_top_deals(deals_df, num_pages * PAGE_SIZE).select(DAY, "raw.*"), "deals"
        )

    def can_look_up(self, game_id: Column) -> Column:
        return game_id.isNotNull()

    def games(self, days: Collection[date], batches_df: DataFrame) -> DataFrame:
        games_df = filter_by_days(self._listings.games, days).withColumn(
            "game_id", col("info.gameid")
        )
        requested_ids_df = batches_df.select(DAY, explode("ids").alias("game_id"))
        return encode_feed(
            games_df.join(requested_ids_df, [DAY, "game_id"], "left_semi"), "games"
        )

    def stores(self, days: Collection[date]) -> DataFrame:
        return encode_feed(filter_by_days(self._listings.stores, days), "stores")


def encode_feed(df: DataFrame, entity: str) -> DataFrame:
    """Serialize a raw feed table to (snapshot_date, record) rows, where ``record`` is JSON."""
    return df.select(
        DAY,
        json_text.encode_record(json_text.feed_record(entity), entity).alias("record"),
    )
