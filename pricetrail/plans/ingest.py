"""Ingest records from the price service into the raw lake."""

import logging
from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from pricetrail.functions import json_text
from pricetrail.operators.days import filter_by_days
from pricetrail.operators.deals import batch_game_ids
from pricetrail.operators.facts import get_referenced_game_ids
from pricetrail.operators.responses import get_latest_complete_responses
from pricetrail.schemas import DAY, ENTITIES
from pricetrail.sources.lake import Lake
from pricetrail.sources.response_lake import ResponseLake
from pricetrail.sources.service import PriceService, encode_feed

log = logging.getLogger(__name__)


def ingest_snapshots(
    service: PriceService, lake: Lake, days: Collection[date], pages: int = 1
) -> dict[str, int]:
    """Land each day's top deals, the games they reference and all stores. Return the record count per feed.

    Game IDs are read from the landed deals, so both feeds are consistent with the same service response.
    The lake rejects reads of these days until all three feeds are written, as they could mix two ingestion runs.
    """
    if pages < 1:
        raise ValueError("at least one page of deals is needed")
    # A live service is called here, before any writes, so an outage leaves previously landed data usable.
    deals = service.deals(days, pages)
    with lake.notes.writing(days):
        landed_counts = {"deals": lake.land("deals", deals, days)}
        game_ids_df = get_referenced_game_ids(lake.read_feed("deals", days)).filter(
            service.can_look_up(col("game_id"))
        )
        landed_counts["games"] = lake.land(
            "games", service.games(days, batch_game_ids(game_ids_df)), days
        )
        landed_counts["stores"] = lake.land("stores", service.stores(days), days)
    log.info("landed: %s", landed_counts)
    return landed_counts


def count_landed_records(lake: Lake, days: Collection[date] | None = None) -> DataFrame:
    """Count the occurrences of each deal, game and store in the lake, per day."""

    def read_record_ids(entity: str) -> DataFrame:
        record_id = json_text.record_id(json_text.feed_record(entity), entity)
        return lake.read_feed(entity, days).select(
            DAY, lit(entity).alias("entity"), record_id.alias("record_id")
        )

    record_ids_df = reduce(DataFrame.union, map(read_record_ids, ENTITIES))
    return record_ids_df.groupBy(DAY, "entity", "record_id").agg(
        count("*").alias("record_count")
    )


def land_listing(
    listing_df: DataFrame, entity: str, lake: Lake, days: Collection[date]
) -> int:
    """Land the given days from a full raw feed table without changing any values. Return the record count."""
    return lake.land(
        entity, encode_feed(filter_by_days(listing_df, days), entity), days
    )


def land_responses(responses_df: DataFrame, lake: ResponseLake) -> None:
    """Land the collectors' logged responses, skipping any fetch in which a request never succeeded."""
    lake.land(get_latest_complete_responses(responses_df))
