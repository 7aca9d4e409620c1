"""Streaming aggregates that monitor data arriving in the lake. Each function updates and returns its table."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    greatest,
    least,
    lit,
    when,
)

from pricetrail.operators.facts import Feeds
from pricetrail.operators.snapshots import SNAPSHOT_KEY, select_snapshot_files
from pricetrail.schemas import DAY, ENTITIES
from pricetrail.sources.storage import Location
from pricetrail.streaming.runner import upsert_streaming_aggregate


def track_snapshot_readiness(raw_files: DataFrame, location: Location) -> DataFrame:
    """Track whether each snapshot has all three files, which are missing, and the time from first to last arrival."""
    snapshot_files = select_snapshot_files(raw_files).filter(col("entity").isNotNull())
    arrival_times = snapshot_files.groupBy(*SNAPSHOT_KEY).agg(
        *[
            F.max(when(col("entity") == entity, col("modified_at"))).alias(entity)
            for entity in ENTITIES
        ]
    )
    missing_entities = concat_ws(
        ",", *[when(col(entity).isNull(), entity) for entity in ENTITIES]
    )
    wait_seconds = (greatest(*ENTITIES) - least(*ENTITIES)).cast("long")
    readiness = arrival_times.select(
        *SNAPSHOT_KEY,
        (missing_entities == "").alias("ready"),
        missing_entities.alias("missing_entities"),
        when(missing_entities == "", wait_seconds).alias("wait_seconds"),
    )
    return upsert_streaming_aggregate(readiness, SNAPSHOT_KEY, location)


def landing_delays(feeds: Feeds, location: Location) -> DataFrame:
    """Count records that landed after their snapshot date, by feed and landing date. The daily refresh skips these."""
    landed_date = col("landed_at").cast("date")
    feed_delays = [
        feed.select(
            lit(entity).alias("entity"),
            landed_date.alias("landed_date"),
            datediff(landed_date, DAY).alias("delay"),
        )
        for entity, feed in zip(ENTITIES, feeds, strict=True)
    ]
    key_cols = ["entity", "landed_date"]
    delay_stats = (
        reduce(DataFrame.union, feed_delays)
        .groupBy(*key_cols)
        .agg(
            count("*").alias("record_count"),
            count_if(col("delay") > 0).alias("late_count"),
            F.max("delay").alias("max_delay_days"),
        )
    )
    return upsert_streaming_aggregate(delay_stats, key_cols, location)
