"""Alerts for deals priced at or below their game's all-time low."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pricetrail.functions.prices import has_price
from pricetrail.operators.days import distinct_days
from pricetrail.operators.facts import clean_deals, build_game_dimension
from pricetrail.operators.joins import lookup_join
from pricetrail.schemas import DATE, DAY, LONG, PRICE, TEXT, record
from pricetrail.sources.day_table import DayTable, write_partitions
from pricetrail.sources.storage import Location
from pricetrail.streaming.runner import get_checkpoint_location, run_available_now

ALERT_SCHEMA = record(
    snapshot_date=DATE,
    deal_id=TEXT,
    game_id=TEXT,
    sale_price=PRICE,
    cheapest_price_ever=PRICE,
)


def _write_batch(df: DataFrame, table: DayTable, batch_id: int) -> None:
    """Write a micro-batch partitioned by day and batch ID, so a replay overwrites its own output."""
    write_partitions(
        df.withColumn("batch_id", lit(batch_id)),
        table.location,
        replace=True,
        by=[DAY, "batch_id"],
    )


def run_low_price_alerts(
    raw_deals: DataFrame, raw_games: DataFrame, location: Location
) -> DataFrame:
    """Join the deals and games streams, append each alert exactly once, and return all alerts.

    Either side can arrive first, with unbounded delay. A stream-stream join would have to keep both sides in state
    indefinitely, with all deals for a hot game skewed into one partition. Both sides are staged in a table instead,
    and each micro-batch lists and joins only the day partitions that received new data.
    """
    deals = clean_deals(raw_deals).filter(
        col("deal_id").isNotNull() & col("is_on_sale") & has_price()
    )
    games = build_game_dimension(raw_games).filter(
        col("cheapest_price_ever").isNotNull()
    )
    events = deals.select(DAY, "deal_id", "game_id", "sale_price").unionByName(
        games, allowMissingColumns=True
    )
    staging, alerts = (
        DayTable(location / name, record(ALERT_SCHEMA, batch_id=LONG))
        for name in ("arrived", "alerts")
    )

    def emit_alerts(batch_df: DataFrame, batch_id: int) -> None:
        _write_batch(batch_df, staging, batch_id)
        days = distinct_days(batch_df)
        staged = staging.read(days)
        is_deal = col("deal_id").isNotNull()
        min_prices = (
            staged.filter(~is_deal)
            .select(DAY, "game_id", "cheapest_price_ever")
            .distinct()
        )
        joined = lookup_join(
            staged.filter(is_deal).drop("cheapest_price_ever"),
            min_prices,
            [DAY, "game_id"],
            "inner",
        )
        triggered = joined.filter(
            col("sale_price") <= col("cheapest_price_ever")
        ).select(*ALERT_SCHEMA.fieldNames())
        already_emitted = (
            alerts.read(days)
            .filter(col("batch_id") < batch_id)
            .select(*ALERT_SCHEMA.fieldNames())
        )
        _write_batch(triggered.subtract(already_emitted), alerts, batch_id)

    run_available_now(
        events.filter(col("game_id").isNotNull()),
        emit_alerts,
        get_checkpoint_location(location),
    )
    return alerts.read().select(*ALERT_SCHEMA.fieldNames())
