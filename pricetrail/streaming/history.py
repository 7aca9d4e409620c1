"""Streaming versions of the history refresh and the warehouse load."""

from pyspark.sql import DataFrame

from pricetrail.operators.days import distinct_days, filter_by_days
from pricetrail.operators.facts import Feeds, build_price_fact
from pricetrail.operators.master import cast_master
from pricetrail.plans.load import load_warehouse
from pricetrail.schemas import DAY, HISTORY
from pricetrail.sources.batch_table import BatchTable
from pricetrail.sources.storage import Location
from pricetrail.sources.warehouse import Warehouse
from pricetrail.sources.workspace import temporary_workspace
from pricetrail.streaming.runner import get_checkpoint_location, run_available_now


def stream_deals_to_history(
    deals: DataFrame, games: DataFrame, stores: DataFrame, location: Location
) -> DataFrame:
    """Append price facts for incoming deals to the history table, and return the table.

    No high-water mark is applied, so late-arriving records and days are included. ``games`` and ``stores`` are
    static tables, which each micro-batch filters to its own days.
    """
    history = BatchTable(location, HISTORY, [DAY])

    def append_facts(batch_df: DataFrame, batch_id: int) -> None:
        days = distinct_days(batch_df)
        history.append(
            build_price_fact(
                Feeds(
                    batch_df, filter_by_days(games, days), filter_by_days(stores, days)
                )
            ),
            batch_id,
        )

    run_available_now(deals, append_facts, get_checkpoint_location(location))
    return history.read()


def stream_master_to_warehouse(
    master: DataFrame, warehouse: Warehouse, audit_dir: Location
) -> None:
    """Load string-typed master rows into the warehouse as their files arrive.

    Rows are deduplicated against the warehouse itself, so keys never expire and replaying a batch is idempotent.
    ``audit_dir`` holds the checkpoint and is organized by batch ID, so it must be dedicated to this stream.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_workspace(batch_df.sparkSession) as scratch_dir:
            load_warehouse(
                cast_master(batch_df),
                warehouse,
                audit_dir,
                batch_id=batch_id,
                scratch=scratch_dir,
            )

    run_available_now(master, load_batch, get_checkpoint_location(audit_dir))
