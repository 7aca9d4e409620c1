"""Streaming results must match batch results regardless of micro-batch boundaries, restarts and replays."""

import random
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from pricetrail.operators.facts import Feeds
from pricetrail.plans.load import key_violations
from pricetrail.queries.sql import render_statement
from pricetrail.schemas import DAY, TABLES
from pricetrail.sources.tables import read_feeds, read_table, stream_table
from pricetrail.sources.warehouse import FolderWarehouse
from pricetrail.streaming import alerts, arrivals, history, prices
from tests.odd_tables import generate_edge_case_rows
from tests.support import (
    assert_matches_sql,
    get_part_file_mtimes,
    connect_duckdb,
    day,
    collect_rows,
)


class LandingZone:
    """Streaming source directories that receive one Parquet file at a time."""

    def __init__(self, spark, root: Path):
        self._spark, self._root = spark, root

    def drop(self, name: str, rows: list[dict]) -> None:
        folder = self._root / f"{name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        file = folder / f"part-{len(list(folder.iterdir()))}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(TABLES[name])), file)

    def stream(self, name: str):
        return stream_table(self._spark, str(self._root), name, batch_bytes=1)


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path / "landing")


def delete_last_commit(checkpoint: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between a batch's write and its commit."""
    last_commit = max(
        (checkpoint / "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def follow_deals(deals, location, tables):
    _, games, stores = read_feeds(location.spark, tables)
    return history.stream_deals_to_history(deals, games, stores, location)


JOBS = {
    "stream_incremental_refresh": (["raw_deals"], follow_deals),
    "stream_current_prices": (
        ["raw_deals"],
        lambda deals, location, _: prices.current_prices(deals, location),
    ),
    "stream_store_windows": (
        ["raw_deals"],
        lambda deals, location, _: prices.store_windows(deals, location),
    ),
    "stream_sale_sessions": (
        ["raw_deals"],
        lambda deals, location, _: prices.sale_sessions(deals, location),
    ),
    "stream_snapshot_readiness": (
        ["raw_files"],
        lambda files, location, _: arrivals.track_snapshot_readiness(files, location),
    ),
    "stream_low_price_alerts": (
        ["raw_deals", "raw_games"],
        lambda deals, games, location, _: alerts.run_low_price_alerts(
            deals, games, location
        ),
    ),
    "stream_landing_delays": (
        ["raw_deals", "raw_games", "raw_stores"],
        lambda deals, games, stores, location, _: arrivals.landing_delays(
            Feeds(deals, games, stores), location
        ),
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_batches_restarts_and_replays_do_not_change_the_result(
    odd_tables, tmp_path, folder, landing, name
):
    inputs, job = JOBS[name]
    rows = {
        table: random.Random(1).sample(records, len(records))
        for table, records in generate_edge_case_rows().items()
    }

    def land_and_run(*parts):
        for table in inputs:
            for part in parts:
                landing.drop(table, rows[table][part::3])
        return job(*map(landing.stream, inputs), folder / "table", odd_tables)

    land_and_run(0, 1)
    assert (tmp_path / "table" / "_checkpoint" / "commits" / "1").exists()
    delete_last_commit(tmp_path / "table" / "_checkpoint")
    assert_matches_sql(
        land_and_run(2), connect_duckdb(odd_tables), render_statement(name)
    )


def test_master_files_load_exactly_once_across_batches_and_replays(
    odd_tables, tmp_path, folder, landing
):
    rows_by_file = defaultdict(list)
    for row in generate_edge_case_rows()["master_rows"]:
        rows_by_file[row["file_path"]].append(row)
    first, second, *others = (rows_by_file[path] for path in sorted(rows_by_file))
    warehouse = FolderWarehouse(folder / "warehouse")
    warehouse.append(read_table(folder.spark, odd_tables, "warehouse_prices"))

    def land_and_run(rows):
        landing.drop("master_rows", rows)
        history.stream_master_to_warehouse(
            landing.stream("master_rows"), warehouse, folder / "audit"
        )

    land_and_run(first + second)
    delete_last_commit(tmp_path / "audit" / "_checkpoint")
    land_and_run([row for file_rows in others for row in file_rows])

    assert_matches_sql(
        warehouse.read(),
        connect_duckdb(odd_tables),
        render_statement("idempotent_load"),
    )
    null_id_count = sum(
        row["deal_id"] is None
        for file_rows in rows_by_file.values()
        for row in file_rows
    )
    assert (
        key_violations(folder / "audit").read().where("deal_id IS NULL").count()
        == null_id_count
    )


def make_sale_row(day_number: int) -> dict:
    return {
        "dealid": "d",
        "gameid": "g",
        "storeid": "s",
        "isonsale": "1",
        "saleprice": "1",
        DAY: day(day_number),
    }


def test_late_data_merges_two_sale_sessions(folder, landing):
    def land_and_run(*day_numbers):
        landing.drop("raw_deals", [make_sale_row(number) for number in day_numbers])
        result = prices.sale_sessions(landing.stream("raw_deals"), folder / "table")
        return sorted(collect_rows(result, "first_date", "last_date", "days_seen"))

    assert land_and_run(1, 3, 6) == [(day(1), day(3), 2), (day(6), day(6), 1)]
    assert land_and_run(4, 4) == [(day(1), day(6), 4)]


def test_sale_sessions_are_written_only_for_keys_in_batch(
    spark, folder, tmp_path, landing
):
    landing.drop(
        "raw_deals", [make_sale_row(1) | {"gameid": game_id} for game_id in "abc"]
    )
    prices.sale_sessions(landing.stream("raw_deals"), folder / "table")
    mtimes_before = get_part_file_mtimes(tmp_path / "table")
    landing.drop("raw_deals", [make_sale_row(9) | {"gameid": "b"}])
    assert (
        prices.sale_sessions(landing.stream("raw_deals"), folder / "table").count() == 4
    )
    written_files = dict(
        get_part_file_mtimes(tmp_path / "table").items() - mtimes_before.items()
    )
    assert collect_rows(spark.read.parquet(*written_files), "game_id") == [("b",)]


def test_alerts_read_only_date_partitions_in_batch(folder, tmp_path, landing):
    def land_and_run(day_number):
        landing.drop("raw_deals", [make_sale_row(day_number)])
        game = {
            "info": {"gameid": "g"},
            "cheapestpriceever": {"price": "2"},
            DAY: day(day_number),
        }
        landing.drop("raw_games", [game])
        return alerts.run_low_price_alerts(
            landing.stream("raw_deals"), landing.stream("raw_games"), folder / "table"
        )

    assert land_and_run(1).count() == 1
    for path in get_part_file_mtimes(tmp_path / "table"):
        Path(path).write_text("made unreadable for the test")
    assert collect_rows(land_and_run(2).where(f"{DAY} = '{day(2)}'"), "deal_id") == [
        ("d",)
    ]


def test_store_windows_drop_rows_beyond_max_lateness(folder, landing):
    for day_number in (100, 95, 1):
        landing.drop("raw_deals", [make_sale_row(day_number)])
        windows = prices.store_windows(
            landing.stream("raw_deals"), folder / "table", 1, max_lateness="30 days"
        )
    assert sorted(collect_rows(windows, "period_start")) == [(day(95),), (day(100),)]
