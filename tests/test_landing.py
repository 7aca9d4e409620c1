"""Tests for the raw data lakes and game lookup batching. Malformed response bodies are synthetic."""

import json
from collections import defaultdict
from pathlib import Path
from urllib.parse import parse_qs

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from pricetrail.errors import BrokenSnapshotError
from pricetrail.operators.deals import batch_game_ids
from pricetrail.operators.facts import get_referenced_game_ids
from pricetrail.plans.ingest import land_listing, land_responses
from pricetrail.queries import conversions, feeds, landing
from pricetrail.queries.sql import render_statement
from pricetrail.schemas import DAY
from pricetrail.sources.lake import Lake
from pricetrail.sources.response_lake import ResponseLake
from tests.support import (
    assert_same_rows,
    get_part_file_mtimes,
    connect_duckdb,
    day,
    collect_rows,
    table,
)


def deals(spark, *ids_and_days):
    return table(
        spark,
        "raw_deals",
        [{"dealid": deal_id, DAY: day(number)} for deal_id, number in ids_and_days],
    )


def test_landing_overwrites_only_requested_partitions(spark, folder):
    lake = Lake(folder)
    land_listing(
        deals(spark, ("a", 1), ("b", 2), ("c", 3)),
        "deals",
        lake,
        [day(1), day(2), day(3)],
    )
    first_day_mtimes = get_part_file_mtimes(f"{folder.uri}/deals/{DAY}={day(1)}")
    assert (
        land_listing(deals(spark, ("x", 1), ("y", 2)), "deals", lake, [day(2), day(3)])
        == 1
    )

    assert sorted(collect_rows(lake.read_feed("deals"), "dealid", DAY)) == [
        ("a", day(1)),
        ("y", day(2)),
    ]
    assert lake.read_feed("deals").count() == 2
    assert lake.days() == [day(1), day(2), day(3)]
    assert first_day_mtimes.items() < get_part_file_mtimes(folder.uri).items()


def test_landed_json_uses_api_field_names_and_unescaped_unicode(spark, folder):
    land_listing(deals(spark, ("Café 🎲\n", 1)), "deals", Lake(folder), [day(1)])
    (text,) = (
        Path(path).read_text(encoding="utf-8")
        for path in get_part_file_mtimes(folder.uri)
    )
    assert '"dealID":"Café 🎲\\n"' in text
    assert len(json.loads(text)) == 13


def test_read_rejects_snapshot_with_missing_feed(spark, folder):
    lake = Lake(folder)
    land_listing(deals(spark, ("a", 1)), "deals", lake, [day(1)])
    with pytest.raises(
        BrokenSnapshotError, match="no games were landed for 2024-01-01"
    ):
        lake.read([day(1)])


def test_type_mismatch_reads_as_null_and_malformed_json_raises(folder):
    lake = Lake(folder)
    (folder / f"deals/{DAY}={day(1)}/part-0.txt").write_text(
        '{"releaseDate": "17", "dealID": 2.50}\n'
    )
    (folder / f"deals/{DAY}={day(2)}/part-0.txt").write_text('{"dealID": "cut off\n')
    assert collect_rows(lake.read_feed("deals", [day(1)]), "dealid", "releasedate") == [
        ("2.50", None)
    ]
    with pytest.raises(
        (PySparkException, Py4JJavaError),
        match="broken line in the deals of 2024-01-02",
    ):
        lake.read_feed("deals").collect()


def test_later_run_overwrites_only_its_own_collector_records(spark, folder):
    lake = ResponseLake(folder / "lake")

    def land_and_read(*responses):
        common_fields = {
            DAY: day(1),
            "endpoint": "stores",
            "params": "",
            "http_status": 200,
        }
        rows = [
            common_fields
            | {
                "feed_id": feed_id,
                "run_id": run_id,
                "response_id": 10 * run_id + feed_id,
                "body": body,
            }
            for feed_id, run_id, body in responses
        ]
        land_responses(table(spark, "api_responses", rows), lake)
        return sorted(collect_rows(lake.records(), "feed_id", "record_id"))

    first_runs = (1, 1, '[{"storeID": "a"}, {"storeID": "a"}]'), (
        2,
        1,
        '[{"storeID": "b"}]',
    )
    assert (
        land_and_read(*first_runs)
        == land_and_read(*first_runs)
        == [(1, "a"), (1, "a"), (2, "b")]
    )
    assert land_and_read((1, 2, '[{"storeID": "c"}]'), (2, 2, "[{")) == [
        (1, "c"),
        (2, "b"),
    ]
    assert land_and_read((1, 3, "[]")) == [(2, "b")]
    assert land_and_read(*first_runs) == [(2, "b")]


def test_lands_full_records_from_latest_complete_fetches(spark, tables):
    def normalize_json(rows):
        return [(*row[:-1], json.dumps(json.loads(row[-1]))) for row in rows]

    expected = (
        connect_duckdb(tables)
        .execute(render_statement("landed_response_records"))
        .fetchall()
    )
    assert expected
    assert_same_rows(
        normalize_json(collect_rows(landing.land_api_responses(spark, tables))),
        normalize_json(expected),
    )


def test_json_encoded_games_round_trip(spark, tables):
    def extract_fields(snapshot_day, text):
        game = json.loads(text)
        info = game["info"] or {}
        cheapest = game["cheapestPriceEver"] or {}
        return (
            snapshot_day,
            info.get("gameID"),
            info.get("title"),
            cheapest.get("price"),
            cheapest.get("date"),
        )

    actual = [
        extract_fields(*row)
        for row in collect_rows(conversions.json_encode(spark, tables))
    ]
    assert_same_rows(
        actual,
        connect_duckdb(tables).execute(render_statement("struct_field")).fetchall(),
    )


def test_only_last_batch_per_day_is_partial(spark):
    rows = [
        {"gameid": str(number), DAY: day(count)}
        for count in (1, 25, 26, 60)
        for number in range(count)
    ]
    batches_df = batch_game_ids(
        get_referenced_game_ids(table(spark, "raw_deals", rows * 2 + [{DAY: day(99)}]))
    )
    batch_sizes = defaultdict(list)
    for snapshot_day, _, ids in sorted(collect_rows(batches_df)):
        batch_sizes[snapshot_day].append(len(ids))
    assert batch_sizes == {
        day(1): [1],
        day(25): [25],
        day(26): [25, 1],
        day(60): [25, 25, 10],
    }


def test_lookup_requests_include_each_valid_id_once(spark, tables):
    referenced_ids = (
        connect_duckdb(tables).execute(render_statement("distinct_game_ids")).fetchall()
    )
    assert_same_rows(
        collect_rows(feeds.batch_keys(spark, tables), DAY, "game_id"), referenced_ids
    )

    batches = sorted(collect_rows(feeds.game_lookup_batches(spark, tables)))
    requested_ids = defaultdict(list)
    for snapshot_day, batch_no, id_count, ids in batches:
        assert len(requested_ids[snapshot_day]) == 25 * batch_no
        assert id_count == len(ids.split(",")) <= 25
        requested_ids[snapshot_day] += ids.split(",")
    assert_same_rows(
        [
            (snapshot_day, game_id)
            for snapshot_day, ids in requested_ids.items()
            for game_id in ids
        ],
        [
            (snapshot_day, game_id)
            for snapshot_day, game_id in referenced_ids
            if game_id and "," not in game_id
        ],
    )
    query_params = [
        parse_qs(params)
        for *_, params in sorted(collect_rows(conversions.join_ids(spark, tables)))
    ]
    assert query_params == [{"ids": [ids], "format": ["array"]} for *_, ids in batches]
