"""Tests for small-file compaction and raw data retention."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from pricetrail.operators.facts import build_price_fact
from pricetrail.plans.ingest import land_listing
from pricetrail.plans.upkeep import (
    compact_days,
    count_files_per_day,
    evaluate_raw_retention,
)
from pricetrail.schemas import DAY, ENTITIES
from pricetrail.sources.history import History
from pricetrail.sources.lake import Lake
from pricetrail.sources.storage import Location
from pricetrail.sources.warehouse import FolderWarehouse
from tests.support import (
    assert_same_rows,
    get_part_file_mtimes,
    day,
    make_price_row,
    collect_rows,
    table,
)


@pytest.fixture
def scattered(spark, folder):
    """A fragmented table with three files each in the day 1 and null-date partitions, and one file for day 2."""
    warehouse = FolderWarehouse(folder / "table")
    for deal_id in ("a", "a", None):
        rows = [make_price_row(deal_id, 1, game_title=""), {"deal_id": deal_id}] + [
            make_price_row("b", 2)
        ] * (deal_id is None)
        warehouse.append(table(spark, "warehouse_prices", rows))
    return warehouse


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(scattered):
    rows = collect_rows(scattered.read())
    day_2_mtimes = get_part_file_mtimes(f"{scattered.location.uri}/{DAY}={day(2)}")
    assert [compact_days(scattered), compact_days(scattered)] == [(2, 6, 2), (0, 0, 0)]
    assert collect_rows(count_files_per_day(scattered), "files") == [(1,)] * 3
    assert_same_rows(collect_rows(scattered.read()), rows)
    assert day_2_mtimes.items() < get_part_file_mtimes(scattered.location.uri).items()


def test_compaction_does_not_add_files_to_partition_above_target_size(scattered):
    assert compact_days(scattered, target_bytes=100) == (0, 0, 0)


def make_table_with_duplicate_files(location, days, loads):
    """Build a table in which each date partition holds ``loads`` copies of one file with 50 deals."""
    warehouse = FolderWarehouse(location)
    rows = [make_price_row(str(deal), n + 1) for deal in range(50) for n in range(days)]
    warehouse.append(table(location.spark, "warehouse_prices", rows))
    for file in map(Path, get_part_file_mtimes(location.uri)):
        for copy_index in range(1, loads):
            shutil.copy(file, file.with_name(f"part-{copy_index}.parquet"))
    return warehouse


def test_compaction_reads_many_small_files_with_few_tasks(spark, tmp_path):
    session = spark.newSession()
    sc = spark.sparkContext
    session.conf.set("spark.sql.files.minPartitionNum", "2")
    warehouse = make_table_with_duplicate_files(
        Location(session, str(tmp_path)), days=1, loads=640
    )
    sc.setLocalProperty("spark.jobGroup.id", "compaction")
    try:
        assert compact_days(warehouse) == (1, 640, 1)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    tracker = sc.statusTracker()
    stages = [
        stage
        for job in tracker.getJobIdsForGroup("compaction")
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert max(tracker.getStageInfo(stage).numTasks for stage in stages) <= 3
    assert warehouse.read().count() == 640 * 50


def test_compaction_writes_each_output_file_in_separate_task(folder):
    warehouse = make_table_with_duplicate_files(folder, days=8, loads=4)
    rows, (max_partition_bytes,) = collect_rows(warehouse.read()), max(
        collect_rows(count_files_per_day(warehouse), "bytes")
    )
    assert compact_days(warehouse, target_bytes=max_partition_bytes * 3 // 4) == (
        8,
        32,
        16,
    )
    compacted_files = [
        Path(file)
        for name in warehouse.folders()
        for file in get_part_file_mtimes((folder / name).uri)
    ]
    assert len({file.name.split("-")[1] for file in compacted_files}) == 16
    assert_same_rows(collect_rows(warehouse.read()), rows)


@pytest.mark.parametrize("cost", [None, "2m"])
def test_compaction_restores_session_open_cost_setting(spark, tmp_path, cost):
    session = spark.newSession()
    config_key = "spark.sql.files.openCostInBytes"
    if cost:
        session.conf.set(config_key, cost)
    assert compact_days(
        make_table_with_duplicate_files(
            Location(session, str(tmp_path)), days=1, loads=2
        )
    ) == (1, 2, 1)
    assert session.conf.get(config_key, None) == cost


@pytest.mark.parametrize("moves", range(1, 5))
def test_compaction_interrupted_after_any_rename_does_not_lose_or_duplicate_rows(
    scattered, monkeypatch, moves
):
    rows = collect_rows(scattered.read())
    original_rename = Location.rename
    completed_renames = []

    def rename_then_interrupt(source, target):
        original_rename(source, target)
        completed_renames.append(target)
        if len(completed_renames) == moves:
            raise KeyboardInterrupt

    monkeypatch.setattr(Location, "rename", rename_then_interrupt)
    with pytest.raises(KeyboardInterrupt):
        compact_days(scattered)
    assert_same_rows(collect_rows(FolderWarehouse(scattered.location).read()), rows)
    compact_days(scattered)
    assert collect_rows(count_files_per_day(scattered), "files") == [(1,)] * 3
    assert_same_rows(collect_rows(scattered.read()), rows)


def test_raw_partition_expires_only_when_old_and_history_has_all_facts_including_duplicates(
    spark, folder
):
    lake = Lake(folder / "lake")
    history = History(folder / "history")
    days = [day(n) for n in (1, 2, 3, 4, 17)]
    deals = [{"dealid": "d", DAY: snapshot_date} for snapshot_date in days] * 2
    for entity in ENTITIES:
        land_listing(
            table(spark, f"raw_{entity}", deals if entity == "deals" else []),
            entity,
            lake,
            days,
        )
    history.write_days(build_price_fact(lake.read(days[:1])).distinct(), days[:1])
    history.write_days(
        build_price_fact(lake.read(days[1:2])).withColumn("game_title", lit("")),
        days[1:2],
    )
    history.write_days(build_price_fact(lake.read(days[2:4])), days[2:4])

    retention_results = [
        row[1:] for row in sorted(collect_rows(evaluate_raw_retention(lake, history)))
    ]
    assert retention_results == [
        (1, "held"),
        (2, "held"),
        (0, "expired"),
        (0, "recent"),
        (2, "recent"),
    ]
