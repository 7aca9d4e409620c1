"""Tests for the history refresh, backfill, rebuild and import jobs. Malformed files are synthetic."""

from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import lit

from pricetrail.errors import BrokenSnapshotError, ColumnMismatchError, StorageError
from pricetrail.operators.master import append_rows
from pricetrail.plans.collectors import (
    invalid_files_table,
    collector_history_table,
    refresh_collectors,
)
from pricetrail.plans.publish import import_master
from pricetrail.plans.refresh import backfill_history, rebuild_days, refresh_history
from pricetrail.schemas import DAY, ENTITIES
from pricetrail.sources import files
from pricetrail.sources.files import SnapshotFolders, read_collector_folders
from pricetrail.sources.history import History
from pricetrail.sources.storage import Location
from tests.example import HISTORY_ROWS, write_snapshot
from tests.support import (
    assert_same_rows,
    get_part_file_mtimes,
    day,
    collect_rows,
    table,
)


@pytest.fixture
def raw(tmp_path):
    return tmp_path / "raw"


@pytest.fixture
def source(folder):
    return SnapshotFolders(folder / "raw")


@pytest.fixture
def history(folder):
    return History(folder / "history")


def test_incremental_refresh_loads_each_day_once(raw, source, history):
    write_snapshot(raw, day(1))
    first_run = refresh_history(source, history)
    first_run_mtimes = get_part_file_mtimes(history.location.uri)
    write_snapshot(raw, day(2))
    second_run = refresh_history(source, history)
    third_run = refresh_history(source, history)

    assert [
        (run.mark, run.rows_written) for run in (first_run, second_run, third_run)
    ] == [
        (date(1900, 1, 1), 2),
        (day(1), 1),
        (day(2), 0),
    ]
    assert_same_rows(collect_rows(history.read()), HISTORY_ROWS)
    assert first_run_mtimes.items() < get_part_file_mtimes(history.location.uri).items()


def test_ignores_non_snapshot_entries_in_raw_folder(raw, source):
    write_snapshot(raw, day(1))
    for name in ("tmp", "2024-02-30", "20240105"):
        (raw / name).mkdir()
    (raw / "2024-01-09").write_text("a plain file")
    assert source.days() == [day(1)]


def test_late_arriving_snapshot_is_skipped_by_refresh_and_loaded_by_backfill(
    raw, source, history, caplog
):
    write_snapshot(raw, day(2))
    refresh_history(source, history)
    write_snapshot(raw, day(1))
    assert refresh_history(source, history).days == []
    assert "left for a backfill: 2024-01-01" in caplog.text
    assert backfill_history(source, history).days == [day(1)]
    assert backfill_history(source, history).days == []
    assert_same_rows(collect_rows(history.read()), HISTORY_ROWS)


@pytest.mark.parametrize(
    ("content", "state"),
    [(None, "missing"), ('[{"info"', "corrupt"), ('{"error": "x"}', "not_records")],
)
def test_refresh_raises_on_invalid_file_before_writing(
    raw, source, history, content, state
):
    write_snapshot(raw, day(1))
    games_path = write_snapshot(raw, day(2)) / "games.json"
    if content is None:
        games_path.unlink()
    else:
        games_path.write_text(content)
    with pytest.raises(BrokenSnapshotError, match=f"2024-01-02/games.json is {state}"):
        refresh_history(source, history)
    assert not history.location.exists()


def test_refresh_raises_on_empty_snapshot_folder(raw, source, history):
    (raw / "2024-01-01").mkdir(parents=True)
    with pytest.raises(BrokenSnapshotError, match="deals.json is missing"):
        refresh_history(source, history)


@pytest.mark.parametrize(
    "survivors", ["false", "snapshot_date = '2024-01-02'", "deal_id = 'd1'", "true"]
)
def test_rerun_completes_refresh_interrupted_during_commit(
    raw, source, history, survivors
):
    class FailingHistory(History):
        def replace_days(self, df):
            super().replace_days(df.filter(survivors))
            raise KeyboardInterrupt

    write_snapshot(raw, day(1))
    write_snapshot(raw, day(2))
    with pytest.raises(KeyboardInterrupt):
        refresh_history(source, FailingHistory(history.location))
    assert history.finished_days() == []

    assert refresh_history(source, history).days == [day(1), day(2)]
    assert_same_rows(collect_rows(history.read()), HISTORY_ROWS)
    assert refresh_history(source, history).days == []


def test_interrupted_import_leaves_days_unfinished_until_rerun(spark, history):
    class FailingHistory(History):
        def replace_days(self, df):
            super().replace_days(df.filter("deal_id = 'd2'"))
            raise KeyboardInterrupt

    master_df = table(
        spark,
        "master_rows",
        [{"deal_id": f"d{number}", DAY: str(day(number))} for number in (1, 2)],
    )
    with pytest.raises(KeyboardInterrupt):
        import_master(master_df, FailingHistory(history.location))
    assert history.unfinished_days() == {day(1), day(2)}
    import_master(master_df, history)
    assert history.finished_days() == [day(1), day(2)]


def test_rebuild_overwrites_only_reingested_partition(raw, source, history):
    write_snapshot(raw, day(1))
    write_snapshot(raw, day(2))
    refresh_history(source, history)
    second_day_mtimes = get_part_file_mtimes(f"{history.location.uri}/{DAY}={day(2)}")
    write_snapshot(raw, day(1), content_day=day(2))
    write_snapshot(raw, day(3), content_day=day(2))

    assert rebuild_days(source, history, [day(1), day(3)]) == {day(1): (2, 1)}
    assert sorted(collect_rows(history.read(), "deal_id", DAY)) == [
        ("d1", day(1)),
        ("d1", day(2)),
    ]
    assert (
        second_day_mtimes.items() < get_part_file_mtimes(history.location.uri).items()
    )


def test_refresh_raises_on_history_schema_mismatch(spark, raw, source, history):
    spark.range(1).write.parquet(f"{history.location.uri}/{DAY}={day(1)}")
    write_snapshot(raw, day(2))
    with pytest.raises(ColumnMismatchError):
        refresh_history(source, history)
    assert history.days() == [day(1)]


def test_append_matches_columns_by_name_and_rejects_type_widening(spark):
    existing_df = spark.sql("SELECT 1 AS a, 'x' AS b")
    assert collect_rows(
        append_rows(existing_df, spark.sql("SELECT 'y' AS b, 2 AS a"))
    ) == [(1, "x"), (2, "y")]
    with pytest.raises(ColumnMismatchError):
        append_rows(existing_df, existing_df.withColumn("a", lit("1")))


def test_missing_history_reads_as_empty_and_invalid_location_raises(
    spark, tmp_path, source, history
):
    assert history.read().count() == 0
    with pytest.raises(Py4JJavaError):
        refresh_history(source, History(Location(spark, "nowhere://host/history")))
    (tmp_path / "history").write_text("not a table")
    with pytest.raises(StorageError):
        refresh_history(source, history)


def test_collector_failure_does_not_block_other_collectors(raw, folder):
    history = collector_history_table(folder / "history")

    def refresh():
        return refresh_collectors(
            read_collector_folders(folder / "raw"), history, folder / "audit"
        )

    write_snapshot(raw / "1", day(1))
    write_snapshot(raw / "2", day(1))
    (write_snapshot(raw / "2", day(2)) / "stores.json").write_text("<html>")
    assert refresh() == (2, 1)
    assert collect_rows(invalid_files_table(folder / "audit").read()) == [
        (2, "2024-01-02/stores.json", "corrupt")
    ]
    assert collect_rows(history.read(), "feed_id") == [(1,), (1,)]

    write_snapshot(raw / "1", day(2))
    write_snapshot(raw / "2", day(2))
    assert [refresh().rows_written, refresh().rows_written] == [4, 0]
    assert_same_rows(
        collect_rows(history.read()),
        [(feed_id, *row) for feed_id in (1, 2) for row in HISTORY_ROWS],
    )


def test_empty_or_missing_files_block_collector_until_repaired(raw, folder):
    history = collector_history_table(folder / "history")
    for file in write_snapshot(raw / "1", day(1)).iterdir():
        file.write_text("")
    (raw / "2" / "2024-01-01").mkdir(parents=True)
    for collector_dir in raw.iterdir():
        write_snapshot(collector_dir, day(2))
    assert refresh_collectors(
        read_collector_folders(folder / "raw"), history, folder / "audit"
    ) == (0, 6)
    file_states = collect_rows(
        invalid_files_table(folder / "audit").read(), "feed_id", "file_state"
    )
    assert_same_rows(file_states, [(1, "corrupt"), (2, "missing")] * 3)

    write_snapshot(raw / "1", day(1))
    assert refresh_collectors(
        read_collector_folders(folder / "raw"), history, folder / "audit"
    ) == (3, 3)
    assert_same_rows(collect_rows(history.read()), [(1, *row) for row in HISTORY_ROWS])


def test_refresh_opens_only_pending_files_and_skips_previous_batches(
    raw, folder, tmp_path, monkeypatch
):
    history = collector_history_table(folder / "history")
    log_path = tmp_path / "opened"

    def open_and_log(uri, open_file=files.open_file):
        with log_path.open("a") as log_file:
            log_file.write(uri.partition("/raw/")[2] + "\n")
        return open_file(uri)

    def refresh_and_list_opened_files():
        log_path.write_text("")
        refresh_collectors(
            read_collector_folders(folder / "raw"), history, folder / "audit"
        )
        return sorted(log_path.read_text().split())

    monkeypatch.setattr(files, "open_file", open_and_log)
    (write_snapshot(raw / "1", day(1)) / "notes.txt").write_text("a stray")
    assert len(refresh_and_list_opened_files()) == 3
    assert refresh_and_list_opened_files() == []
    for path in get_part_file_mtimes(history.batches()[0].uri):
        Path(path).write_text("no longer Parquet")
    write_snapshot(raw / "1", day(2))
    assert refresh_and_list_opened_files() == [
        f"1/2024-01-02/{entity}.json" for entity in ENTITIES
    ]
