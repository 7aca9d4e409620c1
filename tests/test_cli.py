"""End-to-end CLI tests from ingestion to the warehouse, using files in place of a live service."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pytest

from pricetrail.cli import main
from pricetrail.errors import ServiceError
from pricetrail.plans.dashboard import EXTRACTS, read_extract
from pricetrail.plans.ingest import ingest_snapshots
from pricetrail.schemas import DAY, EXTERNAL_COLUMNS
from pricetrail.sources.history import History
from pricetrail.sources.lake import Lake
from pricetrail.sources.master_csv import read_master, write_master
from pricetrail.sources.rest import HttpTransport
from pricetrail.sources.service import RestService
from pricetrail.sources.warehouse import FolderWarehouse
from tests.example import HISTORY_ROWS, write_api_responses, write_snapshot
from tests.odd_tables import write_tables
from tests.support import (
    assert_same_rows,
    get_part_file_mtimes,
    day,
    collect_rows,
    table,
)

ALL_STORES = "lake history warehouse audit"
EDGE_CASE_TITLES = [
    'The "Best" Game',
    "a, b",
    "C:\\games\\",
    '\\"',
    "two\nlines\r\n",
    " é ",
    "NA",
    "",
    None,
]


@pytest.fixture
def pricetrail(spark, tmp_path, capsys):
    """Provide a CLI runner that puts the named stores under ``tmp_path`` and returns counts, or stderr on failure."""

    def run(command: str, stores: str, *extra_args: str, status: int = 0):
        assert (
            main(
                [
                    command,
                    *(f"--{store}={tmp_path / store}" for store in stores.split()),
                    *extra_args,
                ]
            )
            == status
        )
        output = capsys.readouterr()
        return output.err if status else json.loads(output.out.splitlines()[-1])

    return run


def test_daily_runs_load_each_row_once(pricetrail, tmp_path, folder):
    service_args = {
        number: f"--service-url={write_api_responses(tmp_path, day(number))}"
        for number in (1, 2)
    }
    runs = [
        pricetrail("run", ALL_STORES, service_args[number], f"--date={day(number)}")
        for number in (1, 2, 2)
    ]

    assert runs[0] == {
        "ingest": {"deals": 2, "games": 1, "stores": 1},
        "refresh": {"days_written": 1, "rows_written": 2},
        "load": {"existing_keys": 0, "rows_loaded": 2, "rows_set_aside": 0},
    }
    assert [run["load"]["rows_loaded"] for run in runs] == [2, 1, 0]
    assert_same_rows(collect_rows(History(folder / "history").read()), HISTORY_ROWS)
    assert_same_rows(
        collect_rows(
            FolderWarehouse(folder / "warehouse").read(), "deal_id", DAY, "deal_score"
        ),
        [("d1", day(1), 9), ("d2", day(1), None), ("d1", day(2), 9)],
    )
    assert any(
        "kept in the lake" in Path(file).read_text(encoding="utf-8")
        for file in get_part_file_mtimes(tmp_path / "lake")
    )


def test_run_loads_pending_days_and_skips_completed_days(pricetrail, tmp_path):
    service_arg = f"--service-url={write_api_responses(tmp_path, day(1))}"
    pricetrail(
        "run",
        "lake history audit",
        f"--warehouse={tmp_path / 'elsewhere'}",
        service_arg,
        f"--date={day(1)}",
    )
    pricetrail("ingest", "lake", service_arg, f"--date={day(2)}")
    pricetrail("refresh", "lake history")

    assert (
        pricetrail("run", ALL_STORES, service_arg, f"--date={day(3)}")["load"][
            "rows_loaded"
        ]
        == 4
    )
    assert pricetrail("load", "history warehouse audit")["rows_loaded"] == 2


def test_failed_reingest_blocks_refresh_until_retried(pricetrail, tmp_path, folder):
    first_service_arg, second_service_arg = (
        f"--service-url={write_api_responses(tmp_path, day(number))}"
        for number in (1, 2)
    )
    date_args = [f"--date={day(1)}", f"--date={day(2)}"]
    pricetrail("ingest", "lake", first_service_arg, *date_args)

    class ServiceWithoutGames(RestService):
        def games(self, days, batches):
            raise ServiceError("no answer")

    failing_service = ServiceWithoutGames(
        folder.spark, HttpTransport(second_service_arg.partition("=")[2])
    )
    with pytest.raises(ServiceError):
        ingest_snapshots(failing_service, Lake(folder / "lake"), [day(1), day(2)])
    assert "2024-01-01, 2024-01-02 stopped halfway" in pricetrail(
        "refresh", "lake history", status=1
    )
    pricetrail("ingest", "lake", first_service_arg, date_args[0])
    assert "of 2024-01-02 stopped halfway" in pricetrail(
        "refresh", "lake history", status=1
    )
    pricetrail("ingest", "lake", second_service_arg, date_args[1])
    pricetrail("refresh", "lake history")
    assert_same_rows(collect_rows(History(folder / "history").read()), HISTORY_ROWS)


@pytest.mark.parametrize(
    "keyless", [{DAY: "2024-01-01"}, {"deal_id": "b", DAY: "never"}]
)
def test_null_key_is_detected_on_day_without_new_keys(
    pricetrail, spark, folder, keyless
):
    write_master(
        table(spark, "master_rows", [keyless, {"deal_id": "a", DAY: "2024-01-02"}]),
        folder / "master",
    )
    pricetrail("import", "master history")
    assert "have the key" in pricetrail(
        "load", "history warehouse audit", "--strict", status=1
    )
    assert pricetrail("load", "history warehouse audit") == {
        "existing_keys": 0,
        "rows_loaded": 1,
        "rows_set_aside": 1,
    }


def test_run_loads_days_imported_since_previous_run(
    pricetrail, spark, tmp_path, folder
):
    run_args = [
        "run",
        ALL_STORES,
        f"--service-url={write_api_responses(tmp_path, day(2))}",
        f"--date={day(2)}",
    ]
    pricetrail(*run_args)
    write_master(
        table(spark, "master_rows", [{"deal_id": "old", DAY: "2023-06-01"}]),
        folder / "master",
    )
    pricetrail("import", "master history")
    pricetrail(*run_args)
    assert sorted(
        collect_rows(FolderWarehouse(folder / "warehouse").read(), "deal_id")
    ) == [("d1",), ("old",)]


def test_run_publishes_previously_loaded_but_unpublished_rows(
    pricetrail, tmp_path, folder
):
    day1_args, day2_args = (
        [f"--service-url={write_api_responses(tmp_path, day(n))}", f"--date={day(n)}"]
        for n in (1, 2)
    )
    pricetrail("run", f"{ALL_STORES} master", *day1_args)
    pricetrail("run", ALL_STORES, *day2_args)
    pricetrail("run", f"{ALL_STORES} master", *day2_args)
    assert read_master(folder / "master").count() == len(HISTORY_ROWS)


def test_failed_stage_aborts_run_with_error_status(pricetrail, tmp_path):
    (tmp_path / "history").write_text("not a table")
    service_arg = f"--service-url={write_api_responses(tmp_path, day(1))}"
    assert "not a folder" in pricetrail("run", ALL_STORES, service_arg, status=1)
    assert not (tmp_path / "warehouse").exists()


@pytest.mark.parametrize(
    ("command", "stores"),
    [
        ("refresh", "lake history"),
        ("load", "history warehouse audit"),
        ("publish", "history master"),
    ],
)
def test_missing_input_path_fails_without_writing(pricetrail, folder, command, stores):
    assert "does not exist" in pricetrail(command, stores, status=1)
    assert folder.names() == []


def test_publish_rejects_empty_history(pricetrail, tmp_path):
    (tmp_path / "history").mkdir()
    assert "no day to publish" in pricetrail("publish", "history master", status=1)


@pytest.mark.parametrize(
    "option", ["--pages=0", "--conf=no-value", "--date=2024-02-30"]
)
def test_invalid_option_is_rejected(pricetrail, option):
    with pytest.raises(SystemExit, match="2"):
        pricetrail("ingest", "listings lake", option)


def test_stages_run_individually_and_default_to_today(pricetrail, tmp_path, folder):
    today = datetime.now(UTC).date()
    assert (
        pricetrail(
            "ingest", "lake", f"--service-url={write_api_responses(tmp_path, day(1))}"
        )["deals"]
        == 2
    )
    assert Lake(folder / "lake").days() in ([today], [datetime.now(UTC).date()])
    assert pricetrail("refresh", "lake history")["rows_written"] == 2
    assert pricetrail("backfill", "lake history")["rows_written"] == 0
    assert pricetrail("load", "history warehouse audit", "--strict")["rows_loaded"] == 2
    assert pricetrail("compact", "warehouse")["days_rewritten"] == 0
    assert pricetrail("review-lake", "lake history") == {"expired": [], "held": []}


def test_published_master_can_be_imported_and_merged(
    pricetrail, tmp_path, folder, odd_tables
):
    pricetrail(
        "ingest",
        "lake",
        f"--listings={odd_tables}",
        "--date",
        "2024-03-08",
        "2024-03-09",
    )
    rows_written = pricetrail("refresh", "lake history")["rows_written"]
    pricetrail("publish", "history master", "--single-file")
    assert pricetrail("import", "master", f"--history={tmp_path / 'copy'}") == {
        "rows_written": rows_written
    }
    assert_same_rows(
        collect_rows(History(folder / "copy").read()),
        collect_rows(History(folder / "history").read()),
    )
    assert (
        pricetrail("merge", "master warehouse")["inserted"]
        == FolderWarehouse(folder / "warehouse").read().count()
    )


def test_folder_import_is_all_or_nothing(pricetrail, folder):
    text = ",".join(EXTERNAL_COLUMNS) + "\n,,d" + "," * 14 + "2024-01-01\n"
    for name in ("a.csv", "_old/b.csv"):
        (folder / "master" / name).write_text(text)
    assert pricetrail("import", "master history") == {"rows_written": 2}
    (folder / "master" / ".c.csv").write_text(text + "too,short\n")
    assert "record 2 of .c.csv: wrong_cell_count" in pricetrail(
        "import", "master history", status=1
    )
    assert History(folder / "history").finished_days() == [day(1)]


@pytest.fixture
def awkward_listings(tmp_path):
    """Write one day of synthetic deals whose titles are CSV edge cases, using each title's index as the deal ID."""
    deals = [
        {"dealid": str(n), "title": title, "isonsale": "1", DAY: day(2)}
        for n, title in enumerate(EDGE_CASE_TITLES)
    ]
    (tmp_path / "listings").mkdir()
    write_tables(tmp_path / "listings", raw_deals=deals)


def read_titles(warehouse):
    return [
        title
        for _, title in sorted(
            collect_rows(
                FolderWarehouse(warehouse).read([day(2)]), "deal_id", "game_title"
            )
        )
    ]


def test_text_is_preserved_through_master_csv_into_warehouse(
    pricetrail, folder, awkward_listings
):
    pricetrail("run", f"listings {ALL_STORES} master", f"--date={day(2)}")
    expected_counts = {
        "existing_keys": 0,
        "rows_loaded": len(EDGE_CASE_TITLES),
        "rows_set_aside": 0,
        "damaged_records": 0,
    }
    assert (
        pricetrail("load", "master audit", f"--warehouse={folder.uri}/a")
        == expected_counts
    )
    assert (
        pricetrail("load", "master audit", f"--warehouse={folder.uri}/a")["rows_loaded"]
        == 0
    )
    assert (
        pricetrail(
            "load-archive",
            "audit",
            f"--archive={folder.uri}",
            f"--warehouse={folder.uri}/b",
        )
        == expected_counts
    )
    assert read_titles(folder / "a") == read_titles(folder / "b") == EDGE_CASE_TITLES


def test_run_without_history_appends_to_master_and_loads_from_it(
    pricetrail, spark, folder, awkward_listings
):
    existing_rows = [{"deal_id": "old", "sale_price": "1e1", DAY: "2024-01-01"}]
    write_master(
        table(spark, "master_rows", existing_rows), folder / "master", single_file=True
    )
    runs = [
        pricetrail("run", "listings lake master warehouse audit", f"--date={day(2)}")
        for _ in range(2)
    ]

    assert [run["refresh"]["rows_written"] for run in runs] == [
        len(EDGE_CASE_TITLES),
        0,
    ]
    assert [run["load"]["rows_loaded"] for run in runs] == [
        len(EDGE_CASE_TITLES) + 1,
        0,
    ]
    assert read_titles(folder / "warehouse") == EDGE_CASE_TITLES
    assert ("old", "1e1") in collect_rows(
        read_master(folder / "master"), "deal_id", "sale_price"
    )
    assert (
        not (folder / "master").is_folder()
        and len((folder / "_previous" / "master").names()) == 1
    )


def test_incremental_dashboard_refresh_matches_full_refresh(
    pricetrail, spark, tmp_path, folder, odd_tables
):
    prices_df = spark.read.parquet(f"{odd_tables}/warehouse_prices.parquet")
    is_late = f"{DAY} IN ('2024-03-01', '2024-03-02') AND deal_id > 'd1'"
    warehouse = FolderWarehouse(folder / "warehouse")
    warehouse.append(prices_df.filter(f"NOT ({is_late})"))
    pricetrail("dashboard", "warehouse output")
    warehouse.append(prices_df.filter(is_late))
    pricetrail("dashboard", "warehouse output", "--date", "2024-03-01", "2024-03-02")
    pricetrail("dashboard", "warehouse", f"--output={tmp_path / 'whole'}")
    for name in EXTRACTS:
        assert_same_rows(
            collect_rows(read_extract(folder / "output", name)),
            collect_rows(read_extract(folder / "whole", name)),
        )


def test_collectors_are_refreshed_from_their_folders(pricetrail, tmp_path):
    write_snapshot(tmp_path / "collectors" / "7", day(1))
    assert pricetrail("refresh-collectors", "collectors history audit") == {
        "rows_written": 2,
        "bad_files": 0,
    }


def test_follow_rerun_without_new_files_writes_nothing(
    pricetrail, tmp_path, odd_tables
):
    pricetrail("follow", "output", "current_prices", f"--tables={odd_tables}")
    mtimes_before = get_part_file_mtimes(tmp_path / "output")
    pricetrail("follow", "output", "current_prices", f"--tables={odd_tables}")
    assert mtimes_before
    assert get_part_file_mtimes(tmp_path / "output") == mtimes_before


def test_query_result_is_written_as_parquet(pricetrail, spark, tmp_path, odd_tables):
    pricetrail("query", "output", "high_water_mark", f"--tables={odd_tables}")
    assert collect_rows(spark.read.parquet(str(tmp_path / "output"))) == [(day(66),)]
