"""Tests for loading into a file-based warehouse and into a Derby database embedded in Spark's JVM."""

from dataclasses import replace
from decimal import Decimal
from itertools import count
from uuid import uuid4

import pytest
from py4j.protocol import Py4JJavaError

from pricetrail.errors import KeyViolationError
from pricetrail.operators.master import cast_master
from pricetrail.plans.load import key_violations, load_warehouse, merge_corrections
from pricetrail.queries.sql import render_statement
from pricetrail.schemas import DAY, WAREHOUSE
from pricetrail.sources.jdbc import JdbcWarehouse
from pricetrail.sources.storage import Location
from pricetrail.sources.tables import read_table
from pricetrail.sources.warehouse import FolderWarehouse, WarehouseClone
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_part_file_mtimes,
    connect_duckdb,
    day,
    make_price_row,
    collect_rows,
    table,
)


@pytest.fixture
def sql_table(spark):
    url = f"jdbc:derby:memory:{uuid4().hex};create=true"
    return JdbcWarehouse(
        spark,
        url,
        "prices",
        text_type="CLOB",
        key_type="VARCHAR(200)",
        key_splits=["a'", "c"],
    )


@pytest.fixture(params=["table_folder", "clone", "sql_table"])
def warehouse(request, spark, folder, sql_table):
    return {
        "table_folder": FolderWarehouse(folder / "warehouse"),
        "clone": WarehouseClone(
            table(spark, "warehouse_prices", []), folder / "warehouse"
        ),
        "sql_table": sql_table,
    }[request.param]


@pytest.fixture
def master(spark):
    def make_master_df(*rows):
        columns = ["file_path", "deal_id", DAY, "sale_price", "deal_score"]
        return cast_master(
            table(
                spark,
                "master_rows",
                [dict(zip(columns, row, strict=False)) for row in rows],
            )
        )

    return make_master_df


def read_stored_prices(warehouse):
    return {
        deal_id: price and str(price)
        for deal_id, price in collect_rows(warehouse.read(), "deal_id", "sale_price")
    }


def test_load_deduplicates_keeping_lowest_row_of_first_file(master, warehouse, folder):
    master_df = master(
        ("b.csv", "a", "2024-01-01", "1.00"),
        ("a.csv", "a", "2024-01-01", None),
        ("a.csv", "a", "2024-01-01", "3.00", "8.5"),
        ("b.csv", "007", "2024-01-02", "4.00", "-0.5"),
        ("b.csv", None, "2024-01-01"),
        ("b.csv", "c", "2024-1-1"),
    )
    report = load_warehouse(master_df, warehouse, folder / "audit")

    assert report.counts() == {
        "existing_keys": 0,
        "rows_loaded": 2,
        "rows_set_aside": 5,
    }
    assert sorted(collect_rows(report.rows_per_file)) == [("a.csv", 1), ("b.csv", 1)]
    assert warehouse.read().dtypes == [
        (field.name, field.dataType.simpleString()) for field in WAREHOUSE
    ]
    assert sorted(
        collect_rows(warehouse.read(), "deal_id", DAY, "sale_price", "deal_score")
    ) == [
        ("007", day(2), Decimal("4.00"), -1),
        ("a", day(1), Decimal("3.00"), 9),
    ]
    violations = collect_rows(key_violations(folder / "audit").read(), "violation")
    assert_same_rows(violations, [("repeated",)] * 3 + [("null_key",)] * 2)


def test_load_does_not_reinsert_or_update_existing_keys(master, warehouse, folder):
    load_warehouse(
        master(("a.csv", "a", "2024-01-01", "1.00")), warehouse, folder / "audit"
    )
    incoming_df = master(
        ("a.csv", "a", "2024-01-01", "2.00"), ("a.csv", "d", "2024-01-01", "3.00")
    )
    reports = [
        load_warehouse(incoming_df, warehouse, folder / "audit") for _ in range(2)
    ]
    assert [(report.existing_keys, report.rows_loaded) for report in reports] == [
        (1, 1),
        (2, 0),
    ]
    assert read_stored_prices(warehouse) == {"a": "1.00", "d": "3.00"}


def test_load_and_merge_support_date_in_gregorian_cutover_gap(master, folder):
    warehouse = FolderWarehouse(folder / "warehouse")
    load_warehouse(
        master(("a.csv", "a", "1582-10-10", "1.00")), warehouse, folder / "audit"
    )
    merge_corrections(master(("a.csv", "b", "1582-10-10", "2.00")), warehouse)
    assert read_stored_prices(warehouse) == {"a": "1.00", "b": "2.00"}


@pytest.mark.parametrize("second_id", ["a", None])
def test_strict_load_raises_on_key_violation_before_writing(master, folder, second_id):
    master_df = master(("a.csv", "a", "2024-01-01"), ("a.csv", second_id, "2024-01-01"))
    with pytest.raises(KeyViolationError):
        load_warehouse(
            master_df,
            FolderWarehouse(folder / "warehouse"),
            folder / "audit",
            strict=True,
        )
    assert folder.names() == []


def test_rerun_completes_interrupted_load(master, folder):
    class FailingWarehouse(FolderWarehouse):
        def insert(self, df, days):
            super().insert(df.filter("deal_id = 'b'"), days)
            raise KeyboardInterrupt

    master_df = master(*[("a.csv", deal_id, "2024-01-01", "1.00") for deal_id in "abc"])
    with pytest.raises(KeyboardInterrupt):
        load_warehouse(
            master_df, FailingWarehouse(folder / "warehouse"), folder / "audit"
        )
    warehouse = FolderWarehouse(folder / "warehouse")
    assert load_warehouse(master_df, warehouse, folder / "audit").rows_loaded == 2
    assert sorted(collect_rows(warehouse.read(), "deal_id")) == [("a",), ("b",), ("c",)]


def test_load_ignores_uncommitted_files_from_killed_job(spark, master, folder):
    task_output = (
        folder
        / "warehouse"
        / "_temporary"
        / "0"
        / "task_202401010000_0001_m_000000"
        / f"{DAY}={day(1)}"
    )
    table(spark, "warehouse_prices", [make_price_row("a", 1)]).drop(DAY).write.parquet(
        task_output.uri
    )
    warehouse = FolderWarehouse(folder / "warehouse")
    load_warehouse(
        master(("a.csv", "a", "2024-01-01", "1.00")), warehouse, folder / "audit"
    )
    assert warehouse.read().count() == 1


def test_merge_overwrites_all_columns_of_changed_rows(master, warehouse, folder):
    original = [("a.csv", deal_id, "2024-01-01", "1.00") for deal_id in "abc"] + [
        ("a.csv", "e", "2024-01-02", "1.00")
    ]
    load_warehouse(master(*original), warehouse, folder / "audit")
    second_day_mtimes = get_part_file_mtimes(f"{folder.uri}/warehouse/{DAY}={day(2)}")
    corrections_df = master(
        original[0],
        original[3],
        ("a.csv", "b", "2024-01-01"),
        ("a.csv", "d", "2024-01-03", "5.00"),
    )

    report = merge_corrections(corrections_df, warehouse)
    assert report.counts() == {"inserted": 1, "updated": 1, "unchanged": 2}
    assert sorted(collect_rows(report.changes, "deal_id", "previous_sale_price")) == [
        ("b", Decimal("1.00")),
        ("d", None),
    ]
    assert read_stored_prices(warehouse) == {
        "a": "1.00",
        "b": None,
        "c": "1.00",
        "d": "5.00",
        "e": "1.00",
    }
    assert warehouse.read().count() == 5
    assert second_day_mtimes == get_part_file_mtimes(
        f"{folder.uri}/warehouse/{DAY}={day(2)}"
    )
    assert merge_corrections(corrections_df, warehouse).counts() == {
        "inserted": 0,
        "updated": 0,
        "unchanged": 4,
    }


@pytest.mark.parametrize("fatal_move", range(4))
def test_merge_interrupted_between_renames_loses_no_rows(
    master, folder, monkeypatch, fatal_move
):
    warehouse = FolderWarehouse(folder / "warehouse")
    original_rename = Location.rename
    rename_counter = count()
    load_warehouse(
        master(*[("a.csv", deal_id, "2024-01-01", "1.00") for deal_id in "ab"]),
        warehouse,
        folder / "audit",
    )
    corrections_df = master(
        ("a.csv", "b", "2024-01-01", "2.00"), ("a.csv", "c", "2024-01-02", "3.00")
    )

    def failing_rename(source, target):
        if next(rename_counter) == fatal_move:
            raise KeyboardInterrupt
        original_rename(source, target)

    monkeypatch.setattr(Location, "rename", failing_rename)
    with pytest.raises(KeyboardInterrupt):
        merge_corrections(corrections_df, warehouse)
    assert read_stored_prices(warehouse) == {
        "a": "1.00",
        "b": "1.00" if fatal_move < 2 else "2.00",
    }
    merge_corrections(corrections_df, warehouse)
    assert read_stored_prices(warehouse) == {"a": "1.00", "b": "2.00", "c": "3.00"}
    assert warehouse.read().count() == 3


def test_sample_load_and_merge_into_populated_warehouse_match_sql(
    spark, sample_tables, folder
):
    warehouse = FolderWarehouse(folder / "warehouse")
    duckdb_conn = connect_duckdb(sample_tables)
    warehouse.append(read_table(spark, sample_tables, "warehouse_prices"))
    master_df = cast_master(read_table(spark, sample_tables, "master_rows"))
    load_warehouse(master_df, warehouse, folder / "audit")
    assert_matches_sql(
        warehouse.read(), duckdb_conn, render_statement("idempotent_load")
    )

    assert merge_corrections(master_df, warehouse).updated > 0
    expected_sql = f"""
        WITH chosen AS ({render_statement("warehouse_append")})
        FROM chosen UNION ALL BY NAME FROM warehouse_prices ANTI JOIN chosen USING (deal_id, snapshot_date)
    """
    assert_matches_sql(warehouse.read(), duckdb_conn, expected_sql)


def test_clone_overlays_changes_on_base_table(spark, master, folder):
    base_df = table(
        spark,
        "warehouse_prices",
        [make_price_row("a", 1), make_price_row("b", 1), make_price_row("c", 2)],
    )
    clone = WarehouseClone(base_df, folder / "clone")
    load_warehouse(
        master(("a.csv", "a", "2024-01-01"), ("a.csv", "d", "2024-01-01", "4.00")),
        clone,
        folder / "audit",
    )
    merge_corrections(master(("a.csv", "b", "2024-01-01", "2.00")), clone)
    load_warehouse(
        master(("a.csv", "e", "2024-01-01", "5.00")), clone, folder / "audit"
    )
    load_warehouse(
        master(("a.csv", "f", "2024-01-02", "6.00")), clone, folder / "audit"
    )

    assert read_stored_prices(clone) == {
        "a": "1.00",
        "b": "2.00",
        "c": "1.00",
        "d": "4.00",
        "e": "5.00",
        "f": "6.00",
    }
    assert clone.read().count() == 6
    assert sorted(collect_rows(clone.added_rows(), "deal_id")) == [
        ("d",),
        ("e",),
        ("f",),
    ]


def test_missing_table_reads_as_empty_and_unreachable_database_raises(sql_table):
    assert sql_table.read().count() == 0
    with pytest.raises(Py4JJavaError):
        replace(sql_table, url="jdbc:derby:memory:never_created").read([day(1)])


def test_jdbc_insert_skips_already_committed_rows(spark, sql_table):
    prices_df = table(
        spark, "warehouse_prices", [make_price_row(deal_id, 1) for deal_id in "abcd"]
    )
    sql_table.create()
    sql_table.insert(prices_df.filter("deal_id = 'b'"), [day(1)])
    sql_table.insert(prices_df, [day(1)])
    assert sorted(collect_rows(sql_table.read(), "deal_id")) == [
        ("a",),
        ("b",),
        ("c",),
        ("d",),
    ]


def test_jdbc_table_enforces_primary_key(spark, sql_table):
    sql_table.create()
    duplicates_df = table(
        spark, "warehouse_prices", [make_price_row("a", 1)] * 2
    ).coalesce(1)
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        replace(sql_table, write_attempts=1).insert(duplicates_df, [day(1)])
