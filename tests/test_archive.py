"""Test the CSV archive import against a character-by-character reference parser."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import spark_partition_id

from pricetrail.functions.csv_text import BACKSLASH_ESCAPES, DOUBLED_QUOTES
from pricetrail.operators.master import parse_master_files
from pricetrail.plans import archive
from pricetrail.queries.history import import_master_csv
from pricetrail.queries.loading import csv_folder_first_load
from pricetrail.queries.sql import render_statement
from pricetrail.schemas import COLUMNS, EXTERNAL_COLUMNS
from pricetrail.sources import csv_files
from pricetrail.sources.csv_files import read_csv_files
from pricetrail.sources.warehouse import FolderWarehouse
from tests.odd_tables import generate_edge_case_rows, write_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
    table,
)


def parse_csv(text: str) -> list[list[str | None]]:
    """Parse CSV text into records, stopping before the first record with an unclosed quote."""
    records, cells, position = [], [], 0
    text += "\n"
    while position < len(text):
        if not cells and text[position] == "\n":
            position += 1
            continue
        start, unquoted = position, None
        if text[position] == '"':
            unquoted, position = "", position + 1
            while position < len(text) and text[position] != '"':
                position += text[position : position + 2] in ('\\"', "\\\\")
                unquoted = unquoted + text[position]
                position = position + 1
            if position == len(text):
                return records
            position += 1
        while text[position] not in ",\n":
            unquoted, position = None, position + 1
        cells.append((text[start:position] if unquoted is None else unquoted) or None)
        if text[position] == "\n":
            records.append(cells)
            cells = []
        position += 1
    return records


def parse_valid_rows(files: list[dict]) -> list[dict]:
    rows = []
    for file in files:
        header, *records = parse_csv(file["body"]) or [[]]
        if file["file_path"].endswith(".csv") and sorted(map(str, header)) == sorted(
            EXTERNAL_COLUMNS
        ):
            columns = [COLUMNS[EXTERNAL_COLUMNS.index(name)] for name in header]
            valid_records = [
                record for record in records if len(record) == len(columns)
            ]
            rows += [
                dict(zip(columns, record, strict=True), file_path=file["file_path"])
                for record in valid_records
            ]
    return rows


@pytest.mark.parametrize(
    ("query", "equivalent"),
    [
        (import_master_csv, "type_master_rows"),
        (csv_folder_first_load, "warehouse_append"),
    ],
)
def test_archive_import_matches_master_query_on_valid_records(
    spark, tables, tmp_path, query, equivalent
):
    rows = parse_valid_rows(pq.read_table(f"{tables}/csv_files.parquet").to_pylist())
    assert rows
    assert_matches_sql(
        query(spark, tables),
        connect_duckdb(write_tables(tmp_path, master_rows=rows)),
        render_statement(equivalent),
    )


def test_parsing_fuzzed_csv_matches_reference_parser(spark):
    # Synthetic records, deliberately malformed.
    rng = random.Random(0)

    def make_random_line() -> str:
        cells = [
            "".join(rng.choices('""\\\\a \r\n,', k=rng.randint(0, 5))) for _ in range(2)
        ]
        return cells[0] + "," * 16 + cells[1]

    bodies = [
        "\n".join([",".join(EXTERNAL_COLUMNS), *(make_random_line() for _ in range(4))])
        for _ in range(1500)
    ]
    files = [
        {"file_path": f"{number}.csv", "body": body}
        for number, body in enumerate(bodies)
    ]
    columns = ["file_path", *COLUMNS]
    valid_df = parse_master_files(table(spark, "csv_files", files)).filter(
        "reason IS NULL"
    )
    assert_same_rows(
        collect_rows(valid_df, *columns),
        [tuple(row[name] for name in columns) for row in parse_valid_rows(files)],
    )


def write_files(root, bodies: dict[str, str]) -> None:
    for name, body in bodies.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(body.encode())


def make_master_csv(*deal_ids: str) -> str:
    return "\n".join(
        [
            ",".join(EXTERNAL_COLUMNS),
            *(f",,{deal_id}" + "," * 14 for deal_id in deal_ids),
        ]
    )


def test_reads_all_csv_files_except_previous_versions_and_staging(tmp_path, folder):
    included = ["a.csv", "_old/b.csv", "_c.csv", ".d.csv", "e [1] 100%.csv"]
    excluded = ["_previous/master.csv/1/part.csv", "x/_staging-1/part.csv", "f.csv.bak"]
    write_files(
        tmp_path,
        dict.fromkeys(included + excluded, make_master_csv("d")) | {"empty.csv": ""},
    )
    assert_same_rows(
        collect_rows(read_csv_files(folder, BACKSLASH_ESCAPES), "file_path"),
        [(name,) for name in included],
    )


@pytest.mark.parametrize("dialect", [BACKSLASH_ESCAPES, DOUBLED_QUOTES])
def test_streaming_in_small_chunks_matches_whole_file_parse(
    spark, tmp_path, folder, monkeypatch, dialect
):
    # Synthetic records, deliberately malformed.
    monkeypatch.setattr(csv_files, "PART_BYTES", 7)
    rng = random.Random(0)
    ids_per_file = [
        ["".join(rng.choices('""\\é\n,', k=rng.randint(0, 5))) for _ in range(20)]
        for _ in range(60)
    ]
    bodies = {
        f"{number}.csv": make_master_csv(*deal_ids)
        for number, deal_ids in enumerate(ids_per_file)
    }
    write_files(tmp_path, bodies)
    files_df = table(
        spark,
        "csv_files",
        [{"file_path": name, "body": body} for name, body in bodies.items()],
    )
    assert_same_rows(
        collect_rows(read_csv_files(folder, dialect)),
        collect_rows(parse_master_files(files_df, dialect)),
    )


@pytest.mark.parametrize("span_bytes", [5, 97])
@pytest.mark.parametrize("dialect", [BACKSLASH_ESCAPES, DOUBLED_QUOTES])
def test_reading_input_splits_matches_whole_file_parse(
    spark, tmp_path, folder, monkeypatch, dialect, span_bytes
):
    # Synthetic records, deliberately malformed.
    monkeypatch.setattr(csv_files, "SPAN_BYTES", span_bytes)
    rng = random.Random(1)
    ids_per_file = [
        ["".join(rng.choices('""\\é\n\n\r,', k=rng.randint(0, 7))) for _ in range(25)]
        for _ in range(40)
    ]
    bodies = {
        f"{number}.csv": make_master_csv(*deal_ids) + "\n" * (number % 3)
        for number, deal_ids in enumerate(ids_per_file)
    }
    bodies |= {
        "empty.csv": "",
        "blank.csv": "\n" * 485,
        "late.csv": "\n" * 300 + make_master_csv("a"),
        "x.csv": "x\n" * 99,
    }
    write_files(tmp_path, bodies)
    files_df = table(
        spark,
        "csv_files",
        [{"file_path": name, "body": body} for name, body in bodies.items()],
    )
    assert_same_rows(
        collect_rows(read_csv_files(folder, dialect)),
        collect_rows(parse_master_files(files_df, dialect)),
    )


def test_large_file_is_split_across_tasks(tmp_path, folder, monkeypatch):
    def read_chunks_with_limit(file, name, pattern, read_chunks=csv_files._record_runs):
        chunks = list(read_chunks(file, name, pattern))
        if sum(map(len, chunks)) > 100:
            raise ValueError(f"too much of {name} in one stream")
        return iter(chunks)

    monkeypatch.setattr(csv_files, "SPAN_BYTES", 1000)
    monkeypatch.setattr(csv_files, "_record_runs", read_chunks_with_limit)
    monkeypatch.setattr(
        csv_files, "_header", lambda *_: ",".join(EXTERNAL_COLUMNS).encode()
    )
    write_files(
        tmp_path,
        {"large.csv": make_master_csv(*(f'"{number}\n"' for number in range(1, 2001)))},
    )
    records_df = read_csv_files(folder, DOUBLED_QUOTES).withColumn(
        "task", spark_partition_id()
    )
    rows = sorted(collect_rows(records_df, "record_no", "deal_id", "task"))
    assert [row[:2] for row in rows] == [
        (number, f"{number}\n") for number in range(1, 2001)
    ]
    assert len({row[2] for row in rows}) > 1


def test_wrong_dialect_is_flagged_instead_of_misparsed(tmp_path, folder):
    write_files(tmp_path, {"old.csv": make_master_csv(r'"The \"Best\" Game"')})
    assert collect_rows(read_csv_files(folder, DOUBLED_QUOTES), "reason") == [
        ("stray_quote",)
    ]


def test_oversized_record_raises(tmp_path, folder, monkeypatch):
    monkeypatch.setattr(csv_files, "MAX_RECORD_BYTES", 1000)
    write_files(tmp_path, {"open.csv": make_master_csv('"left open', *"x" * 100)})
    with pytest.raises(PythonException, match="open.csv has a record of over"):
        read_csv_files(folder, DOUBLED_QUOTES).collect()


def test_load_archive_quarantines_corrupt_records_and_reports_per_file_counts(
    tmp_path, folder
):
    write_files(
        tmp_path / "archive",
        {
            file["file_path"]: file["body"]
            for file in generate_edge_case_rows()["csv_files"]
        },
    )
    audit = folder / "audit"
    warehouse = FolderWarehouse(folder / "warehouse")
    report = archive.load_archive(
        read_csv_files(folder / "archive", BACKSLASH_ESCAPES), warehouse, audit
    )

    assert report.counts()["damaged_records"] == 5
    assert sorted(
        collect_rows(archive.damaged_records(audit).read(), "file_path", "reason")
    ) == [
        ("doubled_column.csv", "wrong_header"),
        ("missing_column.csv", "wrong_header"),
        ("short and long.csv", "wrong_cell_count"),
        ("short and long.csv", "wrong_cell_count"),
        ("unclosed.csv", "unclosed_quote"),
    ]
    counts_by_file = dict(collect_rows(archive.loaded_files_table(audit).read()))
    assert "Z/deep/er.csv" in counts_by_file
    assert sum(counts_by_file.values()) == warehouse.read().count()
