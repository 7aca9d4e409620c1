"""Tests for writing and reading the master CSV."""

import csv
import gzip
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error, spark_partition_id

from pricetrail.errors import StorageError
from pricetrail.functions.csv_text import BACKSLASH_ESCAPES, DOUBLED_QUOTES
from pricetrail.schemas import COLUMNS, EXTERNAL_COLUMNS
from pricetrail.sources import csv_files, file_streams
from pricetrail.sources.csv_files import read_csv_files
from pricetrail.sources.master_csv import read_master, write_master
from pricetrail.sources.storage import Location
from tests.support import assert_same_rows, collect_rows, table


@pytest.fixture
def target(folder):
    return folder / "master.csv"


@pytest.fixture
def edition(spark):
    return lambda title: table(spark, "master_rows", [{"game_title": title}])


@pytest.mark.parametrize("single_file", [False, True])
def test_round_trip_preserves_special_characters(spark, target, single_file):
    # Synthetic values built from characters that CSV parsers often mishandle.
    tokens = [
        '"',
        ",",
        "\\",
        "\\N",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "NA",
        "#",
        "\x00",
        "\ufeff",
        "é",
        "🎲",
    ]
    rng = random.Random(0)
    values = [None, ""] * 40 + [
        "".join(rng.choices(tokens, k=rng.randint(1, 4))) for _ in range(400)
    ]
    rows = [{name: rng.choice(values) for name in COLUMNS} for _ in range(300)] + [
        dict.fromkeys(COLUMNS)
    ]
    rows.append(dict(zip(COLUMNS, EXTERNAL_COLUMNS, strict=True)))
    write_master(table(spark, "master_rows", rows), target, single_file=single_file)
    for reader in (read_master, read_csv_files):
        assert_same_rows(
            collect_rows(reader(target, DOUBLED_QUOTES), *COLUMNS),
            [tuple(row.values()) for row in rows],
        )


def test_single_file_output_is_standard_csv(edition, target):
    write_master(edition(' "a",\nb '), target, single_file=True)
    with open(target.uri, newline="", encoding="utf-8") as file:
        header, record = csv.reader(file)
    assert header == EXTERNAL_COLUMNS
    assert record[header.index("game_title")] == ' "a",\nb '


def test_write_backs_up_previous_master_and_removes_staging(edition, folder, target):
    write_master(edition("first"), target, single_file=True)
    write_master(edition("second"), target)
    assert collect_rows(read_master(target), "game_title") == [("second",)]
    assert folder.names() == ["_previous", "master.csv"]
    backup_dir = folder / "_previous" / "master.csv"
    assert [
        ",first," in (backup_dir / name).read_text() for name in backup_dir.names()
    ] == [True]


def test_failed_write_preserves_existing_master(edition, folder, target):
    write_master(edition("first"), target)
    failing_df = (
        edition("second")
        .repartition(1)
        .withColumn("deal_id", raise_error("game_title").cast("string"))
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        write_master(failing_df, target)
    assert collect_rows(read_master(target), "game_title") == [("first",)]
    assert folder.names() == ["master.csv"]


def test_failed_rename_restores_previous_master(edition, target, monkeypatch):
    write_master(edition("first"), target)
    original_rename = Location.rename

    def failing_rename(source, destination):
        if "_staging" in source.uri:
            raise StorageError("refused")
        original_rename(source, destination)

    monkeypatch.setattr(Location, "rename", failing_rename)
    with pytest.raises(StorageError):
        write_master(edition("second"), target)
    assert target.exists()
    assert collect_rows(read_master(target), "game_title") == [("first",)]


@pytest.mark.parametrize("single_file", [False, True])
def test_read_uses_backup_after_crash_between_renames(
    edition, folder, target, single_file
):
    write_master(edition("first"), target, single_file=single_file)
    target.rename(folder / "_previous" / "master.csv" / "set-aside")
    assert collect_rows(read_master(target), "game_title") == [("first",)]


def test_missing_master_reads_as_empty_and_header_mismatch_raises(target):
    assert read_master(target).count() == 0
    target.write_text(",".join(reversed(EXTERNAL_COLUMNS)) + "\n" + "," * 16 + "\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_master(target).collect()


def test_reads_legacy_master_with_backslash_escapes(target):
    target.write_text(
        ",".join(EXTERNAL_COLUMNS) + '\n,,007,"The \\"Best\\", Game"' + "," * 13 + "\n"
    )
    assert collect_rows(
        read_master(target, BACKSLASH_ESCAPES), "deal_id", "game_title"
    ) == [("007", 'The "Best", Game')]


def make_edge_case_rows(num_rows: int) -> list[dict]:
    # Synthetic values. Some are longer than an input split or contain lines that look like CSV records.
    tokens = [
        '"',
        ",",
        "\\",
        "\n",
        "\r\n",
        " ",
        "NA",
        "\ufeff",
        "é",
        "🎲",
        ("," * 16 + "\n") * 9,
    ]
    rng = random.Random(0)
    values = [None, "", "x"] * 100 + [
        "".join(rng.choices(tokens, k=rng.randint(1, 4))) for _ in range(100)
    ]
    rows = [{name: rng.choice(values) for name in COLUMNS} for _ in range(num_rows - 2)]
    return [
        dict.fromkeys(COLUMNS) | {"game_title": title * 1500} for title in ("a\n", "ab")
    ] + rows


def test_parallel_read_of_large_file_matches_unsplit_read(spark, folder, monkeypatch):
    target = folder / "100% of the prices.csv"
    write_master(
        table(spark, "master_rows", make_edge_case_rows(200)), target, single_file=True
    )
    unsplit_rows = collect_rows(read_master(target))
    monkeypatch.setattr(csv_files, "SPAN_BYTES", 500)
    master_df = read_master(target)
    assert_same_rows(collect_rows(master_df), unsplit_rows)
    assert master_df.select(spark_partition_id()).distinct().count() > 1


def test_single_file_write_does_not_coalesce_to_one_task(spark, target, monkeypatch):
    monkeypatch.setattr(file_streams, "COPY_BYTES", 3001)
    sc = spark.sparkContext
    rows = [tuple(row.values()) for row in make_edge_case_rows(200)]
    skewed_rdd = sc.parallelize(
        [[], rows[:150], [], rows[150:151], rows[151:]], 5
    ).flatMap(iter)
    sc.setLocalProperty("spark.jobGroup.id", target.uri)
    try:
        write_master(
            skewed_rdd.toDF(", ".join(f"{name} string" for name in COLUMNS)),
            target,
            single_file=True,
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert_same_rows(collect_rows(read_master(target), *COLUMNS), rows)
    assert not target.is_folder()

    tracker = sc.statusTracker()
    stages = [
        stage
        for job in tracker.getJobIdsForGroup(target.uri)
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert min(tracker.getStageInfo(stage).numTasks for stage in stages) > 1


@pytest.mark.parametrize(
    ("header", "last"),
    [(EXTERNAL_COLUMNS[::-1], ""), (EXTERNAL_COLUMNS, "too,short\n")],
)
def test_split_read_raises_on_malformed_file(target, monkeypatch, header, last):
    # These synthetic files are deliberately malformed.
    monkeypatch.setattr(csv_files, "SPAN_BYTES", 500)
    target.write_text(",".join(header) + "\n" + ("," * 16 + "\n") * 100 + last)
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_master(target).collect()


def test_compressed_master_is_not_split(tmp_path, folder, monkeypatch):
    monkeypatch.setattr(csv_files, "SPAN_BYTES", 20)
    (tmp_path / "master.csv.gz").write_bytes(
        gzip.compress((",".join(EXTERNAL_COLUMNS) + "\n,,a" + "," * 14).encode())
    )
    assert collect_rows(read_master(folder / "master.csv.gz"), "deal_id") == [("a",)]


def test_single_file_round_trip_on_hadoop_only_filesystem(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "SPAN_BYTES", 20)
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.exports.link./prices", tmp_path.as_uri())
    target = Location(session, "viewfs://exports/prices/master.csv")
    write_master(
        table(session, "master_rows", [{"deal_id": "a"}, {"deal_id": "b"}]),
        target,
        single_file=True,
    )
    assert sorted(collect_rows(read_master(target), "deal_id")) == [("a",), ("b",)]
