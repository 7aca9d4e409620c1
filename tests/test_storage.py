"""Tests for batch tables, temporary workspaces and object store settings."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from pricetrail.errors import StorageError
from pricetrail.sources.batch_table import BatchTable, KeyedTable
from pricetrail.sources.object_store import object_store_settings
from pricetrail.sources.storage import Location
from pricetrail.sources.workspace import (
    materialize,
    temporary_workspace,
    create_workspace,
)
from tests.support import collect_rows


def test_batch_append_is_idempotent_and_incomplete_batches_are_ignored(spark, folder):
    batch_table = BatchTable(folder, spark.range(0).schema)
    assert [batch_table.append(spark.range(2), batch_id=0) for _ in range(2)] == [2, 2]
    batch_table.append(spark.range(5, 6))
    assert sorted(collect_rows(batch_table.read())) == [(0,), (1,), (5,)]

    Path(batch_table.batches()[1].uri, "_SUCCESS").unlink()
    assert sorted(collect_rows(batch_table.read())) == [(0,), (1,)]


def test_checks_success_markers_only_for_requested_batches(spark, folder, monkeypatch):
    batch_table = BatchTable(folder, spark.range(0).schema)
    checked_names = []
    exists = Location.exists
    for batch_id in range(4):
        batch_table.append(spark.range(batch_id))
    monkeypatch.setattr(
        Location,
        "exists",
        lambda location: checked_names.append(location.name) or exists(location),
    )
    assert (batch_table.read_batch(2).count(), batch_table.next_batch_id()) == (2, 4)
    assert checked_names.count("_SUCCESS") == 2


def test_keyed_table_keeps_latest_rows_across_compactions(spark, folder):
    def make_update(batch_id):
        return spark.sql(f"SELECT {batch_id % 3} AS key, {batch_id} AS value")

    keyed_table = KeyedTable(folder, make_update(0).schema, ["key"], compact_every=2)
    expected = {}
    for batch_id in (0, 1, 2, 2, 3, 4, 5):
        keyed_table.upsert(make_update(batch_id), batch_id)
        expected[batch_id % 3] = batch_id
        assert sorted(collect_rows(keyed_table.read())) == sorted(expected.items())
    assert len({Path(file).parent for file in keyed_table.read().inputFiles()}) == 2


def test_temporary_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    with temporary_workspace(spark) as workspace:
        assert all(
            checkpoint_dir in file
            for file in materialize(spark.range(3), workspace).inputFiles()
        )
    assert not workspace.exists()
    assert Path(checkpoint_dir).exists()


def test_create_workspace_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        create_workspace(cluster_session)


def test_object_store_settings_come_from_the_environment():
    # These credentials are made up for the test.
    credentials = {
        "AWS_ACCESS_KEY_ID": "made-up-id",
        "AWS_SECRET_ACCESS_KEY": "made-up-secret",
    }
    assert object_store_settings(
        credentials | {"AWS_ENDPOINT_URL": "http://store.example:9000"}
    ) == {
        "spark.hadoop.fs.s3a.endpoint": "http://store.example:9000",
        "spark.hadoop.fs.s3a.access.key": "made-up-id",
        "spark.hadoop.fs.s3a.secret.key": "made-up-secret",
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": "false",
    }
    assert object_store_settings({}) == {}
    with pytest.raises(ValueError, match="AWS_SECRET_ACCESS_KEY"):
        object_store_settings({"AWS_ACCESS_KEY_ID": "made-up-id"})
