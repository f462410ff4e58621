"""Tests that table updates are atomic and that a run cleans up only its own files."""

from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest

from shelfcast.errors import StoreError
from shelfcast.operators.stored import MAX_PENDING_UPSERTS, read_upserted, upsert
from shelfcast.sources.scratch import (
    materialize,
    create_scratch_dir,
    get_checkpoint_dir,
)
from shelfcast.sources.store import MAX_RETAINED_VERSIONS, TableStore
from tests.support import SimulatedCrash


def ids(spark, store_dir, name):
    return sorted(row.id for row in TableStore(spark, store_dir).read(name).collect())


def replace(store, name, rows):
    with store.update() as update:
        update.replace(name, rows)


def test_crash_before_commit_publishes_no_writes(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    replace(store, "a", spark.range(1))
    with pytest.raises(SimulatedCrash), store.update(load=2) as update:
        update.replace("a", spark.range(2))
        update.replace("b", spark.range(2))
        raise SimulatedCrash

    reopened = TableStore(spark, tmp_path)
    assert (ids(spark, tmp_path, "a"), reopened.notes) == ([0], {})
    assert len(reopened.unused_folders()) == 2
    with pytest.raises(StoreError, match="no completely written table 'b'"):
        reopened.read("b")


def test_rejects_concurrent_writer(spark, tmp_path):
    first_writer = TableStore(spark, tmp_path)
    second_writer = TableStore(spark, tmp_path)
    replace(first_writer, "a", spark.range(1))
    with pytest.raises(StoreError, match="another job changed"):
        replace(second_writer, "a", spark.range(2))
    assert ids(spark, tmp_path, "a") == [0]


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    with store.update() as update:
        update.replace_parts("a", spark.range(6), "id % 3")
    original_paths = store.paths("a", [0])
    with store.update() as update:
        update.replace_parts("a", spark.range(10, 11), "id % 3", replaced=[1, 2])
    assert (ids(spark, tmp_path, "a"), store.paths("a", [0])) == (
        [0, 3, 10],
        original_paths,
    )


def test_application_removes_only_its_own_expired_versions(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's")
    # Simulate a previous application, whose in-memory record of owned directories is lost on exit.
    with mock.patch.dict("shelfcast.sources.store._own_folders"):
        previous_store = TableStore(spark, tmp_path)
        replace(previous_store, "a", spark.range(1))
    for num_rows in range(MAX_RETAINED_VERSIONS + 3):
        replace(TableStore(spark, tmp_path), "a", spark.range(num_rows))

    assert (tmp_path / "notes.txt").exists()
    assert Path(*previous_store.paths("a")).exists()
    assert len(list(tmp_path.glob("data-*"))) == 1 + MAX_RETAINED_VERSIONS


def test_table_with_truncated_file_is_incomplete(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    replace(store, "a", spark.range(10))
    assert store.is_complete("a") and not store.is_complete("b")
    next(tmp_path.glob("data-*/*.parquet")).write_bytes(b"")
    assert not store.is_complete("a")


def test_upserts_are_merged_on_read_and_compacted_later(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    expected = {}
    base_paths = set()
    for batch in range(MAX_PENDING_UPSERTS + 3):
        keys_df = spark.range(batch, batch + 2, numPartitions=1)
        changes_df = keys_df.selectExpr("id", f"{batch} AS value")
        with store.update() as update:
            upsert(update, "a", changes_df, ["id"])
        expected |= {batch: batch, batch + 1: batch}
        base_paths.update(store.paths("a"))
        assert sorted(read_upserted(store, "a", ["id"]).collect()) == sorted(
            expected.items()
        )
    assert len(base_paths) == 2


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(create_scratch_dir(spark, "test")).parent == checkpoint_dir
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    df = materialize(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert df.count() == 3


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(StoreError, match="set spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
