"""Tests for JSON files, shared directories, partition overwrites and snapshot tables."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from flowsentry.queries.splitting import split_datasets
from flowsentry.sources import files, small
from flowsentry.sources.partitions import read_partitions, replace_partitions
from flowsentry.sources.snapshots import SnapshotTable
from tests.awkward_tables import EDGE_CASE_KEYS
from tests.support import make_df, collect_sorted

COUNTS_SCHEMA = "dataset string, n int"


def test_write_json_overwrites_on_non_local_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.lab.link./data", tmp_path.as_uri()
    )
    path = "viewfs://lab/data/models/state.json"
    assert files.read_json(spark, path) is None
    for epoch in (1, 2):
        files.write_json(spark, path, {"epoch": epoch})
        assert files.read_json(spark, path) == {"epoch": epoch}


def test_scratch_dir_is_created_under_checkpoint_dir_and_cleaned_up(spark):
    with files.scratch_folder(spark, "trial") as scratch_dir:
        assert Path(scratch_dir).parent == Path(spark.conf.get("spark.checkpoint.dir"))
        assert Path(scratch_dir).is_dir()
    assert not Path(scratch_dir).exists()
    assert Path(scratch_dir).parent.is_dir()


def test_cluster_without_checkpoint_dir_is_rejected():
    mock_spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.new_shared_folder(mock_spark, "trial")


def test_results_are_written_to_warehouse_and_scratch_tables_are_cleaned_up(
    spark, small_tables
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    warehouse_dir = Path(
        spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")
    )
    scratch_before = set(checkpoint_dir.iterdir())
    results_before = set(warehouse_dir.glob("flowsentry/*/split"))
    split_datasets(spark, small_tables).collect()
    assert set(checkpoint_dir.iterdir()) == scratch_before
    assert len(set(warehouse_dir.glob("flowsentry/*/split")) - results_before) == 1


def test_pagination_returns_all_rows_and_partitions_key_space(spark, monkeypatch):
    monkeypatch.setattr(small, "PAGE_ROWS", 2)
    keys_df = make_df(
        spark,
        [(key, 1) for key in (None, "", "a", "b", "c", "d", "z", "é")],
        COUNTS_SCHEMA,
    )
    pages = list(
        small.pages(keys_df.where("dataset IN ('a', 'b', 'd', 'z', '')"), "dataset")
    )
    page_keys = [[row["dataset"] for row in page.rows] for page in pages]
    assert page_keys == [["", "a"], ["b", "d"], ["z"]]
    covered_keys = [
        set(dict(keys_df.where(page.covers("dataset")).collect())) for page in pages
    ]
    assert covered_keys == [{None, "", "a"}, {"b", "c", "d"}, {"z", "é"}]


def test_oversized_tables_are_never_truncated(spark, monkeypatch):
    monkeypatch.setattr(small, "MAX_HELD_BYTES", 8)
    with pytest.raises(MemoryError, match="over 8 bytes"):
        small.collect_bounded(spark.range(3), "id")
    monkeypatch.setattr(small, "MAX_SMALL_ROWS", 2)
    materialized_df = small.computed_once(spark.range(9))
    assert materialized_df.inputFiles()
    assert materialized_df.count() == 9


def test_replace_partitions_clears_partitions_with_no_new_rows(spark, tmp_path):
    keys = ["emptied", "kept", "", *EDGE_CASE_KEYS]
    partitions = [{"dataset": key} for key in keys]
    replace_partitions(
        make_df(spark, [(key, 1) for key in keys], COUNTS_SCHEMA),
        str(tmp_path),
        partitions,
    )
    new_rows = [(key, 2) for key in keys[2:]]
    replace_partitions(
        make_df(spark, new_rows, COUNTS_SCHEMA),
        str(tmp_path),
        [partitions[0], *partitions[2:]],
    )
    stored_df = read_partitions(spark, str(tmp_path), partitions, COUNTS_SCHEMA).select(
        "dataset", "n"
    )
    assert collect_sorted(stored_df) == sorted([("kept", 1), *new_rows], key=repr)


def test_upsert_updates_inserts_and_is_idempotent(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.upsert(
        make_df(spark, [("a", 1), ("b", 1), (None, 1)], COUNTS_SCHEMA), ["dataset"]
    )
    for _ in range(2):
        table.upsert(
            make_df(spark, [("b", 2), ("c", 2), (None, 2)], COUNTS_SCHEMA), ["dataset"]
        )
        assert collect_sorted(table.read()) == [("a", 1), ("b", 2), ("c", 2), (None, 2)]


def test_failed_update_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="made up"):
        table.replace(spark.range(9).where("id < 8 OR raise_error('made up') IS NULL"))
    assert collect_sorted(SnapshotTable(spark, str(tmp_path)).read()) == [(0,), (1,)]


def test_snapshot_retention_is_bounded_across_restarts(spark, tmp_path):
    for row_count in range(1, 7):
        SnapshotTable(spark, str(tmp_path)).replace(spark.range(row_count))
    assert SnapshotTable(spark, str(tmp_path)).read().count() == 6
    assert sum(entry.is_dir() for entry in tmp_path.iterdir()) == 3
