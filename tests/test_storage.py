"""Stored tables, the stored roster and scratch space. The emails are made up for the tests."""

from collections import Counter
from datetime import datetime
from itertools import permutations
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from slot_planner.roster.changes import RosterStore
from slot_planner.scratch import shared_folder, stage_to_parquet, workspace
from slot_planner.sources.stored_table import StoredTable
from tests.helpers import row_multiset, table


def make_change(change_id, hour, change_type, name, city=None):
    return {
        "change_id": change_id,
        "changed_at": datetime(2021, 9, 1, hour),
        "change_type": change_type,
        "email": f"{name}@mail.example",
        "city": city,
    }


def collect_ids(df):
    return sorted(row.id for row in df.collect())


def test_read_returns_latest_snapshot_and_subsequent_increments(spark, tmp_path):
    stored_table = StoredTable(spark, tmp_path / "odd [name]")
    assert not stored_table.exists()
    stored_table.append(spark.range(9, 10), batch_id=0)
    stored_table.replace(spark.range(2), batch_id=1)
    stored_table.append(spark.range(5, 6), batch_id=2)
    assert collect_ids(StoredTable(spark, stored_table.path).read()) == [0, 1, 5]
    assert [stored_table.has_batch(batch_id) for batch_id in range(4)] == [
        True,
        True,
        True,
        False,
    ]


def test_compaction_preserves_rows_and_last_batch_id(spark, tmp_path):
    stored_table = StoredTable(spark, tmp_path, "id bigint")
    assert collect_ids(stored_table.read()) == []
    has_increments_by_batch = []
    for batch_id in range(4):
        stored_table.append(spark.range(batch_id, batch_id + 1), batch_id)
        stored_table.compact(max_increments=1)
        has_increments_by_batch.append(stored_table.has_increments())
    stored_table.replace(stored_table.read())
    assert has_increments_by_batch == [True, False, True, False]
    assert collect_ids(stored_table.read()) == [0, 1, 2, 3]
    assert stored_table.has_batch(3) and not stored_table.has_batch(4)


def test_merge_increments_rewrites_each_row_once_per_tier(spark, tmp_path):
    def record_merge(df):
        merged_ids.append(collect_ids(df))
        return df

    stored_table = StoredTable(spark, tmp_path, "id bigint")
    merged_ids = []
    stored_table.replace(spark.range(-1, 0))
    for batch_id in range(10):
        stored_table.append(spark.range(batch_id, batch_id + 1, 1, 1), batch_id)
        stored_table.merge_increments(2, record_merge)
    assert merged_ids == [[0, 1, 2], [3, 4, 5], [6, 7, 8], list(range(9))]
    assert collect_ids(stored_table.read()) == list(range(-1, 10))
    assert stored_table.has_batch(9) and not stored_table.has_batch(10)
    assert len(list(tmp_path.iterdir())) - len(stored_table.outdated_folders()) == 3


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    stored_table = StoredTable(spark, tmp_path)
    stored_table.replace(spark.range(2))
    with pytest.raises(Exception, match="made up"):
        stored_table.replace(
            spark.range(9).selectExpr(
                "if(id = 8, raise_error('a failure made up for the test'), id) AS id"
            )
        )
    assert collect_ids(stored_table.read()) == [0, 1]
    stored_table.append(spark.range(2, 3))
    assert collect_ids(stored_table.read()) == [0, 1, 2]


def test_writer_deletes_only_its_own_outdated_snapshots(spark, tmp_path):
    StoredTable(spark, tmp_path).replace(spark.range(1))
    stored_table = StoredTable(spark, tmp_path)
    for _ in range(4):
        previous_snapshot = stored_table.read()
        stored_table.replace(previous_snapshot.selectExpr("id + 1 AS id"))
    assert (collect_ids(previous_snapshot), collect_ids(stored_table.read())) == (
        [3],
        [4],
    )
    assert sorted(int(folder.name[:8]) for folder in tmp_path.iterdir()) == [1, 4, 5]


@pytest.mark.parametrize("order", list(permutations(range(3)))[::2])
def test_roster_merge_is_idempotent_and_order_independent(spark, tmp_path, order):
    change_batches = [
        [
            make_change(1, 1, "update", "ann", "Old"),
            make_change(2, 1, "hire", "bob", "B"),
        ],
        [
            make_change(3, 2, "leave", "BOB"),
            make_change(5, 3, "update", "ann", "Tie winner"),
        ],
        [
            make_change(4, 3, "update", "ann", "Tie loser"),
            make_change(6, 9, "promote", "cy", "Ignored"),
        ],
    ]
    employees = [
        {"email": " Ann@mail.example", "city": "A"},
        {"email": "cy@mail.example", "city": "C"},
        {"city": "N"},
    ]
    store = RosterStore(spark, tmp_path)
    store.create(table(spark, employees * 2, "employees"))
    for batch_index in [*order, order[0], 0]:
        store.merge(
            table(spark, change_batches[batch_index], "roster_changes"),
            max_increments=1,
        )
    assert row_multiset(store.read(), "city", "change_id") == Counter(
        {("Tie winner", 5): 1, ("C", None): 2, ("N", None): 2}
    )


def test_workspace_cleans_up_only_its_own_tables(spark):
    with workspace(spark, "test") as stage:
        temporary = stage(spark.range(3))
        retained = stage_to_parquet(temporary, "test")
    assert not any(Path(urlparse(uri).path).exists() for uri in temporary.inputFiles())
    assert collect_ids(retained) == [0, 1, 2]


def make_session(master, conf_value=None, checkpoint_dir=None):
    spark = Mock()
    spark.conf.get.return_value = conf_value
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = checkpoint_dir
    return spark


def test_shared_folder_uses_configured_path_without_resetting_checkpoint_dir():
    spark = make_session("yarn", "hdfs:///shared/", "hdfs:///shared/app")
    assert shared_folder(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_not_called()


def test_shared_folder_falls_back_to_temp_dir_only_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert shared_folder(make_session("local[4]")).startswith(str(tmp_path))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_session("yarn"))
