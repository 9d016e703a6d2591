"""Tests for atomic, crash-safe table writes."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from carstrata.storage.location import Location
from carstrata.storage.retention import find_superseded_folders
from carstrata.storage.scratch import new_scratch_folder
from carstrata.storage.tables import AppendTable, SnapshotTable, UpsertTable
from carstrata.storage.warehouse import Warehouse
from tests.builders import make_df, collect_sorted


def make_failing_df(spark):
    return spark.range(4, numPartitions=2).selectExpr(
        "if(id = 3, raise_error('disk full'), id) AS id"
    )


def test_append_is_atomic_and_idempotent(spark, warehouse):
    table = AppendTable(*warehouse.place("numbers", "Some numbers"), {"id": "bigint"})
    with pytest.raises(SparkRuntimeException, match="disk full"):
        table.append(make_failing_df(spark), 0)
    assert collect_sorted(table.read()) == []

    first_write = table.append(spark.range(2), 0, lambda: {"attempt": 1})
    assert (
        table.append(spark.range(5), 0, lambda: {"attempt": 2}).notes
        == first_write.notes
    )
    table.register()
    table.append(spark.range(1).selectExpr("id", "'x' AS added"), 1)
    table.register()
    assert (
        collect_sorted(table.read())
        == collect_sorted(spark.table(table.entry.name))
        == [(0, None), (0, "x"), (1, None)]
    )

    table.append(spark.range(9, 10), 2)
    assert collect_sorted(table.read().filter("id != 1")) == [
        (0, None),
        (0, "x"),
        (9, None),
    ]
    with pytest.raises(ValueError, match="set back"):
        table.append(spark.range(1), 1)


def test_one_query_can_read_two_versions_of_append_table(spark, warehouse):
    table = AppendTable(warehouse.root / "numbers")
    count_dfs = []
    for batch_id in range(2):
        table.append(spark.range(3), batch_id)
        count_dfs.append(table.read().groupBy().count())
    assert collect_sorted(count_dfs[0].union(count_dfs[1])) == [(3,), (6,)]


def test_readers_see_previous_snapshot_until_replace_commits(spark, warehouse):
    table = SnapshotTable(*warehouse.place("numbers", "The team's numbers"))
    with pytest.raises(FileNotFoundError):
        table.read()
    first_write = table.replace(spark.range(2))
    with pytest.raises(SparkRuntimeException, match="disk full"):
        table.replace(make_failing_df(spark))
    previous_df = table.read()
    assert find_superseded_folders(warehouse) == []

    table.replace(previous_df.selectExpr("id + 10 AS id"))
    assert collect_sorted(previous_df) == [(0,), (1,)]
    assert (
        collect_sorted(table.read())
        == collect_sorted(spark.table(table.entry.name))
        == [(10,), (11,)]
    )
    assert spark.catalog.getTable(table.entry.name).description == "The team's numbers"
    replaced_folder, uncommitted_folder = find_superseded_folders(warehouse)
    assert replaced_folder.path == first_write.folder.path
    assert uncommitted_folder.name.startswith("_version-0000000001")


def test_reader_sees_writes_from_another_table_instance(spark, warehouse):
    reader, writer = (SnapshotTable(warehouse.root / "numbers") for _ in range(2))
    for n_rows in (1, 2):
        writer.replace(spark.range(n_rows))
        assert reader.read().count() == n_rows


def test_upsert_keeps_latest_row_before_and_after_compaction(spark, warehouse):
    column_types = {"id": "bigint", "text": "string", "version": "bigint"}
    table_args = warehouse.place("notes", "It's a view\\")
    table = UpsertTable(
        *table_args,
        columns=column_types,
        key=["id"],
        newest_by=["version"],
        fold_every=2
    )
    batches = [
        [(1, "a", 5), (2, "b", None)],
        [(1, "late", 4), (2, None, 1)],
        [(3, "c", 1)],
        [(3, "d", 2)],
    ]
    for batch_id, rows in enumerate(batches):
        table.upsert(make_df(spark, column_types, rows), batch_id)
    table.upsert(make_df(spark, column_types, [(3, "repeat", 9)]), 3)
    table.register()
    assert (
        collect_sorted(table.read())
        == collect_sorted(spark.table(table.entry.name))
        == [(1, "a", 5), (2, None, 1), (3, "d", 2)]
    )
    assert spark.catalog.getTable(table.entry.name).description == "It's a view\\"
    assert [folder.name for folder in find_superseded_folders(warehouse)] == [
        "append-0000000000",
        "append-0000000001",
    ]


def test_concurrent_writer_cannot_overwrite_committed_file(spark, tmp_path):
    target = Location(spark, str(tmp_path / "note.txt"))
    with pytest.raises(FileExistsError), target.staged() as staging:
        staging.write_text("second")
        target.write_text("first")
    assert Path(tmp_path / "note.txt").read_text() == "first"


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    first = new_scratch_folder(spark)
    second = new_scratch_folder(spark)
    assert first.parent.path == Location(spark, checkpoint_dir).path
    assert first.path != second.path


def test_warehouse_rejects_invalid_database_name(spark, tmp_path):
    with pytest.raises(ValueError, match="name of a database"):
        Warehouse(spark, str(tmp_path), "two words")
