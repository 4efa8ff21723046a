"""Test write modes, versioned tables and atomic file writes."""

import io
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tallyframe.sinks.commits import CommitLog, KeyedTable
from tallyframe.sinks.files import file_writer
from tallyframe.sinks.parquet import (
    WRITE_MODES,
    IncompleteTableError,
    TableExistsError,
    open_table,
    write_table,
)
from tests.support.builders import write_files, write_uncommitted_output
from tests.support.checks import snapshot_files, collect_sorted_tuples


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


@pytest.mark.parametrize("mode", WRITE_MODES)
def test_first_write_succeeds_in_every_mode(spark, path, mode):
    assert write_table(spark.range(2), path, mode) == "written"
    assert open_table(spark, path).count() == 2


def test_overwrite_replaces_and_never_appends(spark, path):
    write_table(spark.range(5), path)
    assert write_table(spark.range(7, 8), path, "overwrite") == "replaced"
    assert collect_sorted_tuples(open_table(spark, path)) == [(7,)]


def test_overwrite_backs_up_previous_table(spark, path):
    write_table(spark.range(5), path)
    write_table(spark.range(1), path)
    [backup_path] = Path(path).with_name("_retired").iterdir()
    assert open_table(spark, backup_path).count() == 5


def test_failed_overwrite_leaves_table_unchanged(spark, tmp_path, path):
    write_table(spark.range(5), path)
    before = snapshot_files(tmp_path)
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        write_table(spark.range(0, 9, 1, 1).selectExpr("1 DIV (id - 7) AS id"), path)
    assert snapshot_files(tmp_path) == before


def test_ignore_and_error_modes_leave_existing_table_unchanged(spark, path):
    write_table(spark.range(5), path)
    before = snapshot_files(path)
    assert write_table(spark.range(1), path, "ignore") == "kept"
    with pytest.raises(TableExistsError):
        write_table(spark.range(1), path, "error")
    assert snapshot_files(path) == before


def test_incomplete_table_fails_on_read_and_is_replaced_on_write(spark, path):
    write_uncommitted_output(spark.range(5), path)
    with pytest.raises(IncompleteTableError):
        open_table(spark, path)
    assert write_table(spark.range(1), path, "ignore") == "written"
    assert open_table(spark, path).count() == 1


def test_non_table_directory_is_never_overwritten(spark, path):
    write_files(path, {"notes.txt": b"keep me"})
    with pytest.raises(TableExistsError, match="not part of a table"):
        write_table(spark.range(1), path, "overwrite")
    assert list(snapshot_files(path)) == ["notes.txt"]


def test_append_mode_is_rejected(spark, path):
    with pytest.raises(ValueError, match="write mode"):
        write_table(spark.range(1), path, "append")


def test_versions_are_write_once_and_visible_only_after_commit(spark, path):
    log = CommitLog(spark, path, "id BIGINT")
    assert log.read_last().count() == 0
    log.commit(spark.range(1), 0)
    log.commit(spark.range(9), 0)
    write_uncommitted_output(spark.range(9), f"{path}/version-00000001")
    assert collect_sorted_tuples(log.read_all()) == [(0,)]
    log.commit(spark.range(5, 6), log.next_version())
    assert collect_sorted_tuples(log.read_all()) == [(0,), (5,)]
    assert collect_sorted_tuples(log.read_last(before=1)) == [(0,)]


def test_missing_version_raises_unless_superseded_by_snapshot(spark, path):
    log = CommitLog(spark, path, "id BIGINT, version BIGINT")
    table = KeyedTable(CommitLog(spark, path, "id BIGINT"), ["id"], snapshot_every=2)
    table.upsert(spark.range(1), version=1)
    for read in (table.read, log.read_all):
        with pytest.raises(IncompleteTableError, match="version-00000000"):
            read()
    log.commit(spark.range(3).selectExpr("id", "2 AS version"), 2)
    assert table.read().count() == 3


def test_upsert_replaces_all_rows_for_key_across_snapshots(spark, path):
    schema = "name STRING, value INT"
    table = KeyedTable(CommitLog(spark, path, schema), ["name"], snapshot_every=3)
    batches = [
        [("a", 1), ("a", 2), ("b", 1), (None, 1)],
        [("a", 3)],
        [(None, 2), ("a", 4), ("c", 1)],
        [("c", 2), ("c", 2)],
        [("b", 2)],
    ]
    expected = []
    for batch in batches:
        assert table.upsert(spark.createDataFrame(batch, schema)).count() == len(batch)
        expected = [row for row in expected if row[0] not in dict(batch)] + batch
        assert collect_sorted_tuples(table.read()) == sorted(expected, key=repr)
    assert collect_sorted_tuples(table.read(before=2)) == [
        ("a", 3),
        ("b", 1),
        (None, 1),
    ]


def test_obsolete_versions_are_pruned(spark, path):
    table = KeyedTable(CommitLog(spark, path, "id BIGINT"), ["id"], snapshot_every=2)
    for n in range(6):
        table.upsert(spark.range(n, n + 1))
    table.create(spark.range(99))
    assert sorted(
        version_dir.name[-1] for version_dir in Path(path).glob("version-*")
    ) == list("2345")
    assert table.read().count() == 6


def test_failed_copy_preserves_existing_file_and_leaves_no_staged_file(spark, path):
    class BrokenStream(io.RawIOBase):
        def readinto(self, buffer):
            raise ConnectionError("made-up outage")

    with file_writer(spark, path) as writer:
        writer.write("a.csv", io.BytesIO(b"whole"))
        with pytest.raises(ConnectionError):
            writer.write("a.csv", BrokenStream())
    assert {name: data for name, (_, data) in snapshot_files(path).items()} == {
        "a.csv": b"whole"
    }
