"""Tests that compacting a fact table rewrites its files without changing its rows."""

import re
from math import ceil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyframe import paths
from tallyframe.operators import skew
from tallyframe.operators.ballots import to_facts
from tallyframe.plans import compaction
from tallyframe.plans.compaction import FactTable, compact_facts
from tallyframe.sinks.parquet import IncompleteTableError, write_table
from tallyframe.workspace import materialize
from tests.support.builders import ballot, make_input_df, write_uncommitted_output
from tests.support.checks import (
    count_scanned_files,
    get_physical_plan,
    collect_sorted_tuples,
)
from tests.support.plain_files import parse_int


def build_facts(spark, rows):
    return to_facts(make_input_df(spark, "ballot_rows", rows), offices=None)


@pytest.fixture
def table(spark, tmp_path):
    edge_cases = [
        ballot(sg_uf=state, nr_turno=2) for state in (None, "", "aa", "AA", "A/A")
    ]
    batch_df = build_facts(
        spark,
        [*[ballot()] * 40, ballot(nr_turno="01"), ballot(nr_turno="x"), *edge_cases],
    )
    table = FactTable(spark, str(tmp_path))
    for _ in range(3):
        table.append(batch_df)
    return table


@pytest.fixture
def passes(monkeypatch):
    """Record the number of files scanned by each compaction pass before the facts are rewritten."""
    scanned_file_counts = []

    def materialize_spy(df):
        scanned_file_counts.append(count_scanned_files(df))
        return materialize(df)

    monkeypatch.setattr(compaction, "materialize", materialize_spy)
    return scanned_file_counts


def get_file_row_counts(table):
    files = Path(table.path).glob("0*/*/*.parquet")
    return sorted(pq.read_metadata(file).num_rows for file in files)


def test_compaction_partitions_by_round_and_state_with_minimal_files(spark, table):
    original_rows = collect_sorted_tuples(table.read())
    layout = collect_sorted_tuples(
        compact_facts(spark, table.path, file_rows=25).layout()
    )
    assert collect_sorted_tuples(table.read()) == original_rows
    assert len(layout) == 7 and layout[0][:4] == (1, "AA", 123, 1230)
    assert all(
        file_count == ceil(row_count / 25) for _, _, row_count, _, file_count in layout
    )

    assert sorted(path.name for path in Path(table.path).glob("0*")) == [
        "00000003-compaction"
    ]
    for file in Path(table.path).glob("0*/*/*.parquet"):
        stored_rows = pq.ParquetFile(file).read().to_pylist()
        assert (
            len(stored_rows) <= 25
            and len({(parse_int(r["nr_turno"]), r["sg_uf"]) for r in stored_rows}) == 1
        )
    assert (
        collect_sorted_tuples(compact_facts(spark, table.path, file_rows=25).layout())
        == layout
    )


def test_compaction_shuffles_once_with_partitions_scaled_to_row_count(
    spark, table, monkeypatch
):
    plans = []

    def write_table_spy(df, *args, **options):
        plans.append(get_physical_plan(df))
        return write_table(df, *args, **options)

    monkeypatch.setattr(compaction, "write_table", write_table_spy)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 3)
    table.compact(file_rows=25)
    (plan,) = plans
    num_partitions = max(
        table.read().count() // 3, spark.sparkContext.defaultParallelism
    )
    assert re.findall(r"hashpartitioning\(.*, (\d+)\)", plan) == [str(num_partitions)]


@pytest.mark.parametrize("file_rows", [1, 7, 30, 100])
def test_large_input_files_are_split_to_target_row_count(
    spark, tmp_path, monkeypatch, file_rows
):
    monkeypatch.setattr(compaction, "_BLOCK_ROWS", 16)
    states = ["AA"] * 90 + ["AA", "BB", None] * 60
    batch_df = build_facts(
        spark, [ballot(sg_uf=state, qt_votos=n) for n, state in enumerate(states)]
    )
    table = FactTable(spark, str(tmp_path))
    for _ in range(2):
        table.append(batch_df.coalesce(1))
    original_rows = collect_sorted_tuples(table.read())
    table.compact(file_rows)
    assert collect_sorted_tuples(table.read()) == original_rows

    partition_dirs = list(tmp_path.glob("0*/round_state=*"))
    assert len(partition_dirs) == 3
    for partition_dir in partition_dirs:
        row_counts = sorted(
            pq.read_metadata(file).num_rows for file in partition_dir.glob("*.parquet")
        )
        assert set(row_counts[1:]) == {file_rows}


def test_rescans_only_input_files_containing_an_output_file_boundary(
    spark, tmp_path, passes
):
    batch_df = build_facts(
        spark, [ballot(sg_uf=None), ballot(nr_turno=None), ballot(sg_uf=None)] * 2
    )
    table = FactTable(spark, str(tmp_path / "100% of the facts"))
    for _ in range(4):
        table.append(batch_df.coalesce(1))
    original_rows = collect_sorted_tuples(table.read())
    table.compact(file_rows=10)
    assert passes == [4, 1]
    assert collect_sorted_tuples(table.read()) == original_rows and get_file_row_counts(
        table
    ) == [6, 8, 10]


def test_single_partition_files_are_split_without_rescanning(table, passes):
    original_rows = collect_sorted_tuples(table.read())
    table.compact(file_rows=25)
    input_file_count = len(get_file_row_counts(table))
    table.compact(file_rows=40)
    assert passes[2:] == [input_file_count, 0]
    assert (
        collect_sorted_tuples(table.read()) == original_rows
        and get_file_row_counts(table) == [3] * 7 + [40] * 3
    )


def test_compacting_empty_loads_yields_empty_table(spark, tmp_path):
    FactTable(spark, str(tmp_path)).append(build_facts(spark, []))
    assert collect_sorted_tuples(compact_facts(spark, str(tmp_path)).layout()) == []


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, table, monkeypatch
):
    original_rows = collect_sorted_tuples(table.read())
    write_uncommitted_output(table.read().limit(9), f"{table.path}/00000003-compaction")
    assert collect_sorted_tuples(table.read()) == original_rows

    original_retire = paths.retire

    def fail_on_second_load(spark, path):
        if path.endswith("1-load"):
            raise ConnectionError("made-up outage")
        return original_retire(spark, path)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(paths, "retire", fail_on_second_load)
        table.compact()
    assert collect_sorted_tuples(table.read()) == original_rows
    table.append(build_facts(spark, [ballot()]))
    assert compact_facts(spark, table.path).read().count() == len(original_rows) + 1


def test_missing_load_raises_incomplete_table_error(spark, tmp_path):
    write_table(build_facts(spark, [ballot()]), f"{tmp_path}/00000001-load")
    with pytest.raises(IncompleteTableError, match="load 0"):
        compact_facts(spark, str(tmp_path))
