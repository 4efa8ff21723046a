"""Test counting of exact duplicate rows, keeping partition sizes bounded as the input grows."""

import re

import pytest

from tallyframe.audits.rows import count_duplicate_rows
from tallyframe.operators import skew
from tallyframe.schema import RAW_COLUMNS
from tests.support.builders import ballot, make_input_df
from tests.support.checks import (
    assert_same_rows,
    get_physical_plan,
    count_shuffled_rows,
    get_expected_rows,
    collect_sorted_tuples,
)


@pytest.mark.parametrize(
    "lines, tasks", [(400, 80), (800, 160), (1500, 200), (2100, 210)]
)
def test_aggregation_partition_count_scales_with_input(
    spark, monkeypatch, lines, tasks
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10)
    ballots_df = make_input_df(
        spark, "ballot_rows", [ballot(nr_secao=n) for n in range(lines)]
    )
    plan = get_physical_plan(count_duplicate_rows(ballots_df))
    tasks = max(tasks, spark.sparkContext.defaultParallelism)
    assert re.findall(r"hashpartitioning\(.*fingerprint_2#\d+L, (\d+)\)", plan) == [
        str(tasks)
    ]
    assert plan.index(") Exchange") < plan.index(") HashAggregate")


def test_heavily_duplicated_rows_are_aggregated_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 500)
    null_row = dict.fromkeys(RAW_COLUMNS)
    duplicate_counts_df = count_duplicate_rows(
        make_input_df(
            spark, "ballot_rows", [null_row] * 2000 + [ballot()] * 2
        ).coalesce(2)
    )
    assert count_shuffled_rows(duplicate_counts_df) < 10
    assert collect_sorted_tuples(duplicate_counts_df) == [
        ("AA", 1, 1, 2, 1, 20, 10),
        (None, None, None, 2000, 1999, 0, 0),
    ]


def test_rows_with_different_numeric_formatting_are_not_duplicates(spark, empty_dir):
    parseable_rows = [
        ballot(),
        ballot(nr_turno="01"),
        ballot(qt_votos=" 10"),
        ballot(qt_votos=-3),
    ]
    unparseable_rows = [
        ballot(qt_votos=None),
        ballot(qt_votos="x"),
        ballot(sg_uf=None, nr_turno=""),
    ]
    rows = (parseable_rows + unparseable_rows) * 2 + [
        ballot(qt_votos=2**31 - 1, nr_votavel=None)
    ] * 3
    expected = get_expected_rows("repeated_row_overcount", empty_dir, ballot_rows=rows)
    assert_same_rows(
        count_duplicate_rows(make_input_df(spark, "ballot_rows", rows)), expected
    )


def test_empty_input_returns_empty_result(spark):
    assert (
        collect_sorted_tuples(
            count_duplicate_rows(make_input_df(spark, "ballot_rows", []))
        )
        == []
    )
